"""Text quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so one rejection settles the matter and the
order of the rules changes only the work.  A sample tells what each rule costs and how
often it rejects; rules then run by rejections per cost, and a document leaves the
cascade at the first rule that rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows

SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 2000


class TextProfile:
    """Figures of a text, each worked out when a rule first asks for it.

    A word is a run without ASCII white space.  A NULL text has no words.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, " \t\n\r\v\f"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\r\v\f")]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return np.fromiter(map(hash, self.words), dtype=np.int64, count=self.n_words).view(np.uint64)

    @cached_property
    def n_echoes(self) -> int:
        """Words equal to the word before them."""
        return int(np.count_nonzero(self.word_hashes[1:] == self.word_hashes[:-1]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur at least twice, the first occurrence included."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        windows = np.zeros(n, dtype=np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + self.word_hashes[i:i + n]
        order = np.sort(windows)
        repeated = order[1:][order[1:] == order[:-1]]
        if not len(repeated):
            return 0
        edges = np.zeros(self.n_words + 1, dtype=np.int64)
        starts = np.flatnonzero(np.isin(windows, repeated))
        edges[starts] += 1
        np.subtract.at(edges, starts + WINDOW, 1)
        return int(np.count_nonzero(np.cumsum(edges)[:-1]))


# Each rule is True for a text that it rejects.
RULES: dict[str, Callable[[TextProfile], bool]] = {
    "too_short": lambda p: p.n_words < 20,
    "repeats_itself": lambda p: 100 * p.n_repeat_words > 30 * p.n_words,
    "many_symbols": lambda p: 10 * p.n_symbols > p.n_words,
    "repeated_lines": lambda p: len(p.lines) >= 4 and 100 * p.n_dup_lines > 50 * len(p.lines),
    "stutters": lambda p: 100 * p.n_echoes > 40 * p.n_words,
    "odd_word_length": lambda p: not 2 * p.n_words <= p.word_chars <= 12 * p.n_words,
}


def cascade_order(documents: DataFrame, rules: Sequence[str] = tuple(RULES), text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[str]:
    """The rules by rejections per second, measured on about ``sample_rows`` documents.

    Each rule is timed on a fresh profile, so that it pays for all figures it needs.  The
    order affects speed only, and never which documents are kept.
    """

    def measure(text: str | None) -> tuple[list[dict]]:
        seen = []
        for rule in rules:
            start = time.perf_counter()
            rejects = RULES[rule](TextProfile(text))
            seen.append({"rule": rule, "cost": time.perf_counter() - start, "rejects": int(rejects)})
        return (seen,)

    rows = documents.count()
    if not rows:
        return list(rules)
    sample = documents.sample(fraction=min(1.0, sample_rows / rows), seed=seed)
    measured = map_rows(sample, [text_column], measure, "seen array<struct<rule: string, cost: double, rejects: int>>")
    totals = {r["rule"]: r["gain"] for r in measured.select(F.inline("seen")).groupBy("rule")
              .agg((F.sum("rejects") / F.sum("cost")).alias("gain")).collect()}
    return sorted(rules, key=lambda rule: -totals.get(rule, 0.0))


def first_rejection(profile: TextProfile, order: Sequence[str]) -> str | None:
    """The first rule in ``order`` that rejects the text; later rules are not tried."""
    return next((rule for rule in order if RULES[rule](profile)), None)


def judged(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, word and repetition figures, ``base_failed``, ``kept`` and the rule that rejects it.

    ``base_failed`` holds for texts under 20 words and those of which over 30 % repeats.
    ``rejected_by`` is NULL for a kept document, else the first rule of ``RULES`` that rejects it,
    whatever order the cascade ran in.  Repeated rows are judged one by one.
    """
    order = cascade_order(documents, text_column=text_column)

    def judge(text: str | None) -> tuple:
        profile = TextProfile(text)
        rule = first_rejection(profile, order) and first_rejection(profile, tuple(RULES))
        failed = RULES["too_short"](profile) or RULES["repeats_itself"](profile)
        return (profile.n_words, profile.word_chars, profile.n_symbols, profile.n_dup_lines, profile.n_repeat_words,
                failed, rule is None, rule)

    return map_rows(documents, [text_column], judge, "n_words bigint, word_chars bigint, n_symbols bigint, "
                    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, rejected_by string",
                    keep=[id_column])


def keep_good(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns; texts that are NULL or empty go."""
    order = cascade_order(documents, text_column=text_column)
    verdict = map_rows(documents, [text_column], lambda text: (first_rejection(TextProfile(text), order) is None,),
                       "_kept_by_rules boolean", keep=documents.columns)
    return verdict.where("_kept_by_rules").drop("_kept_by_rules")
