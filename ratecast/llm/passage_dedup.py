"""Removes passages that occur before, in the same or another document.

Texts are cut into sentences, and for each sentence the shortest run of two or more sentences with
enough words that starts there, and the one that ends there, is hashed.  The runs of all
documents are joined by hash.  The first run of each kind, by document id and place,
stays; sentences that any other one covers go.

Where a text is cut depends only on the words around the place.  Long sentences are cut at
commas, and what is still long at words chosen by their hash.  So every passage of at
least 50 words holds a run, whatever stands around it: at most 15 words at either end belong to
sentences that are not whole, and what is left is two sentences or more.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows, saved

MIN_WORDS = 12
# Sentences and clauses with this many words are cut further.
LONG = 16
# Of so many words in a row, at least one starts a new part of a long clause.
WINDOW = 8
ENDS = r"\n.!?。！？｡।॥؟۔"
SENTENCE = re.compile(rf"[^{ENDS}]*[{ENDS}]+[\"')\]」』）]*\s*|[^{ENDS}]+$")
CLAUSE = re.compile(r"[^,;:，、；：،؛]*[,;:，、；：،؛]+\s*|[^,;:，、；：،؛]+$")
# Chinese and Japanese have no spaces between words; each of their characters counts as one.
UNSPACED = r"ぁ-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")


def _words(text: str) -> list[str]:
    return text.split() if text.isascii() or not HAS_UNSPACED.search(text) else WORD.findall(text)


def _parts(clause: str) -> list[str]:
    """A clause cut before each word whose hash is the smallest of some ``WINDOW`` words in a row."""
    found = list(WORD.finditer(clause))
    marks = [xxhash.xxh32_intdigest(m[0]) << 32 | i for i, m in enumerate(found)]
    chosen = {min(marks[i:i + WINDOW]) & 0xFFFFFFFF for i in range(len(marks) - WINDOW + 1)}
    cuts = [0, *(found[i].start() for i in sorted(chosen - {0})), len(clause)]
    return [clause[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def sentences(text: str | None) -> list[str]:
    """The sentences, long ones in parts, with what follows up to the next one; together they are the text."""
    parts = []
    for sentence in SENTENCE.findall(text or ""):
        if len(_words(sentence)) < LONG:
            parts.append(sentence)
            continue
        for clause in CLAUSE.findall(sentence):
            parts += [clause] if len(_words(clause)) < LONG else _parts(clause)
    if len(parts) > 1 and not parts[0].strip():
        parts[:2] = [parts[0] + parts[1]]
    return parts


def runs(sizes: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """First and next-after-last sentence of every shortest run with ``min_words``, in order of place.

    ``sizes`` are the sentences' numbers of words.  A run has two sentences with words at least.  It is shortest
    among those that start with its first sentence, or among those that end with its last one.
    """
    own = [i for i, size in enumerate(sizes) if size]
    before = [0, *accumulate(sizes[i] for i in own)]
    found = set()
    for i in range(len(own) - 1):
        end = max(bisect_left(before, before[i] + min_words), i + 2)
        start = min(bisect_right(before, before[i + 2] - min_words) - 1, i)
        found.update([(own[i], own[end - 1] + 1)] if end <= len(own) else [])
        found.update([(own[start], own[i + 1] + 1)] if start >= 0 else [])
    return sorted(found)


def run_hashes(text: str | None, min_words: int = MIN_WORDS) -> list[int]:
    """A signed 64-bit hash for each of the text's ``runs``.

    White space around and between words does not matter.
    """
    words = [_words(s) for s in sentences(text)]
    each = [xxhash.xxh64_digest(" ".join(w)) if w else b"" for w in words]
    return [int.from_bytes(xxhash.xxh64_digest(b"".join(each[start:end])), "big", signed=True)
            for start, end in runs([len(w) for w in words], min_words)]


def _hashed(text: str | None, min_words: int) -> tuple[list[int], list[int]]:
    """The hashes of the text's runs, and the places of those that it holds before."""
    hashes, seen, again = run_hashes(text, min_words), set(), []
    for place, value in enumerate(hashes):
        if value in seen:
            again.append(place)
        seen.add(value)
    return hashes, again


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, text, removed) of every document: what is left of its text and the spans that went.

    ``removed`` has start and end in code points of the old text.  A document that only
    repeats others keeps its row with an empty text; NULL stays NULL.  Rows with the same
    id count as the same document and do not remove each other's text; without an id
    (NULL) a text is kept whole.
    """
    hashed = saved(map_rows(documents.where(F.col(id_column).isNotNull()), [text_column],
                            lambda text: _hashed(text, min_words), "hashes array<bigint>, again array<int>",
                            keep=[id_column]), "runs")
    hashes = hashed.select(id_column, F.posexplode("hashes").alias("place", "hash"))
    # Saved, so that the join shuffles both sides afresh and can split a hash that is in very many documents.
    first = saved(hashes.groupBy("hash").agg(F.min(id_column).alias("first"), F.max(id_column).alias("last"))
                  .where("first <> last").select("hash", "first"), "first_runs")
    later = hashes.join(first, "hash").where(F.col(id_column) != F.col("first")).select(id_column, "place")
    later = later.unionByName(hashed.select(id_column, F.explode("again").alias("place")))
    covered = later.groupBy(id_column).agg(F.collect_set("place").alias("places"))

    def cut(text: str | None, places: list[int] | None) -> tuple[str | None, list[dict]]:
        if not places:
            return text, []
        parts = sentences(text)
        found = runs([len(_words(s)) for s in parts], min_words)
        # Rows with the same id may differ in their texts.
        gone = {k for p in places if p < len(found) for k in range(*found[p])}
        kept, removed, at = [], [], 0
        for i, sentence in enumerate(parts):
            end = at + len(sentence)
            if i not in gone:
                kept.append(sentence)
            elif removed and removed[-1]["end"] == at:
                removed[-1]["end"] = end
            else:
                removed.append({"start": at, "end": end})
            at = end
        return "".join(kept), removed

    joined = documents.select(id_column, F.col(text_column).alias("_old")).join(covered, id_column, "left")
    return map_rows(joined, ["_old", "places"], cut, f"`{text_column}` string, "
                    "removed array<struct<start: bigint, end: bigint>>", keep=[id_column])
