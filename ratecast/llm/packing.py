"""Packs tokenised documents into training sequences of a fixed length with little padding.

How many sequences are needed depends only on how many pieces there are of each
length, and there are no more lengths than tokens in a sequence.  So the search runs on
that small table of counts, whatever the number of documents, and its plan is then
dealt out to the pieces on the cluster.

The search is bin completion: it takes the longest piece that is left, lists the
fillings of the remaining gap that no other filling dominates, follows the fullest one
first, and gives a branch up once its waste can no longer beat the best plan so far.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecast.llm.frames import map_rows, running_start, saved

END_OF_DOCUMENT = 2
# How byte-level BPE cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The matcher of that pattern runs out of stack on a million blanks; runs from this length on are cut out before.
LONG = 100_000
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


@lru_cache(maxsize=4)
def _encoding(ranks_file: str, pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def _added_tokens(ranks_file: str) -> tuple[re.Pattern, dict[str, int]]:
    """The tokens that the vocabulary has beside the merged ones, such as ``<|endoftext|>``."""
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    longest_first = sorted(added, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"), added


def token_ids(text: str, ranks_file: str) -> list[int]:
    """The text's ids, without an end mark.  Added tokens in the text have their own ids."""
    pattern, added = _added_tokens(ranks_file)
    ids = []
    for i, part in enumerate(pattern.split(text)):
        ids += [added[part]] if i % 2 else _merged_ids(part, ranks_file)
    return ids


def _merged_ids(text: str, ranks_file: str) -> list[int]:
    ids, done = [], 0
    words = _encoding(ranks_file)
    for run in LONG_BLANK.finditer(text) if len(text) >= LONG else ():
        # The last blank of a run belongs to the word after it.
        end = run.end() - (run.end() < len(text))
        ids += words.encode_ordinary(text[done:run.start()])
        ids += _encoding(ranks_file, r"\s+").encode_ordinary(text[run.start():end])
        done = end
    return ids + words.encode_ordinary(text[done:])


def tokenised_pieces(documents: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document's id, piece, start, length and ids (``<u4`` bytes).

    A document is its token ids and an end mark.  One of at most ``capacity`` tokens is a
    single piece; a longer one is cut into full pieces, of which the first may be shorter.
    A NULL text counts as empty and is its end mark alone.  Repeated rows are packed as
    often as they occur.  Other columns are left out.  ``tokenizer_dir`` (default: the
    variable TOKENIZER_DIR of each Python process) holds ``byte_bpe_50k.tiktoken``
    and ``byte_bpe_50k.json``.
    """
    def cut(text: str | None) -> tuple[list[dict]]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        ids = token_ids(text or "", os.path.join(folder, "byte_bpe_50k.tiktoken"))
        ids = np.array([*ids, END_OF_DOCUMENT], "<u4")
        n = len(ids)
        bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
        return ([{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                 for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))],)

    pieces = "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return map_rows(documents, [text_column], cut, pieces, keep=[id_column]).select(id_column, F.inline("pieces"))


def _fillings(gap: int, counts: np.ndarray, most: int = 4, steps: int = 2000) -> list[tuple[int, ...]]:
    """Up to ``most`` undominated fillings of ``gap`` from the lengths left, fullest first.

    A filling is dominated if one of its pieces, or two together, can be swapped for one
    longer piece that still fits: the swap leaves smaller pieces for later gaps.
    """
    lengths = np.flatnonzero(counts[:gap + 1])[::-1].tolist()
    if not lengths:
        return [()]
    smallest, found, budget = lengths[-1], {}, [steps]

    def extend(room: int, first: int, chosen: tuple[int, ...]) -> bool:
        budget[0] -= 1
        if room < smallest or budget[0] < 0:
            found[chosen] = room
            return room == 0 or budget[0] < 0
        went_on = False
        for i in range(first, len(lengths)):
            x = lengths[i]
            if x <= room and chosen.count(x) < counts[x]:
                went_on = True
                if extend(room - x, i, (*chosen, x)) and (len(found) >= most or budget[0] < 0):
                    return True
        if not went_on:
            found[chosen] = room
        return False

    extend(gap, 0, ())

    def dominated(chosen: tuple[int, ...], room: int) -> bool:
        def longer(low: int, high: int) -> bool:
            return any(counts[x] > chosen.count(x) for x in range(low, high + 1))
        return (any(longer(x + 1, x + room) for x in set(chosen) if room)
                or any(longer(x + y, x + y + room) for i, x in enumerate(chosen) for y in chosen[i + 1:]))

    best = sorted(found.items(), key=lambda item: (item[1], len(item[0])))[:4 * most]
    return [c for c, room in best if not dominated(c, room)][:most] or [best[0][0]]


def completion_plan(counts: dict[int, int], capacity: int, nodes: int = 3_000) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for ``counts[length]`` pieces: (lengths in a sequence, how many such sequences).

    The first descent always takes the fullest filling and so gives a best-fit solution;
    it is the plan to beat.  The search ends at the lower bound of total length over
    ``capacity``, or ``nodes`` nodes after that first plan with the best one so far.  Every piece is in
    the plan either way.
    """
    start = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        start[length] += n
    total = int(np.arange(capacity + 1) @ start)
    bound = -(-total // capacity)
    best, best_size = [], None
    stack = [(start, None, 0, 0)]  # counts left, plan so far as a linked list, sequences used, waste
    while stack and (best_size is None or nodes > 0):
        nodes -= best_size is not None
        left, plan, used, waste = stack.pop()
        if best_size is not None and waste > (best_size - 1) * capacity - total:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            if best_size is None or used < best_size:
                best, best_size = [], used
                while plan:
                    plan, step = plan
                    best.append(step)
            if best_size == bound:
                break
            continue
        longest = int(present[-1])
        left[longest] -= 1
        options = _fillings(capacity - longest, left)
        left[longest] += 1
        for filling in reversed(options if best_size is not None or len(stack) < 5000 else options[:1]):
            pattern = (longest, *filling)
            own, times = np.unique(pattern, return_counts=True)
            repeats = int((left[own] // times).min())
            rest = left.copy()
            rest[own] -= times * repeats
            empty = capacity - sum(pattern)
            stack.append((rest, (plan, (pattern, repeats)), used + repeats, waste + empty * repeats))
    return best[::-1]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, by its pieces' rank: first rank, pieces in a sequence, first sequence and offset of each step."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, repeats in plan:
        offset = 0
        for length in dict.fromkeys(pattern):
            times = pattern.count(length)
            places.setdefault(length, []).append((ranks.get(length, 0), times, sequence, offset))
            ranks[length] = ranks.get(length, 0) + times * repeats
            offset += times * length
        sequence += repeats
    return {length: tuple(np.array(column, dtype=np.int64) for column in zip(*rows, strict=True))
            for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = 1024, id_column: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces in a sequence follow one another without gaps from offset 0.  Needs the columns
    ``id_column``, ``piece`` and ``length``; all columns are kept.  An empty table gives an
    empty table.
    """
    pieces = saved(pieces.withColumn("_order", F.xxhash64(id_column, "piece")), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(completion_plan(counts, capacity))
    ranked = running_start(pieces, ["length"], "_order", [id_column, "piece"], F.lit(1), name="_rank").drop("_order")
    kept = [c for c in ranked.columns if c != "_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                first, times, base, at = places[int(own)]
                step = np.searchsorted(first, rank[rows], side="right") - 1
                k = rank[rows] - first[step]
                sequence[rows] = base[step] + k // times[step]
                offset[rows] = at[step] + k % times[step] * own
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                                             names=[*kept, "sequence_id", "offset"])

    schema = T.StructType([*(ranked.schema[c] for c in kept), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)
