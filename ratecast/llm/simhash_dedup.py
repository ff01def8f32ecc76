"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits.

The fingerprints form a binary trie.  A self-join walks pairs of its nodes from the root
down, adds up the bits in which their paths differ, and leaves a pair as soon as that
exceeds the allowed distance.  The trie is cut into cells of bounded size, heavy branches
deeper than light ones; only pairs of cells whose paths are close enough are dealt out
as tasks, and each task walks its two subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import map_rows, saved
from ratecast.llm.graph import connected_components

# Fingerprints in a cell of the trie, at most: a thousandth of all, within these bounds.  Small cells are
# met by more others, so each fingerprint is sent to more tasks; large ones must fit a task's memory.
CELL, LARGEST_CELL = 20_000, 2_000_000
# Levels of the trie that one look at the counts opens.
STEP = 4
# Pairs of nodes that a task holds at a time, and fingerprint pairs below which it compares one by one.
PAIRS_AT_ONCE, FEW = 250_000, 32


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint: each bit is 1 if it is set in more than half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer words
    than a shingle is hashed as one; no words (NULL too) give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle + 1)].tolist()
    ends, digest = ends[min(shingle, len(words)) - 1:].tolist(), xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends, strict=True)], ">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 50_000):
        bits = np.unpackbits(hashes[part:part + 50_000].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id of every document with its SimHash as a signed 64-bit ``fingerprint``."""

    def signed(text: str | None) -> tuple[int]:
        value = simhash(text, shingle)
        return (value - (value >> 63 << 64),)

    return map_rows(documents, [text_column], signed, "fingerprint bigint", keep=[id_column])


def _cells(prints: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First fingerprint and depth of each trie cell, in order.

    Counts the branches below every node that still holds more than ``most``, a few levels
    at a time.  What reaches the driver is one row per branch: a few thousand, and beyond two
    billion fingerprints about as many as there are cells.
    """
    cells, heavy, depth = [], [0], 0
    while heavy:
        rows = prints
        if depth:
            rows = prints.where(F.shiftrightunsigned("fingerprint", 64 - depth).isin(heavy))
        depth += STEP
        branches = rows.groupBy(F.shiftrightunsigned("fingerprint", 64 - depth).alias("path")).count().collect()
        path = {(r["path"] % (1 << depth)): r["count"] for r in branches}
        heavy = [p - (p >> 63 << 64) for p, n in path.items() if n > most and depth < 64]
        cells += [(p << (64 - depth), depth) for p, n in path.items() if n <= most or depth == 64]
    cells.sort()
    return np.array([c for c, _ in cells], np.uint64), np.array([d for _, d in cells], np.int64)


def _close_cells(start: np.ndarray, depth: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """For each cell, the cells from it onwards whose path differs in at most ``max_bits`` of the bits both have."""
    close = []
    for i in range(len(start)):
        shared = (64 - np.minimum(depth[i], depth[i:])).astype(np.uint64)
        differing = np.bitwise_count((start[i:] ^ start[i]) >> shared)
        close.append(i + np.flatnonzero(differing <= max_bits))
    return close


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of each pair; ``labels`` names a group by its first member."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(labels, high[apart], low[apart])
        a, b = a[apart], b[apart]
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def linked_groups(left: np.ndarray, right: np.ndarray | None, max_bits: int, depth: int = 0) -> np.ndarray:
    """Group labels of the sorted fingerprints ``left`` (and ``right``) after walking both tries together.

    ``right`` None joins ``left`` with itself.  ``depth`` is a level down to which the walk
    need not branch.  The result has a label for each of ``left``, then of ``right``.
    """
    own = right is None
    right = left if own else right
    shift = 0 if own else len(left)
    labels = np.arange(len(left) + (0 if own else len(right)))
    stack = [(np.array([[0], [len(left)], [0], [len(right)]]), depth)] if len(left) and len(right) else []
    while stack:
        nodes, depth = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            stack += [(nodes[:, :half], depth), (nodes[:, half:], depth)]
            continue
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        few = (sizes <= FEW) | (depth >= 64)
        for part in np.array_split(nodes[:, few], 1 + int(sizes[few].sum()) // (8 * PAIRS_AT_ONCE), axis=1):
            wide = part[3] - part[2]
            n = (part[1] - part[0]) * wide
            pair = np.repeat(np.arange(len(n)), n)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            a, b = part[0][pair] + k // wide[pair], part[2][pair] + k % wide[pair]
            near = np.bitwise_count(left[a] ^ right[b]) <= max_bits
            _joined(labels, a[near], b[near] + shift)
        nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        # Each node splits where the next bit of its sorted fingerprints turns from 0 to 1.
        bit, below = np.uint64(1 << (63 - depth)), np.uint64((1 << (63 - depth)) - 1)
        cuts = []
        for values, low, high in ((left, nodes[0], nodes[1]), (right, nodes[2], nodes[3])):
            cuts.append(np.clip(np.searchsorted(values, (values[low] | bit) & ~below), low, high))
        halves = [((nodes[0], cuts[0]), (cuts[0], nodes[1])), ((nodes[2], cuts[1]), (cuts[1], nodes[3]))]
        children = []
        for x in (0, 1):
            for y in (0, 1):
                pair = np.stack([*halves[0][x], *halves[1][y]])
                keep = (pair[0] < pair[1]) & (pair[2] < pair[3])
                if own and x > y:
                    keep &= nodes[0] != nodes[2]  # the mirror image of a node paired with itself
                pair = pair[:, keep]
                above = np.uint64(63 - depth)
                errors = np.bitwise_count((left[pair[0]] ^ right[pair[2]]) >> above)
                children.append(pair[:, errors <= max_bits])
        stack.append((np.concatenate(children, axis=1), depth + 1))
    return labels


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all of the distinct ``fingerprint`` values within ``max_bits``.

    Each pair of cells yields a tree for each of its groups, never all pairs.
    """
    total = prints.count()
    start, depth = _cells(prints, min(max(CELL, total // 1000), LARGEST_CELL))
    close = _close_cells(start, depth, max_bits)
    first = np.cumsum([0, *(len(c) for c in close)])
    places: list[list[tuple[int, int]]] = [[] for _ in close]
    for i, others in enumerate(close):
        for k, j in enumerate(others.tolist()):
            places[i].append((int(first[i]) + k, 0))
            if i != j:
                places[j].append((int(first[i]) + k, 1))
    counts = np.array([len(p) for p in places])
    offsets, flat = np.cumsum(counts) - counts, np.array([x for p in places for x in p]).reshape(-1, 2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            cell = np.searchsorted(start, values.view(np.uint64), side="right") - 1
            n = counts[cell]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = flat[np.repeat(offsets[cell], n) + k]
            yield pa.RecordBatch.from_arrays([pa.array(place[:, 0]), pa.array(place[:, 1]),
                                              pa.array(np.repeat(values, n))], names=["task", "side", "fingerprint"])

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [np.sort(rows.loc[rows["side"] == s, "fingerprint"].to_numpy().view(np.uint64)) for s in (0, 1)]
        alone = rows["task"].iloc[0] in own_tasks
        labels = linked_groups(sides[0], None if alone else sides[1], max_bits)
        values = sides[0] if alone else np.concatenate(sides)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[labels[linked]].view(np.int64)})

    own_tasks = set(first[:-1].tolist())
    return (prints.select("fingerprint").mapInArrow(deal, "task bigint, side bigint, fingerprint bigint")
            .groupBy("task").applyInPandas(walk, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links lead to.  Equal texts always share a
    component; texts without words have fingerprint 0 and are linked like any other.
    Repeated rows stay; other columns are left out.
    """
    prints = saved(fingerprints(documents, shingle, id_column, text_column), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_first")), "distinct_simhash")
    groups = saved(connected_components(linked_fingerprints(distinct, max_bits)), "simhash_groups")
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    roots = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(roots, "fingerprint").select(id_column, "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id count as one document.  Documents without an id (NULL) stay.
    """
    groups = near_duplicates(documents, shingle, max_bits, id_column, text_column)
    first = groups.where(F.col(id_column) == F.col("component_id")).select(id_column)
    chosen = documents.join(first, id_column, "left_semi").dropDuplicates([id_column])
    return chosen.unionByName(documents.where(F.col(id_column).isNull()))
