"""Ranked search of a document table for a set of query texts.

The documents are cut into shards, and each shard gets an inverted index of the terms that
the queries ask for.  A shard's documents are ordered by length and cut into spans, and a term's
postings in a span are one compressed block that also says how much it can add to a score.

Every query runs against every shard by Block-Max MaxScore.  Terms whose bounds together
cannot lift a document among the best are non-essential: they never make a document a candidate.
A candidate from the essential terms is given up as soon as the block maxima of the other
terms cannot save it, so most of their blocks are never decompressed.  The best of each
shard are merged in the end.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ratecast.llm.frames import map_rows, saved

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Documents in a span, the unit that a block covers.
SPAN = 1024
SHARD_DOCUMENTS = 64 * SPAN
SHARD_POSTINGS = 4_000_000
# Queries are sent to every task; larger sets are searched in parts of about this size.
QUERY_BYTES = 16_000_000

BLOCK = np.dtype([("term", "<i4"), ("span", "<i4"), ("most", "<i4"), ("least", "<i4"), ("count", "<i4"),
                  ("end", "<i8")])
INDEX = ("n_documents bigint, n_terms bigint, ids binary, sizes binary, terms array<binary>, "
         "holders array<bigint>, blocks binary, postings binary")


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z become lower case."""
    return TERM.findall((text or "").encode().lower())


def _gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences in a document of relative ``length`` add, before the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _relative_length(sizes: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """100 for a document of average size; half of it does not depend on the size."""
    return 50 + 50 * sizes.astype(np.int64) * n_documents // n_terms


def _compressed(values: np.ndarray) -> bytes:
    """The values in as few bytes each as the largest needs, after a byte that says how many."""
    kind = np.min_scalar_type(int(values.max()))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _decompressed(data: memoryview, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", count, offset=1).astype(np.int64)


def _shard(ids: list[int], sizes: list[int], counts: list[dict[int, int]], names: list[bytes]) -> dict:
    """The index row of some documents: their ids, sizes and counts by term number."""
    order = np.argsort(np.array(sizes), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    each = np.array([len(c) for c in counts])
    doc = np.repeat(place, each)
    term = np.fromiter((t for c in counts for t in c), np.int64, each.sum())
    times = np.fromiter((n for c in counts for n in c.values()), np.int64, each.sum())
    by_term = np.lexsort((doc, term))
    doc, term, times = doc[by_term], term[by_term], times[by_term]
    ordered = np.array(sizes)[order]
    present, term, holders = np.unique(term, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(np.diff(term * (len(ids) // SPAN + 1) + doc // SPAN, prepend=-1))
    data = [_compressed(doc[a:b] % SPAN) + _compressed(times[a:b])
            for a, b in pairwise([*starts, len(doc)])]
    blocks = np.zeros(len(starts), BLOCK)
    if len(starts):
        blocks["term"], blocks["span"] = term[starts], doc[starts] // SPAN
        blocks["most"], blocks["least"] = np.maximum.reduceat(times, starts), ordered[doc[starts]]
        blocks["count"] = np.diff(starts, append=len(doc))
        blocks["end"] = np.cumsum([len(d) for d in data])
    return {"n_documents": len(ids), "n_terms": int(ordered.sum()), "ids": np.array(ids, "<i8")[order].tobytes(),
            "sizes": ordered.astype("<i4").tobytes(), "terms": [names[t] for t in present], "holders": holders.tolist(),
            "blocks": blocks.tobytes(), "postings": b"".join(data)}


def index(documents: DataFrame, terms: set[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per shard: its documents and compressed postings of ``terms``, saved in the shared work area."""
    names = sorted(terms)
    numbers = {name: i for i, name in enumerate(names)}
    schema = to_arrow_schema(T.StructType.fromDDL(INDEX))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, counts, postings = [], [], [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns, strict=True):
                words = terms_of(text.as_py())
                if not words:
                    continue
                found = Counter(words)
                ids.append(doc.as_py())
                sizes.append(len(words))
                counts.append({numbers[t]: found[t] for t in found.keys() & numbers.keys()})
                postings += len(counts[-1])
                if len(ids) == SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    yield pa.RecordBatch.from_pylist([_shard(ids, sizes, counts, names)], schema)
                    ids, sizes, counts, postings = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_shard(ids, sizes, counts, names)], schema)

    rows = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    return saved(rows.mapInArrow(build, INDEX), "search_index")


class Shard:
    """One shard's index, ready for queries."""

    def __init__(self, ids: bytes, sizes: bytes, terms: list[bytes], blocks: bytes, postings: bytes,
                 n_documents: int, n_terms: int) -> None:
        self.ids = np.frombuffer(ids, "<i8")
        self.length = _relative_length(np.frombuffer(sizes, "<i4"), n_documents, n_terms)
        self.blocks = np.frombuffer(blocks, BLOCK)
        self.peaks = _gain(self.blocks["most"].astype(np.int64), _relative_length(self.blocks["least"], n_documents, n_terms))
        self.postings = memoryview(postings)
        self.numbers = {term: i for i, term in enumerate(terms)}
        self.first = np.searchsorted(self.blocks["term"], np.arange(len(terms) + 1))
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the span and gains of a block's documents.  Decompressed once for all queries."""
        if number not in self.read:
            block = self.blocks[number]
            data = self.postings[self.blocks["end"][number - 1] if number else 0:block["end"]]
            places = _decompressed(data, block["count"])
            times = _decompressed(data[1 + data[0] * block["count"]:], block["count"])
            self.read[number] = places, _gain(times, self.length[block["span"] * SPAN + places])
        return self.read[number]

    def best(self, weights: dict[bytes, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` documents with the highest scores above 0, ties by ascending id."""
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        asked = [(self.numbers[t], w) for t, w in weights.items() if w and t in self.numbers]
        if not asked:
            return ids, scores
        # Bounds and block numbers by term and span; a term without a block in a span adds nothing there.
        n_spans = -(-len(self.ids) // SPAN)
        peaks = np.zeros((len(asked), n_spans), np.int64)
        numbers = np.full((len(asked), n_spans), -1)
        for i, (term, weight) in enumerate(asked):
            own = np.arange(self.first[term], self.first[term + 1])
            peaks[i, self.blocks["span"][own]] = self.peaks[own] * weight
            numbers[i, self.blocks["span"][own]] = own
        order = np.argsort(peaks.max(axis=1), kind="stable")
        peaks, numbers, weight = peaks[order], numbers[order], [asked[i][1] for i in order]
        bounds = np.cumsum(peaks.max(axis=1))
        below = np.cumsum(peaks, axis=0)
        floor = 1
        for span in np.flatnonzero(below[-1] >= floor):
            if below[-1, span] < floor:
                continue
            essential = int(np.searchsorted(bounds, floor))
            total = np.zeros(SPAN, np.int64)
            for i in range(essential, len(asked)):
                if numbers[i, span] >= 0:
                    places, gains = self.block(numbers[i, span])
                    total[places] += gains * weight[i]
            left = np.flatnonzero(total)
            for i in range(essential - 1, -1, -1):
                left = left[total[left] + below[i, span] >= floor]
                if not len(left):
                    break
                if numbers[i, span] >= 0:
                    places, gains = self.block(numbers[i, span])
                    total[places] += gains * weight[i]
            left = left[total[left] >= floor]
            if len(left):
                ids, scores = top(np.append(ids, self.ids[span * SPAN + left]), np.append(scores, total[left]), k)
                floor = max(floor, int(scores[-1])) if len(ids) == k else floor
        return ids, scores


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _search_part(documents: DataFrame, queries: DataFrame, k: int, query_id: str, query_text: str, id_column: str,
                 text_column: str) -> DataFrame:
    asked = [(row[0], set(terms_of(row[1]))) for row in queries.select(query_id, query_text).distinct().collect()]
    shards = index(documents, set().union(*(terms for _, terms in asked)), id_column, text_column)
    n_documents, n_terms = shards.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    held = shards.select(F.explode(F.map_from_arrays("terms", "holders")).alias("term", "n")).groupBy("term").agg(F.sum("n"))
    weight = {bytes(term): math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for term, n in held.collect()}

    def search(*shard: object) -> tuple[list[dict]]:
        own = Shard(*shard, n_documents, n_terms)
        found = []
        for number, (_, terms) in enumerate(asked):
            ids, scores = own.best({t: weight[t] for t in terms if t in weight}, k)
            found += [{"query": number, "doc": d, "score": s} for d, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return (found,)

    found = map_rows(shards, ["ids", "sizes", "terms", "blocks", "postings"], search,
                     "found array<struct<query: int, doc: bigint, score: bigint>>").select(F.inline("found"))
    # Every task has sorted out all but k documents of a query before the merge.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)],
                                                   T.StructType([T.StructField("query", T.IntegerType()), queries.schema[query_id]]))
    return ranked.join(names, "query").select(query_id, "rank", F.col("doc").alias(id_column), "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "item_id", query_text: str = "text",
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(query id, rank, document id, score) of each query's ``k`` best documents with a score above 0.

    A score sums over the query's different terms how rare each is and how often the document
    holds it, less for long documents.  Equal scores rank by ascending document id.  Document
    ids are integers; documents without an id are left out, and repeated ones rank as often as they
    occur.  NULL and empty texts have no terms.  Equal queries count once; queries that share an
    id but not a text are each ranked under it.
    """
    size = queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    part = F.pmod(F.xxhash64(query_id, query_text), F.lit(parts))
    found = [_search_part(documents, queries.where(part == i) if parts > 1 else queries, k, query_id, query_text, id_column,
                          text_column) for i in range(parts)]
    return reduce(DataFrame.unionByName, found)
