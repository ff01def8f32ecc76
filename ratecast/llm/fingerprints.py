"""Bottom-k sketches: a document's smallest shingle hashes stand for all of them.

Two sketches estimate how much their documents resemble each other, how much of one is in
the other, and how many distinct shingles there are; the sketch of a text in parts is the
merged sketch of the parts.  Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE = 5
ROWS_IN_SLICE = 2000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, size: int = SKETCH_SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest distinct hashes of the text's shingles of ``shingle`` words, in order.

    A text of fewer words is one shingle; a NULL or empty text has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")

    def hashes(word: Column) -> Column:
        last = F.greatest(F.size(word) - shingle, F.lit(0))
        windows = F.transform(F.sequence(F.lit(0), last),
                              lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(shingle))))
        return F.when(F.size(word) > 0, windows).otherwise(F.array().cast("array<bigint>"))

    every = _with(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    return F.slice(F.sort_array(F.array_distinct(every)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of everything that either sketch covers."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have: 1 for two empty texts.

    Exact if both texts have fewer than ``size`` distinct shingles.
    """
    whole = (F.size(a) < size) & (F.size(b) < size)
    union = F.slice(F.sort_array(F.array_union(a, b)), F.lit(1), F.when(whole, 2 * size).otherwise(size))
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 if ``a`` has none."""
    alike = resemblance(a, b, size)
    shared = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The sketch as a string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(documents: DataFrame, columns: dict[str, str], id_column: str = "doc_id") -> DataFrame:
    """Adds columns of the document with the next larger id; the last one gets the first document's.

    ``columns`` maps the new names to existing ones.  Ids are cut into slices at
    approximate quantiles, so that each slice is a small window of its own, and the first
    document of each slice is copied to the end of the one before.  Ids must be unique.
    """
    rows = documents.count()
    slices = max(1, min(4096, rows // ROWS_IN_SLICE))
    cuts = documents.approxQuantile(id_column, [i / slices for i in range(1, slices)], 0.2 / slices) if slices > 1 else []
    cuts = F.array(*(F.lit(c) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<double>")
    part = F.size(F.filter(cuts, lambda c: c <= F.col(id_column).cast("double")))
    firsts = documents.groupBy(part.alias("part")).agg(F.min(id_column).alias("first")).orderBy("part").collect()
    if not firsts:
        return documents.select("*", *(F.col(old).alias(new) for new, old in columns.items()))
    before = {r["first"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}
    place = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
    own = documents.select("*", part.alias("_part"), F.lit(False).alias("_copy"))
    copies = (documents.where(F.col(id_column).isin(list(before)))
              .select("*", place[F.col(id_column)].alias("_part"), F.lit(True).alias("_copy")))
    order = Window.partitionBy("_part").orderBy("_copy", id_column)
    following = {new: F.lead(old).over(order) for new, old in columns.items()}
    return own.unionByName(copies).withColumns(following).where("not _copy").drop("_part", "_copy")
