import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratecast.llm import fingerprints, mixing, sharding
from ratecast.llm.frames import running_start, saved


def shingles(text):
    words = [w for w in (text or "").translate(str.maketrans("\t\n\r\v\f", "     ")).split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_overlap(documents, texts):
    rows = documents.dropDuplicates(["doc_id"]).select("doc_id", fingerprints.sketch(F.col("text")).alias("a"))
    pairs = rows.crossJoin(rows.select(F.col("doc_id").alias("other"), F.col("a").alias("b")))
    a, b = F.col("a"), F.col("b")
    for r in pairs.select("doc_id", "other", fingerprints.resemblance(a, b).alias("alike"),
                          fingerprints.containment(a, b).alias("inside"), fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = shingles(texts[r["doc_id"] // 3]), shingles(texts[r["other"] // 3])
        assert r["alike"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r["inside"] == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.2)
        assert r["n"] == pytest.approx(len(x), rel=0.3)


def test_parts_merge_to_the_sketch_of_the_whole(spark):
    words = [f"w{i}" for i in range(900)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:500]), " ".join(words[496:]))], "whole string, a string, b string")
    whole, a, b = (fingerprints.sketch(F.col(c)) for c in ("whole", "a", "b"))
    assert row.select((whole == fingerprints.merged(a, b)).alias("same")).first()["same"]


@pytest.mark.parametrize("slice_rows", [2000, 3])
def test_next_document_in_id_order(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(fingerprints, "ROWS_IN_SLICE", slice_rows)
    ids = [*range(0, 60, 7), 10**15, 10**15 + 1, -5]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string").repartition(4)
    found = {r["doc_id"]: r["following"] for r in fingerprints.with_next(rows, {"following": "text"}).collect()}
    ordered = sorted(ids)
    assert found == {i: f"t{j}" for i, j in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
    assert fingerprints.with_next(rows.limit(0), {"following": "text"}).collect() == []


def test_shards_fit_and_split_only_when_needed(spark):
    # One key has a third of all rows, one row is larger than a shard, one size is unknown.
    rows = [(i, 100) for i in range(600)] + [(7, 100)] * 300 + [(1000, 9000), (1001, None), (None, 50)]
    found = sharding.extendible_shards(spark.createDataFrame(rows, "key bigint, shard_size int"), ["key"], "shard_size", 5000).collect()
    assert sorted((r["key"] or -1, r["shard_size"] or 0) for r in found) == sorted((k or -1, s or 0) for k, s in rows)
    sizes, counts = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r["shard"]] += r["shard_size"] or 0
        counts[r["shard"]] += 1
    assert all(s <= 5000 or counts[k] == 1 for k, s in sizes.items())
    for shard in sizes:  # no shard lies inside another, and each one's parent was too large
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        assert sum(s for k, s in sizes.items() if k.startswith(shard[:-1])) > 5000


def test_small_and_empty_tables_are_one_shard(spark, documents, tmp_path):
    sizes = documents.dropDuplicates(["doc_id"]).select("doc_id", F.octet_length("text").alias("n"))
    assert sharding.extendible_shards(sizes.limit(0), ["doc_id"], "n", 10).collect() == []
    assert {r["shard"] for r in sharding.extendible_shards(sizes, ["doc_id"], "n", 10**9).collect()} == {""}
    shards = saved(sharding.extendible_shards(sizes, ["doc_id"], "n", 20_000), "test")
    sharding.write_shards(documents.dropDuplicates(["doc_id"]), shards, "doc_id", f"{tmp_path}/shards")
    assert sizes.sparkSession.read.parquet(f"{tmp_path}/shards").count() == sizes.count()


def test_running_start_of_a_large_group(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").alias("g"), "id", F.xxhash64("id").alias("o"), (F.col("id") % 5).alias("n"))
    found = defaultdict(list)
    for r in running_start(rows, ["g"], "o", ["id"], F.col("n")).collect():
        found[r["g"]].append((r["o"], r["start"], r["n"]))
    for group in found.values():
        total = 0
        for _, start, n in sorted(group):
            assert start == total
            total += n


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 5000), ("b", "x", 5000), (None, "x", 5000)], "d string, s string, tokens bigint")
    budgets = {(r["d"], r["s"]): r["budget"] for r in mixing.leaf_budgets(
        leaves, ["d", "s"], {"d": {"a": 2.0}, "s": {"x": 3.0}}, total=4000, epochs=2).collect()}
    # "a" has 2000 of 4000; its "x" can use 200 of 1500, and its "y" takes what that leaves.
    assert budgets == {("a", "x"): 200, ("a", "y"): 1800, ("b", "x"): 1000, (None, "x"): 1000}
    short = {(r["d"], r["s"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["d", "s"], {}, total=10**6, epochs=2).collect()}
    assert short == {("a", "x"): 200, ("a", "y"): 10000, ("b", "x"): 10000, (None, "x"): 10000}


def test_documents_are_drawn_up_to_the_budget(spark):
    rows = [(i, "big" if i % 4 else "small", 10 + i % 7) for i in range(2000)] + [(5000, "empty", None), (5001, None, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, n_tokens int")
    found = mixing.mixed(table, ["source"], {}, epochs=3).collect()
    tokens, epochs = defaultdict(int), defaultdict(set)
    for r in found:
        tokens[r["source"]] += r["n_tokens"]
        assert r["epoch"] not in epochs[r["doc_id"]]
        epochs[r["doc_id"]].add(r["epoch"])
    half = sum(n or 0 for *_, n in rows) / 2
    assert 0 <= tokens["small"] - half < 17 and 0 <= tokens["big"] - half < 17
    small = [len(epochs[i]) for i, s, _ in rows if s == "small"]
    assert set(small) <= {math.floor(half / sum(n for _, s, n in rows if s == "small")) + k for k in (0, 1)}
    assert epochs[5000] == epochs[5001] == {0}
    assert mixing.mixed(table.limit(0), ["source"], {}).collect() == []
