import random

import numpy as np
import xxhash

from ratecast.llm.graph import connected_components
from ratecast.llm.simhash_dedup import linked_fingerprints, near_duplicates


def groups_of(nodes, edges):
    """Smallest reachable node of each node, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(nodes):
        queue = [start]
        while queue:
            n = queue.pop()
            if n not in root:
                root[n] = start
                queue += near[n]
    return root


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\r\v\f":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(documents, texts):
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    prints = {3 * i: plain_simhash(t) for i, t in enumerate(texts)}
    edges = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = groups_of(prints, edges)
    for r in rows:
        assert r["fingerprint"] % 2**64 == prints[r["doc_id"]]
        assert r["component_id"] == root[r["doc_id"]]


def test_trie_join_links_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr("ratecast.llm.simhash_dedup.CELL", 40)  # many cells from few rows
    pick = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(120):
        one = pick.getrandbits(64) if pick.random() < 0.6 else pick.getrandbits(20)  # a third share their first bits
        for _ in range(pick.randint(1, 5)):
            prints.add(one)
            one ^= 1 << pick.randrange(64)
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint bigint")
    found = [(r["a"] % 2**64, r["b"] % 2**64) for r in linked_fingerprints(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in found)
    expected = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert groups_of(prints, found) == groups_of(prints, expected)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, n) for n in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    nodes = {n for e in edges for n in e}
    assert found == groups_of(nodes, edges)


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).collect() == []
