import math
import random
import re
from collections import Counter

import pytest

from ratecast.llm import ranked_search
from tests.llm.conftest import prose

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(TERM, low)


def plain_search(documents, queries, k):
    """Scores every document for every query."""
    held = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n_documents, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    found = set()
    for item, text in queries:
        scores = []
        for doc, counts in held:
            length = 50 + 50 * sum(counts.values()) * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * length)) for t in set(terms(text)) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.fixture(scope="module")
def queries():
    return [(1, prose(1, 20)), (2, "ab ÉTÉ it"), (3, None), (4, "nosuchterm"), (5, prose(9, 60)), (6, "The SAME line")]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_same_as_scoring_every_document(spark, documents, queries, k):
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    found = ranked_search.search(documents, asked, k)
    expected = plain_search([(r["doc_id"], r["text"]) for r in documents.collect()], queries, k)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_many_short_spans_and_shards(spark, queries, monkeypatch):
    pick = random.Random(5)
    texts = [(i, prose(pick.randrange(40), pick.randrange(1, 80))) for i in range(600)]
    asked = [terms(text) for _, text in queries]
    everything = Counter(t for _, text in texts for t in set(terms(text)))
    monkeypatch.setattr(ranked_search, "SPAN", 16)
    counts = [Counter(t.encode() for t in terms(text)) for _, text in texts]
    names = sorted(set().union(*counts))
    rows = [ranked_search._shard([i for i, _ in texts], [sum(c.values()) for c in counts],
                                 [{names.index(t): n for t, n in c.items()} for c in counts], names)]
    n_documents, n_terms = rows[0]["n_documents"], rows[0]["n_terms"]
    shard = ranked_search.Shard(*(rows[0][c] for c in ("ids", "sizes", "terms", "blocks", "postings")), n_documents, n_terms)
    weights = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in everything.items()}
    found = set()
    for (item, _), own in zip(queries, asked, strict=True):
        ids, scores = shard.best({t.encode(): weights[t] for t in set(own) if t in weights}, 5)
        found |= {(item, rank, *row) for rank, row in enumerate(zip(ids.tolist(), scores.tolist(), strict=True), 1)}
    assert found == plain_search(texts, queries, 5)
    assert len(shard.read) < len(shard.blocks)


def test_large_query_sets_are_searched_in_parts(spark, documents, queries, monkeypatch):
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    whole = ranked_search.search(documents, asked, 4).collect()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    assert sorted(ranked_search.search(documents, asked, 4).collect()) == sorted(whole)


def test_nothing_to_search(spark, documents, no_documents, queries):
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    assert ranked_search.search(no_documents, asked).collect() == []
    assert ranked_search.search(documents, asked.limit(0)).collect() == []
