import corpus_pipeline
from ratecast.llm.frames import saved
from tests.llm.conftest import SCHEMA, prose


def test_stages_hand_on_whole_documents(spark, documents, texts):
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, ""), "stage")
        assert docs.columns == documents.columns
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert 15 in kept["quality rules"] and 0 not in kept["quality rules"]
    assert 15 in kept["near-duplicates"] and 18 not in kept["near-duplicates"]  # 18 is a copy of 15
    assert kept["secrets"] == kept["near-duplicates"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == kept["mixing"]
    assert {len(r["ids"]) for r in packed} == {4 * r["length"] for r in packed}


def test_no_documents(spark, no_documents):
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "stage")
    assert docs.count() == 0


def test_documents_without_an_id_are_mixed_like_others(spark):
    rows = [(None if i % 2 else i, prose(i, 40), "en", "s", 1, "x", None) for i in range(20)]
    docs = saved(spark.createDataFrame(rows, SCHEMA), "stage")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in mixed} == {row[:2] for row in rows}
