"""The stages of the corpus pipeline on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, rejected string"
EN = "the quick brown fox jumps over the lazy dog while the children are playing in the garden behind the old house number {}"
DE = "der schnelle braune fuchs springt über den faulen hund und die kinder spielen im garten hinter dem alten haus nummer {}"

LEAKED = "the lazy children are jumping over the brown dog while the old fox in the garden"


def made_up_documents():
    texts = [(k, (EN if k % 2 else DE).format(" ".join(str(k * j) for j in range(1, 9))), "en" if k % 2 else "de") for k in range(40)]
    texts += [(100, texts[3][1] + " ", "en"), (101, None, "en"), (102, "", None), (103, "12 34 !!", "en")]
    texts += [(104, f"{LEAKED} number 7", "en"), texts[5], texts[5]]
    return [(i, t, lang, "s", None, "mine", "own", "kept") for i, t, lang in texts]


@pytest.fixture()
def data(spark, scratch):
    items = [("b1", LEAKED.title())]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_clean_documents_and_all_columns(spark, data):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data).checkpoint()
        assert kept.schema.names == docs.schema.names, name
        before, after = (set(r.doc_id for r in d.collect()) for d in (docs, kept))
        assert after <= before
        assert kept.where("score != 'mine' or n_words != 'own' or rejected != 'kept'").isEmpty()
        gone.append(before - after)
        docs = kept
    assert {101, 102, 103} <= gone[0] and 104 not in gone[0]
    assert gone[1] == {3} and gone[3] == {104}
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert ids.where(~F.col("exact")).isEmpty() and ids.count() == docs.count()


def test_stages_accept_an_empty_table(spark, data):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0
