import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from harrow.llm import language_id, quality_classifier
from harrow.sources.tables import read_table
from tests.llm.rows import frame


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = language_id.language_id_job(spark, sf001).join(docs, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held_out = [r for r in found if r.held_out]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_or_of_other_languages(spark, sf001):
    model = language_id.fit(read_table(spark, sf001, "documents"), per_language=50)
    other = "これは日本語で書かれた文章です。学習した言語とは違います。" * 5
    rows = [(1, None), (2, ""), (3, "12 + 34 = 46 —"), (4, other), (5, "the rest of them and the other thing")]
    found = {r.doc_id: r for r in language_id.identify(frame(spark, rows), model).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3
    assert [found[k].rejected for k in (1, 2, 3, 4, 5)] == [True, True, True, True, False]
    nothing = language_id.fit(frame(spark, rows).limit(0))
    assert {r.lang_pred for r in language_id.identify(frame(spark, rows), nothing).collect()} == {"und"}


def test_wrong_and_rare_labels_leave_rejection_on():
    rng = np.random.default_rng(1)
    # Made-up cross-entropies: one text labelled "es" is in another language, and "rare" has no held-out text.
    held = pd.DataFrame({"lang": ["es"] * 200 + ["en"] * 200 + ["few"] * 3, "entropy": rng.normal(2, 0.1, 403), "size": 500.0})
    held.loc[[7, 401], "entropy"] = 5.0
    usual, limits = language_id.calibrate(["en", "es", "few", "rare"], held)
    assert (usual + limits < 4).all() and (usual > 1.5).all()
    assert (limits >= language_id.LEAST_LIMIT).all()


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the test tables")
def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    found = quality_classifier.quality_job(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    ranks, good = found["score"].rank().to_numpy(), found["quality"].to_numpy() == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.95


def test_quality_of_odd_texts(spark):
    model = quality_classifier.Classifier(np.zeros(quality_classifier.BUCKETS + 1, np.float32), 1.0)
    found = quality_classifier.score_quality(frame(spark, [(1, None), (2, ""), (3, "a a a")]), model).collect()
    assert {round(r.score, 6) for r in found} == {0.731059}
