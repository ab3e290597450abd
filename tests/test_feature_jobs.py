import pytest
from pyspark.sql import Row

from harrow.operators.feature_transform import FeatureTransform, FittedFeatureTransform
from harrow.operators.vocabulary import apply_vocabulary, fit_vocabulary
from harrow.plans import feature_jobs as fj
from tests.oracle import assert_same, duck


def small_features(spark):
    # Feature rows made up for the test.
    return spark.createDataFrame(
        [
            Row(id=1, y=1.0, color="a", amount_sum=10, transactions=2, flat=5),
            Row(id=2, y=2.0, color="a", amount_sum=20, transactions=4, flat=5),
            Row(id=3, y=3.0, color="b", amount_sum=30, transactions=5, flat=5),
            Row(id=4, y=4.0, color="c", amount_sum=40, transactions=0, flat=5),
        ],
        "id long, y double, color string, amount_sum long, transactions long, flat long",
    )


def test_small_transform_case(spark, scratch):
    df = small_features(spark)
    model = FeatureTransform("id", "y").fit(df)
    out = {r.id: r for r in model.transform(df).collect()}
    assert [out[i].color for i in (1, 2, 3, 4)] == [0, 0, 2, 1]
    assert [out[i].amount_avg for i in (1, 2, 3, 4)] == [5.0, 5.0, 6.0, None]
    assert [round(out[i].amount_sum_0_1, 6) for i in (1, 2, 3, 4)] == [0.0, 0.333333, 0.666667, 1.0]
    assert [round(out[i].amount_sum_z, 6) for i in (1, 2, 3, 4)] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert [round(out[i].transactions_0_1, 6) for i in (1, 2, 3, 4)] == [0.4, 0.8, 1.0, 0.0]
    assert [round(out[i].transactions_z, 6) for i in (1, 2, 3, 4)] == [-0.390567, 0.650945, 1.1717, -1.432078]
    assert all(out[i].flat_0_1 == 0.5 and out[i].flat_z == 0.0 for i in out)
    assert "amount_sum" not in model.transform(df).columns
    # Saved, reloaded and applied to new rows.
    model.save(scratch + "/t", model.transform(df).schema)
    again = FittedFeatureTransform.load(spark, scratch + "/t")
    new = spark.createDataFrame(
        [Row(id=5, color="z", amount_sum=70, transactions=7, flat=5)],
        "id long, color string, amount_sum long, transactions long, flat long",
    )
    row = again.transform(new).collect()[0]
    assert row.color == -1 and row.amount_sum_0_1 == 2.0 and row.amount_avg == 10.0


def test_vocabulary_ties_and_unknowns(spark):
    df = spark.createDataFrame(
        [("b",), ("a",), ("c",), ("c",), ("",), (None,), ("x\ny",), ("café",), ("café",)], "s string"
    )
    vocab = {r.token: (r["count"], r.vocab_id) for r in fit_vocabulary(df, ["s"]).collect()}
    assert vocab["c"] == (2, 0)
    # Ties go in descending byte order: the decomposed form, then precomposed, then b, a.
    singles = sorted((v[1], t) for t, v in vocab.items() if v[0] == 1)
    assert [t for _, t in singles] == sorted([t for _, t in singles], key=lambda t: t.encode(), reverse=True)
    assert set(vocab) == {"a", "b", "c", "café", "café"}
    applied = apply_vocabulary(df, fit_vocabulary(df, ["s"]), ["s"]).collect()
    assert sorted(r.s for r in applied).count(-1) == 3


def test_distributed_vocabulary_numbering_matches_window(spark, sf001, monkeypatch):
    from harrow.operators import vocabulary

    df = fj.accounts(spark, sf001)
    strings, _ = fj.feature_columns(df)
    small = fit_vocabulary(df, strings)
    monkeypatch.setattr(vocabulary, "WINDOW_RANK_LIMIT", 0)
    big = fit_vocabulary(df, strings)
    assert small.exceptAll(big).count() == 0 and big.exceptAll(small).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (fj.train_eval_split, fj.TRAIN_EVAL_SPLIT_SQL),
        (fj.vocabulary_fit_job, fj.VOCABULARY_FIT_SQL),
        (fj.json_instance_scan, fj.JSON_INSTANCE_SCAN_SQL),
        (fj.vocabulary_apply_job, fj.VOCABULARY_APPLY_SQL),
        (fj.minmax_scale, fj.MINMAX_SCALE_SQL),
        (fj.zscore_scale, fj.ZSCORE_SCALE_SQL),
        (fj.sum_to_average, fj.SUM_TO_AVERAGE_SQL),
        (fj.feature_statistics, fj.FEATURE_STATISTICS_SQL),
        (fj.automatic_feature_transform, fj.AUTOMATIC_FEATURE_TRANSFORM_SQL),
        (fj.wide_deep_assembly, fj.WIDE_DEEP_ASSEMBLY_SQL),
        (fj.feature_preparation, fj.FEATURE_PREPARATION_SQL),
        (fj.transform_save_and_reload, fj.TRANSFORM_SAVE_AND_RELOAD_SQL),
    ],
)
def test_feature_oracles(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_odd_tables(spark, data_root):
    odd = data_root + "/odd"
    assert_same(fj.automatic_feature_transform(spark, odd), duck(odd), fj.AUTOMATIC_FEATURE_TRANSFORM_SQL)
    assert_same(fj.json_instance_scan(spark, odd), duck(odd), fj.JSON_INSTANCE_SCAN_SQL)


def test_json_decoding_rejects_wrong_types(spark):
    from pyspark.sql import types as T

    from harrow.sources.json_instances import decode_json_lines

    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType())]
    )
    # JSON instances made up for the test, including values of the wrong type.
    good = ['{"d": 5, "id": 12.0, "s": "caf\\u00e9", "extra": 1}', '{"id": null}', "{}"]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(good)], "file_name string, line_no long, line string")
    rows = sorted(decode_json_lines(df, schema).collect(), key=lambda r: r.line_no)
    assert (rows[0].id, rows[0].s, rows[0].d) == (12, "café", 5.0)
    assert all(r.id is None and r.s is None for r in rows[1:])
    for bad in ["5", "[1, 2]", '{"id": "12"}', '{"id": 12.5}', '{"s": 5}', '{"d": "1.5"}', "not json", '{"id": 1e30}', '{"id": 123456789012345678901234567890}']:
        one = spark.createDataFrame([("f", 1, bad)], "file_name string, line_no long, line string")
        with pytest.raises(Exception):
            decode_json_lines(one, schema).collect()


def test_json_decoding_generates_methods_that_java_compiles(spark, sf0001):
    plan = fj.json_instance_scan(spark, sf0001)._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    longest = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    # Java leaves methods of more than 8000 bytes to its interpreter.
    assert longest and max(longest) <= 8000


def test_skew_report_matches_duckdb(spark, data_root):
    for sf in ("sf0.001", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(fj.feature_skew_report(spark, d), duck(d), fj.FEATURE_SKEW_REPORT_SQL)


def test_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([("a" * 500, "x"), ("b", "y"), ("b", None)], "long_tokens string, short string")
    vocab = fit_vocabulary(df, df.columns)
    monkeypatch.setattr("harrow.operators.vocabulary.BROADCAST_BYTES", 300)
    applied = apply_vocabulary(df, vocab, df.columns)
    hints = applied._jdf.queryExecution().analyzed().toString().count("ResolvedHint (strategy=broadcast)")
    assert hints == 1
    assert sorted(tuple(r) for r in applied.collect()) == [(0, -1), (0, 0), (1, 1)]
