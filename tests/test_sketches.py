import math

from pyspark.sql import functions as F

from harrow.functions.columns import is_token
from harrow.operators.sketches import frequent_tokens
from harrow.plans import factor_jobs, sketch_jobs
from harrow.plans.feature_jobs import accounts, feature_columns


def test_distinct_counts_within_three_percent(spark, data_root):
    for sf in ("sf0.1", "odd"):
        d = f"{data_root}/{sf}"
        got = {r.name: r.approx_distinct for r in sketch_jobs.approximate_distinct_counts(spark, d).collect()}
        ratings = spark.read.parquet(f"{d}/ratings.parquet")
        table = accounts(spark, d)
        exact = {
            "ratings.userId": ratings.select("userId").distinct().count(),
            "ratings.movieId": ratings.select("movieId").distinct().count(),
            "ratings.pair": ratings.select("userId", "movieId").distinct().count(),
            "account_features.id": table.select("id").distinct().count(),
        }
        for c in feature_columns(table)[0]:
            exact[f"account_features.{c}"] = table.where(is_token(c)).select(c).distinct().count()
        assert set(got) == set(exact)
        for name, n in exact.items():
            assert abs(got[name] - n) <= 0.03 * n, (name, got[name], n)


def _check_bounds(out, table, columns, phi, eps):
    got = {(r.column_name, r.token): r.approx_count for r in out.collect()}
    for c in columns:
        counts = table.where(is_token(c)).groupBy(c).count().collect()
        n = sum(r["count"] for r in counts)
        for r in counts:
            true, key = r["count"], (c, r[c])
            if true >= phi * n:
                assert key in got, key
            if true < (phi - eps) * n:
                assert key not in got, key
            if key in got:
                assert abs(got[key] - true) <= eps * n + 1e-9


def test_frequent_tokens_bounds(spark, data_root):
    table = accounts(spark, f"{data_root}/sf0.1")
    strings, _ = feature_columns(table)
    _check_bounds(sketch_jobs.approximate_token_counts(spark, f"{data_root}/sf0.1"), table, strings, 0.001, 0.0001)


def test_frequent_tokens_with_small_summaries(spark):
    # Many distinct tokens against a summary of 10 counters forces the subtraction path.
    rows = [("hot",)] * 400 + [("warm",)] * 150 + [(f"t{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "s string").repartition(4)
    phi, eps = 0.2, 0.1
    _check_bounds(frequent_tokens(df, ["s"], phi, eps), df, ["s"], phi, eps)
    got = {r.token for r in frequent_tokens(df, ["s"], phi, eps).collect()}
    assert "hot" in got


def test_approximate_top_k_recall(spark, data_root):
    for sf in ("sf0.1", "sf0.01"):
        d = f"{data_root}/{sf}"
        approx = sketch_jobs.approximate_top_k_recommendations(spark, d)
        exact = factor_jobs.top_k_job(spark, d)
        n_items = spark.read.parquet(f"{d}/item_factors.parquet").count()
        per_user = approx.groupBy("user_id").agg(
            F.count("*").alias("n"), F.countDistinct("item_id").alias("d"), F.max("rank").alias("m")
        )
        assert per_user.where(f"n != {min(10, n_items)} or d != n or m != n").count() == 0
        w = approx.alias("a").join(approx.alias("b"), ["user_id"]).where("a.rank < b.rank and a.score < b.score")
        assert w.count() == 0
        hits = (
            exact.alias("e").join(approx.alias("a"), ["user_id", "item_id"], "left")
            .groupBy("user_id")
            .agg(F.avg(F.when(F.col("a.rank").isNotNull(), 1.0).otherwise(0.0)).alias("recall"))
        )
        stats = hits.agg(F.avg("recall").alias("mean"), F.min("recall").alias("low")).collect()[0]
        assert stats["mean"] >= 0.9, stats
        assert stats["low"] >= 0.5, stats
        users = spark.read.parquet(f"{d}/user_factors.parquet").count()
        assert per_user.count() == users and math.isfinite(stats["mean"])
