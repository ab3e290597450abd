import math

import numpy as np
from pyspark.sql import functions as F

from harrow.models.factorization import fit_factors, fold_in_users, rmse_summary, score_ratings
from harrow.operators import topk
from harrow.operators.topk import top_k_by_dot_product
from harrow.plans import factor_jobs as fa
from tests.oracle import assert_same, duck


def test_top_k_small_case_dot_not_cosine(spark):
    # Factor vectors made up for the test: item 1 wins on dot product, not on cosine.
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id long, features array<float>")
    items = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])], "id long, features array<float>"
    )
    got = [(r.rank, r.item_id) for r in top_k_by_dot_product(users, items, 3).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 0), (3, 2)]
    few = top_k_by_dot_product(users, items, 10).count()
    assert few == 4


def test_top_k_matches_duckdb(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(fa.top_k_job(spark, d), duck(d), fa.TOP_K_BY_DOT_PRODUCT_SQL, digits=9)


def test_top_k_blocked_path_matches_single_block(spark, sf001, monkeypatch):
    one = fa.top_k_job(spark, sf001)
    monkeypatch.setattr(topk, "BLOCK_BYTES", 2000)
    many = fa.top_k_job(spark, sf001)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_exact_scores_are_sequential():
    u = np.array([[0.1, 0.2, 0.3]])
    v = np.array([[0.3, 0.2, 0.1]])
    assert topk.exact_scores(u, v)[0] == (0.1 * 0.3 + 0.2 * 0.2) + 0.3 * 0.1


def test_factor_rating_rmse_oracle(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(fa.factor_rating_rmse(spark, d), duck(d), fa.FACTOR_RATING_RMSE_SQL, digits=9)


def test_factors_beat_global_mean(spark, sf001):
    ratings = spark.read.parquet(sf001 + "/ratings.parquet")
    factors = fit_factors(ratings, rank=10)
    n_users = ratings.select("userId").distinct().count()
    assert factors.users.count() == n_users
    widths = factors.users.select(F.size("features").alias("w")).distinct().collect()
    assert [r.w for r in widths] == [10]
    summary = rmse_summary(score_ratings(ratings, factors.users, factors.items)).collect()[0]
    mean_rmse = ratings.agg(F.stddev_pop("rating")).collect()[0][0]
    assert summary.rows_skipped == 0 and summary.rmse < mean_rmse


def test_holdout_counts_match(spark, sf001):
    got = fa.recommender_holdout_rmse(spark, sf001).collect()[0]
    want = duck(sf001).execute(fa.HOLDOUT_COUNTS_SQL).fetchone()
    assert (got.train_rows, got.eval_rows) == (want[0], want[1])
    assert math.isclose(got.baseline_rmse, want[2], rel_tol=1e-9)
    assert got.rmse < got.baseline_rmse


def test_recommender_training_shape(spark, sf001):
    out = fa.recommender_training(spark, sf001)
    per_user = out.groupBy("userId").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    n_users = spark.read.parquet(sf001 + "/ratings.parquet").select("userId").distinct().count()
    assert len(per_user) == n_users and all(r.n == 10 and r.m == 10 for r in per_user)


def test_ranking_quality_matches_duckdb(spark, data_root):
    for sf in ("sf0.001", "odd"):
        d = f"{data_root}/{sf}"
        assert_same(fa.recommendation_ranking_quality(spark, d), duck(d), fa.RECOMMENDATION_RANKING_QUALITY_SQL, digits=9)


def test_folded_in_vectors_solve_the_least_squares_problem(spark, sf0001):
    ratings = spark.read.parquet(sf0001 + "/ratings.parquet").select("userId", "movieId", "rating")
    items = spark.read.parquet(sf0001 + "/item_factors.parquet")
    vectors = {r.id: np.array(r.features, float) for r in items.collect()}
    rows = {}
    for r in ratings.collect():
        if r.movieId in vectors:
            rows.setdefault(r.userId, []).append((vectors[r.movieId], r.rating))
    got = {r.id: r.features for r in fold_in_users(ratings, items).collect()}
    assert got.keys() == rows.keys()
    for user, rated in rows.items():
        v, y = np.array([a for a, _ in rated]), np.array([b for _, b in rated])
        # Ridge regression as plain least squares with one more row for each dimension.
        v, y = np.vstack([v, np.sqrt(0.1) * np.eye(v.shape[1])]), np.append(y, np.zeros(v.shape[1]))
        assert np.allclose(got[user], np.linalg.lstsq(v, y, rcond=None)[0], atol=1e-8)


def test_new_users_get_ten_titles(spark, sf0001):
    got = fa.new_user_recommendations(spark, sf0001).groupBy("user_id").agg(F.count("*").alias("n")).collect()
    known = {r.id for r in spark.read.parquet(sf0001 + "/user_factors.parquet").select("id").collect()}
    assert all(r.n == 10 and r.user_id not in known for r in got)
