"""Jobs over ratings and factor vectors: scoring saved factors, top-k, factorisation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.models.factorization import (
    Factors,
    fit_factors,
    fit_weighted_factors,
    fold_in_users,
    rmse_summary,
    score_ratings,
)
from harrow.operators.split import train_eval
from harrow.operators.topk import top_k_by_dot_product
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.tables import read_table

TOP_K = 10
RANK = 10


def factor_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved user and title factors reproduce the observed ratings."""
    scored = score_ratings(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "item_factors"),
    )
    return rmse_summary(scored)


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten title vectors with the highest dot product for every user vector."""
    return top_k_by_dot_product(
        read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors"), TOP_K
    )


def save_factors(factors: Factors, out_dir: str) -> Factors:
    """Write both factor tables (id, features) and continue from the written copies."""
    spark = factors.users.sparkSession
    users_path, items_path = join_path(out_dir, "user_factors"), join_path(out_dir, "item_factors")
    factors.users.write.parquet(users_path)
    factors.items.write.parquet(items_path)
    return Factors(users=spark.read.parquet(users_path), items=spark.read.parquet(items_path), rank=factors.rank)


def matrix_factorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One learned vector per distinct user ('user') and title ('item')."""
    factors = save_factors(
        fit_factors(read_table(spark, data_dir, "ratings"), rank=RANK), new_work_dir(spark, "matrix_factorisation")
    )
    return factors.users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        factors.items.select(F.lit("item").alias("side"), "id", "features")
    )


def recommender_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the ratings, save the factor tables, and list each rater's ten best titles."""
    factors = save_factors(
        fit_factors(read_table(spark, data_dir, "ratings"), rank=RANK), new_work_dir(spark, "recommender_training")
    )
    top = top_k_by_dot_product(factors.users, factors.items, TOP_K)
    return top.select(
        F.col("user_id").alias("userId"), "rank", F.col("item_id").alias("movieId"), "score"
    )


def recommender_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorise the train part of the ratings; RMSE on held-out ratings against the train mean."""
    ratings = read_table(spark, data_dir, "ratings")
    train, held_out = train_eval(ratings, ["userId", "movieId"], seed=42, train_fraction=0.8)
    factors = fit_factors(train, rank=RANK)
    known_users = train.select(F.col("userId").alias("__u")).distinct()
    known_items = train.select(F.col("movieId").alias("__i")).distinct()
    evaluable = held_out.join(known_users, held_out["userId"] == known_users["__u"], "left_semi").join(
        known_items, held_out["movieId"] == known_items["__i"], "left_semi"
    )
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("mu")).collect()[0]
    scored = score_ratings(evaluable, factors.users, factors.items)
    return scored.agg(
        F.lit(int(stats["n"])).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).cast("bigint").alias("eval_rows"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(stats["mu"]), 2))).alias("baseline_rmse"),
    )


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles for every user who has ratings but no saved factors, from the saved title factors."""
    items = read_table(spark, data_dir, "item_factors")
    known = read_table(spark, data_dir, "user_factors").select(F.col("id").alias("userId"))
    new = read_table(spark, data_dir, "ratings").join(known, "userId", "left_anti")
    return top_k_by_dot_product(fold_in_users(new, items), items, TOP_K)


def unseen_title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles that each user has not rated in the train part, from factors that weigh unrated pairs too."""
    train, _ = train_eval(read_table(spark, data_dir, "ratings"), ["userId", "movieId"], seed=42, train_fraction=0.8)
    factors = save_factors(fit_weighted_factors(train, rank=RANK), new_work_dir(spark, "unseen_title_recommendations"))
    rated = train.select(F.col("userId").alias("user_id"), F.col("movieId").alias("item_id"))
    top = top_k_by_dot_product(factors.users, factors.items, TOP_K, without=rated)
    return top.select(F.col("user_id").alias("userId"), "rank", F.col("item_id").alias("movieId"), "score")


LIKED_RATING = 4.0


def recommendation_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each user's ten titles match those the user rated highly, and how well the most rated ones do.

    One row: the number of users with factors and a liked title, and means over them.
    """
    ratings = read_table(spark, data_dir, "ratings")
    titles = read_table(spark, data_dir, "item_factors").select(F.col("id").alias("movieId"))
    users = read_table(spark, data_dir, "user_factors").select(F.col("id").alias("userId"))
    times_rated = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    popular = (
        titles.join(times_rated, "movieId", "left")
        .orderBy(F.coalesce("n", F.lit(0)).desc(), "movieId")
        .limit(TOP_K)
        .select("movieId", F.lit(1).alias("popular"))
    )
    liked = (
        ratings.where(F.col("rating") >= LIKED_RATING)
        .select("userId", "movieId")
        .distinct()
        .join(titles, "movieId", "left_semi")
        .join(users, "userId", "left_semi")
    )
    listed = top_k_job(spark, data_dir).select(F.col("user_id").alias("userId"), F.col("item_id").alias("movieId"), "rank")
    gain = [1 / math.log2(rank + 1) for rank in range(1, TOP_K + 1)]
    best = F.array(*[F.lit(sum(gain[:n])) for n in range(1, TOP_K + 1)])
    per_user = (
        liked.join(listed, ["userId", "movieId"], "left")
        .join(F.broadcast(popular), "movieId", "left")
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("likes"),
            F.count("rank").alias("hits"),
            F.coalesce(F.sum(1 / F.log2(F.col("rank") + 1)), F.lit(0.0)).alias("gain"),
            F.count("popular").alias("popular_hits"),
        )
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("hits") / TOP_K).alias("precision"),
        F.avg(F.col("hits") / F.col("likes")).alias("recall"),
        F.avg(F.col("gain") / F.element_at(best, F.least(F.lit(TOP_K), F.col("likes")).cast("int"))).alias("ndcg"),
        F.avg(F.col("popular_hits") / F.col("likes")).alias("popular_recall"),
    )


FACTOR_RATING_RMSE_SQL = """
WITH s AS (
  SELECT CAST(r.rating AS DOUBLE) AS label,
         CASE WHEN u.id IS NOT NULL AND i.id IS NOT NULL
              THEN list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) END AS prediction
  FROM ratings r LEFT JOIN user_factors u ON u.id = r.userId LEFT JOIN item_factors i ON i.id = r.movieId)
SELECT CAST(count(prediction) AS BIGINT) AS rows_scored,
       CAST(count(*) - count(prediction) AS BIGINT) AS rows_skipped,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg((label - prediction) * (label - prediction)) AS average_loss,
       avg(CASE WHEN prediction IS NOT NULL THEN label END) AS label_mean,
       avg(prediction) AS prediction_mean
FROM s
"""

TOP_K_BY_DOT_PRODUCT_SQL = """
SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, score FROM (
  SELECT u.id AS user_id, i.id AS item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) DESC, i.id) AS rk
  FROM user_factors u, item_factors i) t
WHERE rk <= 10
"""

RECOMMENDATION_RANKING_QUALITY_SQL = f"""
WITH top AS ({TOP_K_BY_DOT_PRODUCT_SQL}),
popular AS (SELECT i.id FROM item_factors i LEFT JOIN ratings r ON r.movieId = i.id
            GROUP BY i.id ORDER BY count(r.movieId) DESC, i.id LIMIT 10),
liked AS (SELECT DISTINCT userId, movieId FROM ratings WHERE rating >= 4
          AND movieId IN (SELECT id FROM item_factors) AND userId IN (SELECT id FROM user_factors)),
per_user AS (
  SELECT userId, count(*) AS likes, count(t.rank) AS hits, coalesce(sum(1 / log2(t.rank + 1)), 0) AS gain,
         count(*) FILTER (movieId IN (SELECT id FROM popular)) AS popular_hits
  FROM liked LEFT JOIN top t ON t.user_id = userId AND t.item_id = movieId GROUP BY userId)
SELECT count(*) AS users, avg((hits > 0)::INT) AS hit_rate, avg(hits / 10) AS precision, avg(hits / likes) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(10, likes) + 1), lambda k: 1 / log2(k + 1)))) AS ndcg,
       avg(popular_hits / likes) AS popular_recall
FROM per_user
"""

# The held-out part of recommender_holdout_rmse: row counts and the baseline are exact.
HOLDOUT_COUNTS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || userId::VARCHAR || ':' || movieId::VARCHAR), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'eval' END AS split FROM ratings),
tr AS (SELECT * FROM s WHERE split = 'train'),
ev AS (SELECT * FROM s WHERE split = 'eval'
        AND userId IN (SELECT userId FROM tr) AND movieId IN (SELECT movieId FROM tr))
SELECT (SELECT count(*) FROM tr) AS train_rows, count(*) AS eval_rows,
       sqrt(avg((rating - (SELECT avg(rating) FROM tr)) ^ 2)) AS baseline_rmse
FROM ev
"""
