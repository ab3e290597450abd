"""Approximate jobs: distinct counts, frequent tokens and approximate top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions.columns import is_token
from harrow.operators.sketches import approximate_distinct, frequent_tokens
from harrow.operators.topk import approximate_top_k
from harrow.plans.feature_jobs import accounts, feature_columns
from harrow.sources.tables import read_table


def approximate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, titles, pairs, account ids and feature tokens (HyperLogLog++)."""
    ratings = read_table(spark, data_dir, "ratings")
    table = accounts(spark, data_dir)
    strings, _ = feature_columns(table)
    by_ratings = approximate_distinct(
        ratings,
        [
            ("ratings.userId", F.col("userId")),
            ("ratings.movieId", F.col("movieId")),
            ("ratings.pair", F.struct("userId", "movieId")),
        ],
    )
    by_accounts = approximate_distinct(
        table,
        [("account_features.id", F.col("id"))]
        + [(f"account_features.{c}", F.when(is_token(c), F.col(c))) for c in strings],
    )
    return by_ratings.unionByName(by_accounts)


def approximate_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent tokens of every string feature, counts within eps * N (phi = 0.001, eps = 0.0001)."""
    table = accounts(spark, data_dir)
    strings, _ = feature_columns(table)
    return frequent_tokens(table, strings, phi=0.001, eps=0.0001)


def approximate_top_k_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten best titles per user, without scoring the whole catalogue for most."""
    return approximate_top_k(
        read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors"), k=10
    )
