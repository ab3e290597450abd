"""Jobs over the ratings table: projection, sparse rows and the pair split.

Each job takes a session and the folder holding the tables. The SQL constants
restate, for DuckDB over the same tables, what the matching job returns; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.sparse_rows import (
    INDICES_FOR_KEYS,
    KEYS_FOR_INDICES,
    interaction_projection,
    sparse_rows,
)
from harrow.operators.split import with_split
from harrow.sources.tables import read_table


def interaction_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings as (keys, indices, values): exact 64-bit ids and float ratings."""
    return interaction_projection(read_table(spark, data_dir, "ratings"))


def items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per user: the titles rated and the ratings given, aligned."""
    triples = interaction_projection(read_table(spark, data_dir, "ratings"))
    return sparse_rows(triples, INDICES_FOR_KEYS)


def users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per title: the users who rated it and their ratings, aligned."""
    triples = interaction_projection(read_table(spark, data_dir, "ratings"))
    return sparse_rows(triples, KEYS_FOR_INDICES)


def ratings_train_eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row tagged train or eval by a seeded hash of its (user, title) pair."""
    ratings = read_table(spark, data_dir, "ratings")
    return with_split(ratings, ["userId", "movieId"], seed=42, train_fraction=0.8)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of every title: the one with the latest event time.

    A rating without a time is older than any other. Of equal times the last to land counts, then the higher
    rating. One partial aggregate: a pair rated thousands of times is one row for each task.
    """
    latest = F.max(F.struct("timestamp", "ingested_at", "rating")).alias("latest")
    return read_table(spark, data_dir, "ratings").groupBy("userId", "movieId").agg(latest).select(
        "userId", "movieId", "latest.rating", "latest.timestamp"
    )


CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM ratings
QUALIFY row_number() OVER (PARTITION BY userId, movieId
                           ORDER BY "timestamp" DESC NULLS LAST, ingested_at DESC, rating DESC) = 1
"""

INTERACTION_PROJECTION_SQL = """
SELECT CAST(userId AS BIGINT) AS keys, CAST(movieId AS BIGINT) AS indices,
       CAST(rating AS FLOAT) AS "values"
FROM ratings
"""

ITEMS_PER_USER_SQL = """
SELECT [userId] AS keys,
       list(movieId ORDER BY movieId, rating) AS indices,
       list(rating ORDER BY movieId, rating) AS "values",
       CAST(count(*) AS BIGINT) AS nnz
FROM ratings GROUP BY userId
"""

USERS_PER_ITEM_SQL = """
SELECT [movieId] AS keys,
       list(userId ORDER BY userId, rating) AS indices,
       list(rating ORDER BY userId, rating) AS "values",
       CAST(count(*) AS BIGINT) AS nnz
FROM ratings GROUP BY movieId
"""

RATINGS_TRAIN_EVAL_SPLIT_SQL = """
SELECT CASE WHEN ('0x' || substr(md5('42:' || userId::VARCHAR || ':' || movieId::VARCHAR), 1, 8))::BIGINT
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'eval' END AS split,
       userId, movieId, rating, "timestamp", ingested_at
FROM ratings
"""
