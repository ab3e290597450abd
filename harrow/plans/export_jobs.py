"""Sparse-row exports (text and TFRecords) and the full ratings preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrow.operators.sparse_rows import INDICES_FOR_KEYS, interaction_projection, sparse_rows
from harrow.plans.csv_jobs import VALID_RATING_LINES_CTE
from harrow.plans.ratings_preparation import SPARSE_ROW_SCHEMA, prepare_ratings, prepared_rows, quarantine
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.tables import read_table
from harrow.sources.text_shards import read_json_lines, write_json_lines
from harrow.sources.tfrecord import read_tfrecords, write_tfrecords


def user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    triples = interaction_projection(read_table(spark, data_dir, "ratings"))
    return sparse_rows(triples, INDICES_FOR_KEYS).select("keys", "indices", "values")


def sparse_rows_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user rows as JSON-lines text shards and read every written line back."""
    path = join_path(new_work_dir(spark, "sparse_rows_text"), "indices_for_keys")
    write_json_lines(user_rows(spark, data_dir), path)
    return read_json_lines(spark, path, SPARSE_ROW_SCHEMA)


def sparse_rows_tfrecord_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user rows as TFRecord Example shards and decode every written record back."""
    path = join_path(new_work_dir(spark, "sparse_rows_tfrecord"), "indices_for_keys")
    write_tfrecords(user_rows(spark, data_dir), path)
    return read_tfrecords(spark, path, SPARSE_ROW_SCHEMA)


def ratings_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings CSV lines to both sparse-row orientations, with every output written."""
    prepared = prepare_ratings(spark, read_table(spark, data_dir, "rating_lines"), new_work_dir(spark, "ratings_preparation"))
    return prepared_rows(spark, prepared)


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the ratings preparation set aside, each with its reason, from the table it wrote."""
    prepared = prepare_ratings(spark, read_table(spark, data_dir, "rating_lines"), new_work_dir(spark, "ratings_quarantine"))
    return quarantine(spark, prepared)


SPARSE_ROWS_EXPORT_SQL = """
SELECT [userId] AS keys,
       list(movieId ORDER BY movieId, rating) AS indices,
       list(rating ORDER BY movieId, rating) AS "values"
FROM ratings GROUP BY userId
"""

RATINGS_PREPARATION_SQL = f"""WITH {VALID_RATING_LINES_CTE}
SELECT 'indices_for_keys' AS orientation, [userId] AS keys,
       list(movieId ORDER BY movieId, rating) AS indices, list(rating ORDER BY movieId, rating) AS "values"
FROM valid GROUP BY userId
UNION ALL
SELECT 'keys_for_indices' AS orientation, [movieId] AS keys,
       list(userId ORDER BY userId, rating) AS indices, list(rating ORDER BY userId, rating) AS "values"
FROM valid GROUP BY movieId
"""
