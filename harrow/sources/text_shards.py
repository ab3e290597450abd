"""Sparse rows as sharded JSON-lines text files (suffix ``.txt``), for inspection.

One JSON object per row. Float values are written in their shortest float32
form, so reading back with a float schema restores the same float32 value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str) -> None:
    """Each row as one JSON line; Spark's text writer names shards ``part-*.txt``."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
