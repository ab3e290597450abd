"""Training files in the configured format, read with the saved schema into keys, features and labels."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.operators.prepare import features_and_label
from harrow.sources.delimited import read_csv_with_defaults
from harrow.sources.tfrecord import read_tfrecords

CSV = "csv"
TFRECORDS = "tfrecords"


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Write a table's schema as one JSON document in the new folder ``path``."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that ``save_schema`` wrote."""
    return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))


def _read_examples(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """TFRecords with one value a column; an absent or empty list is a missing value."""
    lists = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema])
    columns = []
    for f in schema:
        default = F.lit("") if isinstance(f.dataType, T.StringType) else F.lit(0).cast(f.dataType)
        columns.append(F.coalesce(F.get(F.col(f.name), F.lit(0)), default).alias(f.name))
    return read_tfrecords(spark, pattern, lists).select(*columns)


def read_training_files(
    spark: SparkSession,
    pattern: str,
    file_format: str,
    schema_path: str,
    key_col: str,
    label_col: str | None,
    predicting: bool = False,
    sep: str = ",",
    missing: str = "NA",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``key``, ``features`` (a struct) and ``label`` of every row in the files that match ``pattern``.

    ``file_format`` is 'csv' or 'tfrecords'; both give the same rows. Missing strings
    become '' and missing numbers 0; every number except the key becomes the nearest
    32-bit float, the precision the regressor trains in. There is no ``label`` when
    predicting. ``columns`` chooses the columns to read besides key and label; ``sep``
    and ``missing`` (the token for a missing value) apply to CSV.
    """
    schema = load_schema(spark, schema_path)
    wanted = [f for f in schema.names if columns is None or f in columns or f in (key_col, label_col)]
    if file_format == CSV:
        table = read_csv_with_defaults(spark, pattern, schema, sep=sep, columns=wanted, missing=missing)
    elif file_format == TFRECORDS:
        table = _read_examples(spark, pattern, T.StructType([schema[name] for name in wanted]))
    else:
        raise ValueError(f"unknown file format {file_format!r}")
    numbers = [f.name for f in schema if isinstance(f.dataType, T.NumericType) and f.name != key_col]
    table = table.select(*[F.col(c).cast("float").alias(c) if c in numbers else F.col(c) for c in table.columns])
    return features_and_label(table, label_col, predicting, key_col)
