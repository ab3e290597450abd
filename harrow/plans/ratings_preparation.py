"""Raw ratings CSV files to sparse user and title rows, saved as text and TFRecords.

Steps (one Spark job each, all distributed):

1. Check every data line once and write the result partitioned by status:
   ``lines/status=valid`` holds the typed ratings, ``lines/status=quarantine``
   the malformed lines with file name, line number, reason and text. The
   written table cuts the lineage that both groupings share.
2. Save the fitted transform (the column mapping) and the output schema.
3. Group the triples into rows per user and per title (one exchange each) and
   write each orientation to ``rows/<orientation>`` (Parquet).
4. Export both orientations as JSON-lines text shards and TFRecord shards.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.sparse_rows import INDICES_FOR_KEYS, KEYS_FOR_INDICES, sparse_rows
from harrow.plans.workspace import join_path
from harrow.sources.delimited import RATINGS_LAYOUT, checked_lines, field_columns, typed_values
from harrow.sources.text_shards import write_json_lines
from harrow.sources.tfrecord import write_tfrecords

ORIENTATIONS = (INDICES_FOR_KEYS, KEYS_FOR_INDICES)
SPARSE_ROW_SCHEMA = "keys array<bigint>, indices array<bigint>, values array<float>"


@dataclass(frozen=True)
class PreparedRatings:
    out_dir: str

    def path(self, *parts: str) -> str:
        return join_path(self.out_dir, *parts)


def prepare_ratings(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
) -> PreparedRatings:
    """Run the whole preparation; returns where everything was written."""
    out = PreparedRatings(out_dir)
    checked = checked_lines(lines, RATINGS_LAYOUT)
    ok = F.col("reason").isNull()
    # One parse of every line, written once: typed values for valid lines,
    # reason and text for malformed ones, partitioned by status.
    checked.select(
        "file_name",
        "line_no",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        *[F.when(ok, v).alias(name) for v, name in zip(typed_values(field_columns(RATINGS_LAYOUT), RATINGS_LAYOUT), RATINGS_LAYOUT.names)],
        "reason",
        F.when(~ok, F.col("line")).alias("line"),
    ).write.partitionBy("status").parquet(out.path("lines"))
    checked_table = spark.read.parquet(out.path("lines"))
    triples = checked_table.where(F.col("status") == "valid").select(
        F.col(user_col).alias("keys"), F.col(item_col).alias("indices"), F.col(rating_col).cast("float").alias("values")
    )
    transform = {"keys": user_col, "indices": item_col, "values": rating_col, "dropped": ["timestamp"]}
    _write_text(spark, out.path("transform"), json.dumps(transform, sort_keys=True))
    for orientation in ORIENTATIONS:
        rows = sparse_rows(triples, orientation).select("keys", "indices", "values")
        rows.write.parquet(out.path("rows", orientation))
        saved = spark.read.parquet(out.path("rows", orientation))
        write_json_lines(saved, out.path("text", orientation))
        write_tfrecords(saved, out.path("tfrecords", orientation))
    _write_text(spark, out.path("schema"), spark.read.parquet(out.path("rows", INDICES_FOR_KEYS)).schema.json())
    return out


def quarantine(spark: SparkSession, prepared: PreparedRatings) -> DataFrame:
    """The malformed lines set aside by the preparation."""
    return spark.read.parquet(prepared.path("lines")).where(F.col("status") == "quarantine").select(
        "file_name", "line_no", "reason", "line"
    )


def prepared_rows(spark: SparkSession, prepared: PreparedRatings) -> DataFrame:
    """Both orientations, tagged, from the written Parquet rows."""
    parts = [
        spark.read.parquet(prepared.path("rows", o)).select(F.lit(o).alias("orientation"), "keys", "indices", "values")
        for o in ORIENTATIONS
    ]
    return parts[0].unionByName(parts[1])


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
