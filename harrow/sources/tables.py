"""Reading the Parquet tables a job starts from.

A data folder holds one ``<name>.parquet`` per table. Callers pass the folder;
nothing here names a specific data location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; projections and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has cores.

    Use right after a scan, before CPU-heavy per-row work (parsing, scoring).
    Inputs already split into at least that many partitions, as large tables
    are, pass through unchanged, so no shuffle is added at scale; so do streams,
    whose micro-batches are planned per trigger.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
