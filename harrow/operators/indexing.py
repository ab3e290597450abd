"""Dense row numbering without funnelling rows through one task.

``index_rows`` numbers rows 0..n-1 in a global sort order: a range-partitioned
sort, a reliable checkpoint (so partition contents and order are fixed across
retries and jobs), one tiny count per partition, and per-partition offsets
applied as a literal array. Only one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.plans.workspace import checkpoint_root


def index_rows(df: DataFrame, order: Sequence[Column | str], index_col: str = "row_index") -> DataFrame:
    """Add ``index_col`` = position of the row in ``order`` (0-based, dense, unique)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = dict(
        (r["pid"], r["n"])
        for r in ordered.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_parts = ordered.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_arr = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.withColumn(index_col, F.element_at(offset_arr, pid + 1) + position)


def dense_ids(ids: DataFrame, id_col: str, dense_col: str = "dense_id") -> DataFrame:
    """Map the distinct values of ``id_col`` to 0..n-1 (in id order), for models needing int ids."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return index_rows(distinct, [F.col(id_col)], dense_col)
