"""Whole-table numeric statistics and the scalings built on them.

Statistics skip null and NaN and count every row, repeats included. They come
from one global aggregate (partial per task, one tiny final row), are pulled to
the driver as scalars and then applied as literals, so applying them is a
narrow projection that Catalyst can fold and fuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.functions.columns import valid_number


@dataclass(frozen=True)
class ColumnStats:
    column_name: str
    n_values: int
    n_missing: int
    min: float | None
    max: float | None
    mean: float | None
    stddev_pop: float | None

    def as_dict(self) -> dict:
        return asdict(self)


def statistics_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n_values, n_missing, min, max, mean, stddev_pop (one global aggregate)."""
    total = F.count(F.lit(1))
    per_column = []
    for c in columns:
        x = valid_number(c)
        n = F.count(x)
        per_column.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.cast("bigint").alias("n_values"),
                (total - n).cast("bigint").alias("n_missing"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.avg(x).alias("mean"),
                F.when(n > 0, F.stddev_pop(x)).alias("stddev_pop"),
            )
        )
    return df.agg(F.array(*per_column).alias("s")).select(F.inline("s"))


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """The statistics as driver-side scalars (a handful of numbers per column)."""
    return {
        r["column_name"]: ColumnStats(**r.asDict())
        for r in statistics_table(df, columns).collect()
    }


def _lit(v: float | None) -> Column:
    return F.lit(v).cast("double")


def minmax_column(c: str, s: ColumnStats) -> Column:
    """(x - min) / (max - min); 0.5 when min equals max; null for null or NaN x. No clipping."""
    x = valid_number(c)
    if s.min is None or s.max is None:
        return F.lit(None).cast("double")
    if s.max == s.min:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - _lit(s.min)) / _lit(s.max - s.min)


def zscore_column(c: str, s: ColumnStats) -> Column:
    """(x - mean) / population sd; 0 when the deviation is 0; null for null or NaN x."""
    x = valid_number(c)
    if s.mean is None or s.stddev_pop is None:
        return F.lit(None).cast("double")
    if s.stddev_pop == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - _lit(s.mean)) / _lit(s.stddev_pop)


def sum_columns(df: DataFrame, numeric: Sequence[str], count_col: str = "transactions") -> list[str]:
    """Numeric columns named ``<b>_sum`` (a suffix match), when the count column exists."""
    if count_col not in df.columns:
        return []
    return [c for c in numeric if c.endswith("_sum") and len(c) > len("_sum")]


def average_column(sum_col: str, count_col: str = "transactions") -> Column:
    """``<b>_sum / transactions`` as a double; null when the count is 0 or null or the sum is null."""
    total = F.col(sum_col).cast("double")
    n = F.col(count_col).cast("double")
    return F.when(n.isNotNull() & (n != 0), F.try_divide(total, n))


def average_name(sum_col: str) -> str:
    return sum_col[: -len("_sum")] + "_avg"
