"""Interaction triples and sparse matrix rows.

``interaction_projection`` turns a ratings table into ``(keys, indices, values)``
triples; ``sparse_rows`` groups them into one row per key with aligned lists of
the other id and the value, in either orientation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.functions.columns import exact_long, require_not_null

INDICES_FOR_KEYS = "indices_for_keys"
KEYS_FOR_INDICES = "keys_for_indices"


def interaction_projection(
    ratings: DataFrame,
    user_col: str = "userId",
    item_col: str = "movieId",
    rating_col: str = "rating",
) -> DataFrame:
    """Rename the configured user, item and rating columns to keys, indices, values.

    Ids become exact 64-bit integers (never float32, which merges ids above 2^24);
    ratings become float. Every other column is dropped.
    """
    types = dict((f.name, f.dataType) for f in ratings.schema.fields)
    return ratings.select(
        exact_long(user_col, types.get(user_col)).alias("keys"),
        exact_long(item_col, types.get(item_col)).alias("indices"),
        F.col(rating_col).cast("float").alias("values"),
    )


# A key holding at least this share of a sample of the rows is treated as hot.
HOT_SHARE = 0.01
HOT_SAMPLE = 0.01
HOT_SALTS = 32


def hot_keys(values: DataFrame, column: str, share: float = HOT_SHARE, fraction: float = HOT_SAMPLE, seed: int = 7) -> list:
    """Keys holding at least ``share`` of a seeded sample of the rows (at most 1 / share keys).

    Only the key column is scanned; the sample decides the plan, never which
    rows are kept.
    """
    sampled = values.select(column).sample(fraction=fraction, seed=seed)
    total = sampled.count()
    threshold = max(2.0, share * total)
    counts = sampled.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return [r[column] for r in counts.where(F.col("n") >= F.lit(threshold)).select(column).collect()]


def _rows(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        F.array(F.col("g")).alias("keys"),
        F.col("entries.i").alias("indices"),
        F.col("entries.v").alias("values"),
        F.size("entries").cast("bigint").alias("nnz"),
    )


def sparse_rows(
    triples: DataFrame, orientation: str = INDICES_FOR_KEYS, split_hot_keys: bool = True
) -> DataFrame:
    """Group triples into sparse rows: ``keys`` = [group id], aligned ``indices`` and ``values``.

    ``indices_for_keys`` groups by user (``keys``); ``keys_for_indices`` groups by
    item, and then ``keys`` holds the item and ``indices`` the users. Lists are
    sorted by (index, value) and keep every repeated pair, so the rows explode back
    to the input multiset. The (index, value) pairs travel as one array of
    structs so they cannot lose alignment.

    Ordinary keys take one aggregate exchange, with ``collect_list`` combined
    map-side. Hot keys (found by ``hot_keys``) are split: their entries are
    salted by a hash of (index, value) into ``HOT_SALTS`` groups that are
    collected and sorted in parallel, and the sorted runs are then merged per
    key (the sort merges runs in near-linear time). Each output row is still
    one row, as the format requires.
    """
    if orientation == INDICES_FOR_KEYS:
        group, other = "keys", "indices"
    elif orientation == KEYS_FOR_INDICES:
        group, other = "indices", "keys"
    else:
        raise ValueError(f"unknown orientation {orientation!r}")
    checked = triples.select(
        require_not_null(group, f"null {group} in interaction triples").alias("g"),
        require_not_null(other, f"null {other} in interaction triples").alias("i"),
        F.col("values").cast("float").alias("v"),
    )
    hot = hot_keys(checked, "g") if split_hot_keys else []
    entry = F.struct("i", "v")
    if not hot:
        return _rows(checked.groupBy("g").agg(F.sort_array(F.collect_list(entry)).alias("entries")))
    is_hot = F.col("g").isin(hot)
    ordinary = checked.where(~is_hot).groupBy("g").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    runs = (
        checked.where(is_hot)
        .withColumn("salt", F.pmod(F.xxhash64("i", "v"), F.lit(HOT_SALTS)))
        .groupBy("g", "salt")
        .agg(F.sort_array(F.collect_list(entry)).alias("run"))
    )
    merged = runs.groupBy("g").agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("entries"))
    return _rows(ordinary.unionByName(merged))


def merge_sparse_rows(parts: DataFrame) -> DataFrame:
    """One row for each key from rows that hold parts of its list; repeated pairs stay."""
    run = F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))
    return _rows(parts.groupBy(F.col("keys")[0].alias("g")).agg(F.sort_array(F.flatten(F.collect_list(run))).alias("entries")))


def explode_sparse_rows(rows: DataFrame, orientation: str = INDICES_FOR_KEYS) -> DataFrame:
    """Inverse of ``sparse_rows``: back to (keys, indices, values) triples."""
    exploded = rows.select(
        F.col("keys")[0].alias("g"),
        F.explode(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("e"),
    )
    if orientation == INDICES_FOR_KEYS:
        return exploded.select(
            F.col("g").alias("keys"), F.col("e.i").alias("indices"), F.col("e.v").alias("values")
        )
    return exploded.select(
        F.col("e.i").alias("keys"), F.col("g").alias("indices"), F.col("e.v").alias("values")
    )
