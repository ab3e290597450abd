"""Reproducible train / eval routing by a seeded hash of a row key.

Each row is routed by ``u = md5('<seed>:<key parts>')[:8] / 2^32``: train when
``u < train_fraction``. Rows that share a key share a split, and the result does
not depend on partitioning or row order. The split is two filters over one
column, so it adds no exchange and pushes nothing out of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.functions.columns import seeded_uniform

TRAIN = "train"
EVAL = "eval"


def split_label(key_cols: Sequence[str], seed: int = 42, train_fraction: float = 0.8) -> Column:
    """'train' or 'eval' for a row, from its key columns."""
    if not key_cols:
        raise ValueError("a split needs at least one key column")
    u = seeded_uniform(seed, *key_cols)
    return F.when(u < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(EVAL))


def with_split(
    df: DataFrame,
    key_cols: Sequence[str] | None = None,
    seed: int = 42,
    train_fraction: float = 0.8,
    split_col: str = "split",
) -> DataFrame:
    """Prepend a ``split`` column. With no key, the whole row is hashed, so equal rows land together."""
    keys = list(key_cols) if key_cols else None
    if keys is None:
        u = seeded_uniform(seed, F.to_json(F.struct(*df.columns)))
        label = F.when(u < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(EVAL))
    else:
        label = split_label(keys, seed, train_fraction)
    return df.select(label.alias(split_col), *df.columns)


def train_eval(
    df: DataFrame,
    key_cols: Sequence[str] | None = None,
    seed: int = 42,
    train_fraction: float = 0.8,
) -> tuple[DataFrame, DataFrame]:
    """The two disjoint, exhaustive parts of ``df``."""
    tagged = with_split(df, key_cols, seed, train_fraction, split_col="__split")
    train = tagged.filter(F.col("__split") == TRAIN).drop("__split")
    evaluation = tagged.filter(F.col("__split") == EVAL).drop("__split")
    return train, evaluation
