"""Vocabularies for string features: fit (count and number) and apply (lookup).

A token is a non-null, non-empty value without a line break, taken exactly as
stored. Each column's tokens are numbered from 0 by count descending, ties by
token descending in UTF-8 byte order; unknown tokens map to -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions.columns import is_token
from harrow.operators.indexing import index_rows
from harrow.plans.workspace import checkpoint_root

# Above this many distinct tokens in total, numbering switches from one window
# task per column to a distributed sort with partition offsets.
WINDOW_RANK_LIMIT = 2_000_000
# A column's vocabulary is broadcast to the lookup only up to this size; an entry takes ENTRY_BYTES beside its token.
BROADCAST_BYTES = 64 * 1024 * 1024
ENTRY_BYTES = 48

UNKNOWN_ID = -1


def token_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, token, count) for every token of every listed column."""
    if not columns:
        raise ValueError("no string columns to count")
    long_form = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("token"))
                    for c in columns
                ]
            )
        ).alias("t")
    ).select("t.column_name", "t.token")
    return (
        long_form.where(is_token("token"))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, token, count, vocab_id) for every token of every listed column.

    The counts come from one partially aggregated exchange and are written to
    the checkpoint folder. Numbering uses a window per column while the total
    vocabulary is small (its size is checked first); larger vocabularies are
    numbered by a distributed sort.
    """
    # The count table (one row per distinct token) is written once: it is both
    # sized and numbered, and nothing stays cached afterwards.
    checkpoint_root(df.sparkSession)
    counts = token_counts(df, columns).checkpoint(eager=True)
    total = counts.count()
    order = [F.col("column_name"), F.col("count").desc(), F.col("token").desc()]
    if total <= WINDOW_RANK_LIMIT:
        w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("token").desc())
        numbered = counts.withColumn("vocab_id", (F.row_number().over(w) - 1).cast("bigint"))
    else:
        indexed = index_rows(counts, order, "row_index")
        starts = indexed.groupBy("column_name").agg(F.min("row_index").alias("start"))
        numbered = (
            indexed.join(F.broadcast(starts), "column_name")
            .withColumn("vocab_id", (F.col("row_index") - F.col("start")).cast("bigint"))
            .drop("row_index", "start")
        )
    return numbered.select(
        "column_name", "token", F.col("count").cast("bigint").alias("count"), "vocab_id"
    )


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Entries per column (one small row per column reaches the driver)."""
    return {
        r["column_name"]: int(r["n"])
        for r in vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }


def _small_columns(vocab: DataFrame) -> set[str]:
    """Columns whose vocabulary is small enough to broadcast."""
    size = F.sum(F.octet_length("token") + ENTRY_BYTES)
    return {r[0] for r in vocab.groupBy("column_name").agg(size.alias("size")).where(F.col("size") <= BROADCAST_BYTES).collect()}


def apply_vocabulary(df: DataFrame, vocab: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed string column by its vocabulary id (-1 when unknown, null or not a token).

    One left join per column on the exact value. A column's vocabulary is
    broadcast when its checked size is at most ``BROADCAST_BYTES``; larger
    ones use a shuffle join, where adaptive execution splits hot tokens.
    """
    small = _small_columns(vocab)
    out = df
    for c in columns:
        key, vid = f"__tok_{c}", f"__vid_{c}"
        lookup = vocab.where(F.col("column_name") == c).select(
            F.col("token").alias(key), F.col("vocab_id").alias(vid)
        )
        if c in small:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[c] == lookup[key], "left")
        out = out.withColumn(c, F.coalesce(F.col(vid), F.lit(UNKNOWN_ID).cast("bigint"))).drop(key, vid)
    return out
