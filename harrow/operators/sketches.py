"""Approximate counting for sizing sparse matrices, one-hot widths and vocabularies.

``approximate_distinct`` counts distinct values with HyperLogLog sketches.

``frequent_tokens`` finds heavy hitters with a bounded count error by one built-in
frequent-items sketch for each column. A sketch with room for m counters never
undercounts and overcounts by at most 3.5 / m of all tokens, so m follows from the
error allowed, and memory doesn't depend on how many distinct tokens exist.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.functions.columns import is_token

SKETCH_BITS = 16  # 2^16 registers: a standard error of about 0.4%


def approximate_distinct(df: DataFrame, named: Sequence[tuple[str, Column]]) -> DataFrame:
    """(name, approx_distinct) for each named expression; nulls are not counted.

    One aggregate keeps a HyperLogLog sketch for each expression. A name with no
    values reports 0.
    """
    sketches = df.agg(
        *[
            F.hll_sketch_agg(F.when(expr.isNotNull(), F.xxhash64(expr)), F.lit(SKETCH_BITS)).alias(f"s{k}")
            for k, (_, expr) in enumerate(named)
        ]
    )
    estimates = [
        F.struct(
            F.lit(name).alias("name"),
            F.coalesce(F.hll_sketch_estimate(f"s{k}"), F.lit(0).cast("bigint")).alias("approx_distinct"),
        )
        for k, (name, _) in enumerate(named)
    ]
    return sketches.select(F.inline(F.array(*estimates)))


def frequent_tokens(df: DataFrame, columns: Sequence[str], phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """(column_name, token, approx_count): all tokens of at least phi * N rows, none below (phi - eps) * N.

    N is the column's number of tokens; counts are at most eps * N too high.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    # The sketch has a power of two of counters and uses three quarters of them.
    tracked = 3 * 2 ** max(3, math.ceil(math.log2(3.5 / eps))) // 4
    most = math.ceil(1 / (phi - eps))
    tokens = df.select(*[F.when(is_token(c), F.col(c).cast("string")).alias(f"t{n}") for n, c in enumerate(columns)])
    sketches = tokens.agg(
        *[F.count(f"t{n}").alias(f"n{n}") for n in range(len(columns))],
        *[F.expr(f"approx_top_k(t{n}, {most}, {tracked}) FILTER (WHERE t{n} IS NOT NULL)").alias(f"top{n}") for n in range(len(columns))],
    )
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{n}").alias("n"), F.col(f"top{n}").alias("top")) for n, c in enumerate(columns)])
    return (
        sketches.select(F.inline(found))
        .select("column_name", "n", F.inline("top"))
        .where(F.col("count") >= F.lit(phi) * F.col("n"))
        .select("column_name", F.col("item").alias("token"), F.col("count").alias("approx_count"))
    )
