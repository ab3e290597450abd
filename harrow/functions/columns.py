"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_uniform(seed: int, *parts: str | Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of md5('<seed>:<p1>:<p2>...').

    The draw depends only on the values, never on partitioning or row order, and
    the same formula is easy to restate in other SQL engines.
    """
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(col_of(p).cast("string"))
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def is_token(c: str | Column) -> Column:
    """A vocabulary token: not null, not empty and without a line break."""
    x = col_of(c)
    return x.isNotNull() & (x != "") & ~x.contains("\n") & ~x.contains("\r")


def valid_number(c: str | Column) -> Column:
    """The value as a double, or null when it is null or NaN."""
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def exact_long(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Cast an id column to a 64-bit integer without passing through float32.

    Integral types cast directly; text such as ``'12.0'`` goes through a wide decimal
    so that the ANSI cast accepts it.
    """
    x = col_of(c)
    if isinstance(dtype, (T.StringType, T.DecimalType)):
        return x.cast(T.DecimalType(38, 9)).cast("bigint")
    return x.cast("bigint")


def require_not_null(c: str | Column, message: str) -> Column:
    """Pass the value through, failing the job on a null."""
    x = col_of(c)
    return F.when(x.isNull(), F.raise_error(F.lit(message))).otherwise(x)


def sequential_dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays in double precision, summed left to right."""
    products = F.zip_with(
        col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")
    )
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
