"""Decode JSON-lines scoring instances into typed feature rows.

Each line is one JSON object decoded with the training schema minus the label.
Missing keys and JSON nulls give null; unknown keys are ignored; key order does
not matter; escaped and raw non-ASCII text decode alike. Whole numbers written
as ``12.0`` are accepted for 64-bit integer columns. A line that is not a JSON
object, or a value of the wrong JSON type (a number for a string column, text
for a number column, a fraction for an integer column), fails the job.

The values come from ``from_json``, which reads all fields of a line in one
pass but is lenient about types. So each line is also parsed into a VARIANT,
which rejects malformed lines and tells every field's JSON type. All of it is
built-in Spark expressions in the scan stage: no Python, no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
# Integral columns are read through a wide decimal so that 12.0 is accepted and then checked.
WIDE_DECIMAL = T.DecimalType(38, 18)
# Fields whose checks share one generated method.
FIELDS_AT_ONCE = 5


def instance_schema(training_schema: T.StructType, label_col: str | None) -> T.StructType:
    return T.StructType([f for f in training_schema.fields if f.name != label_col])


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def _read_type(f: T.StructField) -> T.DataType:
    """The type that a field is read with before it is checked."""
    if isinstance(f.dataType, INTEGRAL):
        return WIDE_DECIMAL
    if isinstance(f.dataType, (T.StringType, T.BooleanType, *FRACTIONAL)):
        return f.dataType
    raise ValueError(f"unsupported instance column type {f.dataType}")


def _type_fits(value: Column, kind: Column, f: T.StructField) -> Column:
    """Whether a value of JSON type ``kind`` (null for none) can stand in the field."""
    if isinstance(f.dataType, T.StringType):
        return kind == "STRING"
    if isinstance(f.dataType, T.BooleanType):
        return kind == "BOOLEAN"
    whole = kind == "BIGINT"
    other = (kind == "DOUBLE") | kind.startswith("DECIMAL")
    if isinstance(f.dataType, INTEGRAL):
        other = other & (value == F.floor(value))
    # A number too large for the column's type is read as null.
    return value.isNotNull() & (whole | other)


def decode_json_lines(
    lines: DataFrame,
    schema: T.StructType,
    line_col: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """``keep`` columns followed by the typed fields of ``schema`` decoded from ``line_col``.

    The values and the first type problem come out of generators, so the failing
    filter reads only their problem columns and cannot be pushed below the parse.
    """
    keep_cols = [F.col(c) for c in keep]
    # What a stage computes is read several times by the next one; the optimizer
    # keeps such stages apart, so every line is parsed and every field looked up once.
    reading = T.StructType([T.StructField(f.name, _read_type(f)) for f in schema.fields])
    parsed = lines.select(*keep_cols, F.from_json(line_col, reading).alias("__row"), F.parse_json(F.col(line_col)).alias("__v"))
    typed = parsed.select(
        *keep_cols,
        "__row",
        F.schema_of_variant("__v").alias("__root"),
        *[
            F.nullif(F.schema_of_variant(F.variant_get("__v", _path(f.name), "variant")), F.lit("VOID")).alias(f"__k{i}")
            for i, f in enumerate(schema.fields)
        ],
    )
    # Java never compiles a generated method that is too long, and runs it far slower;
    # each generator gets a method of its own, so it takes a few fields only.
    found = [F.when(~F.col("__root").startswith("OBJECT"), F.lit("not a JSON object"))]
    out, problems = typed, []
    for start in range(0, len(schema.fields), FIELDS_AT_ONCE):
        row = []
        for i, f in list(enumerate(schema.fields))[start : start + FIELDS_AT_ONCE]:
            value, kind = F.col("__row").getField(f.name), F.col(f"__k{i}")
            row.append(value.cast(f.dataType).alias(f"__f{i}"))
            found.append(F.when(kind.isNotNull() & ~_type_fits(value, kind, f), F.concat(F.lit(f"{f.name}: "), kind)))
        name = f"__problem{start}"
        out = out.select("*", F.inline(F.array(F.struct(*row, F.coalesce(*found).alias(name)))))
        problems.append(F.col(name))
        found = []
    problem = F.coalesce(*problems)
    guard = F.when(problem.isNotNull(), F.raise_error(F.concat(F.lit("bad JSON instance: "), problem))).otherwise(F.lit(True))
    return out.where(guard).select(*keep_cols, *[F.col(f"__f{i}").alias(f.name) for i, f in enumerate(schema.fields)])
