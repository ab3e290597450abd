"""The fit-then-apply feature transform for a training table.

Fitting computes one vocabulary per string column and min, max, mean and
population deviation per numeric column. Applying it passes the key and label
through, replaces strings by vocabulary ids, turns every numeric ``f`` into
``f_0_1`` and ``f_z``, adds ``b_avg = b_sum / transactions`` for every ``b_sum``,
and drops raw numerics. The fitted transform saves to and loads from a folder,
so later data (eval rows, scoring instances, streams) is treated identically.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrow.operators.scaling import (
    ColumnStats,
    average_column,
    average_name,
    minmax_column,
    numeric_statistics,
    sum_columns,
    zscore_column,
)
from harrow.operators.vocabulary import apply_vocabulary, fit_vocabulary, vocabulary_sizes
from harrow.plans.workspace import join_path

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def split_columns(schema: T.StructType, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """String and numeric feature columns of a schema, in schema order."""
    strings, numerics = [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            strings.append(f.name)
        elif isinstance(f.dataType, NUMERIC_TYPES) or isinstance(f.dataType, T.BooleanType):
            numerics.append(f.name)
    return strings, numerics


class FeatureTransform(Estimator):
    """Estimator for the default feature transform; ``fit`` returns a ``FittedFeatureTransform``."""

    def __init__(self, key_col: str | None = "id", label_col: str | None = "y", count_col: str = "transactions"):
        super().__init__()
        self.key_col = key_col
        self.label_col = label_col
        self.count_col = count_col

    def _fit(self, dataset: DataFrame) -> "FittedFeatureTransform":
        passthrough = [c for c in (self.key_col, self.label_col) if c]
        strings, numerics = split_columns(dataset.schema, passthrough)
        sums = sum_columns(dataset, numerics, self.count_col)
        # The token counts are checkpointed inside fit_vocabulary; numbering them
        # again for each use is deterministic and cheap.
        vocab = fit_vocabulary(dataset, strings) if strings else None
        sizes = vocabulary_sizes(vocab) if vocab is not None else {}
        stats = numeric_statistics(dataset, numerics) if numerics else {}
        return FittedFeatureTransform(
            key_col=self.key_col,
            label_col=self.label_col,
            count_col=self.count_col,
            string_cols=strings,
            numeric_cols=numerics,
            sum_cols=sums,
            vocabulary=vocab,
            vocab_sizes={c: sizes.get(c, 0) for c in strings},
            stats=stats,
        )


class FittedFeatureTransform(Model):
    """Applies saved vocabularies and statistics; see the module docstring."""

    def __init__(
        self,
        key_col: str | None,
        label_col: str | None,
        count_col: str,
        string_cols: list[str],
        numeric_cols: list[str],
        sum_cols: list[str],
        vocabulary: DataFrame | None,
        vocab_sizes: dict[str, int],
        stats: dict[str, ColumnStats],
    ):
        super().__init__()
        self.key_col = key_col
        self.label_col = label_col
        self.count_col = count_col
        self.string_cols = list(string_cols)
        self.numeric_cols = list(numeric_cols)
        self.sum_cols = list(sum_cols)
        self.vocabulary = vocabulary
        self.vocab_sizes = dict(vocab_sizes)
        self.stats = dict(stats)

    # -- naming -----------------------------------------------------------------------------
    def scaled_columns(self) -> list[str]:
        out = []
        for c in self.numeric_cols:
            out += [f"{c}_0_1", f"{c}_z"]
        return out

    def average_columns(self) -> list[str]:
        return [average_name(c) for c in self.sum_cols]

    def deep_columns(self) -> list[str]:
        """Dense features in output order: scaled numerics, then averages."""
        return self.scaled_columns() + self.average_columns()

    # -- applying ---------------------------------------------------------------------------
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_keeping(dataset, [])

    def transform_keeping(self, dataset: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Apply the transform, carrying ``keep`` columns (such as line ids) in front."""
        df = dataset
        for c in self.numeric_cols + self.string_cols:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("double" if c in self.numeric_cols else "string"))
        if self.count_col not in df.columns and self.sum_cols:
            df = df.withColumn(self.count_col, F.lit(None).cast("bigint"))
        if self.string_cols and self.vocabulary is not None:
            df = apply_vocabulary(df, self.vocabulary, self.string_cols)
        out = list(keep)
        for c in (self.key_col, self.label_col):
            if c and c in dataset.columns and c not in out:
                out.append(c)
        exprs = [F.col(c) for c in out]
        exprs += [F.col(c).cast("bigint").alias(c) for c in self.string_cols]
        for c in self.numeric_cols:
            s = self.stats[c]
            exprs.append(minmax_column(c, s).alias(f"{c}_0_1"))
            exprs.append(zscore_column(c, s).alias(f"{c}_z"))
        for c in self.sum_cols:
            exprs.append(average_column(c, self.count_col).alias(average_name(c)))
        return df.select(*exprs)

    # -- persistence ------------------------------------------------------------------------
    def params_json(self) -> str:
        return json.dumps(
            {
                "key_col": self.key_col,
                "label_col": self.label_col,
                "count_col": self.count_col,
                "string_cols": self.string_cols,
                "numeric_cols": self.numeric_cols,
                "sum_cols": self.sum_cols,
                "vocab_sizes": self.vocab_sizes,
                "stats": {c: s.as_dict() for c, s in self.stats.items()},
            },
            sort_keys=True,
        )

    def save(self, path: str, output_schema: T.StructType | None = None) -> None:
        """Write the vocabularies (Parquet) and one JSON document with parameters, statistics and schema."""
        spark = SparkSession.getActiveSession()
        document = json.loads(self.params_json())
        document["schema"] = output_schema.json() if output_schema is not None else None
        _write_text(spark, join_path(path, "params"), json.dumps(document, sort_keys=True))
        if self.vocabulary is not None:
            self.vocabulary.write.parquet(join_path(path, "vocabulary"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedFeatureTransform":
        p = json.loads(_read_text(spark, join_path(path, "params")))
        vocab = spark.read.parquet(join_path(path, "vocabulary")) if p["string_cols"] else None
        return FittedFeatureTransform(
            key_col=p["key_col"],
            label_col=p["label_col"],
            count_col=p["count_col"],
            string_cols=p["string_cols"],
            numeric_cols=p["numeric_cols"],
            sum_cols=p["sum_cols"],
            vocabulary=vocab,
            vocab_sizes=p["vocab_sizes"],
            stats={c: ColumnStats(**s) for c, s in p["stats"].items()},
        )


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    """The output schema saved with a transform."""
    saved = json.loads(_read_text(spark, join_path(path, "params")))["schema"]
    if saved is None:
        raise ValueError(f"no output schema was saved at {path}")
    return T.StructType.fromJson(json.loads(saved))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).collect()[0][0]
