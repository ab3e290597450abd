"""Writing predictions: each key with its prediction, as CSV with a header or as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_predictions(scored: DataFrame, path: str, key_col: str | None = None, fmt: str = "csv") -> None:
    """Write (key, prediction) — or only the prediction when there is no key — under ``path``."""
    cols = ([key_col] if key_col else []) + ["prediction"]
    out = scored.select(*cols)
    if fmt == "csv":
        out.write.option("header", True).csv(path)
    elif fmt == "json":
        out.write.json(path)
    else:
        raise ValueError(f"unknown prediction format {fmt!r}")
