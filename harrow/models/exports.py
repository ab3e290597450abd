"""A folder of exported regressors, each visible only once it is complete.

An export is a folder of its own: the weights, the feature transform they were trained with, and
the schema of the instances to score. Its marker file is written last, so a reader sees all of it
or nothing, on object stores too. Exports are numbered from 1; one that was left half written keeps
its number and is never read.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from harrow.models.wide_deep import TrainResult, export_model, load_model
from harrow.operators.feature_transform import FittedFeatureTransform, load_schema
from harrow.plans.workspace import file_system, join_path

COMPLETE = "_COMPLETE"


def _exports(folder: str) -> list[tuple[int, str]]:
    """Number and path of every export that was begun, oldest first."""
    fs, root = file_system(folder)
    names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))]
    return [(int(n.split("-")[1]), join_path(folder, n)) for n in sorted(names) if n.startswith("export-")]


def begin_export(folder: str) -> tuple[int, str]:
    """A number and a new path for the next export. Exports begun at the same time share a number, not a path."""
    number = max((n for n, _ in _exports(folder)), default=0) + 1
    path = join_path(folder, f"export-{number:06d}-{uuid.uuid4().hex[:12]}")
    fs, root = file_system(path)
    fs.create_dir(root, recursive=True)
    return number, path


def write_export(spark: SparkSession, result: TrainResult, transform_path: str, instances: T.StructType, path: str, meta: dict) -> None:
    """Write all parts of an export but its marker: weights, a copy of the transform, and the instances' schema."""
    own_transform = join_path(path, "transform")
    FittedFeatureTransform.load(spark, transform_path).save(own_transform, load_schema(spark, transform_path))
    export_model(spark, result, join_path(path, "model"), {**meta, "transform_path": own_transform, "instances": instances.json()})


def complete_export(path: str) -> None:
    """Make a written export visible."""
    fs, root = file_system(path)
    with fs.open_output_stream(f"{root}/{COMPLETE}"):
        pass


def latest_export(folder: str) -> tuple[int, str]:
    """Number and path of the newest complete export."""
    fs, _ = file_system(folder)
    for number, path in reversed(_exports(folder)):
        if fs.get_file_info(f"{file_system(path)[1]}/{COMPLETE}").is_file:
            return number, path
    raise FileNotFoundError(f"no complete export in {folder}")


def instances_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the instances that an export scores."""
    return T.StructType.fromJson(json.loads(load_model(spark, join_path(path, "model")).meta["instances"]))
