"""Make the package importable by Python workers.

Arrow-batch tasks (top-k, the regressor, sketches, TFRecord codec) run code
from this package on executors. When the package is not installed on the
cluster, it is zipped once per SparkContext and shipped with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

from harrow.plans.workspace import join_path, new_work_dir

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _zip_package(target_dir: str) -> str:
    package = _package_dir()
    root = os.path.dirname(package)
    target = os.path.join(target_dir, "harrow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, root))
    return target


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the package to the SparkContext (once per context).

    On a local master the zip is built in a temporary folder; on a cluster it
    is copied into the shared checkpoint folder and added from there.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        built = _zip_package(tempfile.mkdtemp(prefix="harrow-pyfiles-"))
        sc.addPyFile(built if sc.master.startswith("local") else copy_to_shared(spark, built))
        _shipped.add(key)


def copy_to_shared(spark: SparkSession, local_file: str) -> str:
    """Copy a driver-side file into a new folder under the shared checkpoint folder."""
    from pyarrow import fs as pafs

    shared = join_path(new_work_dir(spark, "pyfiles"), os.path.basename(local_file))
    filesystem, path = pafs.FileSystem.from_uri(shared)
    filesystem.create_dir(os.path.dirname(path), recursive=True)
    with open(local_file, "rb") as src, filesystem.open_output_stream(path) as dst:
        dst.write(src.read())
    return shared
