"""Shared working folders for jobs that write intermediate or final files.

Jobs that must cut lineage or publish files write under the folder the cluster
names in ``spark.checkpoint.dir``. That folder has to be shared by every
executor; on a local master (tests, notebooks) a fresh temporary folder is used
when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="harrow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/harrow-work/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join URI or path parts with '/' (works for file paths and object-store URIs)."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


def finished(folder: str, name: str, marker: str) -> list[str]:
    """Folders ``name`` or ``name-...`` in ``folder`` that hold the file ``marker``, sorted by name."""
    fs, root = file_system(folder)
    found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    names = sorted(f.base_name for f in found if f.base_name == name or f.base_name.startswith(f"{name}-"))
    return [join_path(folder, n) for n in names if fs.get_file_info(f"{root.rstrip('/')}/{n}/{marker}").is_file]


def beside(path: str) -> str:
    """``path``, or a new name beside it when a stopped run has left something there."""
    fs, inner = file_system(path)
    taken = fs.get_file_info(inner).type != pafs.FileType.NotFound
    return f"{path}-{uuid.uuid4().hex[:12]}" if taken else path
