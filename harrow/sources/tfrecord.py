"""TFRecord files of ``Example`` messages as a Spark data source (``format("tfrecord")``).

Reading: the format has no sync markers, so a file can be split only where its index
says that a record begins. Files without an index take one task each, larger ones with
an index one task for about every ``splitBytes``. A task streams its part, verifying
checksums batch by batch, and decodes it into Arrow batches under the schema
the caller supplies (arrays of long, float, double,
string or binary). Any map order and packed or unpacked numbers are accepted;
an empty file gives no rows; a bad checksum or a cut-off record fails the job.

Writing: each task frames its rows into one shard under a job-private
temporary folder and reports it in its commit message; the driver publishes
(renames) exactly the reported shards at commit and removes its own temporary
folder. A retried or speculative task attempt is never reported, so it cannot
duplicate records. Only ``append`` is supported; nothing existing is removed.
A shard of several parts gets an index beside it: a hidden JSON file with the shard's
length and the offsets where parts begin.

File access goes through ``pyarrow.fs``, so local paths and object-store URIs
work alike.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from harrow.plans.shipping import ship_package
from harrow.functions.example_codec import (
    BYTES,
    FLOAT,
    INT64,
    RecordError,
    decode_columns,
    decode_example,
    encode_examples,
    frame_records,
    iter_record_batches,
)

SUFFIX = ".tfrecords"
BATCH_ROWS = 4096
SPLIT_BYTES = 64 * 1024 * 1024


def index_path(path: str) -> str:
    """Where the index of a record file lies."""
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}.{name}.index"


def file_parts(path: str, split_bytes: int) -> list[tuple[int, int | None]]:
    """(first byte, number of bytes) for every part of a record file; None stands for all that follows."""
    fs, inner = _filesystem(path)
    size = fs.get_file_info(inner).size
    if size <= split_bytes or fs.get_file_info(index_path(inner)).type != pafs.FileType.File:
        return [(0, None)]
    with fs.open_input_stream(index_path(inner)) as stream:
        index = json.loads(stream.read())
    # An index of another length belongs to an earlier file of that name.
    if index["bytes"] != size:
        return [(0, None)]
    return [(a, b - a) for a, b in zip(index["parts"], [*index["parts"][1:], size])]


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return pafs.LocalFileSystem(), path


def list_record_files(path: str) -> list[str]:
    """The ``.tfrecords`` files at ``path``: a file, a folder, or a pattern with ``*``, ``?`` or ``[...]``.

    A wildcard stays within one level of folders. Hidden and temporary files are skipped.
    """
    wildcard = re.search(r"[*?\[]", path)
    folder, pattern = path.rstrip("/"), "*"
    if wildcard:
        cut = path.rindex("/", 0, wildcard.start())
        folder, pattern = path[:cut], path[cut + 1 :]
    fs, root = _filesystem(folder)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [path]
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    depth = pattern.count("/")
    out = []
    for f in fs.get_file_info(pafs.FileSelector(root, recursive=depth > 0)):
        inner = f.path[len(root) :].lstrip("/")
        shown = not any(part.startswith(("_", ".")) for part in inner.split("/"))
        if f.type == pafs.FileType.File and shown and inner.endswith(SUFFIX):
            if inner.count("/") == depth and PurePosixPath(inner).match(pattern):
                out.append(f"{folder}/{inner}")
    if wildcard and not out:
        raise FileNotFoundError(path)
    return sorted(out)


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.ArrayType):
        e = dtype.elementType
        if isinstance(e, (T.LongType, T.IntegerType)):
            return INT64
        if isinstance(e, (T.FloatType, T.DoubleType)):
            return FLOAT
        if isinstance(e, (T.StringType, T.BinaryType)):
            return BYTES
    raise ValueError(f"TFRecord columns must be arrays of numbers, strings or binary, not {dtype}")


def _arrow_type(dtype: T.ArrayType) -> pa.DataType:
    e = dtype.elementType
    element = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.FloatType: pa.float32(),
        T.DoubleType: pa.float64(), T.StringType: pa.string(), T.BinaryType: pa.binary(),
    }[type(e)]
    return pa.list_(element)


def _column(values: list, dtype: T.ArrayType) -> pa.Array:
    arrow_type = _arrow_type(dtype)
    lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    present = [v for v in values if v is not None and len(v)]
    if pa.types.is_string(arrow_type.value_type) or pa.types.is_binary(arrow_type.value_type):
        as_text = pa.types.is_string(arrow_type.value_type)
        flat_list = [x.decode("utf-8") if as_text else x for v in present for x in v]
        flat = pa.array(flat_list, arrow_type.value_type)
    else:
        np_type = arrow_type.value_type.to_pandas_dtype()
        flat = pa.array(np.concatenate(present).astype(np_type) if present else np.zeros(0, np_type))
    mask = pa.array([v is None for v in values])
    return pa.ListArray.from_arrays(pa.array(offsets), flat, mask=mask)


def _decoded_column(has: np.ndarray, lengths: np.ndarray, values, dtype: T.ArrayType) -> pa.Array:
    """An Arrow list column from what ``decode_columns`` gives for a feature."""
    element = _arrow_type(dtype).value_type
    flat = values.cast(element) if isinstance(values, pa.Array) else pa.array(values.astype(element.to_pandas_dtype()))
    offsets = np.zeros(len(has) + 1, dtype=np.int32)
    offsets[1:][has] = lengths
    return pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), flat, mask=pa.array(~has))


@dataclass
class _FilePartition(InputPartition):
    path: str
    start: int
    length: int | None


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType, split_bytes: int):
        self.path = path
        self.schema = schema
        self.split_bytes = split_bytes

    def partitions(self):
        return [_FilePartition(p, *part) for p in list_record_files(self.path) for part in file_parts(p, self.split_bytes)]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        fs, p = _filesystem(partition.path)
        names = [f.name for f in self.schema.fields]
        kinds = {f.name: _kind(f.dataType) for f in self.schema.fields}
        with fs.open_input_stream(p) if partition.length is None else fs.open_input_file(p) as file:
            stream = file if partition.length is None else file.get_stream(partition.start, partition.length)
            for payloads in iter_record_batches(stream, BATCH_ROWS):
                columns = decode_columns(payloads, kinds)
                if columns is not None:
                    cols = [_decoded_column(*columns[f.name], f.dataType) for f in self.schema.fields]
                else:
                    decoded = [decode_example(x) for x in payloads]
                    cols = [_column([d.get(f.name) for d in decoded], f.dataType) for f in self.schema.fields]
                yield pa.RecordBatch.from_arrays(cols, names=names)


@dataclass
class _Shard(WriterCommitMessage):
    temporary: str
    final: str
    length: int
    parts: list[int]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, schema: T.StructType, split_bytes: int):
        self.path = path.rstrip("/")
        self.schema = schema
        self.split_bytes = split_bytes
        self.job = uuid.uuid4().hex[:16]
        self.kinds = [(f.name, _kind(f.dataType)) for f in schema.fields]

    def _temporary_dir(self) -> str:
        return f"{self.path}/_temporary-{self.job}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Shard:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        fs, tmp_dir = _filesystem(self._temporary_dir())
        fs.create_dir(tmp_dir, recursive=True)
        name = f"part-{part:05d}-{self.job}{SUFFIX}"
        tmp = f"{tmp_dir}/{name}.attempt-{attempt}-{uuid.uuid4().hex[:8]}"
        parts = [0]
        with fs.open_output_stream(tmp) as out:
            for batch in iterator:
                if batch.num_rows == 0:
                    continue
                if out.tell() - parts[-1] >= self.split_bytes:
                    parts.append(out.tell())
                features = []
                for name_, kind in self.kinds:
                    col = batch.column(batch.schema.get_field_index(name_))
                    if col.null_count:
                        raise RecordError(f"null list in column {name_}")
                    offsets = col.offsets.to_numpy().astype(np.int64)
                    flat = col.values.to_numpy(zero_copy_only=False)
                    base = offsets[0]
                    features.append((name_, kind, flat[base : offsets[-1]], offsets - base))
                out.write(frame_records(encode_examples(batch.num_rows, features)))
            length = out.tell()
        return _Shard(temporary=tmp, final=f"{self.path}/{name}", length=length, parts=parts)

    def commit(self, messages) -> None:
        fs, _ = _filesystem(self.path)
        for m in messages:
            if m is None:
                continue
            _, src = _filesystem(m.temporary)
            _, dst = _filesystem(m.final)
            if len(m.parts) > 1:
                with fs.open_output_stream(index_path(dst)) as out:
                    out.write(json.dumps({"bytes": m.length, "parts": m.parts}).encode())
            fs.move(src, dst)
        _, tmp_dir = _filesystem(self._temporary_dir())
        if fs.get_file_info(tmp_dir).type == pafs.FileType.Directory:
            fs.delete_dir(tmp_dir)

    def abort(self, messages) -> None:
        fs, tmp_dir = _filesystem(self._temporary_dir())
        if fs.get_file_info(tmp_dir).type == pafs.FileType.Directory:
            fs.delete_dir(tmp_dir)


class TFRecordDataSource(DataSource):
    """``spark.read.format("tfrecord").schema(s).load(path)`` and ``df.write.format("tfrecord")``."""

    @classmethod
    def name(cls) -> str:
        return "tfrecord"

    def _split_bytes(self) -> int:
        return int(self.options.get("splitBytes", SPLIT_BYTES))

    def schema(self):
        raise ValueError("the tfrecord source needs a schema: .schema(...) before .load()")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema, self._split_bytes())

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("the tfrecord sink only appends; write to a new folder instead")
        return _Writer(self.options["path"], schema, self._split_bytes())


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(TFRecordDataSource)


def write_tfrecords(df, path: str, split_bytes: int = SPLIT_BYTES) -> None:
    """Write ``df`` (array columns) as TFRecord shards of Example messages under ``path``."""
    register(df.sparkSession)
    df.write.format("tfrecord").mode("append").option("splitBytes", split_bytes).save(path)


def read_tfrecords(spark: SparkSession, path: str, schema: T.StructType | str, split_bytes: int = SPLIT_BYTES):
    """Read the TFRecord files at ``path`` (a file, a folder or a pattern) with the given schema."""
    register(spark)
    return spark.read.format("tfrecord").schema(schema).option("splitBytes", split_bytes).load(path)
