"""Token ids of a corpus as checksummed binary records, in order of document id.

A data file is a run of records, one for each document:

- length of the payload in bytes, 4 bytes;
- masked CRC-32 of those 4 bytes, 4 bytes;
- the token ids, 2 bytes each if the vocabulary has at most 65,536 entries, else 4;
- masked CRC-32 of the ids, 4 bytes.

Beside it lies an index with 24 bytes for each record: document id, offset of the
record, and number of ids. All numbers are little-endian. A mask is the checksum
rotated right by 15 bits plus 0xA282EAD8, so that a checksum of data that holds
checksums stays sound. A shuffled reader picks entries from the index and reads
single records.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.text_arrays import NOT_SPACE, Piece, byte_sums, pieces, range_hashes
from harrow.llm.word_index import Ragged, WordIndex, for_worker
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.tables import read_table

INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u4"), ("has_id", "<u4")])
FILE_BYTES = 16 << 20
#: Distinct units whose ids a worker keeps, about 60 bytes each.
UNITS = 1 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def find_units(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text before each run of white space, where byte-level tokenizers always cut.

    They split a text into words, each with the space before it, and merge nothing
    across words. White space outside ASCII may run on into the next unit, so there
    is no cut after a character that could be one. Returns starts, ends, and the
    index of each text's first unit.
    """
    data, offsets = piece.data, piece.offsets
    before = np.zeros(len(data), np.uint8)
    before[1:] = data[:-1]
    cut = ~NOT_SPACE[data] & NOT_SPACE[before] & (before > 0x20) & (before != 0x7F)
    if (before >= 0x80).any():
        for back, leads in ((2, (0xC2,)), (3, (0xE1, 0xE2, 0xE3))):
            cut[back:] &= ~np.isin(data[:-back], leads)
    cut = np.append(cut, False)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class Encoder:
    """Token ids of whole texts; each distinct unit goes through the tokenizer once.

    Special tokens that a text spells out, such as an end-of-text sign, get their own ids, as the
    tokenizer does by default.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.index = WordIndex(self._learn, UNITS, keep=lambda numbers: self.ids.keep(numbers))

    def _learn(self, units: list[bytes], fresh: bool) -> None:
        if fresh:
            self.ids = Ragged(np.uint32)
        if units:
            found = []
            for first in range(0, len(units), 5000):
                part = [u.decode("utf-8") for u in units[first : first + 5000]]
                found += [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids.append(np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths)

    def __call__(self, texts: pa.Array):
        """The ids of each text in turn."""
        for piece in pieces(texts):
            starts, ends, rows = find_units(piece)
            hashes = range_hashes(byte_sums(piece.data), starts, ends)
            ids, at = self.ids.take(self.index.find(piece.data, starts, ends, hashes)) if len(starts) else (self.ids.values[:0], np.zeros(1, int))
            for a, b in zip(at[rows[:-1]].tolist(), at[rows[1:]].tolist()):
                yield ids[a:b]


class TokenFile(NamedTuple):
    """One data file (its index has ``.idx`` added to the path) and what it holds."""

    path: str
    part: int
    n_tokens: int
    id_bytes: int


def _open(path: str):
    return fs.FileSystem.from_uri(path)


def write_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_bytes: int = FILE_BYTES) -> list[TokenFile]:
    """Encode every text, append ``end_id``, and write the ids in order of ``doc_id`` under ``folder``.

    Each task writes files of its own under new names; only those that a finished
    task reports count, so a repeated task leaves no doubles. The driver gets one
    row for each file. A null text has only the end id; rows without an id come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    run = uuid.uuid4().hex

    def write(batches):
        encode = for_worker(run, lambda: Encoder(shared.value))
        kind = np.dtype("<u2") if max(encode.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else np.dtype("<u4")
        index, at, n_tokens, path = [], 0, 0, None
        for batch in batches:
            if path is None and len(batch):
                part = batch.column("part")[0].as_py()
                path = join_path(folder, f"tokens-{part:06d}-{uuid.uuid4().hex}.bin")
                filesystem, local = _open(path)
                filesystem.create_dir(os.path.dirname(local), recursive=True)
                out = filesystem.open_output_stream(local)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                payload = np.append(ids, end_id).astype(kind).tobytes()
                size = len(payload).to_bytes(4, "little")
                for field in (size, masked_crc(size).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")):
                    out.write(field)
                index.append(np.array([(doc_id or 0, at, len(ids) + 1, doc_id is not None)], INDEX).tobytes())
                at += len(payload) + 12
                n_tokens += len(ids) + 1
        if path is not None:
            out.close()
            with filesystem.open_output_stream(local + ".idx") as out:
                out.write(b"".join(index))
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "part": part, "n_tokens": n_tokens, "id_bytes": kind.itemsize}],
                pa.schema([("path", pa.string()), ("part", pa.int32()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32())]),
            )

    files = (
        docs.select("doc_id", "text")
        .repartitionByRange(max(1, -(-total // file_bytes)), F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(write, "path string, part int, n_tokens long, id_bytes int")
        .collect()
    )
    return sorted((TokenFile(*f) for f in files), key=lambda f: f.part)


def read_ids(source, file: TokenFile, entry: np.void) -> np.ndarray:
    """The ids of the record that an index ``entry`` names, from the open data file at that place."""
    size, crc = source.read(4), source.read(4)
    payload = source.read(int.from_bytes(size, "little"))
    sums = masked_crc(size).to_bytes(4, "little"), masked_crc(payload).to_bytes(4, "little")
    if sums != (crc, source.read(4)) or len(payload) != entry["n_tokens"] * file.id_bytes:
        raise ValueError(f"damaged record at byte {entry['offset']} of {file.path}")
    return np.frombuffer(payload, f"<u{file.id_bytes}").astype("<u4")


def read_index(file: TokenFile) -> np.ndarray:
    filesystem, local = _open(file.path)
    with filesystem.open_input_stream(local + ".idx") as source:
        return np.frombuffer(source.read(), INDEX)


def read_single(file: TokenFile, entries: np.ndarray) -> list[np.ndarray]:
    """The ids of single records, in any order, without reading the rest of the file."""
    filesystem, local = _open(file.path)
    found = []
    with filesystem.open_input_file(local) as source:
        for entry in entries:
            source.seek(int(entry["offset"]))
            found.append(read_ids(source, file, entry))
    return found


def read_records(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """Read the files back: one row for each document, with its place in the whole run of ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``
    (CRC-32 of its ids as 4-byte little-endian numbers) and ``ids``. A record whose
    checksums don't match makes the read fail.
    """
    ship_package(spark)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    firsts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    listed = [(*file, first) for file, first in zip(files, firsts)]
    if not listed:
        return spark.createDataFrame([], schema)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = row.pop("first")
                file = TokenFile(**row)
                filesystem, local = _open(file.path)
                index = read_index(file)
                with filesystem.open_input_stream(local) as source:
                    for entries in np.array_split(index, max(1, len(index) // 1000)):
                        out = []
                        for entry in entries:
                            ids = read_ids(source, file, entry)
                            doc_id = int(entry["doc_id"]) if entry["has_id"] else None
                            out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids.view("<i4")))
                            start += len(ids)
                        columns = list(zip(*out))
                        kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
                        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = spark.createDataFrame(listed, "path string, part int, n_tokens long, id_bytes int, first long").repartition(len(listed))
    return names.mapInArrow(read, schema)


def token_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document and describe each record that the files hold."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_records(docs, tokenizer, new_work_dir(spark, "token-records"), end_id=2)
    return read_records(spark, files).select("doc_id", "start", "n_tokens", "ids_crc32")
