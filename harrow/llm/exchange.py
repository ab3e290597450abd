"""Which bundles of documents share a fingerprint, without moving the fingerprints as rows.

Documents are dealt to bundles. Each bundle sends every owner one block: the sorted
distinct 64-bit fingerprints of the owner's range, as Golomb-coded gaps. An owner
merges its blocks and answers each bundle with two bitmaps, one bit for each
fingerprint sent: an earlier bundle has it too, a later bundle has it too.

A fingerprint counts once in a bundle however often it occurs there, so a key that
a third of all documents share costs its owner one entry for each bundle. All steps
lie in one plan: Spark shuffles the documents to their bundles once and reads that
shuffle again when the answers arrive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bundle is sized for the memory of one task; an owner takes about as many fingerprints as this many bundles have.
BUNDLES_PER_OWNER = 4
#: Bundles are put together from cells of this fraction of their size.
CELLS_PER_BUNDLE = 8
#: What a row takes besides its text, as bytes of text; it bounds the rows of a bundle where texts are empty.
ROW_BYTES = 16

SENT = "bundle int, owner int, n long, low_bytes int, keys binary"
ANSWERED = "bundle int, owner int, n long, earlier binary, later binary"


def encode_gaps(keys: np.ndarray, low_bytes: int) -> bytes:
    """Golomb-code the gaps of sorted distinct keys with the divisor 256 ** low_bytes.

    The remainders are whole bytes; the quotients follow in unary, as the gaps
    between set bits.
    """
    gaps = np.diff(keys, prepend=np.uint64(0))
    low = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    shift = np.uint64(8 * low_bytes)
    high = (gaps >> shift).astype(np.int64) if low_bytes < 8 else np.zeros(len(gaps), np.int64)
    ones = np.cumsum(high + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    unary[ones] = 1
    return low.tobytes() + np.packbits(unary).tobytes()


def decode_gaps(block: bytes, n: int, low_bytes: int) -> np.ndarray:
    """The keys that ``encode_gaps`` was given."""
    raw = np.frombuffer(block, np.uint8)
    low = np.zeros((n, 8), np.uint8)
    low[:, :low_bytes] = raw[: n * low_bytes].reshape(n, low_bytes)
    ones = np.flatnonzero(np.unpackbits(raw[n * low_bytes :]))[:n]
    high = np.diff(ones, prepend=-1) - 1
    gaps = low.reshape(-1).view("<u8").astype(np.uint64)
    if low_bytes < 8:
        gaps += high.astype(np.uint64) << np.uint64(8 * low_bytes)
    return np.cumsum(gaps, dtype=np.uint64)


def divisor_bytes(first: int, keys: int) -> int:
    """Whole bytes of the remainder that suit the mean gap of ``keys`` keys spread over ``first`` values."""
    return max(0, min(8, int(math.log2(max(1, first / max(1, keys))) // 8)))


def _bounds(owners: int) -> np.ndarray:
    return np.array([k * 2**64 // owners for k in range(1, owners)], np.uint64)


def blocks(bundle: int, keys: np.ndarray, owners: int) -> pa.RecordBatch:
    """One row for each owner with the bundle's sorted distinct ``keys`` in its range.

    Keys are sent relative to the start of the range, so that their gaps stay small.
    """
    cuts = [0, *np.searchsorted(keys, _bounds(owners)).tolist(), len(keys)]
    low = divisor_bytes(2**64, len(keys))
    rows = []
    for k in range(owners):
        part = keys[cuts[k] : cuts[k + 1]]
        if len(part):
            part = part - np.uint64(k * 2**64 // owners)
            rows.append((bundle, k, len(part), low, encode_gaps(part, low)))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    names = ["bundle", "owner", "n", "low_bytes", "keys"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def answer(sent: pa.Table) -> pa.Table:
    """For every fingerprint sent to one owner: whether earlier and later bundles have it."""
    rows = sorted(sent.to_pylist(), key=lambda r: r["bundle"])
    keys = np.concatenate([decode_gaps(r["keys"], r["n"], r["low_bytes"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    earlier, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    ends = np.cumsum([r["n"] for r in rows])
    cut = lambda bits: [np.packbits(bits[e - r["n"] : e]).tobytes() for e, r in zip(ends, rows)]
    return pa.table(
        {
            "bundle": pa.array([r["bundle"] for r in rows], pa.int32()),
            "owner": pa.array([r["owner"] for r in rows], pa.int32()),
            "n": pa.array([r["n"] for r in rows], pa.int64()),
            "earlier": pa.array(cut(earlier), pa.binary()),
            "later": pa.array(cut(later), pa.binary()),
        }
    )


def read_answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The flags (earlier, later) of one bundle's keys, in the order of the sorted keys."""
    rows = sorted(table.select(["owner", "n", "earlier", "later"]).to_pylist(), key=lambda r: r["owner"])
    join = lambda name: np.concatenate(
        [np.unpackbits(np.frombuffer(r[name], np.uint8))[: r["n"]].astype(bool) for r in rows] or [np.zeros(0, bool)]
    )
    return join("earlier"), join("later")


def ordered(table: pa.Table) -> pa.Table:
    """Rows by id, those without one last; rows of equal ids by text."""
    return table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _cells(batches, cell_bytes: int):
    """Cut sorted ids into cells of at most ``cell_bytes``; an id that is larger has a cell of its own."""
    first, total = None, 0
    for batch in batches:
        done = []
        for key, size in zip(batch.column("key").to_pylist(), batch.column("size").to_pylist()):
            if first is not None and total + size > cell_bytes:
                done.append((first, total))
                first, total = None, 0
            first, total = key if first is None else first, total + size
        yield _cell_rows(done)
    if first is not None:
        yield _cell_rows([(first, total)])


def _cell_rows(cells: list[tuple[float, int]]) -> pa.RecordBatch:
    firsts, sizes = zip(*cells) if cells else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(firsts, pa.float64()), pa.array(sizes, pa.int64())], ["first", "size"])


def by_id_range(docs: DataFrame, id_col: str, text_col: str, bundle_bytes: int) -> tuple[DataFrame, int]:
    """Add ``bundle``: ranges of ids with at most ``bundle_bytes`` of text each, numbered in order.

    Only the rows of a single id can exceed that. Rows of equal ids share a bundle, as
    do ids that are equal as doubles; those without an id share the last. The driver
    holds a few sums for each bundle. Returns the rows and the number of bundles.
    """
    key = F.col(id_col).cast("double")
    sizes = docs.select(key.alias("key"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).alias("size"))
    # The ranges of ids that the rows are dealt by also serve the sums.
    by_key = sizes.where("key is not null").repartitionByRange("key").groupBy("key").agg(F.sum("size").alias("size"))
    cell_bytes = bundle_bytes // CELLS_PER_BUNDLE
    cells = by_key.sortWithinPartitions("key").mapInArrow(lambda b: _cells(b, cell_bytes), "first double, size long")
    edges, total = [], 0
    for first, size in sorted(map(tuple, cells.collect())):
        if total and total + size > bundle_bytes:
            edges.append(first)
            total = 0
        total += size
    if not edges:
        return docs.withColumn("bundle", F.lit(0)), 1
    splits = [-math.inf, *edges, math.inf]
    dealt = Bucketizer(splits=splits, inputCol="_id", outputCol="_bucket", handleInvalid="keep").transform(
        docs.withColumn("_id", key)
    )
    # A missing id gets no bucket.
    bundle = F.coalesce(F.col("_bucket").cast("int"), F.lit(len(splits) - 1))
    return dealt.withColumn("bundle", bundle).drop("_id", "_bucket"), len(splits)


def share(
    bundled: DataFrame,
    bundles: int,
    keys_of: Callable[..., np.ndarray],
    replies: DataFrame | None = None,
) -> DataFrame:
    """Answers for the sorted distinct keys that ``keys_of`` gets from the rows of each bundle.

    With ``replies``, answers to earlier questions, ``keys_of`` also gets those of the bundle.
    """
    owners = math.ceil(bundles / BUNDLES_PER_OWNER)

    def send(table: pa.Table, *earlier: pa.Table) -> pa.Table:
        keys = keys_of(table, *earlier)
        return pa.Table.from_batches([blocks(table["bundle"][0].as_py(), keys, owners)])

    if replies is None:
        sent = bundled.groupBy("bundle").applyInArrow(send, SENT)
    else:
        sent = with_answers(bundled, replies, lambda table, earlier: send(table, earlier), SENT)
    return sent.groupBy("owner").applyInArrow(answer, ANSWERED)


def with_answers(
    bundled: DataFrame, replies: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Bring each bundle's rows and answers together and apply ``use`` to both tables."""
    return bundled.groupBy("bundle").cogroup(replies.groupBy("bundle")).applyInArrow(use, schema)
