"""Exact deduplication of documents by an exchange of compressed fingerprints.

Texts are equal when they are the same bytes after every white-space character
(space, tab, line feed, vertical tab, form feed, carriage return) is deleted. Of
equal texts the longest original stays; of those, the one with the smallest id.

Bundles of documents send owners their sorted 64-bit fingerprints in Golomb code
and get bitmaps of the shared ones back. Only documents with a shared fingerprint
send their text on: grouping by the text itself compares every byte.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.exchange import read_answers, share, with_answers
from harrow.llm.text_arrays import NOT_SPACE, mix, pieces
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import checkpoint_root
from harrow.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUNDLE_ROWS = 50_000


def _digests(batches):
    """Id, code points of the text, and SHA-256 of the text without white space, for every row."""
    for batch in batches:
        sums, points = [], []
        for piece in pieces(batch.column("text")):
            kept = NOT_SPACE[piece.data]
            squeezed = piece.data[kept].tobytes()
            at = np.concatenate([[0], np.cumsum(kept)])[piece.offsets].tolist()
            sums += [hashlib.sha256(squeezed[a:b]).digest() for a, b in zip(at, at[1:])]
            firsts = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
            points.append(np.diff(firsts[piece.offsets]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.concatenate(points) if points else [], pa.int64()),
                pa.array(sums, pa.binary()),
            ],
            ["doc_id", "n_points", "sha"],
        )


def _fingerprints(table: pa.Table) -> np.ndarray:
    """The first eight bytes of every digest, mixed so that owners get equal shares."""
    column = table["sha"].combine_chunks()
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)
    return mix(np.ascontiguousarray(raw[:, :8]).view("<u8").reshape(-1).astype(np.uint64))


def _mark(table: pa.Table, replies: pa.Table) -> pa.Table:
    """Flag rows whose fingerprint occurs again, in this bundle or another."""
    if not len(table):
        return table.append_column("shared", pa.array([], pa.bool_())).drop(["bundle"])
    keys, at, counts = np.unique(_fingerprints(table), return_inverse=True, return_counts=True)
    earlier, later = read_answers(replies)
    shared = (earlier | later | (counts > 1))[at]
    return table.append_column("shared", pa.array(shared)).drop(["bundle"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: which document stands for its text.

    Returns ``doc_id``, ``keep_id`` (id of the document that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (lower-case hex, of the text without white space).
    A null text counts as empty, and empty texts are equal. Rows that repeat both id
    and text are one document that occurs ``group_size`` times, all of them kept. A
    missing id comes after all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digests = rows.mapInArrow(_digests, "doc_id long, n_points long, sha binary")
    bundles = max(1, math.ceil(rows.count() / BUNDLE_ROWS))
    bundled = digests.withColumn("bundle", F.pmod(F.xxhash64("doc_id"), F.lit(bundles)).cast("int"))
    replies = share(bundled, bundles, lambda table: np.unique(_fingerprints(table)))
    marked = with_answers(bundled, replies, _mark, "doc_id long, n_points long, sha binary, shared boolean")
    checkpoint_root(spark)
    marked = marked.select("doc_id", "sha", "shared").checkpoint()

    suspects = marked.where("shared").select("doc_id").distinct()
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    best = F.max_by(
        F.struct("doc_id"), F.struct(F.length(F.coalesce("text", F.lit(""))), F.col("doc_id").isNotNull(), -F.col("doc_id"))
    )
    groups = (
        rows.join(suspects, rows.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
        .withColumn("squeezed", text)
        .groupBy("squeezed")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.coalesce(F.unhex(F.sha2("squeezed", 256)), F.lit(b"")).alias("sha"), "best", "group_size")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return marked.join(groups, "sha", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
