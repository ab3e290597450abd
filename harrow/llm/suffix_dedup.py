"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

A suffix needs to be ordered only through its first 50 bytes: suffixes that are equal
that far start the same string of 50 bytes. Sorting goes digit by digit, the most
significant first, and a suffix that is alone in its group drops out.

Bundles of documents, in order of id, sort their own suffixes and exchange the
fingerprints of the groups. Before that, two coarser digits thin the suffixes out.
The first is the smallest hash among the short strings inside the 50 bytes, which
is the same wherever the 50 bytes occur; most suffixes have one that occurs only
once. Neighbours that share it form a stretch. The second is the stretch as a whole:
if it occurs in an earlier document, so do all its suffixes. Only the suffixes that
are left are sorted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.exchange import by_id_range, ordered, read_answers, share, with_answers
from harrow.llm.text_arrays import byte_sums, pieces, range_hashes, sliding_min, window_hashes
from harrow.llm.word_index import row_sums
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

BUNDLE_BYTES = 2 << 20
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def equal_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Number the suffixes at ``starts`` so that two have the same number if ``depth`` bytes are equal."""
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    groups, active, used = np.zeros(len(starts), np.int64), np.arange(len(starts)), 1
    for at in range(0, depth, 8):
        digit = np.ascontiguousarray(eight[starts[active] + at]).view(">u8").reshape(-1).astype(np.uint64)
        digit >>= np.uint64(8 * max(0, at + 8 - depth))
        order = np.lexsort((digit, groups[active]))
        active, digit = active[order], digit[order]
        group = groups[active]
        number = np.cumsum(np.concatenate([[True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])])) - 1
        groups[active] = used + number
        used += int(number[-1]) + 1
        active = active[np.bincount(number)[number] > 1]
        if not len(active):
            break
    return groups


class _Bundle:
    """The bytes of a bundle's documents, cut into stretches of suffixes with the same smallest short string."""

    def __init__(self, table: pa.Table, depth: int):
        self.table, self.depth = ordered(table), depth
        (piece,) = pieces(self.table["text"], 1 << 62)
        self.data, self.rows = piece.data, piece.offsets
        self.sums = byte_sums(self.data)
        short = depth // 2
        least = sliding_min(window_hashes(self.sums, short), depth - short + 1)[: max(0, len(self.data) - depth + 1)]
        whole = np.ones(len(least) + 1, bool)
        for end in np.unique(self.rows[1:]).tolist():
            whole[max(0, end - depth + 1) : end] = False
        whole[-1] = False
        edge = np.ones(len(least) + 1, bool)
        edge[1:-1] = least[1:] != least[:-1]
        edge[1:] |= whole[1:] != whole[:-1]
        starts = np.flatnonzero(edge[:-1])
        lengths = np.diff(starts, append=len(least))
        own = whole[starts]
        self.starts, self.lengths, self.least = starts[own], lengths[own], least[starts[own]]
        ids = self.table["doc_id"].combine_chunks()
        ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        # Documents with equal ids have the same number: neither is earlier.
        number = np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]]))
        self.document = np.repeat(number, np.diff(self.rows))

    def stretches(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the stretches whose smallest short string occurs elsewhere."""
        _, inverse, counts = np.unique(self.least, return_inverse=True, return_counts=True)
        earlier, later = _answers(replies, 1)
        recurring = (earlier | later | (counts > 1))[inverse]
        return self.starts[recurring], self.lengths[recurring]

    def stretch_keys(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return range_hashes(self.sums, starts, starts + lengths + self.depth - 1)

    def seen_before(self, keys: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which of the strings at ``starts`` an earlier bundle or document has."""
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return earlier[inverse] | (self.document[starts[first]][inverse] < self.document[starts])

    def suffixes(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes of stretches seen before, all suffixes left to sort, and a fingerprint for each of these."""
        starts, lengths = self.stretches(replies)
        known = self.seen_before(self.stretch_keys(starts, lengths), starts, _answers(replies, 2)[0])
        left = _spread(starts[~known], lengths[~known])
        if not len(left):
            return _spread(starts[known], lengths[known]), left, np.zeros(0, np.uint64)
        _, first, inverse = np.unique(equal_suffixes(self.data, left, self.depth), return_index=True, return_inverse=True)
        keys = range_hashes(self.sums, left[first], left[first] + self.depth)
        return _spread(starts[known], lengths[known]), left, keys[inverse]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs, in order."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _answers(replies: pa.Table, digit: int) -> tuple[np.ndarray, np.ndarray]:
    return read_answers(replies.filter(pc.equal(replies["digit"], digit)))


def _clean(table: pa.Table, replies: pa.Table, depth: int) -> pa.Table:
    bundle = _Bundle(table, depth)
    known, left, keys = bundle.suffixes(replies)
    again = bundle.seen_before(keys, left, _answers(replies, 3)[0])
    covered = np.zeros(len(bundle.data) + 1, np.int32)
    for starts in (known, left[again]):
        covered[starts] += 1
        covered[starts + depth] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    firsts = bundle.rows[:-1][bundle.rows[:-1] < bundle.rows[1:]]
    begins[firsts] = gone[firsts]
    kept = bundle.data[~gone].tobytes()
    at = np.concatenate([[0], np.cumsum(~gone)])[bundle.rows].tolist()
    texts = [kept[a:b] for a, b in zip(at, at[1:])]
    return pa.table(
        {
            "doc_id": bundle.table["doc_id"],
            "n_bytes": pa.array(np.diff(bundle.rows), pa.int64()),
            "n_removed": pa.array(row_sums(gone, bundle.rows).astype(np.int64)),
            "n_spans": pa.array(row_sums(begins, bundle.rows).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            "kept": pa.array(texts, pa.binary()),
        }
    )


def remove_repeated_strings(docs: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``depth`` bytes that also starts in a document with a smaller id.

    Texts are taken as UTF-8; a null text is empty. Returns one row for each input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the bytes
    left, which may cut a character) and its SHA-256. Rows with equal ids don't count
    as earlier than each other; rows without an id come last. Strings in different
    bundles are compared by 64-bit fingerprints: among n different strings, about
    n * n / 2**65 pairs are taken for equal.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    bundled, bundles = by_id_range(rows, "doc_id", "text", BUNDLE_BYTES)

    def stretch_keys(table, replies):
        bundle = _Bundle(table, depth)
        return np.unique(bundle.stretch_keys(*bundle.stretches(replies)))

    replies = share(bundled, bundles, lambda table: np.unique(_Bundle(table, depth).least)).withColumn("digit", F.lit(1))
    second = share(bundled, bundles, stretch_keys, replies)
    replies = replies.union(second.withColumn("digit", F.lit(2)))
    third = share(bundled, bundles, lambda table, before: np.unique(_Bundle(table, depth).suffixes(before)[2]), replies)
    replies = replies.union(third.withColumn("digit", F.lit(3)))
    return with_answers(bundled, replies, lambda table, answers: _clean(table, answers, depth), SCHEMA)


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents have."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")
