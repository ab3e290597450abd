"""Benchmark decontamination by a prefix-filtered join of word shingles.

An item is cut into windows of ten consecutive words. A document holds a window only
if it holds every shingle of it, so one shingle is enough to find the candidates:
the rarest in the corpus. Documents look up that prefix shingle; its place in the
window says where the window would have to lie, which must be inside the document,
and there all words are compared.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.text_arrays import ALPHANUMERIC, LOWER, Words, byte_sums, chain, find_words, pieces, range_hashes
from harrow.llm.word_index import Ragged, row_sums
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import checkpoint_root
from harrow.sources.tables import read_table

SHINGLE_WORDS = 5
BLOCK_BYTES = 16 << 20
ADDED = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


class Windows(NamedTuple):
    """Distinct windows of a block of items: word hashes (padded with 0), lengths, and the items of each."""

    words: np.ndarray
    lengths: np.ndarray
    items: Ragged


class Prefixes(NamedTuple):
    """For one shingle length: sorted prefix shingles, and for each its window and its place there."""

    size: int
    shingles: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def _words(piece) -> tuple[Words, np.ndarray]:
    data = LOWER[piece.data]
    words = find_words(piece._replace(data=data), ALPHANUMERIC)
    return words, range_hashes(byte_sums(data), words.starts, words.ends)


def cut_windows(texts: pa.Array, window_words: int) -> Windows:
    """All distinct windows of the items; an item with fewer words is one window, one without any has none."""
    rows, lengths, items = [np.zeros((0, window_words), np.uint64)], [], []
    for piece in pieces(texts):
        words, hashes = _words(piece)
        for item, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist()), piece.first):
            if b - a >= window_words:
                own = np.lib.stride_tricks.sliding_window_view(hashes[a:b], window_words)
            elif b > a:
                own = np.pad(hashes[a:b], (0, window_words - (b - a)))[None]
            else:
                continue
            rows.append(own)
            lengths.append(np.full(len(own), min(b - a, window_words)))
            items.append(np.full(len(own), item))
    if not items:
        return Windows(rows[0], np.zeros(0, np.int64), Ragged(np.int64))
    lengths, items = np.concatenate(lengths), np.concatenate(items)
    distinct, first, inverse = np.unique(np.concatenate(rows), axis=0, return_index=True, return_inverse=True)
    pairs = np.unique(np.column_stack([inverse.reshape(-1), items]), axis=0)
    owners = Ragged(np.int64)
    owners.append(pairs[:, 1], np.bincount(pairs[:, 0], minlength=len(distinct)))
    return Windows(distinct, lengths[first], owners)


def _shingles(windows: Windows) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle length in use: the windows it applies to, and the hashes of all their shingles."""
    out = []
    sizes = np.minimum(windows.lengths, SHINGLE_WORDS)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        width = windows.words.shape[1]
        hashes = chain(windows.words[at].reshape(-1), size)
        places = np.arange(len(at))[:, None] * width + np.arange(width - size + 1)
        out.append((size, at, hashes[np.minimum(places, len(hashes) - 1)]))
    return out


def count_shingles(docs: DataFrame, windows: Windows) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """How often each shingle of the windows occurs in all documents, by shingle length."""
    known = {size: np.unique(hashes) for size, _, hashes in _shingles(windows)}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in shared.value.items()}
        for batch in batches:
            for piece in pieces(batch.column("text")):
                _, hashes = _words(piece)
                for size, keys in shared.value.items():
                    found = chain(hashes, size)
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    totals[size] += np.bincount(at[keys[at] == found], minlength=len(keys))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            columns = [pa.array(np.full(len(some), size)), pa.array(some), pa.array(total[some])]
            yield pa.RecordBatch.from_arrays(columns, ["size", "shingle", "n"])

    counted = (
        docs.select("text")
        .mapInArrow(count, "size long, shingle long, n long")
        .groupBy("size", "shingle")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = {}
    for size, keys in known.items():
        own = counted[counted["size"] == size]
        total = np.zeros(len(keys), np.int64)
        total[own["shingle"].to_numpy(np.int64)] = own["n"].to_numpy(np.int64)
        out[size] = keys, total
    return out


def rarest_prefixes(windows: Windows, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Prefixes]:
    """The rarest shingle of every window; windows without an occurring shingle can't match and are left out."""
    out = []
    for size, at, hashes in _shingles(windows):
        keys, total = counts[size]
        rarity = total[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)]
        rarity[np.arange(hashes.shape[1])[None] > (windows.lengths[at] - size)[:, None]] = np.iinfo(np.int64).max
        place = rarity.argmin(axis=1)
        rows = np.arange(len(at))
        occurs = rarity[rows, place] > 0
        shingles, at, place = hashes[rows, place][occurs], at[occurs], place[occurs]
        order = np.argsort(shingles, kind="stable")
        out.append(Prefixes(size, shingles[order], at[order], place[order]))
    return out


def _matches(hashes: np.ndarray, rows: np.ndarray, windows: Windows, prefixes: list[Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in the words of several texts: the first word, and the window."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, shingles, owner, place in prefixes:
        if not len(shingles) or len(hashes) < size:
            continue
        keys = chain(hashes, size)
        low = np.searchsorted(shingles, keys)
        near = np.flatnonzero(shingles[np.minimum(low, len(shingles) - 1)] == keys)
        low, high = low[near], np.searchsorted(shingles, keys[near], "right")
        many = high - low
        entry = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        start, window = np.repeat(near, many) - place[entry], owner[entry]
        row_end = rows[np.searchsorted(rows, np.repeat(near, many), "right")]
        row_start = rows[np.searchsorted(rows, np.repeat(near, many), "right") - 1]
        fits = (start >= row_start) & (start + windows.lengths[window] <= row_end)
        start, window = start[fits], window[fits]
        same = np.ones(len(start), bool)
        for k in range(windows.words.shape[1]):
            inside = k < windows.lengths[window]
            same &= ~inside | (hashes[np.minimum(start + k, len(hashes) - 1)] == windows.words[window, k])
        starts.append(start[same])
        found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add to every document which benchmark items it holds windows of.

    Words are runs of letters, digits and all characters beyond ASCII, A-Z in lower
    case; a null text has none. Adds ``n_words``, ``n_hit`` (words inside an occurring
    window), ``n_items`` (distinct items with an occurring window; those without an id
    still hit words but are not counted), ``items_sha256`` (of their ids, sorted as
    strings and joined by commas) and ``contaminated``; columns with these names are
    replaced. The benchmark is worked through in blocks of bounded size, each
    compared with all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    added = StructType.fromDDL(ADDED)
    out = docs.drop(*added.names, "_hit", "_items")
    kept = out.schema.fields
    between = StructType.fromDDL("_hit binary, _items array<string>").fields
    for block in range(blocks):
        own = dealt.where(F.col("block") == block).select("item", "text").toPandas().sort_values(["item", "text"])
        windows = cut_windows(pa.array(own["text"], pa.string()), window_words)
        prefixes = rarest_prefixes(windows, count_shingles(docs.select(F.col(text_col).alias("text")), windows))
        shared = spark.sparkContext.broadcast((windows, prefixes, own["item"].tolist()))
        last = block == blocks - 1
        out = out.mapInArrow(
            _marker(shared, text_col, block > 0, last), StructType([*kept, *(added.fields if last else between)])
        )
        if not last:
            checkpoint_root(spark)
            out = out.checkpoint()
    return out


def _marker(shared, text_col: str, again: bool, last: bool):
    """A task that marks hit words and items; ``again`` adds to an earlier block's, ``last`` sums them up."""

    def mark(batches):
        windows, prefixes, names = shared.value
        for batch in batches:
            hits, found, sizes = [], [], []
            for piece in pieces(batch.column(text_col)):
                words, hashes = _words(piece)
                start, window = _matches(hashes, words.rows, windows, prefixes)
                edge = np.bincount(start, minlength=len(hashes) + 1) - np.bincount(
                    start + windows.lengths[window], minlength=len(hashes) + 1
                )
                hit = np.cumsum(edge[:-1]) > 0
                sizes += np.diff(words.rows).tolist()
                row = np.searchsorted(words.rows, start, "right") - 1
                seen = [set() for _ in range(len(words.rows) - 1)]
                for r, w in set(zip(row.tolist(), window.tolist())):
                    a, b = windows.items.starts[w : w + 2]
                    seen[r].update(names[i] for i in windows.items.values[a:b])
                found += seen
                if last and not again:
                    hits += row_sums(hit, words.rows).astype(np.int64).tolist()
                else:
                    hits += [np.packbits(hit[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("_hit", "_items")]
            labels = [name for name in batch.schema.names if name not in ("_hit", "_items")]
            if again:
                before = [np.frombuffer(b, np.uint8) for b in batch.column("_hit").to_pylist()]
                hits = [a | b for a, b in zip(before, hits)]
                found = [a | set(b) for a, b in zip(found, batch.column("_items").to_pylist())]
            ids = [sorted(x for x in s if x is not None) for s in found]
            if last:
                if again:
                    hits = [int(np.bitwise_count(h).sum()) for h in hits]
                sums = [hashlib.sha256(",".join(i).encode()).hexdigest() for i in ids]
                more = [
                    pa.array(sizes, pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(sums, pa.string()),
                    pa.array([h > 0 for h in hits], pa.bool_()),
                ]
                labels += ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
            else:
                more = [pa.array([h.tobytes() for h in hits], pa.binary()), pa.array(ids, pa.list_(pa.string()))]
                labels += ["_hit", "_items"]
            yield pa.RecordBatch.from_arrays([*columns, *more], labels)

    return mark


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of which benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.drop("text")
