"""Removal of repeated passages of words, located by Aho-Corasick automata.

Bundles of documents, in order of id, exchange fingerprints of all their windows of
consecutive words and so confirm which windows occur earlier. Each bundle then
compiles an automaton of its own: its patterns are short phrases chosen so that
every recurring window holds one. All documents of the bundle stream through it.
Wherever a phrase occurs, the windows around it are checked, and the words of those
that occurred earlier go.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.exchange import by_id_range, ordered, read_answers, share, with_answers
from harrow.llm.text_arrays import NOT_SPACE, byte_sums, chain, find_words, pieces, range_hashes, sliding_min, spaced
from harrow.llm.word_index import row_sums
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

PHRASE_WORDS = 8
BUNDLE_BYTES = 4 << 20
SHARD_PHRASES = 50_000
SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


class _Bundle:
    """The words of a bundle's documents and the fingerprints of their windows."""

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window = ordered(table), window
        (piece,) = pieces(self.table["text"], 1 << 62)
        words = find_words(piece, NOT_SPACE)
        self.rows = words.rows
        self.hashes = range_hashes(byte_sums(piece.data), words.starts, words.ends)
        self.text, self.at = spaced(piece.data, words.starts, words.ends)
        # The first words of windows that end in the same document.
        room = self.rows[np.searchsorted(self.rows, np.arange(len(self.hashes)), "right")] - np.arange(len(self.hashes))
        self.starts = np.flatnonzero(room >= window)
        self.keys = chain(self.hashes, window)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)


def _phrases(bundle: _Bundle, wanted: np.ndarray) -> list[bytes]:
    """Distinct phrases of which each wanted window holds one: that with the smallest hash."""
    size = min(PHRASE_WORDS, bundle.window)
    short = chain(bundle.hashes, size)
    least = np.unique(sliding_min(short, bundle.window - size + 1)[wanted])
    keys, first = np.unique(short, return_index=True)
    first = first[np.searchsorted(keys, least)]
    return [b" " + bundle.text[a:b] for a, b in zip(bundle.at[first].tolist(), bundle.at[first + size].tolist())]


def _locate(bundle: _Bundle, phrases: list[bytes]) -> np.ndarray:
    """The first words of all occurrences of the phrases in the bundle's documents."""
    text = " " + bundle.text.decode("latin-1")
    found = []
    for shard in range(0, len(phrases), SHARD_PHRASES):
        automaton = ahocorasick.Automaton()
        for phrase in phrases[shard : shard + SHARD_PHRASES]:
            automaton.add_word(phrase.decode("latin-1"), len(phrase))
        automaton.make_automaton()
        found.append(np.fromiter((end + 1 - length for end, length in automaton.iter(text)), np.int64))
    return np.searchsorted(bundle.at, np.concatenate(found)) if found else np.zeros(0, np.int64)


def _clean(table: pa.Table, replies: pa.Table, window: int) -> pa.Table:
    bundle = _Bundle(table, window)
    keys, first, inverse = np.unique(bundle.keys, return_index=True, return_inverse=True)
    earlier, _ = read_answers(replies)
    again = earlier[inverse] | (np.arange(len(inverse)) != first[inverse])
    removed = np.zeros(len(bundle.hashes) + 1, np.int64)
    if again.any():
        recurring = np.zeros(len(bundle.hashes), bool)
        recurring[bundle.starts] = again
        places = _locate(bundle, _phrases(bundle, bundle.starts[again]))
        size = min(PHRASE_WORDS, window)
        near = np.zeros(len(bundle.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(places - (window - size), 0), 1)
        np.add.at(near, places + 1, -1)
        hit = np.flatnonzero((np.cumsum(near[:-1]) > 0) & recurring)
        removed[hit] += 1
        np.add.at(removed, hit + window, -1)
    gone = np.cumsum(removed[:-1]) > 0
    texts = []
    for a, b in zip(bundle.rows[:-1].tolist(), bundle.rows[1:].tolist()):
        edges = np.flatnonzero(np.diff(gone[a:b], prepend=True, append=True)).tolist()
        runs = [bundle.text[bundle.at[a + p] : bundle.at[a + q] - 1] for p, q in zip(edges[::2], edges[1::2])]
        texts.append(b" ".join(runs))
    return pa.table(
        {
            "doc_id": bundle.table["doc_id"],
            "n_words": pa.array(np.diff(bundle.rows), pa.int64()),
            "n_removed": pa.array(row_sums(gone, bundle.rows).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one. Words
    are runs of characters other than white space. Returns one row for each input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left, one space between
    them) and its SHA-256. A null text has no words; rows with equal ids are taken in
    order of their texts, those without an id last. Windows are compared by 64-bit
    fingerprints: among n different windows, about n * n / 2**65 pairs are taken for equal.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    bundled, bundles = by_id_range(rows, "doc_id", "text", BUNDLE_BYTES)
    replies = share(bundled, bundles, lambda table: np.unique(_Bundle(table, window).keys))
    return with_answers(bundled, replies, lambda table, answers: _clean(table, answers, window), SCHEMA)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen before."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
