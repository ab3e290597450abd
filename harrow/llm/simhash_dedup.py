"""Near-duplicate documents by SimHash, joined with themselves in a binary trie.

A document's fingerprint has a bit set where more than half of its word shingles
have it set in their XXH64. Two fingerprints are linked when they differ in few
bits. With at most ``max_bits`` differing bits, one of ``max_bits + 1`` blocks of the
fingerprint is equal; each block in turn is put first and its values are dealt to
tasks. There the fingerprints form a binary trie, which is walked in pairs of
nodes: both step down one bit at a time, differing bits add up, and a pair is
dropped as soon as they exceed the budget or all its leaves are connected already.
A large cluster therefore costs its links, not its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.components import connected_components
from harrow.llm.text_arrays import LOWER, NOT_SPACE, find_words, pieces, spaced
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import checkpoint_root
from harrow.sources.tables import read_table

TASK_FINGERPRINTS = 100_000
PAIRS_AT_ONCE = 1 << 16


def fingerprints(column: pa.Array, shingle_words: int, seed: int = 42) -> np.ndarray:
    """The SimHash of every text: unsigned 64-bit, zero where there is no word."""
    out = []
    for piece in pieces(column):
        words = find_words(piece, NOT_SPACE)
        text, at = spaced(LOWER[piece.data], words.starts, words.ends)
        counts = np.diff(words.rows)
        shingles = np.where(counts > 0, np.maximum(1, counts - shingle_words + 1), 0)
        rows = np.repeat(np.arange(len(counts)), shingles)
        first = np.arange(len(rows)) + np.repeat(words.rows[:-1] - (np.cumsum(shingles) - shingles), shingles)
        last = np.minimum(first + shingle_words, words.rows[1:][rows])
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(text[a:b], seed) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist())), np.uint64, len(rows)
        )
        found = np.zeros(len(counts), np.uint64)
        some = np.flatnonzero(shingles)
        if len(some):
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            set_bits = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int32)
            most = set_bits * 2 > shingles[some, None]
            found[some] = np.packbits(most, axis=1).view(">u8").reshape(-1)
        out.append(found)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of each linked pair; a class is labelled by its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def trie_classes(keys: np.ndarray, equal_bits: int, max_bits: int) -> np.ndarray:
    """Classes of sorted distinct 64-bit keys that are linked within subtries of equal leading bits.

    Returns for each key the index of the smallest key of its class. Keys are linked
    if their first ``equal_bits`` bits are equal and at most ``max_bits`` others differ.
    """
    n = len(keys)
    labels = np.arange(n)
    if n < 2:
        return labels
    bits = np.unpackbits(keys.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((65, n + 1), np.int32)
    np.cumsum(bits.T, axis=1, dtype=np.int32, out=ones[:64, 1:])
    tops = keys >> np.uint64(64 - equal_bits)
    cuts = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1], [True]]))
    wide = np.diff(cuts) > 1
    low, high = cuts[:-1][wide], cuts[1:][wide]
    # A pair of nodes: two ranges of keys, the next bit to look at, and the bits that differ so far.
    stack = [np.stack([low, high, low, high, np.full(len(low), equal_bits), np.zeros(len(low), int)])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack.append(pairs[:, :-PAIRS_AT_ONCE])
            pairs = pairs[:, -PAIRS_AT_ONCE:]
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, b, c, d, depth, differing = pairs
        one_class = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (labels[a] == labels[c])
        a, b, c, d, depth, differing = pairs[:, ~one_class]
        leaves = (b - a == 1) & (d - c == 1)
        if leaves.any():
            x, y = a[leaves], c[leaves]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
            labels = _merge(labels, x[near], y[near])
            a, b, c, d, depth, differing = (v[~leaves] for v in (a, b, c, d, depth, differing))
        if not len(a):
            continue
        split_ab = b - (ones[depth, b] - ones[depth, a])
        split_cd = d - (ones[depth, d] - ones[depth, c])
        own = a == c
        crossed = [
            (a, split_ab, split_cd, d, differing + 1, np.ones(len(a), bool)),
            (split_ab, b, c, split_cd, differing + 1, ~own),
        ]
        straight = [
            (a, split_ab, c, split_cd, differing, np.ones(len(a), bool)),
            (split_ab, b, split_cd, d, differing, np.ones(len(a), bool)),
        ]
        # Pairs pushed last are walked first: those that agree in most bits connect the most.
        for children in (crossed, straight):
            made = []
            for e, f, g, h, far, wanted in children:
                alive = wanted & (f > e) & (h > g) & (far <= max_bits) & ~((e == g) & (f - e == 1))
                made.append(np.stack([e, f, g, h, depth + 1, far])[:, alive])
            made = np.concatenate(made, axis=1)
            if made.shape[1]:
                stack.append(made)
    return labels


def _rotate(keys: np.ndarray, by: int) -> np.ndarray:
    by %= 64
    return keys if not by else (keys << np.uint64(by)) | (keys >> np.uint64(64 - by))


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has each fingerprint once, as the signed long ``fingerprint``. One
    link leads from each fingerprint to the first of its class in every subtrie.
    """
    edges = [k * 64 // (max_bits + 1) for k in range(max_bits + 2)]
    tasks = max(1, math.ceil(distinct.count() / TASK_FINGERPRINTS))
    block = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("turn"),
                    F.pmod(
                        F.xxhash64(F.shiftrightunsigned(F.shiftleft("fingerprint", a), 64 - (b - a))), F.lit(tasks)
                    ).alias("task"),
                )
                for k, (a, b) in enumerate(zip(edges, edges[1:]))
            ]
        )
    )

    def join(table: pa.Table) -> pa.Table:
        turn = table["turn"][0].as_py()
        keys = np.sort(_rotate(table["fingerprint"].to_numpy().view(np.uint64), edges[turn]))
        first = trie_classes(keys, edges[turn + 1] - edges[turn], max_bits)
        linked = np.flatnonzero(first != np.arange(len(keys)))
        back = lambda at: pa.array(_rotate(keys[at], 64 - edges[turn]).view(np.int64))
        return pa.table({"a": back(linked), "b": back(first[linked])})

    dealt = distinct.select("fingerprint", block.alias("block")).select("fingerprint", "block.*")
    return dealt.groupBy("turn", "task").applyInArrow(join, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every document and group those that a chain of near fingerprints connects.

    Words are runs of characters other than white space, with A-Z in lower case; a
    text with fewer than ``shingle_words`` words is one shingle, and one without words
    (or null) has fingerprint zero and is linked like any other. Returns one row for
    each input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in its group (null only if the group has no id). Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)

    def hashed(batches):
        for batch in batches:
            found = fingerprints(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    prints = rows.mapInArrow(hashed, "doc_id long, fingerprint long").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(near_fingerprints(distinct, max_bits))
    labelled = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
