"""Mining collocations: phrases whose words occur together more often than their parts suggest.

The method is SETM (Houtsma and Swami, 1995). An occurrence relation holds a row for every
place of the corpus where a phrase of k words stands, sorted by place. Merging the relation
with itself at neighbouring places of a piece of text gives the phrases of k + 1 words.
Phrases are grouped and counted over the corpus, and a semi-join with the frequent ones
removes all others before the next merge: a longer phrase can only be frequent if
its parts are.

Relations are stored as blocks, each the sorted occurrences in a few megabytes of text of one
language, with its distinct phrases. A block merges on its own; counting and the semi-join are
Spark joins over the distinct phrases of blocks. So a phrase that a third of all texts share
costs one entry for each block. The semi-join uses short keys of the phrases, sent in compressed
runs; equal keys can only let too many through, and what is left is counted by the
phrases themselves.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.llm.exchange import decode_gaps, encode_gaps
from harrow.llm.text_arrays import LOWER, byte_sums, find_words, mix, pieces, range_hashes, word_hashes
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import join_path, new_work_dir
from harrow.sources.tables import read_table, spread

BLOCK_BYTES = 8 << 20
RELATION = "lang string, block long, places binary, groups binary, phrases binary, last_words binary, counts binary"
NAMES = ["lang", "block", "places", "groups", "phrases", "last_words", "counts"]
#: Two phrases with one key may let each other through, so the keys can be short.
KEY_BITS = 40
#: Keys that the counting of one range takes at a time, on average at most.
RANGE_KEYS = 1_000_000
KEYS = "range int, of_block long, n int, keys binary, counts binary"
LEFT = "of_block long, range int, n int, left binary"

#: Bytes that end a piece of text; no phrase goes across them.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[0x20, 0x09]] = False


@dataclass
class Relation:
    """A block of an occurrence relation: sorted places, the phrase at each, and the distinct phrases."""

    lang: str
    block: int
    places: np.ndarray
    groups: np.ndarray
    phrases: pa.Array
    last_words: pa.Array
    counts: np.ndarray

    def to_arrow(self) -> pa.RecordBatch:
        columns = [
            packed(np.diff(self.places, prepend=0)),
            packed(self.groups),
            packed_names(self.phrases),
            b"" if self.last_words is self.phrases else packed_names(self.last_words),
            packed(self.counts),
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang], pa.string()), pa.array([self.block], pa.int64()), *[pa.array([c], pa.binary()) for c in columns]], NAMES
        )


def read_relations(rows: pa.RecordBatch | pa.Table) -> Iterator[Relation]:
    for row in range(rows.num_rows):
        lang, block, places, groups, phrases, last_words, counts = (rows[name][row].as_py() for name in NAMES)
        names = unpacked_names(phrases)
        last = unpacked_names(last_words) if last_words else names
        yield Relation(lang, block, np.cumsum(unpacked(places)), unpacked(groups), names, last, unpacked(counts))


def packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, all lowest bytes first."""
    return zlib.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1).astype(np.int64)


def packed_names(names: pa.Array) -> bytes:
    """Compressed phrases, one on each line: no word holds a line end."""
    lines = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
    return zlib.compress(pc.binary_join(lines, "\n")[0].as_py().encode(), 1)


def unpacked_names(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([zlib.decompress(data).decode()]), "\n").values


def _words(batches, block_bytes=BLOCK_BYTES):
    """The relation of single words: places are consecutive within a piece and skip one between pieces."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for piece in pieces(texts, block_bytes):
                data = LOWER[piece.data]
                words = find_words(piece._replace(data=data), IN_WORD)
                if not len(words.starts):
                    continue
                # No word holds a byte that ends a piece, so one stands before it where their count grows.
                apart = np.diff(np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), words.starts), prepend=0) > 0
                apart[words.rows[words.rows < len(apart)]] = True
                places = np.arange(len(apart)) + np.cumsum(apart)
                hashes = word_hashes(data, words.starts, words.ends)
                _, first, groups, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                # Common words get small numbers, which take less room.
                order = np.argsort(-counts, kind="stable")
                number = np.empty(len(order), np.int64)
                number[order] = np.arange(len(order))
                names = _strings(data, words.starts[first[order]], words.ends[first[order]])
                yield Relation(lang, block, places, number[groups], names, names, counts[order]).to_arrow()
                block += 1


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _string_keys(values: pa.Array) -> np.ndarray:
    """A 64-bit key for every string."""
    keys = [range_hashes(byte_sums(p.data), p.offsets[:-1], p.offsets[1:]) for p in pieces(values)]
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class Merged(NamedTuple):
    """Neighbouring occurrences of a relation: their places, and the distinct pairs of phrases that meet there."""

    places: np.ndarray
    groups: np.ndarray
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray


def merge(r: Relation) -> Merged:
    """Join a relation with itself where one phrase starts a word after the other."""
    meets = np.flatnonzero(r.places[1:] == r.places[:-1] + 1)
    size = max(1, len(r.phrases))
    pairs, groups, counts = np.unique(r.groups[meets] * size + r.groups[meets + 1], return_inverse=True, return_counts=True)
    return Merged(r.places[meets], groups, pairs // size, pairs % size, counts)


def _block_keys(r: Relation, longer: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a block's distinct phrases (its own, or the next longer ones), their order, and their counts."""
    keys, counts = _string_keys(r.phrases), r.counts
    if longer:
        m = merge(r)
        keys, counts = mix(keys[m.first] * np.uint64(3) + _string_keys(r.last_words)[m.second]), m.counts
    keys = mix(keys ^ _string_keys(pa.array([r.lang]))[0]) >> np.uint64(64 - KEY_BITS)
    order = np.argsort(keys, kind="stable")
    return keys[order], order, counts[order]


def _first_key(number: int, ranges: int) -> np.uint64:
    return np.uint64(-(-(number << KEY_BITS) // ranges))


def _gap_bytes(n: int, ranges: int) -> int:
    """Whole bytes that hold most gaps between ``n`` keys of a range; what goes beyond is coded in unary."""
    return max(0, math.ceil((math.log2((1 << KEY_BITS) / ranges / n) - 1) / 8))


def _keys(longer: bool, ranges: int):
    """Every block sends each range of keys one row: its keys there as compressed gaps, and their counts.

    Ranges without a key get no row, so there are never more rows than keys.
    """

    def run(batches):
        for batch in batches:
            for r in read_relations(batch):
                keys, _, counts = _block_keys(r, longer)
                if not len(keys):
                    continue
                of = (keys * np.uint64(ranges)) >> np.uint64(KEY_BITS)
                firsts = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
                cuts = [*firsts.tolist(), len(keys)]
                spans = list(zip(cuts, cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(of[firsts].astype(np.int32)),
                        pa.array(np.full(len(spans), r.block)),
                        pa.array([b - a for a, b in spans], pa.int32()),
                        pa.array(
                            [encode_gaps(keys[a:b] - _first_key(int(of[a]), ranges), _gap_bytes(b - a, ranges)) for a, b in spans],
                            pa.binary(),
                        ),
                        pa.array([packed(counts[a:b]) for a, b in spans], pa.binary()),
                    ],
                    ["range", "of_block", "n", "keys", "counts"],
                )

    return run


def _frequent_keys(min_count: int, ranges: int):
    """Add up the counts of a range over all blocks; each block learns which of its keys are frequent, as bits."""

    def run(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_numpy()
        keys = np.concatenate([decode_gaps(k, n, _gap_bytes(n, ranges)) for k, n in zip(rows["keys"].to_pylist(), sizes.tolist())])
        counts = np.concatenate([unpacked(c) for c in rows["counts"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=keys[order[0]] + np.uint64(1)) != 0
        totals = np.add.reduceat(counts[order], np.flatnonzero(new))
        often = np.empty(len(keys), bool)
        often[order] = totals[np.cumsum(new) - 1] >= min_count
        ends = np.cumsum(sizes).tolist()
        bits = [np.packbits(often[b - n : b]).tobytes() for b, n in zip(ends, sizes.tolist())]
        return pa.table([rows["of_block"], rows["range"], rows["n"], pa.array(bits, pa.binary())], ["of_block", "range", "n", "left"])

    return run


def _semi_join(longer: bool):
    """The occurrences of the phrases that are left, and only these phrases."""

    def run(rows: pa.Table, left: pa.Table) -> pa.Table:
        out = []
        for r in read_relations(rows):
            answers = sorted(zip(left["range"].to_pylist(), left["n"].to_pylist(), left["left"].to_pylist()))
            often = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for _, n, bits in answers] or [np.zeros(0)])
            kept = np.sort(_block_keys(r, longer)[1][often.astype(bool)])
            places, groups, counts = r.places, r.groups, r.counts
            if longer:
                places, groups, first, second, counts = merge(r)
                last_words = r.last_words.take(pa.array(second[kept]))
                phrases = pc.binary_join_element_wise(r.phrases.take(pa.array(first[kept])), last_words, " ")
            else:
                phrases = last_words = r.phrases.take(pa.array(kept))
            number = np.full(len(counts), -1)
            number[kept] = np.arange(len(kept))
            groups = number[groups]
            stays = groups >= 0
            if len(kept):
                out.append(Relation(r.lang, r.block, places[stays], groups[stays], phrases, last_words, counts[kept]).to_arrow())
        nothing = Relation("", 0, np.zeros(0), np.zeros(0), pa.array([], pa.string()), pa.array([], pa.string()), np.zeros(0))
        return pa.Table.from_batches(out, nothing.to_arrow().schema)

    return run


def _counts(batches):
    """The phrases of every block and their counts."""
    for batch in batches:
        for r in read_relations(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.lang] * len(r.counts), pa.string()), r.phrases, pa.array(r.counts)], ["lang", "phrase", "n"]
            )


def _sizes(batches):
    """How many occurrences every block has."""
    for batch in batches:
        for r in read_relations(batch):
            yield pa.RecordBatch.from_arrays([pa.array([r.lang]), pa.array([len(r.places)])], ["lang", "n"])


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times in a language, and all words of each language.

    ``texts`` has ``lang`` and ``text``. Returns (lang, phrase, n_words, f) and (lang, n).
    """
    spark = texts.sparkSession
    work = new_work_dir(spark, "phrase_mining")

    def stored(relation: DataFrame, name: str) -> DataFrame:
        path = join_path(work, name)
        relation.write.parquet(path)
        return spark.read.schema(RELATION).parquet(path)

    relation = stored(texts.mapInArrow(_words, RELATION), "words")
    sizes = relation.mapInArrow(_sizes, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    # There are no more distinct phrases than words.
    ranges = math.ceil((sizes.agg(F.sum("n")).first()[0] or 0) / RANGE_KEYS) or 1
    found = []
    for length in range(1, max_words + 1):
        left = (
            relation.mapInArrow(_keys(length > 1, ranges), KEYS)
            .groupBy("range")
            .applyInArrow(_frequent_keys(min_count, ranges), LEFT)
        )
        joined = relation.groupBy("block").cogroup(left.groupBy("of_block")).applyInArrow(_semi_join(length > 1), RELATION)
        relation = stored(joined, f"occurrences-{length}")
        counted = relation.mapInArrow(_counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
        found.append(counted.where(F.col("f") >= min_count).withColumn("n_words", F.lit(length)))
    path = join_path(work, "frequent")
    reduce(DataFrame.union, found).write.parquet(path)
    return spark.read.schema("lang string, phrase string, f long, n_words int").parquet(path), sizes


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every language by how strongly their parts belong together.

    Texts are lower-cased in A-Z and split at ``.,;:!?`` and line ends into pieces, and
    those at spaces and tabs into words. A phrase of 2 to ``max_words`` words that occurs
    ``a`` times, at least ``min_count``, can be cut in two parts that occur ``l`` and ``r``
    times; it scores the integer part of 1000000 a a / (l r) at the cut where that is lowest
    (of equal ones the first). A phrase within a longer one that occurs at least
    ``contained_percent`` % as often is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``; ties go to the higher ``a``, then to the phrase first in byte order. A missing
    language counts as ``und``, a null text as empty; a repeated row counts again. Languages
    without such phrases have no rows, nor has an empty table. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    phrases, sizes = frequent_phrases(spread(texts), max_words, min_count)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    candidates = phrases.where("n_words > 1").withColumn("words", words)
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right"),
    )
    counts_of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    strength = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), exact("l") * exact("r"))
    scored = (
        cuts.join(counts_of("left", "l"), ["lang", "left"])
        .join(counts_of("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(strength.alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    # Every shorter phrase within a candidate, with the count of the most frequent candidate around it.
    inner = (
        candidates.where("n_words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
        .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase"))
        .agg(F.max("f").alias("around"))
    )
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * contained_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), F.asc("phrase"))
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
