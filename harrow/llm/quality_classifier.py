"""Text quality scores from supervised subword embeddings.

Every word and every run of three to five characters of a word has a learned
vector, found by hash; so has the event that a word repeats the one before it. A text
is the average of its vectors; a softmax layer over that average gives the chance of
the good class. Vectors and layer are trained
together by stochastic gradient descent in NumPy on a bounded sample.

To score, each vector is first projected on the difference of the two outputs. A
distinct word then adds one number, so scoring is a lookup and an average.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from harrow.llm.text_arrays import NOT_SPACE, byte_sums, chain, find_words, mix, pieces, range_hashes
from harrow.llm.word_index import Ragged, WordIndex, for_worker, row_sums
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

BUCKETS = 1 << 18
WIDTH = 16
SIZES = (3, 4, 5)
_WORD = np.uint64(0x5851F42D4C957F2D)

#: Bucket of a repeated word, and how many features it counts as: about those of one word.
REPEATED, REPEATED_COUNT = BUCKETS, 16


class Classifier(NamedTuple):
    """What each hashed feature adds to the log-odds of the good class, and the constant."""

    weights: np.ndarray
    bias: float


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character n-grams (with a mark on either side), and how many."""
    text = "".join(f"\x02{w.decode('utf-8', 'replace')}\x03" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    word = np.cumsum(codes == 2) - 1
    ends = np.append(starts[1:], len(codes))
    left = ends[word] - np.arange(len(codes))
    keys = mix(codes + np.uint64(1))
    raw = np.frombuffer(b"".join(words), np.uint8)
    cuts = np.cumsum([0, *map(len, words)])
    found, owner = [range_hashes(byte_sums(raw), cuts[:-1], cuts[1:]) ^ _WORD], [np.arange(len(words))]
    for size in SIZES:
        at = np.flatnonzero(left >= size)
        if len(at):
            found.append(mix(chain(keys, size)[at] + np.uint64(size)))
            owner.append(word[at])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)[order], np.bincount(owner, minlength=len(words))


def repeats(numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many words of each row are the same as the word before them."""
    same = np.zeros(len(numbers), np.int64)
    same[1:] = numbers[1:] == numbers[:-1]
    same[rows[:-1][rows[:-1] < len(numbers)]] = 0
    return row_sums(same, rows).astype(np.int64)


class _Features:
    """The feature buckets of whole texts."""

    def __init__(self):
        self.index = WordIndex(self._learn)

    def _learn(self, words: list[bytes], fresh: bool) -> None:
        if fresh:
            self.known = Ragged(np.int32)
        if words:
            self.known.append(*word_features(words))

    def __call__(self, texts: pa.Array):
        for piece in pieces(texts):
            words = find_words(piece, NOT_SPACE)
            hashes = range_hashes(byte_sums(piece.data), words.starts, words.ends)
            numbers = self.index.find(piece.data, words.starts, words.ends, hashes)
            buckets, at = self.known.take(numbers)
            for a, b, n in zip(at[words.rows[:-1]], at[words.rows[1:]], repeats(numbers, words.rows)):
                found, counts = np.unique(buckets[a:b], return_counts=True)
                if n:
                    found, counts = np.append(found, REPEATED), np.append(counts, n * REPEATED_COUNT)
                yield found, counts


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 5, rate: float = 0.1, seed: int = 7) -> Classifier:
    """Learn vectors and output layer; both classes have the same total weight."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS + 1, WIDTH)).astype(np.float32)
    outputs, bias = np.zeros((2, WIDTH), np.float32), np.zeros(2, np.float32)
    rows = [(f, (n / max(1, n.sum())).astype(np.float32)) for f, n in _Features()(texts)]
    weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    steps = epochs * len(rows)
    for step, k in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)]) if rows else []):
        features, share = rows[k]
        mean = share @ vectors[features]
        logits = outputs @ mean + bias
        chance = np.exp(logits - logits.max())
        error = chance / chance.sum()
        error[labels[k]] -= 1
        error *= rate * (1 - step / steps) * min(2.0, weight[labels[k]])
        back = error @ outputs
        outputs -= np.outer(error, mean)
        bias -= 0.1 * error
        # A text's share of a feature is small, so vectors take steps as large as their text is long.
        vectors[features] -= np.outer(share * min(len(features), 100), back)
    return Classifier((vectors @ (outputs[1] - outputs[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> Classifier:
    """Train on the texts of ``docs`` (``id``, ``text``) that ``labels`` (``id``, ``label`` 0 or 1) covers.

    At most ``sample_rows`` labels are used, those whose ids have the smallest hashes; of
    several labels for an id, the highest. They are chosen before the texts are read,
    so only the sample's texts move, to the driver. Null ids, texts and labels are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.where("label in (0, 1) and id is not null").groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = docs.select("id", "text").where("text is not null").join(F.broadcast(chosen), "id")
    sample = sample.toPandas().sort_values(["id", "text"])
    return train(pa.array(sample["text"], pa.string()), sample["label"].to_numpy(np.int64))


class _Scores:
    """The log-odds of the good class for whole texts."""

    def __init__(self, model: Classifier):
        self.model = model
        self.index = WordIndex(self._learn)

    def _learn(self, words: list[bytes], fresh: bool) -> None:
        if fresh:
            self.sums = np.zeros((0, 2))
        if words:
            buckets, counts = word_features(words)
            cuts = np.concatenate([[0], np.cumsum(counts)])
            new = np.column_stack([row_sums(self.model.weights[buckets], cuts), counts])
            self.sums = np.concatenate([self.sums, new])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        total = [np.zeros((0, 2))]
        for piece in pieces(texts):
            words = find_words(piece, NOT_SPACE)
            hashes = range_hashes(byte_sums(piece.data), words.starts, words.ends)
            numbers = self.index.find(piece.data, words.starts, words.ends, hashes)
            again = repeats(numbers, words.rows)[:, None] * REPEATED_COUNT
            total.append(row_sums(self.sums[numbers], words.rows) + again * [self.model.weights[REPEATED], 1])
        total = np.concatenate(total)
        return total[:, 0] / np.maximum(total[:, 1], 1) + self.model.bias


def score_quality(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance of the good class, to every row.

    A text without words, or null, gets the score of the constant alone. A column
    ``score`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("score")

    key = uuid.uuid4().hex

    def predict(batches):
        scores = for_worker(key, lambda: _Scores(shared.value))
        for batch in batches:
            odds = scores(batch.column(text_col))
            score = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return kept.mapInArrow(predict, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of 1 modulo 3 (or no id) are held out of the learning.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    rename = {"doc_id": "id"}
    model = fit(docs.withColumnsRenamed(rename), labels.where(~held_out).withColumnsRenamed(rename))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
