"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of the characters of its words, from one up to ``ORDER``
characters, with a space on either side of a word. The n-grams of all languages
share sorted arrays of 64-bit hashes; beside them lie the discounted probabilities,
and for each context the weight of the shorter one. A text gets the language whose
model has the lowest cross-entropy per character. A text much further from its
language than nearly all texts that the models were calibrated on is rejected.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harrow.llm.text_arrays import LOWER, byte_sums, chain, find_words, mix, pieces, range_hashes
from harrow.llm.word_index import WordIndex, for_worker, row_sums
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.75
UNSEEN = 1e-4
#: Characters over which evidence adds up; texts beyond are as certain as texts of this length.
EVIDENCE_CHARACTERS = 200
#: Natural-log units a character above the usual that are never a reason to reject a text.
LEAST_LIMIT = 1.0
#: The share of held-out texts that set a limit; those further away may be labelled wrongly.
TRUSTED_SHARE = 0.95
#: With fewer held-out texts than this, one wrong label could set a language's limit.
FEWEST_HELD_OUT = 20

#: How many times the sample of a language is ranked to choose it, however many rows the language has.
RANKED_SURPLUS = 2

#: Flags of ASCII letters and all non-ASCII bytes.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Model(NamedTuple):
    """For each order: n-gram hashes with a probability by language, context hashes with a weight by language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    usual: np.ndarray
    limits: np.ndarray


class Spelled(NamedTuple):
    """Characters of padded words in one array, and for each the place in its word and its word's number."""

    keys: np.ndarray
    place: np.ndarray
    word: np.ndarray


def _spell(words: list[str]) -> Spelled:
    text = "".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass")
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    firsts = np.cumsum(lengths) - lengths
    codes = np.frombuffer(text, "<u4").astype(np.uint64)
    place = np.arange(len(codes)) - np.repeat(firsts, lengths)
    return Spelled(mix(codes + np.uint64(1)), place, np.repeat(np.arange(len(words)), lengths))


def _grams(spelled: Spelled, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last characters that have an n-gram of this order in their word, its hash, and its context's hash."""
    at = np.flatnonzero(spelled.place >= max(1, order - 1))
    grams = chain(spelled.keys, order)[at - order + 1]
    contexts = chain(spelled.keys, order - 1)[at - order + 1] if order > 1 else np.zeros(len(at), np.uint64)
    return at, grams, contexts


def _estimate(words: list[str], counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Kneser-Ney estimates of one language: for each order n-grams, probabilities, contexts and weights."""
    spelled, out = _spell(words), []
    for order in range(1, ORDER + 1):
        at, grams, contexts = _grams(spelled, order)
        weight = counts[spelled.word[at]].astype(float)
        if order < ORDER:
            # A shorter n-gram counts once for each character seen before it; at the start of a word there is none.
            ends, wider, _ = _grams(spelled, order + 1)
            first = np.zeros(len(spelled.keys), bool)
            first[ends[np.unique(wider, return_index=True)[1]]] = True
            weight = np.where(spelled.place[at] == order - 1, weight, first[at])
        keys, firsts, inverse = np.unique(grams, return_index=True, return_inverse=True)
        count = np.bincount(inverse, weight, len(keys))
        heads, head = np.unique(contexts[firsts], return_inverse=True)
        total = np.maximum(np.bincount(head, count, len(heads)), 1e-9)
        kinds = np.bincount(head, count > 0, len(heads))
        share = np.maximum(count - DISCOUNT, 0) / total[head]
        left = 1 - np.bincount(head, share, len(heads))
        out.append((keys, share, heads, np.where(kinds > 0, left, 1.0)))
    return out


def _together(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, np.float32)
    for column, (own, value) in enumerate(parts):
        values[np.searchsorted(keys, own), column] = value
    return keys, values


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    known, values = table
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where((known[at] == keys)[:, None], values[at], np.float32(missing))


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """Minus the log-probability of each word's characters, by language."""
    spelled = _spell(words)
    p = np.full((len(spelled.keys), len(model.languages)), UNSEEN, np.float32)
    for order in range(1, ORDER + 1):
        at, grams, contexts = _grams(spelled, order)
        p[at] = _look_up(model.grams[order - 1], grams, 0) + _look_up(model.contexts[order - 1], contexts, 1) * p[at]
    bits = -np.log(np.maximum(p, 1e-12))
    bits[spelled.place == 0] = 0
    ends = np.flatnonzero(np.diff(spelled.word, append=len(words)))
    return row_sums(bits, np.concatenate([[0], ends + 1]))


class Scorer:
    """Cross-entropy per character of whole texts under every language's model."""

    def __init__(self, model: Model):
        self.model = model
        self.index = WordIndex(self._learn)

    def _learn(self, words: list[bytes], fresh: bool) -> None:
        if fresh:
            self.scores = np.zeros((0, len(self.model.languages) + 2))
        if words:
            spelled = [w.decode("utf-8", "replace").lower() for w in words]
            letters = np.array([any(map(str.isalpha, w)) for w in spelled], float)
            sizes = np.array([len(w) + 1.0 for w in spelled])
            new = np.column_stack([word_scores(self.model, spelled), sizes, letters])
            self.scores = np.concatenate([self.scores, new])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropies (texts by languages), characters scored, and whether there is a letter."""
        sums = [np.zeros((0, len(self.model.languages) + 2))]
        for piece in pieces(column):
            data = LOWER[piece.data]
            words = find_words(piece, LETTERS)
            hashes = range_hashes(byte_sums(data), words.starts, words.ends)
            numbers = self.index.find(data, words.starts, words.ends, hashes)
            sums.append(row_sums(self.scores[numbers], words.rows))
        sums = np.concatenate(sums)
        size = sums[:, -2]
        return sums[:, :-2] / np.maximum(size, 1)[:, None], size, sums[:, -1] > 0.5


def _word_counts(batches):
    """Counts of the words of each language in the batches of a sample."""
    for batch in batches:
        table = pa.table({"lang": batch.column("lang"), "text": batch.column("text")})
        for lang in table["lang"].unique():
            for piece in pieces(table.filter(pc.equal(table["lang"], lang))["text"]):
                words = find_words(piece, LETTERS)
                data = LOWER[piece.data]
                hashes = range_hashes(byte_sums(data), words.starts, words.ends)
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                text = data.tobytes()
                found = [text[a:b].decode("utf-8", "replace").lower() for a, b in zip(words.starts[first], words.ends[first])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found, pa.string()), pa.array(counts)],
                    ["lang", "word", "n"],
                )


def fit(
    labelled: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Model:
    """Learn the language models from rows with a text and a language.

    At most ``per_language`` texts of each language are used, those whose ids have
    the smallest hashes; a fifth of them set the limits for rejection. The words of
    this bounded sample are counted by Spark and the counts come to the driver. Without
    such rows the model knows no language and rejects only texts without a letter.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    # A row without an id is known by its text.
    id_of = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.xxhash64(text_col)))
    rows = labelled.select(id_of.alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    ids = rows.select("id", "lang").distinct()
    sizes = ids.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    # Hashes are spread evenly, so the smallest ones lie in the lowest part of their range. Only that part is ranked.
    height = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    low = ids.join(F.broadcast(sizes), "lang").where(height * F.col("size") <= RANKED_SURPLUS * per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = low.select("id", "lang", F.row_number().over(order).alias("rank")).where(F.col("rank") <= per_language)
    sample = rows.join(F.broadcast(chosen), ["id", "lang"])
    counted = (
        sample.where("rank % 5 != 0")
        .select("lang", "text")
        .mapInArrow(_word_counts, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values(["lang", "word"])
    )
    parts, languages = [], []
    for lang, own in counted.groupby("lang"):
        languages.append(lang)
        parts.append(_estimate(own["word"].tolist(), own["n"].to_numpy()))
    if not languages:
        nothing = [(np.zeros(1, np.uint64), np.zeros((1, 1), np.float32))] * ORDER
        return Model(["und"], nothing, nothing, np.zeros(1), np.full(1, np.inf))
    grams = [_together([(p[k][0], p[k][1]) for p in parts], 0) for k in range(ORDER)]
    contexts = [_together([(p[k][2], p[k][3]) for p in parts], 1) for k in range(ORDER)]
    model = Model(languages, grams, contexts, np.zeros(len(languages)), np.full(len(languages), np.inf))
    shared = spark.sparkContext.broadcast(model)

    key = uuid.uuid4().hex

    def measure(batches):
        score = for_worker(key, lambda: Scorer(shared.value))
        for batch in batches:
            entropy, size, letter = score(batch.column("text"))
            own = np.array([languages.index(x) if x in languages else 0 for x in batch.column("lang").to_pylist()], int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(entropy[np.arange(len(own)), own]), pa.array(size), pa.array(letter)],
                ["lang", "entropy", "size", "letter"],
            )

    held = (
        sample.where("rank % 5 = 0")
        .select("lang", "text")
        .mapInArrow(measure, "lang string, entropy double, size double, letter boolean")
        .where("letter")
        .toPandas()
    )
    return Model(languages, grams, contexts, *calibrate(languages, held))


def calibrate(languages: list[str], held: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The usual cross-entropy of each language and how far above it a text may lie.

    ``held`` has the ``lang``, ``entropy`` and ``size`` of held-out texts. Languages with few
    of them share a limit from those of all languages, and one with none also takes the
    middle of the others' usual values. Without any held-out text there is no limit.
    """
    if held.empty:
        return np.zeros(len(languages)), np.full(len(languages), np.inf)
    medians = held.groupby("lang")["entropy"].median()
    above = _excess(held["entropy"] - held["lang"].map(medians), held["size"])
    limit = lambda excess: max(LEAST_LIMIT, 2 * np.quantile(excess, TRUSTED_SHARE, method="lower"))
    own = {lang: limit(excess) for lang, excess in above.groupby(held["lang"]) if len(excess) >= FEWEST_HELD_OUT}
    usual = np.array([medians.get(lang, medians.median()) for lang in languages])
    return usual, np.array([own.get(lang, limit(above)) for lang in languages])


def _excess(above, size):
    """How far a text's cross-entropy lies above the usual one, with less weight on short texts."""
    return above * np.sqrt(np.minimum(size, EVIDENCE_CHARACTERS) / EVIDENCE_CHARACTERS)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row.

    ``lang_pred`` is the language with the lowest cross-entropy, ``und`` for a text that
    is null or has no letter. ``score`` is the chance of that language against the
    others, 0 for ``und``. ``rejected`` marks ``und`` and texts unlike any learned
    language. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    added = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    kept = docs.drop(*added)
    key = uuid.uuid4().hex

    def predict(batches):
        score = for_worker(key, lambda: Scorer(shared.value))
        names = np.array([*model_languages, "und"], object)
        for batch in batches:
            entropy, size, letter = score(batch.column(text_col))
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(best)), best]
            weight = np.minimum(size, EVIDENCE_CHARACTERS)[:, None]
            chance = 1 / np.exp(-(entropy - lowest[:, None]) * weight).sum(axis=1)
            far = _excess(lowest - shared.value.usual[best], size) > shared.value.limits[best]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(names[np.where(letter, best, -1)].tolist(), pa.string()),
                    pa.array(np.where(letter & (names[best] != "und"), chance, 0.0)),
                    pa.array(far | ~letter),
                ],
                [*batch.schema.names, *added],
            )

    model_languages = model.languages
    more = StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    schema = StructType([*kept.schema.fields, *more.fields])
    return kept.mapInArrow(predict, schema)


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 of 2 modulo 4 (or no id) are held out of the learning.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = fit(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
