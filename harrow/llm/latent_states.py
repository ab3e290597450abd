"""Scoring texts with a hidden Markov language model that is trained on the corpus itself.

A text is the sequence of its words, lower-cased in A-Z, and an end. Latent states emit word
classes; a word's class is given by the low bits of its hash, and the end is a class of its
own. Within its class a word is as likely as its count in the training texts says, smoothed
by half a word. So the states' parameters have a fixed size, however large the
vocabulary grows, while word counts cover the whole corpus and stay on the executors.

Training is Baum-Welch: each task sums the expected counts of its texts, Spark adds them
up by blocks of classes, and the new parameters are sent out again. The first rounds each
take another small share of the texts, the last one takes all. For training only, long
texts are cut into stretches. Scoring runs the scaled forward recursion over whole texts:
all stretches at once, the later ones from every possible state, then joined
by products of these transfer matrices, which gives the exact likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.text_arrays import LOWER, NOT_SPACE, byte_sums, find_words, pieces, range_hashes
from harrow.plans.shipping import ship_package
from harrow.plans.workspace import checkpoint_root
from harrow.sources.tables import read_table, spread

STATES = 8
CLASSES = 1 << 16
#: The share of the training texts that each round of Baum-Welch takes.
ROUNDS = [1 / 16] * 8 + [1 / 4, 1]
STRETCH = 256
PIECE_BYTES = 4 << 20
BUNDLE_BYTES = 16 << 20
#: Classes whose expected counts travel in one row.
ROW_CLASSES = 1 << 12
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Tokens(NamedTuple):
    """All tokens of a run of texts: hashes of words (0 for an end), classes, and each text's first token."""

    hashes: np.ndarray
    classes: np.ndarray
    rows: np.ndarray


class Stretches(NamedTuple):
    """Runs of at most ``STRETCH`` tokens, longest first: first token, length, text, and number within it."""

    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    numbers: np.ndarray


@dataclass
class Parameters:
    """Probabilities of the first state (of a text, and of a later stretch), of moves, and of classes by state."""

    start: np.ndarray
    later: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class LanguageModel:
    parameters: Parameters
    #: ``word`` and ``n`` for every distinct word of the training texts.
    counts: DataFrame
    #: Training words and distinct words of every class; the last class is the end of a text.
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.class_tokens.sum())


def tokens_of(column: pa.Array) -> Iterator[Tokens]:
    """The tokens of a text column, a few megabytes of text at a time."""
    for piece in pieces(column, PIECE_BYTES):
        piece = piece._replace(data=LOWER[piece.data])
        words = find_words(piece, NOT_SPACE)
        texts = len(words.rows) - 1
        rows = words.rows + np.arange(texts + 1)
        hashes = np.zeros(rows[-1], np.uint64)
        is_word = np.ones(rows[-1], bool)
        is_word[rows[1:] - 1] = False
        hashes[is_word] = range_hashes(byte_sums(piece.data), words.starts, words.ends)
        classes = np.where(is_word, (hashes & np.uint64(CLASSES - 1)).astype(np.int32), CLASSES)
        yield Tokens(hashes, classes, rows)


def cut(rows: np.ndarray) -> Stretches:
    counts = -(-np.diff(rows) // STRETCH)
    texts = np.repeat(np.arange(len(counts)), counts)
    numbers = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = rows[texts] + numbers * STRETCH
    lengths = np.minimum(rows[texts + 1] - starts, STRETCH)
    order = np.argsort(-lengths, kind="stable")
    return Stretches(starts[order], lengths[order], texts[order], numbers[order])


def _steps(runs: Stretches) -> Iterator[tuple[int, np.ndarray]]:
    """For each position within a stretch: how many have it (the first ones), and their tokens there."""
    longest = int(runs.lengths[0]) if len(runs.lengths) else 0
    active = np.searchsorted(-runs.lengths, -np.arange(longest), "left")
    for t in range(longest):
        yield int(active[t]), runs.starts[: active[t]] + t


# -- training ------------------------------------------------------------------------------------


class Expected(NamedTuple):
    start: np.ndarray
    later: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def expected_counts(p: Parameters, tokens: Tokens) -> Expected:
    """Baum-Welch's expected counts: the forward recursion, then the backward one."""
    states, runs = len(p.start), cut(tokens.rows)
    heads = runs.numbers == 0
    ahead, scales, at = [], [], []
    for t, (n, here) in enumerate(_steps(runs)):
        prior = np.where(heads[:, None], p.start, p.later) if t == 0 else ahead[-1][:n] @ p.move
        now = prior * p.emit[tokens.classes[here]]
        scale = now.sum(axis=1, keepdims=True)
        ahead.append(now / scale)
        scales.append(scale)
        at.append(here)
    held = np.zeros((len(tokens.classes), states))
    move = np.zeros((states, states))
    back = np.ones((0, states))
    for t in range(len(ahead) - 1, -1, -1):
        after = np.ones((len(ahead[t]), states))
        after[: len(back)] = back
        both = ahead[t] * after
        held[at[t]] = both
        if t:
            weighed = after * p.emit[tokens.classes[at[t]]] / scales[t]
            move += ahead[t - 1][: len(weighed)].T @ weighed
            back = weighed @ p.move.T
    first = held[runs.starts]
    emit = np.stack([np.bincount(tokens.classes, held[:, k], CLASSES + 1) for k in range(states)], axis=1)
    return Expected(first[heads].sum(axis=0), first[~heads].sum(axis=0), move * p.move, emit)


def _count_states(p: Parameters):
    """Sum the expected counts of a task's texts; they leave as rows of a bounded size."""

    def run(batches):
        total = None
        for batch in batches:
            for tokens in tokens_of(batch.column("text")):
                found = expected_counts(p, tokens)
                total = found if total is None else Expected(*[a + b for a, b in zip(total, found)])
        if total is not None:
            small = np.concatenate([total.start, total.later, total.move.ravel()])
            blocks = [small, *[total.emit[k : k + ROW_CLASSES].ravel() for k in range(0, CLASSES + 1, ROW_CLASSES)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([b.astype(np.float32).tobytes() for b in blocks], pa.binary())], ["block", "counts"]
            )

    return run


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' counts for one block of classes, one after the other."""
    total = 0.0
    for batch in batches:
        for counts in batch.column("counts"):
            total = total + np.frombuffer(counts.as_buffer(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])


def improve(p: Parameters, texts: DataFrame, frequency: np.ndarray) -> Parameters:
    """One round of Baum-Welch over all ``texts``."""
    tasks = texts.select("text").mapInArrow(_count_states(p), "block int, counts binary")
    rows = tasks.groupBy("block").applyInArrow(_add_up, "block int, counts binary").collect()
    if not rows:
        return p
    blocks = [np.frombuffer(r["counts"], np.float64) for r in sorted(rows, key=lambda r: r["block"])]
    states = len(p.start)
    start, later, move = np.split(blocks[0], [states, 2 * states])
    emit = np.concatenate(blocks[1:]).reshape(-1, states)
    # Witten-Bell: the more classes a state has met, the more it leaves to the overall frequencies.
    emit = emit + (1 + np.minimum(emit, 1).sum(axis=0)) * frequency[:, None]
    share = lambda counts: (counts + 1) / (counts + 1).sum(axis=-1, keepdims=True)
    return Parameters(share(start), share(later), share(move.reshape(states, states)), emit / emit.sum(axis=0))


def first_guess(frequency: np.ndarray, states: int, seed: int) -> Parameters:
    """States that mostly stay and differ a little, at random, in what they emit."""
    noise = np.random.default_rng(seed).normal(0, 0.5, (len(frequency), states))
    emit = frequency[:, None] * np.exp(noise)
    even = np.full(states, 1 / states)
    return Parameters(even, even, 0.05 / states + 0.95 * np.eye(states), emit / emit.sum(axis=0))


def _count_words(batches):
    for batch in batches:
        for piece in pieces(batch.column("text"), PIECE_BYTES):
            piece = piece._replace(data=LOWER[piece.data])
            starts, ends, _ = find_words(piece, NOT_SPACE)
            hashes = range_hashes(byte_sums(piece.data), starts, ends)
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    byte_ranges(piece.data, starts[first], ends[first]),
                    pa.array((keys & np.uint64(CLASSES - 1)).astype(np.int32)),
                    pa.array(n),
                ],
                ["word", "class", "n"],
            )


def byte_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as a binary column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]
    ).cast(pa.binary())


def fit(docs: DataFrame, text_col: str = "text", states: int = STATES, seed: int = 7) -> LanguageModel:
    """Learn word counts and states from all ``docs``. Null texts count as empty; no rows give an even model."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = spread(docs.select(F.col(text_col).cast("string").alias("text")))
    words = texts.mapInArrow(_count_words, "word binary, class int, n long")
    counts = words.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")).checkpoint()
    class_tokens, class_words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toLocalIterator():
        class_tokens[row["class"]], class_words[row["class"]] = row["n"], row["words"]
    class_tokens[CLASSES] = texts.count()
    class_words[CLASSES] = min(1, class_tokens[CLASSES])
    frequency = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
    parameters, taken = first_guess(frequency, states, seed), 0.0
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    for share in ROUNDS:
        part = texts if share == 1 else texts.where((place >= taken) & (place < taken + share))
        parameters = improve(parameters, part, frequency)
        taken += share
    return LanguageModel(parameters, counts.select("word", "n"), class_tokens, class_words)


# -- scoring -------------------------------------------------------------------------------------


def _run_forward(p: Parameters, tokens: Tokens, runs: Stretches, first: np.ndarray | None):
    """States after each stretch and the log of their scale, from ``first`` or from every state before it."""
    states = len(p.start)
    now = np.broadcast_to(np.eye(states) if first is None else first, (len(runs.starts), 1 if first is not None else states, states))
    now, logs = now.copy(), np.zeros(len(runs.starts))
    for t, (n, here) in enumerate(_steps(runs)):
        moved = now[:n] if t == 0 and first is not None else now[:n] @ p.move
        moved = moved * p.emit[tokens.classes[here]][:, None, :]
        scale = moved.sum(axis=(1, 2))
        now[:n] = moved / scale[:, None, None]
        logs[:n] += np.log(scale)
    return now, logs


def log_likelihoods(p: Parameters, tokens: Tokens) -> np.ndarray:
    """The natural log of each text's probability as a sequence of classes, summed over all paths of states."""
    runs = cut(tokens.rows)
    head = runs.numbers == 0
    pick = lambda chosen: Stretches(*[a[chosen] for a in runs])
    heads, tails = pick(head), pick(~head)
    state, logs = np.empty((len(tokens.rows) - 1, len(p.start))), np.empty(len(tokens.rows) - 1)
    now, scale = _run_forward(p, tokens, heads, p.start)
    state[heads.texts], logs[heads.texts] = now[:, 0], scale
    moves, scales = _run_forward(p, tokens, tails, None)
    order = np.argsort(tails.numbers, kind="stable")
    ends = np.cumsum(np.bincount(tails.numbers)) if len(order) else np.zeros(0, int)
    for a, b in zip(ends[:-1], ends[1:]):
        these = order[a:b]
        texts = tails.texts[these]
        after = np.einsum("ni,nij->nj", state[texts], moves[these])
        total = after.sum(axis=1)
        state[texts] = after / total[:, None]
        logs[texts] += scales[these] + np.log(total)
    return logs + np.log(state.sum(axis=1))


def _ask(table: pa.Table) -> pa.Table:
    """The distinct words of a bundle of texts."""
    seen, words = np.zeros(0, np.uint64), []
    for piece in pieces(table["text"], PIECE_BYTES):
        piece = piece._replace(data=LOWER[piece.data])
        starts, ends, _ = find_words(piece, NOT_SPACE)
        keys, first = np.unique(range_hashes(byte_sums(piece.data), starts, ends), return_index=True)
        new = ~np.isin(keys, seen, assume_unique=True)
        seen = np.union1d(seen, keys[new])
        words.append(byte_ranges(piece.data, starts[first[new]], ends[first[new]]))
    column = pa.chunked_array(words, pa.binary())
    return pa.table([pa.array(np.full(len(column), table["bundle"][0].as_py(), np.int32)), column], ["bundle", "word"])


def _score(model: LanguageModel):
    p, class_tokens, class_words = model.parameters, model.class_tokens, model.class_words
    total = class_tokens.sum() + 0.5 * (class_words.sum() + 1)
    # The end is the only token of its class.
    of_class = np.log10(class_tokens + 0.5 * (class_words + 1))
    ends = class_tokens[CLASSES]

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = [
            range_hashes(byte_sums(piece.data), piece.offsets[:-1], piece.offsets[1:]) for piece in pieces(answers["word"], PIECE_BYTES)
        ]
        keys = np.concatenate([*keys, np.full(1, 2**64 - 1, np.uint64)])
        counts = np.append(answers["n"].to_numpy(), 0)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        out = [np.zeros((4, 0))]
        for tokens in tokens_of(texts["text"]):
            at = np.searchsorted(keys, tokens.hashes)
            known = np.where(keys[at] == tokens.hashes, counts[at], 0)
            is_end = tokens.classes == CLASSES
            known[is_end] = ends
            logs = np.log10(known + 0.5)
            by_text = lambda values: np.add.reduceat(values, tokens.rows[:-1])
            within = np.where(is_end, 0.0, logs - of_class[tokens.classes])
            out.append(
                np.stack(
                    [
                        np.diff(tokens.rows),
                        by_text((known > 0).astype(np.int64)),
                        by_text(logs - math.log10(total)),
                        log_likelihoods(p, tokens) / math.log(10) + by_text(within),
                    ]
                )
            )
        n, known, base, score = np.concatenate(out, axis=1)
        return pa.table(
            [texts["doc_id"], pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    return run


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, by the model and by its word counts alone.

    Returns one row for each input row: ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (those that the training texts hold), ``base_score`` (every token on its own)
    and ``score``. A null text counts as empty: only its end is scored. Rows may repeat, ids
    may be missing; other columns are ignored. An empty table gives no rows.

    Texts are dealt to bundles. A bundle asks for the counts of its distinct words, so a word
    that all texts share costs one row for each bundle.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    bundles = math.ceil(size / BUNDLE_BYTES) or 1
    bundled = rows.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)).cast("int"))
    asked = bundled.groupBy("bundle").applyInArrow(_ask, "bundle int, word binary")
    answers = asked.join(model.counts, "word").select("bundle", "word", "n")
    return bundled.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(_score(model), SCORES)


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``; every fifth or so, by its id's checksum, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
