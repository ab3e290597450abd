"""SentencePiece encoding and decoding with NumPy, for models of the BPE type.

A model's pieces lie in sorted arrays of 64-bit string hashes. The distinct words of
a batch advance together, one character a step, longest first, so that words of
equal length end together. A Viterbi step looks up every piece that may end at the
character by the hash of its substring. BPE allows exactly one of them: the longest
that its merges would leave standing beside the last piece of the shorter prefix.
Its length is stored as the back-pointer.

Merging works by rank, not by a sum of scores, so "allowed beside the previous
piece" takes the place of an added score. The ids are those of the sentencepiece
library.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from harrow.llm.text_arrays import Piece, byte_sums, mix, pieces, range_hashes
from harrow.llm.word_index import Ragged, WordIndex, for_worker
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

SPACE = "▁"
BATCH_BYTES = 2 << 20
#: Distinct units whose ids a worker keeps, about 60 bytes each.
UNITS = 1 << 20
BASE = 0x9E3779B97F4A7C15
NEVER = np.int64(1 << 40)


class PieceModel(NamedTuple):
    """The pieces of a model by id, with one more entry for characters that have none.

    ``keys`` and ``ids`` are sorted by string hash. ``left`` and ``right`` are the parts that
    BPE joins last to make a piece; ``rank`` says when it does so.
    """

    keys: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    alone: np.ndarray
    bytes_first: int
    spelled: list[bytes]


def _codes(text: str) -> np.ndarray:
    return mix(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))


def _text_hash(text: str) -> int:
    total = 0
    for code in _codes(text).tolist():
        total = (total * BASE + code) % 2**64
    return total


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that BPE joins last when it builds ``piece``; None if it never does."""
    parts = list(piece)
    while len(parts) > 1:
        ranked = [(rank.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
        best, k = min(ranked)
        if best == NEVER:
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return None


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file of the BPE type with byte fallback and no text normalisation."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
        raise ValueError("only BPE models with byte fallback are supported")
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that leave texts as they are are supported")
    normal = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == 1}
    is_byte = [p.type == 6 for p in proto.pieces]
    order = {s: k for k, s in enumerate(sorted({-proto.pieces[i].score for i in normal.values()}))}
    ranks = {text: order[-proto.pieces[i].score] for text, i in normal.items()}
    n = len(proto.pieces)
    hashes, lengths = np.zeros(n + 1, np.uint64), np.ones(n + 1, np.int64)
    rank, left, right = np.full(n + 1, -1), np.full(n + 1, n), np.full(n + 1, n)
    hashes[n] = 0xA0761D6478BD642F
    built, pairs = [], set()
    for text, k in normal.items():
        hashes[k], lengths[k] = _text_hash(text), len(text)
        if len(text) > 1:
            parts = _last_merge(text, ranks)
            if parts is None:
                continue
            rank[k] = ranks[text]
            left[k], right[k] = (normal.get(p, n) for p in parts)
            pairs.update(zip(text, text[1:]))
        built.append(k)
    built = np.array(built)
    by_hash = built[np.argsort(hashes[built])]
    joined = {c for pair in pairs for c in pair}
    alone = np.array([chr(c) not in joined and c != 0x20 for c in range(128)] + [False] * 128)
    spelled = [
        bytes([int(p.piece[1:-1], 16)]) if b else p.piece.replace(SPACE, " ").encode() if p.type == 1 else b""
        for p, b in zip(proto.pieces, is_byte)
    ]
    pair_keys = np.sort(np.array([_text_hash(a + b) for a, b in pairs], np.uint64))
    return PieceModel(
        hashes[by_hash], by_hash, hashes, lengths, rank, left, right, pair_keys, alone, is_byte.index(True), spelled
    )


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1, *[BASE] * n], np.uint64))


class Encoder:
    """Piece ids of whole texts."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = int(model.lengths.max())
        self.powers = _powers(2 * self.longest + 1)
        self.index = WordIndex(self._learn, UNITS, keep=lambda numbers: self.ids.keep(numbers))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these string hashes; -1 where there is none."""
        at = np.minimum(np.searchsorted(self.model.keys, keys), len(self.model.keys) - 1)
        return np.where(self.model.keys[at] == keys, self.model.ids[at], -1)

    def _beside(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether BPE leaves piece ``y`` standing to the right of piece ``x``.

        Takes the merges that made both back, latest first. If the parts that touch
        could have merged with each other before that, BPE would have done so.
        """
        m = self.model
        good = np.ones(len(x), bool)
        live, limit, from_right = np.arange(len(x)), np.full(len(x), NEVER), np.zeros(len(x), bool)
        while len(live):
            across = self._find(m.hashes[x] * self.powers[m.lengths[y]] + m.hashes[y])
            when = np.where(across >= 0, m.rank[across], NEVER)
            # At equal rank the pair further left merges first.
            clash = (when < limit) | ((when == limit) & from_right & (when < NEVER))
            good[live[clash]] = False
            on = ~clash & ((m.rank[x] >= 0) | (m.rank[y] >= 0))
            live, x, y = live[on], x[on], y[on]
            from_right = m.rank[y] >= m.rank[x]
            limit = np.maximum(m.rank[x], m.rank[y])
            x, y = np.where(from_right, x, m.right[x]), np.where(from_right, m.left[y], y)
        return good

    def _learn(self, words: list[bytes], fresh: bool) -> None:
        if fresh:
            self.ids = Ragged(np.int32)
        if not words:
            return
        texts = [w.decode("utf-8").replace(" ", SPACE) for w in words]
        text = "".join(texts)
        codes = _codes(text)
        ends = np.cumsum([len(t) for t in texts])
        n = len(codes)
        # sums[j] - sums[i] * BASE ** (j - i) is the hash of characters i to j.
        up = _powers(n)
        down = np.multiply.accumulate(np.array([1, *[pow(BASE, -1, 2**64)] * n], np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * down[1:]) * up[1:]])
        # No merge crosses a pair of characters that no piece holds.
        pair = codes[:-1] * np.uint64(BASE) + codes[1:]
        at = np.minimum(np.searchsorted(self.model.pairs, pair), len(self.model.pairs) - 1)
        first = np.ones(n, bool)
        first[1:] = self.model.pairs[at] != pair
        first[np.concatenate([[0], ends[:-1]])] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(starts, append=n)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        last, back = np.full(n + 1, len(self.model.hashes) - 1), np.ones(n + 1, np.int64)
        for step in range(1, int(lengths[0]) + 1):
            open_ends = starts[: np.searchsorted(-lengths, -step, "right")] + step
            for size in range(min(step, self.longest), 0, -1):
                found = self._find(sums[open_ends] - sums[open_ends - size] * self.powers[size])
                chosen = found >= 0
                if size == 1:
                    found, chosen = np.where(chosen, found, len(self.model.hashes) - 1), np.ones(len(found), bool)
                elif size < step:
                    some = np.flatnonzero(chosen)
                    chosen[some] = self._beside(last[open_ends[some] - size], found[some])
                last[open_ends[chosen]], back[open_ends[chosen]] = found[chosen], size
                open_ends = open_ends[~chosen]
                if not len(open_ends):
                    break
        used = np.zeros(n + 1, bool)
        here = starts + lengths
        while len(here):
            used[here] = True
            here = here - back[here]
            going = here > starts
            here, starts = here[going], starts[going]
        at = np.flatnonzero(used)
        ids, counts = last[at], np.ones(len(at), np.int64)
        unknown = np.flatnonzero(ids == len(self.model.hashes) - 1)
        if len(unknown):
            raw = [text[k - 1].encode() for k in at[unknown].tolist()]
            counts[unknown] = [len(r) for r in raw]
            ids = np.repeat(ids, counts)
            ids[ids == len(self.model.hashes) - 1] = np.frombuffer(b"".join(raw), np.uint8).astype(int) + self.model.bytes_first
        word = np.searchsorted(ends, at - 1, "right")
        self.ids.append(ids, np.bincount(word, counts, len(words)).astype(np.int64))

    def _units(self, piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts with a space in front, cut before every run of spaces and around characters that never merge."""
        filled = np.diff(piece.offsets) > 0
        data = np.insert(piece.data, piece.offsets[:-1][filled], 0x20)
        offsets = piece.offsets + np.concatenate([[0], np.cumsum(filled)])
        space, alone = data == 0x20, self.model.alone[data]
        cut = alone.copy()
        cut[1:] |= (space[1:] & ~space[:-1]) | alone[:-1]
        # A literal sign for a space may merge with the spaces after it.
        cut[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def __call__(self, texts: pa.Array):
        """For each run of texts, all their ids and where each text's ids start (and the end)."""
        for piece in pieces(texts, BATCH_BYTES):
            data, starts, ends, rows = self._units(piece)
            if not len(starts):
                yield self.ids.values[:0], np.zeros(len(rows), np.int64)
                continue
            numbers = self.index.find(data, starts, ends, range_hashes(byte_sums(data), starts, ends))
            ids, at = self.ids.take(numbers)
            yield ids, at[rows]


class Speller:
    """The texts that lists of piece ids spell, without the space that encoding puts in front."""

    def __init__(self, spelled: list[bytes]):
        self.pieces = Ragged(np.uint8)
        self.pieces.append(np.frombuffer(b"".join(spelled), np.uint8), np.array([len(s) for s in spelled]))

    def __call__(self, ids: np.ndarray, rows: np.ndarray) -> list[str]:
        data, at = self.pieces.take(ids.astype(np.int64))
        text, at = data.tobytes(), at[rows.astype(np.int64)].tolist()
        return [text[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", check: bool = False) -> DataFrame:
    """Add ``piece_ids``, the ids of every text's pieces; none for an empty or null text.

    With ``check``, the ids are decoded again in the same task, and ``exact`` tells whether they spell the
    text. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = docs.drop("piece_ids", *(["exact"] if check else []))
    key = uuid.uuid4().hex

    def run(batches):
        encoder, spell = for_worker(key, lambda: (Encoder(shared.value), Speller(shared.value.spelled)))
        for batch in batches:
            done = 0
            for ids, at in encoder(batch.column(text_col)):
                part = batch.slice(done, len(at) - 1)
                done += len(at) - 1
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                more = [lists]
                if check:
                    texts = part.column(text_col).to_pylist()
                    more.append(pa.array([(a or "") == b for a, b in zip(texts, spell(ids, at))], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns, *more], [*batch.schema.names, *(f.name for f in added)])

    added = [StructField("piece_ids", ArrayType(IntegerType())), *([StructField("exact", BooleanType())] if check else [])]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "piece_ids", to_col: str = "decoded") -> DataFrame:
    """Add the text that each list of ids spells, without the space that encoding puts in front.

    A null list gives an empty text; bytes that are no valid UTF-8 become replacement
    characters. A column named ``to_col`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model.spelled)
    kept = docs.drop(to_col)

    def run(batches):
        spell = Speller(shared.value)
        for batch in batches:
            column = batch.column(ids_col)
            texts = []
            for first in range(0, len(column), 500):
                lists = column.slice(first, 500)
                rows = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                texts += spell(lists.flatten().to_numpy(zero_copy_only=False), rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to_col])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(to_col, StringType())]))


def piece_codec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")
    return decode(encoded, model)
