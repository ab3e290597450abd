"""Licence recognition by sentences and rules.

Known licence texts are cut into sentences, each with a number; a rule is a licence
and the numbers of its sentences in order. A text is read as the sequence of known
sentences in it, whatever their case, punctuation and line breaks. Rules are tried
from the longest to the shortest, and a sentence counts for one rule only: the notice
of a three-clause licence is not the two-clause one as well. The licences on a line
``SPDX-License-Identifier:`` are read from its expression, whichever they are.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from harrow.llm.licence_texts import DECLARATIONS, NAMES, RENAMED, TEXTS
from harrow.llm.text_arrays import ALPHANUMERIC, LOWER, NOT_SPACE, Piece, Words, byte_sums, chain, find_words, pieces, range_hashes
from harrow.plans.shipping import ship_package
from harrow.sources.tables import read_table

ADDED = "licences array<string>, n_licence_sentences int, n_unclaimed int"
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".!?;:"]] = True

TAG = b"spdx-license-identifier:"
#: Numbers from here on stand for identifiers on SPDX lines, not for known sentences.
FIRST_TAG = 1 << 32
_NAME = rb"(?>[\w.:-]*\w)\+?+"
_EXCEPTION = rb"(?:[ \t]++with[ \t]++" + _NAME + rb")?+"
_TERM = rb"(?:\([ \t]*+)*+" + _NAME + _EXCEPTION + rb"(?:[ \t]*+\))*+"
EXPRESSION = re.compile(rb"[ \t]*+(" + _TERM + rb"(?:[ \t]++(?:and|or)[ \t]++" + _TERM + rb")*+)([^\r\n]*+)", re.I)
IDENTIFIER = re.compile(rb"(?<![\w.:-])(?!(?:and|or)(?![\w.:-]))(" + _NAME + rb")" + _EXCEPTION, re.I)
#: Identifiers as SPDX spells them, by their lower case.
SPELLED = {name.lower(): name for name in [*NAMES, *(name for name, _ in TEXTS)]} | RENAMED


class Rules(NamedTuple):
    """Hashes of the words that begin known sentences, of these by their length in words, and the rules in order."""

    openings: np.ndarray
    sentences: dict[int, tuple[np.ndarray, np.ndarray]]
    rules: list[tuple[str, tuple[int, ...]]]


def _sentences(piece: Piece) -> tuple[np.ndarray, np.ndarray, Words]:
    """Word hashes, which words begin a sentence or line, and the words.

    A sentence ends at a line break, or at ``.!?;:`` before white space or the end.
    """
    data = LOWER[piece.data]
    words = find_words(piece._replace(data=data), ALPHANUMERIC)
    space = np.append(~NOT_SPACE[data], True)
    stops = np.zeros(len(data) + 1, np.int64)
    stops[1:] = np.cumsum((data == 0x0A) | (ENDS[data] & space[1:]))
    begins = np.ones(len(words.starts) + 1, bool)
    begins[1:-1] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    begins[words.rows] = True
    return range_hashes(byte_sums(data), words.starts, words.ends), begins, words


def tagged(piece: Piece) -> list[tuple[int, str]]:
    """Identifiers on SPDX lines and the bytes where they begin.

    Other words may follow an expression only if it begins with a licence known here:
    prose about such lines names none.
    """
    text, found = piece.data.tobytes(), []
    lower = LOWER[piece.data].tobytes()
    at = lower.find(TAG)
    while at >= 0:
        start = at + len(TAG)
        end = int(piece.offsets[np.searchsorted(piece.offsets, at, "right")])
        line = EXPRESSION.match(text, start, end)
        if line:
            own = [(m.start(1), m[1].decode("ascii")) for m in IDENTIFIER.finditer(text, line.start(1), line.end(1))]
            if own and (own[0][1].lower() in SPELLED or not re.search(rb"\w", line[2])):
                found += [(k, SPELLED.get(name.lower(), name)) for k, name in own]
        at = lower.find(TAG, start)
    return found


def compile_rules() -> Rules:
    """Number the sentences of all known texts and declarations, and state the rules over them."""
    named = [(name, sentence.format(name=n)) for name, names in NAMES.items() for n in names for sentence in DECLARATIONS]
    known = [(name, " ".join(text.split())) for name, text in TEXTS] + named
    numbers: dict[tuple[int, int], int] = {}
    rules: dict[tuple[int, ...], str] = {}
    openings = [np.zeros(0, np.uint64)]
    for piece in pieces(pa.array([text for _, text in known])):
        hashes, begins, words = _sentences(piece)
        starts = np.flatnonzero(begins[:-1])
        openings.append(hashes[starts])
        lengths, keys = np.diff(starts, append=len(hashes)), np.zeros(len(starts), np.uint64)
        for length in np.unique(lengths).tolist():
            keys[lengths == length] = chain(hashes, length)[starts[lengths == length]]
        cuts, own_keys = np.searchsorted(starts, words.rows).tolist(), list(zip(lengths.tolist(), keys.tolist()))
        for (name, _), a, b in zip(known[piece.first : piece.last], cuts, cuts[1:]):
            own = own_keys[a:b]
            rules.setdefault(tuple(numbers.setdefault(key, len(numbers)) for key in own), name)
    sentences = {}
    for length in sorted({length for length, _ in numbers}):
        own = sorted((key, number) for (size, key), number in numbers.items() if size == length)
        sentences[length] = np.array([k for k, _ in own], np.uint64), np.array([n for _, n in own])
    in_order = sorted(((name, rule) for rule, name in rules.items()), key=lambda r: -len(r[1]))
    return Rules(np.unique(np.concatenate(openings)), sentences, in_order)


def apply_rules(found: list[int], rules: list[tuple[str, tuple[int, ...]]]) -> tuple[list[str], int]:
    """Licences of a sequence of sentence numbers in order of their place, and how many sentences no rule claims."""
    left, claimed = list(found), {}
    for name, rule in rules:
        size = len(rule)
        for k in range(len(left) - size + 1):
            if tuple(left[k : k + size]) == rule:
                left[k : k + size] = [-1] * size
                claimed[k] = name
    return list(dict.fromkeys(claimed[k] for k in sorted(claimed))), sum(n >= 0 for n in left)


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the licences that every text grants or names.

    Adds ``licences`` (SPDX identifiers in order of appearance, each once),
    ``n_licence_sentences`` (known sentences and identifiers on SPDX lines) and ``n_unclaimed`` (those that fit no
    rule, such as a lone clause); columns with these names are replaced. A null text
    has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rules = compile_rules()
    by_sentence: dict[int, list] = {}
    for name, rule in rules.rules:
        for number in set(rule):
            by_sentence.setdefault(number, []).append((name, rule))
    shared = spark.sparkContext.broadcast((rules.openings, rules.sentences, by_sentence))
    added = StructType.fromDDL(ADDED)
    kept = docs.drop(*added.names)

    def scan(batches):
        openings, sentences, rules_of = shared.value
        for batch in batches:
            licences, counts, unclaimed = [], [], []
            for piece in pieces(batch.column(text_col)):
                hashes, begins, words = _sentences(piece)
                rows, tags = words.rows, tagged(piece)
                # Each identifier counts as a sentence with a number and a rule of its own.
                places = [np.searchsorted(words.starts, np.array([k for k, _ in tags], np.int64))]
                numbers = [FIRST_TAG + np.arange(len(tags))]
                starts = np.flatnonzero(begins[:-1])
                starts = starts[np.isin(hashes[starts], openings)]
                for length, (keys, known) in sentences.items():
                    at = starts[starts + length <= len(hashes)]
                    # A sentence ends where the next one begins, in the same text.
                    at = at[begins[at + length]]
                    at = at[np.searchsorted(rows, at, "right") == np.searchsorted(rows, at + length, "left")]
                    if not len(at):
                        continue
                    own = chain(hashes[(at[:, None] + np.arange(length)).reshape(-1)], length)[::length]
                    where = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    same = keys[where] == own
                    places.append(at[same])
                    numbers.append(known[where[same]])
                places, numbers = np.concatenate(places), np.concatenate(numbers)
                order = np.argsort(places, kind="stable")
                cuts = np.searchsorted(places[order], rows)
                numbers = numbers[order].tolist()
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    own = numbers[a:b]
                    likely = {rule: name for n in dict.fromkeys(own) for name, rule in rules_of.get(n, [])}
                    likely |= {(n,): tags[n - FIRST_TAG][1] for n in own if n >= FIRST_TAG}
                    longest = sorted(((name, rule) for rule, name in likely.items()), key=lambda r: -len(r[1]))
                    names, rest = apply_rules(own, longest)
                    licences.append(names)
                    counts.append(b - a)
                    unclaimed.append(rest)
            more = [
                pa.array(licences, pa.list_(pa.string())),
                pa.array(counts, pa.int32()),
                pa.array(unclaimed, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *added.names])

    return kept.mapInArrow(scan, StructType([*kept.schema.fields, *added.fields]))


def licence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences of every document."""
    return scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
