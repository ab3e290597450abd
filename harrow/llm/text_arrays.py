"""NumPy views of the texts in an Arrow batch: bytes, words and their hashes.

Texts are handled as one run of UTF-8 bytes with row offsets, in pieces of a few
megabytes, so the memory a task needs does not depend on how many rows a batch
holds. Word classes are tables of 256 flags: every separator is an ASCII byte,
so a byte of a longer UTF-8 character is always part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240601)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Flags of the bytes that belong to words when only white space separates them.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Flags of digits, lower-case letters and all non-ASCII bytes.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Piece(NamedTuple):
    """Rows ``first`` up to ``last`` of a batch: their bytes, and where each row starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words of a piece, and the index of each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a string column into runs of whole rows of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Piece(first, last, everything[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def find_words(piece: Piece, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` in every row."""
    data, offsets = piece.data, piece.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every bit depends on every other."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        room = 1 << (size - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(room, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:size], _powers[1][:size]


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_tables(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` of sorted ranges that do not overlap, with running sums of about ``PIECE_BYTES`` at a time."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE_BYTES, "right")))
        hashes[first:last] = range_hashes(byte_sums(data[at : ends[last - 1]]), starts[first:last] - at, ends[first:last] - at)
        first = last
    return hashes


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive bytes, as ``range_hashes`` gives it."""
    if len(sums) <= width:
        return np.zeros(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * _power_tables(len(sums))[1][: len(sums) - width])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def chain(keys: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive keys (by doubling), one for each start."""
    done, out, power, size = 0, None, keys, 1
    while length:
        if length & 1:
            if out is None:
                out = power
            else:
                n = len(power) - done
                out = mix(out[:n] * np.uint64(_BASE) + power[done : done + n]) if n > 0 else power[:0]
            done += size
        length >>= 1
        if length:
            n = len(power) - size
            power = mix(power[:n] * np.uint64(_INVERSE) + power[size:]) if n > 0 else power[:0]
            size *= 2
    return out


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each starts (one more entry marks the end)."""
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(at[-1], 0x20, np.uint8)
    source = np.arange(lengths.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths)
    out[source + np.repeat(at[:-1] - starts, lengths)] = data[source]
    return out.tobytes(), at
