"""Work done once for each distinct word a task meets, then looked up for every occurrence."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

LIMIT = 1 << 19

_current: dict[str, Any] = {}


def for_worker(key: str, make: Callable[[], Any]) -> Any:
    """The object that ``make`` returns, kept for later tasks of the same Python worker.

    A worker holds one at a time: another ``key`` frees the last one's memory.
    """
    if key not in _current:
        _current.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _current[key] = make()
    return _current[key]


class WordIndex:
    """Numbers distinct byte ranges in the order they are first seen.

    ``learn(words, fresh)`` is called with the new ones, in order of their numbers, and
    keeps what it works out about them; ``fresh`` tells it to drop earlier words. That
    happens when more than ``limit`` are known, so memory stays bounded. With
    ``keep(numbers)``, only words that were looked up once are dropped then: what was worked out
    about the others is kept, in the order of ``numbers``.
    """

    def __init__(
        self,
        learn: Callable[[list[bytes], bool], None],
        limit: int = LIMIT,
        keep: Callable[[np.ndarray], None] | None = None,
    ):
        self.learn, self.limit, self.keep = learn, limit, keep
        self.learn([], True)
        self._drop_all()

    def _drop_all(self) -> None:
        self.keys, self.numbers, self.again = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _make_room(self) -> None:
        # Half the room has to be free afterwards, or it would be cleared for every few texts.
        if self.keep is None or 2 * np.count_nonzero(self.again) > self.limit:
            self._drop_all()
            self.learn([], True)
            return
        self.keep(self.numbers[self.again])
        self.keys = self.keys[self.again]
        self.numbers, self.again = np.arange(len(self.keys)), np.zeros(len(self.keys), bool)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of every range of ``data``; equal hashes mean equal bytes."""
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._make_room()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        numbers = np.empty(len(keys), np.int64)
        numbers[known] = self.numbers[at[known]]
        self.again[at[known]] = True
        if not known.all():
            new = first[~known]
            text = data.tobytes()
            self.learn([text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())], False)
            numbers[~known] = np.arange(len(self.keys), len(self.keys) + len(new))
            self.keys = np.insert(self.keys, at[~known], keys[~known])
            self.numbers = np.insert(self.numbers, at[~known], numbers[~known])
            self.again = np.insert(self.again, at[~known], False)
        return numbers[inverse]


class Ragged:
    """Sequences of numbers of different lengths, one after the other in one array."""

    def __init__(self, dtype):
        self.values, self.starts = np.zeros(0, dtype), np.zeros(1, np.int64)

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def keep(self, numbers: np.ndarray) -> None:
        """Keep only the sequences with these numbers, in this order."""
        self.values, self.starts = self.take(numbers)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences with these numbers, joined, and where each starts (and the end)."""
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        at = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[np.arange(at[-1]) + np.repeat(self.starts[numbers] - at[:-1], lengths)], at


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive entries of ``rows``."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]
