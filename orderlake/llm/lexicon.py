"""Token ids of texts through their distinct parts.

A text is a list of short strings, most of which come again and again. Arrow
numbers a batch's distinct strings, new ones are encoded together, and numpy
lays their ids side by side for each text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Ids of many strings: one array, and where each string's ids end in it.
Runs = tuple[np.ndarray, np.ndarray]
KEPT = 1 << 26  # bytes of strings, ids and places kept from slice to slice


def take_runs(runs: Runs, use: np.ndarray) -> Runs:
    """The runs that ``use`` names, in its order."""
    flat, ends = runs
    starts = np.where(use > 0, ends[use - 1], 0)
    sizes = ends[use] - starts
    upto = np.cumsum(sizes)
    return flat[np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)], upto


class _Growing:
    """An array that doubles when it is full, so adding to it copies little."""

    def __init__(self, kind):
        self.room, self.size = np.zeros(1024, kind), 0

    def add(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.zeros(max(end, 2 * self.size) - self.size, self.room.dtype)])
        self.room[self.size : end], self.size = new, end

    def all(self) -> np.ndarray:
        return self.room[: self.size]


class Lexicon:
    def __init__(self, encode: Callable[[list[str]], Runs]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends, self.size = _Growing(np.int32), _Growing(np.int64), 0

    def ids(self, texts: pa.ListArray) -> pa.ListArray:
        """Token ids of each text, given as a list of strings."""
        if self.size > KEPT:
            self._clear()
        coded = texts.flatten().dictionary_encode()
        strings = coded.dictionary.to_pylist()
        new = [s for s in strings if s not in self.known]
        if new:
            flat, ends = self.encode(new)
            self.known.update(zip(new, range(self.ends.size, self.ends.size + len(new))))
            self.ends.add(ends + self.flat.size)
            self.flat.add(flat)
            self.size += sum(map(len, new)) + 4 * len(flat) + 150 * len(new)
        row = np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))
        flat, ends = take_runs((self.flat.all(), self.ends.all()), row[coded.indices.to_numpy()])
        parts = np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(np.append(0, ends)[parts].astype(np.int32), flat)


def encode_by_words(cut: Callable[[str], list[str]], encode: Callable[[list[str]], Runs], strings: list[str]) -> Runs:
    """Ids of strings whose words, as ``cut`` finds them, are encoded singly."""
    parts = [cut(s) for s in strings]
    words = list(set().union(*parts))
    row = dict(zip(words, range(len(words))))
    use = np.array([row[w] for own in parts for w in own], np.int64)
    flat, ends = take_runs(encode(words), use)
    return flat, np.append(0, ends)[np.cumsum([len(own) for own in parts], dtype=np.int64)]
