"""Vectorised 64-bit hashes of the words of many texts.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), compared with A-Z lower-cased.
Hashes depend on the word alone, so they agree between tasks and machines.
Equal words have equal hashes; two different words share one with a chance
of about one in 2**56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays. A longer text is hashed alone.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """n fixed odd 64-bit multipliers."""
    start = np.uint64((seed * 0x632BE59BD9B4E019 + _BASE) % 2**64)
    return mix(start + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_BYTE_VALUES = constants(256, seed=1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = max(n, SLICE_BYTES) - 1
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(steps, base, dtype=np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """The words of consecutive texts: `hashes` in text order; text i of the slice
    (row `first_row + i` of the input) has those from `offsets[i]` to `offsets[i + 1]`.
    `starts` and `ends` delimit each word in `data`, the texts' bytes as given;
    `text_starts` tells where each text begins there."""

    first_row: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Hash every word of every text; null counts as empty. Texts come in slices."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, side="right")) - 1)
        yield _hash_slice(row, bounds[row:end + 1] - bounds[row], data[bounds[row]:bounds[end]])
        row = end


def _hash_slice(row: int, bounds: np.ndarray, data: np.ndarray) -> Words:
    inside = np.r_[False, ~_SPACE[data], False]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(row, np.searchsorted(starts, bounds), hashes, starts, ends, data, bounds[:-1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words of one text; a shorter text is one run, no words none."""
    n = min(size, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for factor, start in zip(constants(n, seed=2), range(n)):
        total += words[start:len(words) - n + 1 + start] * factor
    return mix(total)
