"""Words and word sequences of many texts at once, as flat numpy arrays.

A block of texts is one byte array with offsets, as Arrow stores it. Word limits,
word hashes and hashes of word sequences are then a few array operations, with
no Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

#: Bytes that separate words: space and \t to \r.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII upper case to lower case; other bytes stay.
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the (odd) hash base and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of texts of about BLOCK_BYTES; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        data = np.zeros(0, np.uint8)
    else:
        data = np.frombuffer(texts.buffers()[2], np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, end, data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at]
        at = end


class Words:
    """The words of each unit (a text, or a line of it) in one block of bytes.

    `unit`, `start`, `end` and `hash` have one entry for each word, in order.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE):
        n = len(data)
        solid = ~gaps[data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[heads] = solid[heads]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[tails] = solid[tails]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.unit = np.searchsorted(offsets, self.start, "right") - 1
        powers, inverse = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((LOWER[data] + np.uint64(1)) * powers[:n], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * inverse[self.start])
        self.counts = np.bincount(self.unit, minlength=len(offsets) - 1)

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(unit, first word, hash) of every run of `size` words within a unit.

        A unit with fewer words, but at least one, gives its whole word sequence once.
        """
        h = np.zeros(max(0, len(self.hash) - size + 1), np.uint64)
        for i in range(size):
            h = h * _BASE + self.hash[i: i + len(h)]
        at = np.flatnonzero(self.unit[: len(h)] == self.unit[size - 1:][: len(h)])
        ends = np.cumsum(self.counts)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = i < self.counts[short]
            nth = self.hash[np.where(more, ends[short] - self.counts[short] + i, 0)]
            whole = np.where(more, whole * _BASE + nth, whole)
        whole += self.counts[short].astype(np.uint64)
        return (np.concatenate([self.unit[at], short]),
                np.concatenate([at, ends[short] - self.counts[short]]),
                mix(np.concatenate([h[at], whole])))


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, text) of the lines of each text, split at newlines.

    A line keeps the newline that ends it; the last line of each text has none,
    so even an empty text has one (empty) line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    text = np.searchsorted(offsets[1:], breaks - 1, "right")
    owner = np.concatenate([text, np.arange(len(offsets) - 1)])
    ends = np.concatenate([breaks, offsets[1:]])
    order = np.lexsort((np.concatenate([np.zeros(len(text)), np.ones(len(offsets) - 1)]), ends, owner))
    return np.concatenate([[0], ends[order]]), owner[order]
