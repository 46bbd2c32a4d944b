"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a run of bytes other than ASCII white space (space and ``\\t`` to
``\\r``).  Splitting and hashing a whole batch costs a few vector operations,
with no Python object per word, so the Python stages of the operators keep up
with the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a Python stage holds as arrays.
STEP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

_CHARS = np.arange(256)
IN_WORD = ~((_CHARS == 32) | ((_CHARS >= 9) & (_CHARS <= 13)))
#: Lower-case ASCII letters and every other ASCII mark turned into a space.
PLAIN = np.where(
    (_CHARS >= 128) | ((_CHARS >= 48) & (_CHARS <= 57)) | ((_CHARS >= 97) & (_CHARS <= 122)), _CHARS,
    np.where((_CHARS >= 65) & (_CHARS <= 90), _CHARS + 32, 32),
).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        sums[1:] = self.data  # one array holds the values, their products and the sums
        sums[1:] += np.uint64(1)
        sums[1:] *= powers(_BASE, len(self.data))
        np.cumsum(sums, out=sums)
        return mixed((sums[self.ends] - sums[self.starts]) * powers(_INVERSE, len(self.data))[self.starts])


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept for the next batch."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, STEP_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each one starts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, plain: bool = False) -> Words:
    """The words of each text; with ``plain``, in lower case and without ASCII punctuation."""
    data, offsets = bytes_of(texts)
    if plain:
        data = PLAIN[data]
    inside = IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A text's edge ends a word even where the next text goes on with letters.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive values, by position of the first.

    The polynomial of a long window is put together from those of its halves.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)

    def joined(left: np.ndarray, right: np.ndarray, of_left: int, of_right: int) -> np.ndarray:
        n = len(hashes) - of_left - of_right + 1
        return left[:n] * np.uint64(pow(_BASE, of_right, _MASK + 1)) + right[of_left : of_left + n]

    whole, done, part, size = None, 0, hashes, 1
    while width:
        if width & 1:
            whole = part if whole is None else joined(whole, part, done, size)
            done += size
        width >>= 1
        if width:
            part = joined(part, part, size, size)
            size *= 2
    return mixed(whole)


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` bytes of text, or of one row where that alone is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
