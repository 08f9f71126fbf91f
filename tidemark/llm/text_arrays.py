"""Texts of an Arrow batch as flat NumPy arrays: words, their hashes and rolling n-gram hashes.

The bytes of many documents are handled at once, so that Python runs per slice of
documents and never per word.  Texts are UTF-8; words are maximal runs of bytes outside
the white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17
SLICE_TEXTS = 1 << 16
_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table doubles when it is too short."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(21, int(n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``codes[start:end]``; equal runs hash alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    back = _powers_of(_INVERSE, len(codes) + 1)[starts]
    return mixed((total[ends] - total[starts]) * back + (ends - starts).astype(np.uint64))


@dataclass
class TextSlice:
    """Some consecutive documents: ``data`` holds their bytes, ``offsets`` where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _in_word(self) -> np.ndarray:
        return ~WHITE_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end (exclusive)."""
        return self.runs(self._in_word)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of ``inside`` that lies within one document."""
        if not len(inside):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        cut = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cut] = inside[cut]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[cut[1:] - 1] = inside[cut[1:] - 1]
        return np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """For sorted byte positions: the index of each document's first one, and their number at the end."""
        return np.searchsorted(starts, self.offsets, side="left")

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        codes = (FOLDED_CODES if fold_case else BYTE_CODES)[self.data]
        return run_hashes(codes, *self.words)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each document carry the flag."""
        return per_document(flags, self.offsets)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every window of ``n`` words that lies within one document."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(hashes))
    at = at[at + n <= last]
    return at, run_hashes(hashes, at, at + n)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES, most: int = SLICE_TEXTS) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes and at most ``most`` texts (a longer text is a slice of its own).

    A null text counts as an empty one.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        end = min(end, at + most, n)
        yield TextSlice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end
