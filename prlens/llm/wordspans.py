"""Vectorised words, shingles and hashes over Arrow text columns.

The text operators run inside Spark tasks on Arrow batches. The helpers here
find the words of a whole slice of documents at once and hash them, or any
other byte span, without a Python loop over documents or words. A word is a
maximal run of characters other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so powers have inverses modulo 2**64
_BASE = _BASE if _BASE % 4 == 3 else _BASE ^ 2

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` text bytes; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if offset_buffer is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        size = max(length, SLICE_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class SpanHasher:
    """64-bit hashes of byte spans from one running sum over the bytes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class PrimeSpanHasher(SpanHasher):
    """Hashes that also hold a sum modulo a prime, for spans that are looked up instead of compared.

    Sums modulo a power of two alone are equal for some long texts of a regular build.
    """

    PRIME = (1 << 31) - 1
    BASE = 1_103_515_245

    def __init__(self, data: np.ndarray):
        super().__init__(data)
        p = np.uint64(self.PRIME)
        up, self._inverse = _prime_powers(len(data) + 1)
        terms = (data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]
        if len(data) > 1 << 23:
            terms %= p
        self._prime_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        p = np.uint64(self.PRIME)
        rest = (self._prime_sums[ends] - self._prime_sums[starts]) % p * self._inverse[starts] % p
        return mix(super().__call__(starts, ends) + rest * np.uint64(0x9E3779B97F4A7C15))


def _prime_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo the prime, by doubling."""
    if len(_powers.get("prime_up", ())) < length:
        p = PrimeSpanHasher.PRIME
        for name, base in (("prime_up", PrimeSpanHasher.BASE), ("prime_down", pow(PrimeSpanHasher.BASE, -1, p))):
            table = np.ones(1, np.uint64)
            while len(table) < max(length, SLICE_BYTES + 4096):
                table = np.concatenate([table, table * np.uint64(pow(base, len(table), p)) % np.uint64(p)])
            _powers[name] = table
    return _powers["prime_up"], _powers["prime_down"]


class Words:
    """The words of a slice of documents.

    ``starts`` and ``ends`` are byte positions in ``data``; words of document
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``. ``breaks`` marks the
    bytes that end a word, ``fold`` replaces bytes before anything else.
    """

    def __init__(self, column: pa.Array, breaks: np.ndarray = IS_SPACE, fold: np.ndarray | None = None):
        self.data, self.offsets = text_bytes(column)
        if fold is not None:
            self.data = fold[self.data]
        inside = ~breaks[self.data]
        opens = np.zeros(len(self.data) + 1, bool)
        opens[self.offsets] = True
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~before | opens[:-1]))
        self.ends = np.flatnonzero(inside & (~after | opens[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self._hasher: SpanHasher | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hasher(self) -> SpanHasher:
        if self._hasher is None:
            self._hasher = SpanHasher(self.data)
        return self._hasher

    @property
    def documents(self) -> np.ndarray:
        """Index of the document of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self.hasher(self.starts, self.ends)


def shingles(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each word; the first words of a text make shorter ones."""
    hashes = words.hashes()
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    total = hashes.copy()
    weight = 1
    for back in range(1, size):
        weight = weight * 0x9E3779B97F4A7C15 & _MASK
        total[back:] += np.where(place[back:] >= back, hashes[:-back] * np.uint64(weight), np.uint64(0))
    return mix(total)


def window_hashes(hashes: np.ndarray, size: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of the ``size`` consecutive values from each position; the last positions wrap and must be ignored."""
    total = np.zeros(len(hashes), np.uint64)
    weight = 1
    for step in range(min(size, len(hashes))):
        weight = weight * factor & _MASK
        total[:len(hashes) - step] += hashes[step:] * np.uint64(weight)
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one document."""
    lengths = np.diff(first)
    n = np.maximum(lengths - size + 1, 0)
    return ragged_positions(first[:-1], n)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of the ranges [start, start + length)."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``size`` from one of ``starts``."""
    steps = np.zeros(total + size + 1, np.int64)
    steps += np.bincount(starts, minlength=len(steps))
    steps -= np.bincount(starts + size, minlength=len(steps))
    return np.cumsum(steps)[:total] > 0


def join_words(words: Words, keep: np.ndarray) -> list[str]:
    """Kept words of each document, joined by one space."""
    lengths = np.where(keep, words.ends - words.starts + 1, 0)
    chosen = np.flatnonzero(keep)
    size = lengths[chosen]
    source = ragged_positions(words.starts[chosen], size)
    out = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))]
    ends = np.cumsum(size)
    out[ends - 1] = 0x20
    sums = np.concatenate([[0], np.cumsum(lengths)])
    bounds = sums[words.first]
    blob = out.tobytes()
    return [blob[a:max(a, b - 1)].decode("utf-8") for a, b in zip(bounds[:-1], bounds[1:])]
