"""Words of Arrow string columns as NumPy arrays: byte bounds and 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text whose words are worked on at once; a longer text is one piece of its own. The arrays of a piece take
# about fifty times its size, and a Python worker keeps that memory while Spark's own joins run beside it.
PIECE_BYTES = 1 << 20

SPACE_BYTES = b" \t\n\x0b\x0c\r"

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte value whether it belongs to a word, given the bytes that separate words."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


SPACED_WORDS = byte_class(SPACE_BYTES)
ALNUM_WORDS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts one after another, and the bounds of each text in them; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay as they are."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and for each text the bounds of its words among them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = classes[data]
    before, here = inside[:-1], inside[1:]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    return starts, ends, np.searchsorted(starts, bounds)


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 2 * PIECE_BYTES:
            _powers[base] = have
    return have


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit hash over all its bits."""
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from differences of one running polynomial sum per piece of text."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(int(np.searchsorted(ends, base + PIECE_BYTES, side="right")), i + 1)
        part = data[base : ends[j - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power(_MULTIPLIER, len(part))[: len(part)], out=sums[1:])
        first = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[first]) * _power(_INVERSE, len(part))[first]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes, whichever text they belong to."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return mix(total)


def windows_within(word_bounds: np.ndarray, width: int) -> np.ndarray:
    """Index of the first word of every ``width``-word window that lies within one text."""
    counts = np.diff(word_bounds)
    n = int(word_bounds[-1])
    keep = np.ones(max(n, 0), dtype=bool)
    for k in range(1, width):
        last = word_bounds[1:][counts >= k] - k
        keep[last] = False
    return np.flatnonzero(keep)
