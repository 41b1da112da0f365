"""Canonical, length-limited Huffman codes over token ids, packed and unpacked as NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_CODE_BITS = 20
# Every so many tokens of a document the bits since the last such mark are noted, so that spans decode side by side.
SPAN_TOKENS = 64


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts, by package-merge."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.uint8)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    level, leaf_flags = weights, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        level = both[place]
        leaf_flags.append(place < n)
    lengths, take = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for leaves in reversed(leaf_flags):
        rare = int(leaves[:take].sum())
        lengths[:rare] += 1
        take = 2 * (take - rare)
    out = np.empty(n, dtype=np.uint8)
    out[order] = lengths
    return out


@dataclass
class Codebook:
    """Symbols with their code lengths; the codes follow from the lengths alone."""

    ids: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((self.ids, self.lengths))
        self.ids, self.lengths = self.ids[order].astype(np.uint32), self.lengths[order].astype(np.uint8)
        sizes = np.uint64(1) << (np.uint64(MAX_CODE_BITS) - self.lengths.astype(np.uint64))
        # A code's left-aligned value is the room that all codes before it take.
        self._left = np.cumsum(sizes) - sizes
        self._sizes = sizes.astype(np.int64)

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by id."""
        size = int(self.ids.max()) + 1 if len(self.ids) else 0
        codes, lengths = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        codes[self.ids] = self._left >> (np.uint64(MAX_CODE_BITS) - self.lengths.astype(np.uint64))
        lengths[self.ids] = self.lengths
        return codes, lengths

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length by the next MAX_CODE_BITS bits."""
        ids, lengths = np.zeros(1 << MAX_CODE_BITS, dtype=np.uint32), np.zeros(1 << MAX_CODE_BITS, dtype=np.uint8)
        used = int(self._sizes.sum())
        ids[:used], lengths[:used] = np.repeat(self.ids, self._sizes), np.repeat(self.lengths, self._sizes)
        return ids, lengths


def pack(ids: np.ndarray, bounds: np.ndarray, encoder: tuple[np.ndarray, np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Each document's bits, from a new byte on, and the bits of each of its spans as 16-bit numbers.

    ``bounds`` holds the first token of every document and the end of the last; no document is empty.
    """
    codes, lengths = encoder
    n_bits = lengths[ids]
    ends = np.cumsum(n_bits)
    begins = ends - n_bits
    first = begins[bounds[:-1]]
    doc_bits = ends[bounds[1:] - 1] - first
    doc_bytes = (doc_bits + 7) >> 3
    byte_bounds = np.concatenate([[0], np.cumsum(doc_bytes)])
    counts = np.diff(bounds)
    at = begins + np.repeat(byte_bounds[:-1] * 8 - first, counts)
    shifted = codes[ids] << (64 - n_bits - (at & 31)).astype(np.uint64)
    word = at >> 5
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    out = np.zeros((int(byte_bounds[-1]) >> 2) + 3, dtype=np.uint64)
    out[word[heads]] += np.add.reduceat(shifted >> np.uint64(32), heads)
    out[word[heads] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), heads)
    raw = out.astype(">u4").tobytes()
    cuts = byte_bounds.tolist()
    bodies = [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    spans = []
    for k, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        marks = np.append(begins[lo:hi:SPAN_TOKENS], first[k] + doc_bits[k])
        spans.append(np.diff(marks).astype("<u2").tobytes())
    return bodies, spans


def unpack(
    body: bytes, doc_bytes: np.ndarray, spans: bytes, counts: np.ndarray, decoder: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """The ids of a block's documents one after another; all spans advance by one token per step."""
    ids, lengths = decoder
    raw = np.frombuffer(body + b"\0" * 4, dtype=np.uint8).astype(np.uint32)
    peek = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    per_doc = -(-counts // SPAN_TOKENS)
    span_bits = np.frombuffer(spans, dtype="<u2").astype(np.int64)
    begins = np.cumsum(span_bits) - span_bits
    first_span = np.cumsum(per_doc) - per_doc
    doc_at = (np.cumsum(doc_bytes) - doc_bytes) * 8
    at = begins + np.repeat(doc_at - begins[first_span], per_doc)
    left = np.full(len(at), SPAN_TOKENS)
    left[first_span + per_doc - 1] = counts - (per_doc - 1) * SPAN_TOKENS
    out = np.zeros((len(at), SPAN_TOKENS), dtype=np.uint32)
    for step in range(SPAN_TOKENS):
        window = (peek[np.minimum(at >> 3, len(peek) - 1)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_CODE_BITS)
        out[:, step] = ids[window]
        at = at + lengths[window]
    return out[np.arange(SPAN_TOKENS) < left[:, None]]
