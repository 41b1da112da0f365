"""Token counts that survive edits: each document keeps a segment tree of the counts of its pieces.

A text is cut into pieces before spaces that a letter follows. The tokenizer's own split always parts a text there,
so the counts of the pieces add up to that of the whole. An edit re-encodes the pieces that it touches, with those
whose border it may have moved, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at

PIECE_CHARS = 1000

# How this tokenizer family splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# ``lengths`` are the pieces' characters; ``sums`` is the tree: node 1 is the root and node i adds up 2i and 2i + 1.
TREE_SCHEMA = "lengths array<int>, sums array<int>"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Pieces of at least ``size`` characters, cut before a space that a letter follows."""
    pieces, start = [], 0
    while True:
        space = text.find(" ", start + size)
        while space >= 0 and not text[space + 1 : space + 2].isalpha():
            space = text.find(" ", space + 1)
        if space < 0:
            return [*pieces, text[start:]]
        pieces.append(text[start:space])
        start = space


class CountTree:
    """Token counts of a text's pieces and the sums over them."""

    def __init__(self, lengths: list[int], sums: list[int]) -> None:
        self.lengths, self.sums = lengths, sums

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        """Count every piece of ``text`` with ``count`` and add up the tree."""
        pieces = cut(text)
        width = 1 << (len(pieces) - 1).bit_length()
        sums = [0] * width + [count(p) for p in pieces] + [0] * (width - len(pieces))
        for node in range(width - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls([len(p) for p in pieces], sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace the characters from ``start`` to ``end`` by ``new``; return the text and the characters re-encoded."""
        start, end = min(max(start, 0), len(text)), min(max(end, start, 0), len(text))
        first, at_ = 0, 0
        # The two characters that make a piece's border belong to the pieces on both sides.
        while first + 1 < len(self.lengths) and at_ + self.lengths[first] + 2 <= start:
            at_ += self.lengths[first]
            first += 1
        last, stop = first, at_ + self.lengths[first]
        while last + 1 < len(self.lengths) and stop <= end + 1:
            last += 1
            stop += self.lengths[last]
        region = text[at_:start] + new + text[end:stop]
        room, pieces = last - first + 1, cut(region)
        # The tree keeps its shape: what is left over joins the last piece, and missing pieces are empty.
        pieces = pieces[: room - 1] + ["".join(pieces[room - 1 :])] + [""] * (room - len(pieces))
        width = len(self.sums) // 2
        for i, piece in zip(range(first, last + 1), pieces[:room]):
            self.lengths[i], self.sums[width + i] = len(piece), count(piece) if piece else 0
        low, high = (width + first) // 2, (width + last) // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2
        return text[:start] + new + text[end:], len(region)


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the count tree (``lengths`` and ``sums``); columns of these names are replaced.

    A null text stays null and has no tokens, like an empty one. The file of ranks must lie at the same path
    everywhere.
    """
    kept = docs.drop("n_tokens", "lengths", "sums")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks_file).encode_ordinary
        for batch in at.pieces(batches, "text"):
            trees = [CountTree.of(t or "", lambda p: len(encode(p))) for t in batch.column("text").to_pylist()]
            yield _with_trees(batch, trees)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(count, f"{fields}, n_tokens bigint, {TREE_SCHEMA}")


def _with_trees(batch: pa.RecordBatch, trees: list[CountTree]) -> pa.RecordBatch:
    columns = [pa.array([t.total for t in trees], pa.int64())]
    columns += [pa.array([getattr(t, n) for t in trees], pa.list_(pa.int32())) for n in ("lengths", "sums")]
    return pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "n_tokens", "lengths", "sums"])


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """Apply the ``edits`` of each row to its text and count tree, re-encoding only around them.

    ``counted`` comes from :func:`count_tokens` and has ``edits``, an array of (``start``, ``end``, ``new``) applied in
    order, each to the text that the one before left. Places past the end of a text are its end, a null start is 0, a
    null end inserts at the start, and null edits change nothing. Returns ``doc_id``, ``text``, ``n_tokens``, the tree and ``n_encoded``, the characters encoded anew.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks_file).encode_ordinary
        for batch in at.pieces(batches, "text"):
            texts, trees, encoded = [], [], []
            for row in batch.select(["text", "lengths", "sums", "edits"]).to_pylist():
                tree, text, n = CountTree(row["lengths"], row["sums"]), row["text"], 0
                for change in row["edits"] or ():
                    start = change["start"] or 0
                    end = change["end"] if change["end"] is not None else start
                    text, more = tree.edit(text or "", start, end, change["new"] or "", lambda p: len(encode(p)))
                    n += more
                texts.append(text), trees.append(tree), encoded.append(n)
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(encoded, pa.int64())]
            yield _with_trees(pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_encoded"]), trees)

    rows = counted.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lengths", "sums", "edits")
    return rows.mapInArrow(edit, f"doc_id bigint, text string, n_encoded bigint, n_tokens bigint, {TREE_SCHEMA}")
