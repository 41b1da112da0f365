"""Mixing sources to target weights with exact quotas.

Each source is one long stream of words: its documents in a hashed order. The stream is divided into blocks, and a
document belongs whole to the block in which it begins. The blocks are drawn in a permuted order, in as many full passes
as the source's quota holds; a last pass takes the stream's beginning up to the quota, where one document may be cut. A splitting tree deals the drawn
blocks out to output shards: at each node a multivariate-hypergeometric draw decides how many blocks of each source
go left. A node's draw depends on the seed and its place alone, so every task finds the same tree by itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 8192
# NumPy's draws take fewer than 10**9 blocks in all; the blocks of a larger corpus are made longer.
MAX_BLOCKS = 500_000_000
SHARD_WORDS = 20_000_000
# Documents whose place in the stream is worked out by one window task.
BUCKET_DOCS = 20_000
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"
_DRAWS_SCHEMA = (
    "doc_id bigint, source_no int, size bigint,"
    " pieces array<struct<shard:int,place:bigint,first_word:bigint,end_word:bigint>>"
)


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words wanted of each source, given the sizes in order.

    The total of all sizes is shared by the weights, which repeat over the sources. No source gives more than
    ``max_repeats`` times its size; what is over goes to the others by weight, until none is above.
    """
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_:
        left = sum(sizes) - sum(out[i] for i in range(len(sizes)) if i not in open_)
        share = left / sum(weight[i] for i in open_)
        over = {i for i in open_ if weight[i] * share > max_repeats * sizes[i]}
        for i in over or open_:
            out[i] = float(max_repeats * sizes[i]) if over else weight[i] * share
        open_ = open_ - over if over else set()
    return out


@dataclass
class Stream:
    """The blocks of one source and the part of them that the mix takes."""

    number: int
    words: int
    target: float
    block_words: int

    def __post_init__(self) -> None:
        self.blocks = max(1, -(-self.words // self.block_words))
        self.passes = int(self.target // self.words) if self.words else 0
        self.rest = round(self.target - self.passes * self.words) if self.words else 0
        self.last_blocks = -(-self.rest // self.block_words)

    def rank(self, block: np.ndarray, turn: int) -> np.ndarray:
        """Place of each block in the permuted order of one pass over the source, the last one perhaps over a part."""
        blocks = self.blocks if turn < self.passes else self.last_blocks
        factor = next(a for a in range(max(1, int(blocks * 0.618)), blocks + 2) if math.gcd(a, blocks) == 1)
        shift = int(np.random.default_rng([SEED, self.number, turn]).integers(blocks))
        return (block * factor + shift) % blocks

    def quota(self) -> int:
        """Blocks drawn over all passes."""
        return self.passes * self.blocks + self.last_blocks


class SplittingTree:
    """Deals each source's drawn blocks, in order, out to shards of equal size."""

    def __init__(self, quotas: list[int], shards: int) -> None:
        self.quotas, self.shards = np.array(quotas, dtype=np.int64), shards
        self._left: dict[tuple[int, int], np.ndarray] = {}

    def _split(self, low: int, high: int, quotas: np.ndarray) -> np.ndarray:
        if (low, high) not in self._left:
            middle, total = (low + high) // 2, int(quotas.sum())
            wanted = total * (middle - low) // (high - low)
            draw = np.random.default_rng([SEED, low, high])
            self._left[low, high] = draw.multivariate_hypergeometric(quotas, wanted, method="marginals")
        return self._left[low, high]

    def shard(self, source: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Shard of the block at each place of its source's order."""
        out = np.zeros(len(place), dtype=np.int32)
        todo = [(0, self.shards, self.quotas, np.arange(len(place)), place)]
        while todo:
            low, high, quotas, rows, at = todo.pop()
            if len(rows) == 0:
                continue
            if high - low == 1:
                out[rows] = low
                continue
            left, middle = self._split(low, high, quotas), (low + high) // 2
            border = left[source[rows]]
            goes = at < border
            todo.append((low, middle, left, rows[goes], at[goes]))
            todo.append((middle, high, quotas - left, rows[~goes], (at - border)[~goes]))
        return out


def _stream_places(sizes: DataFrame, rows: int) -> DataFrame:
    """For each document the words before it in its source's stream, without one task per source.

    The hashed order is cut into buckets; running totals of whole buckets are added to those within a bucket.
    """
    bits = max(1, math.ceil(math.log2(max(rows / BUCKET_DOCS, 1))))
    order = F.xxhash64(F.lit(SEED), "doc_id")
    keyed = sizes.withColumn("_order", order).withColumn("_bucket", F.shiftright("_order", 64 - bits))
    totals = keyed.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_total"))
    earlier = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(totals, ["source_no", "_bucket"])
    return placed.select("doc_id", "source_no", "size", (F.col("_base") + F.col("_inner")).alias("first"))


def _pieces(batch: pa.RecordBatch, streams: list[Stream], tree: SplittingTree) -> pa.RecordBatch:
    """How often and how far the mix takes each document, with the shards and places where it goes."""
    source, size, first = (batch.column(n).to_numpy() for n in ("source_no", "size", "first"))
    found = []
    for stream in streams:
        mine = np.flatnonzero((source == stream.number) & (size > 0))
        if len(mine) == 0:
            continue
        begin, words = first[mine], size[mine]
        for turn in range(stream.passes + (stream.rest > 0)):
            stop = words if turn < stream.passes else np.minimum(words, stream.rest - begin)
            taken = np.flatnonzero(stop > 0)
            place = turn * stream.blocks + stream.rank(begin[taken] // stream.block_words, turn)
            found.append((mine[taken], tree.shard(source[mine[taken]], place), place, np.zeros(len(taken), np.int64), stop[taken]))
    row, shard, place, low, high = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 5
    order = np.lexsort((low, place, row))
    fields = [pa.array(shard[order].astype(np.int32))] + [pa.array(x[order].astype(np.int64)) for x in (place, low, high)]
    structs = pa.StructArray.from_arrays(fields, names=["shard", "place", "first_word", "end_word"])
    bounds = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
    columns = [batch.column(n) for n in ("doc_id", "source_no", "size")] + [pa.ListArray.from_arrays(pa.array(bounds), structs)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "source_no", "size", "pieces"])


def draw_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Draw a mix as large as ``docs`` and return the draws and the sources.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The draws have a row per document: ``doc_id``, ``source_no``,
    ``size`` in words and the ``pieces`` taken of it (word range, shard and place in the shard's order), none for a
    document without words or one left out. The sources, in code point order with null last, have ``source_no``,
    ``source``, ``source_size`` and ``target``. An empty table has no sources and no draws. The same input gives the
    same mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    sizes = materialize(sizes, work_dir(spark, "mix_sizes"))
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    wanted = targets([r["size"] for r in found], weights, max_repeats)
    sources = spark.createDataFrame(
        [(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(found, wanted))],
        "source_no int, source string, source_size bigint, target double",
    )
    total = sum(r["size"] for r in found)
    width = max(BLOCK_WORDS, math.ceil(total * max_repeats / MAX_BLOCKS))
    streams = [Stream(i, r["size"], t, width) for i, (r, t) in enumerate(zip(found, wanted))]
    quotas, shards = [s.quota() for s in streams], max(1, math.ceil(total / SHARD_WORDS))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = SplittingTree(quotas, shards)
        for batch in batches:
            yield _pieces(batch, streams, tree)

    numbered = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).select("doc_id", "source_no", "size")
    return _stream_places(numbered, sum(r.n for r in found)).mapInArrow(draw, _DRAWS_SCHEMA), sources


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for every time a document is drawn, in shuffled shards.

    Documents stay whole, but for one of each source that may be cut where the quota is met. ``n_chars``, where there
    is such a column, is that of the row's text. Each ``doc_id`` should occur once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(WORD)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, (low, high, size) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("_low", "_high", "_size")))):
                if high - low < size:
                    starts = [m.start() for m in word.finditer(texts[i])] + [len(texts[i])]
                    texts[i] = texts[i][starts[low] if low else 0 : starts[high]]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    draws, _ = draw_mix(docs, weights, max_repeats)
    piece = draws.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.explode("pieces").alias("_piece"))
    rows = docs.join(piece, F.col("doc_id") == F.col("_id")).select(
        *[docs[c] for c in docs.columns],
        "_size",
        F.col("_piece.first_word").alias("_low"),
        F.col("_piece.end_word").alias("_high"),
        F.col("_piece.shard").alias("_shard"),
        F.xxhash64(F.lit(SEED), "_piece.shard", "_piece.place", "_id").alias("_order"),
    )
    whole = rows.mapInArrow(cut, rows.schema)
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.repartitionByRange("_shard", "_order").sortWithinPartitions("_shard", "_order").select(*docs.columns)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` and return for each its size, its source's size and target, and the words taken of it."""
    draws, sources = draw_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, p: n + p["end_word"] - p["first_word"])
    rows = draws.join(F.broadcast(sources), "source_no")
    return rows.select("doc_id", "size", "source_size", "target", words.alias("taken"))
