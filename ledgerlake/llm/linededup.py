"""Reversible removal of lines that many documents share.

The exact state is a reference-count table: for every distinct line the number of documents that hold it. Documents
come and go by adding to and subtracting from these counts. The lines whose count has reached the limit also lie in
cuckoo filters, sharded by key, which can forget single keys; tasks carry the filters and look lines up in them. The
few rarer lines that a filter takes for common ones are listed from the exact table beforehand, so none is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at
from ledgerlake.llm.cuckoo import SLOTS, CuckooFilter
from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

MIN_DOCS = 10
SHARD_KEYS = 100_000
# Filters that a task carries at once; more of them are used in several passes over the text.
FILTER_BYTES = 128 << 20

COUNTS_SCHEMA = "high bigint, low bigint, n_docs bigint"
FILTERS_SCHEMA = "shard int, buckets int, filter binary"


def line_key(line: bytes) -> bytes:
    """16-byte key of a line: outer white space and ASCII case do not matter. Blank lines have the key b""."""
    line = line.strip(at.SPACE_BYTES).lower()
    return xxhash.xxh3_128_digest(line) if line else b""


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def count_lines(docs: DataFrame) -> DataFrame:
    """For every distinct line of ``docs`` (blank ones left out) the number of rows whose text holds it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text", 1 << 24):
            found: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                found.update({line_key(line) for line in (text or "").encode().split(b"\n")})
            found.pop(b"", None)
            high, low = _halves(list(found))
            columns = [pa.array(high), pa.array(low), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "n_docs"])

    rows = docs.select("text").mapInArrow(count, COUNTS_SCHEMA)
    return rows.groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs"))


def change_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The reference counts after adding and removing whole documents; lines that no document holds disappear."""
    rows = counts
    if added is not None:
        rows = rows.unionByName(count_lines(added))
    if removed is not None:
        rows = rows.unionByName(count_lines(removed).withColumn("n_docs", -F.col("n_docs")))
    return rows.groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _shard(shards: int):
    return F.pmod(F.shiftright("high", 33), F.lit(shards)).cast("int")


def build_filters(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """One cuckoo filter per shard of the lines that at least ``min_docs`` documents hold."""
    common = counts.where(F.col("n_docs") >= min_docs)
    n = common.count()
    shards = max(1, math.ceil(n / SHARD_KEYS))
    buckets = 1 << max(4, math.ceil(math.log2(2 * max(n, 1) / shards / SLOTS)))

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(buckets)
        made.add(keys["high"].to_numpy(), keys["low"].to_numpy())
        return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "buckets": [buckets], "filter": [made.table.tobytes()]})

    made = common.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, FILTERS_SCHEMA)
    # Every shard has a filter, be it empty, so that their number tells how keys are dealt.
    empty = common.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    rows = empty.join(made, "shard", "left")
    return rows.select("shard", F.coalesce("buckets", F.lit(buckets)).alias("buckets"), "filter")


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The filters after the counts changed: lines that became common are added, those that no longer are, discarded."""
    shards = filters.count()
    old = before.where(F.col("n_docs") >= min_docs).select("high", "low")
    new = after.where(F.col("n_docs") >= min_docs).select("high", "low")
    changed = new.join(old, ["high", "low"], "left_anti").withColumn("added", F.lit(True))
    changed = changed.unionByName(old.join(new, ["high", "low"], "left_anti").withColumn("added", F.lit(False)))

    def change(held: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        kept = CuckooFilter(int(held["buckets"].iloc[0]), held["filter"].iloc[0])
        gone, come = keys[~keys["added"].astype(bool)], keys[keys["added"].astype(bool)]
        kept.discard(gone["high"].to_numpy(), gone["low"].to_numpy())
        kept.add(come["high"].to_numpy(), come["low"].to_numpy())
        return held.assign(filter=[kept.table.tobytes()])

    keyed = changed.withColumn("shard", _shard(shards)).groupBy("shard")
    return filters.groupBy("shard").cogroup(keyed).applyInPandas(change, FILTERS_SCHEMA)


def drop_common_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``text`` without the lines that at least ``min_docs`` documents hold, ``n_lines`` and ``n_dropped``.

    ``counts`` and ``filters`` are the stored state. A null or empty text is one empty line, which always stays, as do
    all blank lines. The other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    size = filters.agg(F.count(F.lit(1)), F.sum(F.col("buckets").cast("bigint") * SLOTS * 4)).first()
    shards, passes = size[0], max(1, math.ceil((size[1] or 0) / FILTER_BYTES))
    zero = F.lit(0).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n_lines", zero).withColumn("n_dropped", zero)
    for k in range(passes):
        held = {r.shard: CuckooFilter(r.buckets, r["filter"]) for r in filters.where(F.col("shard") % passes == k).collect()}
        carried = spark.sparkContext.broadcast(held)
        rare = counts.where(F.col("n_docs") < min_docs).mapInArrow(_mistaken(carried, shards), "high bigint, low bigint")
        # About one rare line in 500 million is mistaken for a common one.
        mistaken = {r.high.to_bytes(8, "little", signed=True) + r.low.to_bytes(8, "little", signed=True) for r in rare.collect()}
        rows = rows.mapInArrow(_dropper(carried, shards, mistaken), "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
        if k + 1 < passes:
            rows = materialize(rows, work_dir(spark, "line_pass"))
    return rows


def _common(held: dict[int, CuckooFilter], shards: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Which keys the filters at hand know."""
    out = np.zeros(len(high), dtype=bool)
    shard = (high >> 33) % shards
    for k, known in held.items():
        at_ = np.flatnonzero(shard == k)
        out[at_] = known.contains(high[at_], low[at_])
    return out


def _mistaken(carried, shards: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = batch.column("high").to_numpy(), batch.column("low").to_numpy()
            hit = _common(carried.value, shards, high, low)
            yield pa.RecordBatch.from_arrays([pa.array(high[hit]), pa.array(low[hit])], names=["high", "low"])

    return find


def _dropper(carried, shards: int, mistaken: set[bytes]):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.pieces(batches, "text", 1 << 24):
            split = [text.encode().split(b"\n") for text in batch.column("text").to_pylist()]
            keys = [line_key(line) for lines in split for line in lines]
            distinct = list(set(keys) - {b""} - mistaken)
            common = {k for k, hit in zip(distinct, _common(carried.value, shards, *_halves(distinct))) if hit}
            texts, dropped, i = [], [], 0
            for lines in split:
                kept = [line for line, key in zip(lines, keys[i : i + len(lines)]) if key not in common]
                i += len(lines)
                texts.append(b"\n".join(kept).decode())
                dropped.append(len(lines) - len(kept))
            earlier = batch.column("n_dropped").to_numpy()
            before = batch.column("n_lines").to_numpy()
            n_lines = np.where(before > 0, before, [len(lines) for lines in split])
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(earlier + dropped)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_lines", "n_dropped"])

    return drop


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that ten or more ``documents`` share and return each document's line counts and kept digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = materialize(count_lines(docs), work_dir(spark, "line_counts"))
    filters = materialize(build_filters(counts), work_dir(spark, "line_filters"))
    kept = drop_common_lines(docs, counts, filters)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
