"""Benchmark decontamination: find benchmark passages in training text and remove them or their documents.

The word windows of the test items are few, so their hashes go to every task as one broadcast set. Each document is
scanned once: its windows are looked up by hash, and every hit is verified word for word before it counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm import arrowtext as at
from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

WINDOW_WORDS = 10

# Benchmark text sent to the tasks at once. A larger benchmark is scanned for in several passes of this size.
BROADCAST_BYTES = 32 << 20

# Spans are runs of hit words: word numbers, and bytes of the UTF-8 text; the ends are exclusive.
HITS_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_hit bigint,"
    " spans array<struct<word:bigint,word_end:bigint,byte:bigint,byte_end:bigint>>, item_ids array<string>"
)

_FILTER_BITS = 22


@dataclass
class WindowSet:
    """Windows of one length: sorted hashes, and for each hash the wordings with the items that hold them."""

    hashes: np.ndarray
    wordings: dict[int, dict[bytes, list[str]]]
    maybe: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of hashes that are in the set."""
        at_ = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at_]), len(self.hashes) - 1)
        return at_[self.hashes[place] == hashes[at_]]


def window_sets(items: list[tuple[str | None, str]], window: int = WINDOW_WORDS) -> dict[int, WindowSet]:
    """The normalised windows of the items by length: ``window`` words, or all words of a shorter item."""
    found: dict[int, dict[int, dict[bytes, list[str]]]] = defaultdict(lambda: defaultdict(dict))
    for item_id, text in items:
        data, bounds = at.text_bytes(pa.array([text], pa.string()))
        data = at.lower_ascii(data)
        starts, ends, _ = at.words(data, bounds, at.ALNUM_WORDS)
        if len(starts) == 0:
            continue
        width = min(window, len(starts))
        hashes = at.window_hashes(at.word_hashes(data, starts, ends), width)
        for i, h in enumerate(hashes.tolist()):
            owners = found[width][h].setdefault(_wording(data, starts, ends, i, width), [])
            if item_id is not None and item_id not in owners:
                owners.append(item_id)
    return {w: WindowSet(np.array(sorted(x), dtype=np.uint64), dict(x)) for w, x in found.items()}


def _wording(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, width: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts[first : first + width], ends[first : first + width]))


_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "word_end", "byte", "byte_end")]))


def scan_batch(batch: pa.RecordBatch, sets: dict[int, WindowSet]) -> pa.RecordBatch:
    """Add the hits of ``sets`` to those that the rows (of :data:`HITS_SCHEMA`) already carry."""
    raw, bounds = at.text_bytes(batch.column("text"))
    data = at.lower_ascii(raw)
    starts, ends, of_text = at.words(data, bounds, at.ALNUM_WORDS)
    hashes = at.word_hashes(data, starts, ends)
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for t, (spans, ids) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())):
        for span in spans or ():
            covered[of_text[t] + span["word"]] += 1
            covered[of_text[t] + span["word_end"]] -= 1
        items[t].update(ids or ())
    for width, known in sets.items():
        windows = at.window_hashes(hashes, width)
        first = known.candidates(windows)
        text_of = np.searchsorted(of_text, first, side="right") - 1
        inside = first + width <= of_text[text_of + 1]
        for i, t in zip(first[inside].tolist(), text_of[inside].tolist()):
            owners = known.wordings[int(windows[i])].get(_wording(data, starts, ends, i, width))
            if owners is not None:
                covered[i] += 1
                covered[i + width] -= 1
                items[t].update(owners)
    hit = np.cumsum(covered[:-1]) > 0
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[of_text])
    spans = [_spans(hit, starts, ends, of_text[t], of_text[t + 1], bounds[t]) if n else [] for t, n in enumerate(n_hit)]
    found = {
        "n_words": pa.array(np.diff(of_text).astype(np.int64)),
        "n_hit": pa.array(n_hit.astype(np.int64)),
        "spans": pa.array(spans, _SPANS),
        "item_ids": pa.array([sorted(items[t]) for t in range(batch.num_rows)], pa.list_(pa.string())),
    }
    return pa.RecordBatch.from_arrays([found.get(n, batch.column(n)) for n in batch.schema.names], names=batch.schema.names)


def _spans(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray, lo: int, hi: int, base: int) -> list[dict[str, int]]:
    """Runs of hit words of the text that holds the words from ``lo`` to ``hi`` and begins at byte ``base``."""
    flags = np.concatenate([[False], hit[lo:hi], [False]])
    turns = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
    return [
        {"word": a, "word_end": b, "byte": int(starts[lo + a] - base), "byte_end": int(ends[lo + b - 1] - base)}
        for a, b in zip(turns[::2], turns[1::2])
    ]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document its text and words, the words inside benchmark windows, their spans, and the ids of the items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are not read.
    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case. A null or empty text
    has no words. An item without words never matches; one without an id marks hits but is not listed; repeated
    items count once. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = max(1, math.ceil(size / BROADCAST_BYTES))
    none = F.lit(0).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", none.alias("n_words"), none.alias("n_hit"))
    rows = rows.select("*", F.expr("array()").alias("spans"), F.expr("array()").alias("item_ids"))
    rows = rows.to(StructType.fromDDL(HITS_SCHEMA))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        sets = spark.sparkContext.broadcast(window_sets([(r.item_id, r.text) for r in part.collect()], window))

        def scan(batches: Iterator[pa.RecordBatch], sets=sets) -> Iterator[pa.RecordBatch]:
            for batch in at.pieces(batches, "text"):
                yield scan_batch(batch, sets.value)

        rows = rows.mapInArrow(scan, HITS_SCHEMA)
        if k + 1 < passes:
            rows = materialize(rows, work_dir(spark, "benchmark_pass"))
    return rows


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns; documents without text stay."""
    hits = find_benchmark_passages(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``text`` of every document with the benchmark passages cut out of its text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    raw = texts[i].encode()
                    for span in reversed(spans):
                        raw = raw[: span["byte"]] + raw[span["byte_end"] :]
                    texts[i] = raw.decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    hits = find_benchmark_passages(docs, benchmark, window)
    return hits.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id bigint, text string")


def contamination_report(spark, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, those inside passages of ``benchmark``, and the digest of the items."""
    hits = find_benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
