"""Token files: documents as token ids in Huffman-coded binary blocks, in ascending order of ``doc_id`` or any other.

A dataset has two Parquet folders. ``codebook`` holds the code length of every id, made from the counts of all
documents. ``blocks`` holds rows that decode on their own: the coded bits of consecutive documents, each from a new
byte on, their ids and token counts, and the bit length of every span of 64 tokens, from which the spans of a block
decode side by side through one lookup table. Parquet's commit makes the files safe to write from tasks that may be
lost and repeated, on any storage that Spark can write to.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at
from ledgerlake.llm.huffman import Codebook, code_lengths, pack, unpack
from ledgerlake.session import work_dir

BLOCK_BYTES = 1 << 20
# Text encoded at once: more saves some lookups of distinct chunks, but takes memory several times its size.
TOKENIZE_BYTES = 1 << 22
CACHED_CHUNKS = 800_000
END_ID = 2

BLOCK_SCHEMA = (
    "shard int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, counts array<bigint>,"
    " doc_bytes array<bigint>, spans binary, body binary"
)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


# A letter before other punctuation than an apostrophe (contractions) or a bar (special tokens): two tokens meet there.
_LETTER_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([!-&(-/:-@\[-`{}~])"


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, id_type: str) -> Callable[[pa.Array], list[bytes]]:
    """Encode texts to packed ids, remembering the ids of chunks between spaces, line breaks and ends of words.

    No token of this kind of tokenizer (white space dropped before the merges) crosses such a place, so a text's ids
    are those of its chunks, and most chunks are words seen before.
    """
    tokenizer = _tokenizer(tokenizer_file)
    known: dict[str, bytes] = {}

    def learn(chunks: list[str]) -> None:
        # The tokenizer folds case itself; doing it first for plain words saves encoding "The" beside "the".
        plain = {c: c.lower() if c.isascii() and c.isalpha() else c for c in chunks}
        new = list(set(plain.values()).difference(known))
        for chunk, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[chunk] = array("H" if id_type == "<u2" else "I", found.ids).tobytes()
        known.update((c, known[p]) for c, p in plain.items())

    def encode(texts: pa.Array) -> list[bytes]:
        texts = pc.replace_substring_regex(texts.fill_null(""), _LETTER_END, r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        chunks = split.flatten().dictionary_encode()
        if len(known) > CACHED_CHUNKS:
            known.clear()
        distinct = chunks.dictionary.to_pylist()
        learn([c for c in distinct if c not in known])
        packed = [known[c] for c in distinct]
        for chunk in distinct:
            if len(chunk) > 100:
                del known[chunk]
        pool = np.frombuffer(b"".join(packed), dtype=id_type)
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // np.dtype(id_type).itemsize
        which = chunks.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        bounds = (ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])] * np.dtype(id_type).itemsize).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    return encode


def tokenize(docs: DataFrame, tokenizer_file: str, id_type: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``place`` and ``ids``: the token ids of each whole text with ``end_id`` after them, packed as ``id_type``.

    A null text is an empty one and has the end id alone. The tokenizer file must lie at the same path everywhere.
    """
    end = np.array([end_id], dtype=id_type).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, id_type)
        for batch in at.pieces(batches, "text", TOKENIZE_BYTES):
            ids = [x + end for x in encoder(batch.column("text"))]
            columns = [batch.column("doc_id"), batch.column("place"), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "ids"])

    return docs.select("doc_id", "place", "text").mapInArrow(encode, "doc_id bigint, place bigint, ids binary")


def count_ids(tokens: DataFrame, id_type: str) -> DataFrame:
    """How often each id occurs over all documents; every task adds up its own ids first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            data, _ = at.text_bytes(batch.column("ids"))
            found = np.bincount(data.view(id_type))
            if len(found) > len(total):
                found[: len(total)] += total
                total = found
            else:
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def stored_order() -> Column:
    """Where a row lies in a Parquet table that Spark wrote: by part file, then by row."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("bigint")
    return F.shiftleft(F.coalesce(part, F.lit(0)), 40) + F.col("_metadata.row_index")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, order: Column | None = None) -> None:
    """Write the documents' token ids to ``path`` in ascending order of ``order``, else of ``doc_id`` (null first).

    ``docs`` needs ``doc_id`` and ``text``. Repeated ids are kept as documents of their own, in any order. The ids are
    staged once, because the code needs the counts of all documents before the first one can be coded.
    """
    spark = docs.sparkSession
    id_type = "<u2" if _tokenizer(tokenizer_file).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
    staged = work_dir(spark, "token_ids")
    place = F.col("doc_id") if order is None else order
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", place.cast("bigint").alias("place"))
    tokenize(rows, tokenizer_file, id_type, end_id).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.schema("doc_id bigint, place bigint, ids binary").parquet(staged)
    counts = count_ids(tokens, id_type).toPandas()  # at most one row for each id of the vocabulary
    book = Codebook(counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64)))
    lengths = [(int(i), int(n)) for i, n in zip(book.ids, book.lengths)]
    spark.createDataFrame(lengths, "id bigint, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(book)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in at.pieces(batches, "ids", 2 * BLOCK_BYTES):
            data, bounds = at.text_bytes(batch.column("ids"))
            bounds = bounds // np.dtype(id_type).itemsize
            bodies, spans = pack(data.view(id_type), bounds, encoder)
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(spans, pa.binary()), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "spans", "body"])

    # Coded after the shuffle: finding the ranges reads the rows once more, which would code them twice.
    ordered = tokens.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "ids")
    ordered.mapInArrow(lambda batches: _blocks(code(batches)), BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the coded documents of one range of places together as blocks of about BLOCK_BYTES."""
    shard, first = TaskContext.get().partitionId(), 0
    schema = pa.schema(
        [("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64())]
        + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "counts", "doc_bytes")]
        + [("spans", pa.binary()), ("body", pa.binary())]
    )
    for batch in at.pieces(batches, "body", BLOCK_BYTES):
        ids, counts, spans, bodies = (batch.column(i).to_pylist() for i in range(4))
        n = sum(counts)
        row = [shard, first, n, ids, counts, [len(b) for b in bodies], b"".join(spans), b"".join(bodies)]
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)
        first += n


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. The order of documents is that of ``start``.
    """
    book = spark.read.schema("id bigint, bits int").parquet(f"{path}/codebook").toPandas()
    shared = spark.sparkContext.broadcast(Codebook(book["id"].to_numpy(), book["bits"].to_numpy()))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote a file, so the running total and its broadcast stay small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared.value.decoder()
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], dtype=np.int64)
                ids = unpack(row["body"], np.array(row["doc_bytes"], dtype=np.int64), row["spans"], counts, decoder)
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum(counts)
                starts = ends - counts
                texts = [raw[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_token"] + row["offset"])]
                columns += [pa.array(counts), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    rows = blocks.join(F.broadcast(offsets), "shard").drop("shard", "n_tokens")
    return rows.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_file: str, order: Column | None = None) -> DataFrame:
    """Write token files of ``docs`` to the shared work folder and return the place and checksum of every document."""
    path = work_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_file, order=order)
    read = read_token_files(docs.sparkSession, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files and read back where each document lies and the checksum of its ids.

    The tokenizer file is taken from the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_file_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
