"""From raw documents to token files: quality, near-duplicates, benchmark passages, the mix of sources, and tokens.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written and read again as the next
stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontaminate, jaccard, linecrf, mixing, tokenfiles
from ledgerlake.session import small_batches, work_dir
from ledgerlake.sources.sinks import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose lines the quality classifier finds bad."""
    raw, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return linecrf.keep_good(docs, linecrf.fit_on_sample(raw, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files, in the order in which it is stored, and return where each document lies in them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenfiles.token_file_digests(docs, tokenizer_file, tokenfiles.stored_order())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        for i, (_, stage) in enumerate(STAGES):
            docs = materialize(stage(spark, docs, sf_dir), work_dir(spark, f"corpus_stage_{i}"))
    return docs
