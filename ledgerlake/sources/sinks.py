"""Sinks and layered tables: overwrite, append, partitioned and partition-replacing writes, read-or-empty.

A job never writes to a path it is reading in the same plan: Spark would delete the input before reading it.
Jobs that update a table write a new version next to the old one and then switch to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partitions that a write task keeps open at a time; rows of further ones are sorted first.
OPEN_FILES = 4
# Codec of stored tables: about a quarter smaller than Parquet's usual one.
COMPRESSION = "zstd"


def cluster_for_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by the partition columns plus a row hash before a partitioned write.

    Each write task then holds a contiguous run of partition values, so a value gets few files, many small values
    share a task, and a large value is split over several tasks by the hash instead of landing in one.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    # An explicit task count: adaptive coalescing would fold a small input into one task writing every file.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in partition_by], row_hash)


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = False,
                    open_files: int = OPEN_FILES) -> None:
    """Replace the dataset at ``path``; ``cluster`` first groups rows by partition value (many-valued keys)."""
    if partition_by and cluster:
        df = cluster_for_partitions(df, partition_by)
    w = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _open_files(df.sparkSession, 0 if cluster else open_files):
        w.parquet(path)


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let write tasks keep up to ``files`` partitions open, so that they need not sort all their rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the dataset at ``path`` (audit logs, quarantine)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions of ``path`` stay as stored.

    A dataset that does not exist yet is written directly, without the staging step of partition-wise
    overwrite, which gives the same result.
    """
    w = cluster_for_partitions(df, partition_by).write.mode("overwrite").option("compression", COMPRESSION)
    if path_exists(df.sparkSession, path):
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The dataset at ``path`` read with ``schema``, or an empty one of that schema when nothing exists yet.

    Only a missing path means "no table"; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back: a durable cut of the lineage."""
    write_overwrite(df, path, partition_by, cluster)
    return df.sparkSession.read.parquet(path)


def table_roundtrip(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` in format ``fmt`` and read it back with the same schema."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
