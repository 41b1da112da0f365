"""Physical layout: Bronze landing by date, small-file compaction, per-partition file counts and lineage cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .sinks import write_partitions


def land(df: DataFrame, path: str, date_column: str, source_ts: str) -> None:
    """Store raw rows unchanged plus ``date_column`` (the date of ``source_ts``), partitioned by it.

    Only the dates present in ``df`` are replaced, so re-landing a date is idempotent and leaves the other dates
    as stored.
    """
    write_partitions(df.withColumn(date_column, F.to_date(source_ts)), path, [date_column])


def read_landed(spark: SparkSession, path: str, schema: StructType | str, date_column: str) -> DataFrame:
    """Read a landed dataset with its declared schema plus the partition date column."""
    base = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType(base.fields + StructType.fromDDL(f"{date_column} date").fields)
    return spark.read.schema(full).parquet(path)


def files_per_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and distinct data files per partition value of a file-based DataFrame."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
    )


def compact(df: DataFrame, dst: str, by: Sequence[str], max_rows: int) -> None:
    """Rewrite a partitioned dataset into files of at most ``max_rows`` rows each.

    Each partition value is spread over ``ceil(rows / max_rows)`` write tasks, found from a per-partition count
    (one row per partition value, broadcast). A large partition is therefore written in parallel, and the
    writer's ``maxRecordsPerFile`` guarantees the bound even when two slices share a task.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    slices = counts.select(*by, F.greatest(F.ceil(F.col("_n") / F.lit(max_rows)), F.lit(1)).cast("int").alias("_slices"))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    sliced = df.join(F.broadcast(slices), list(by)).withColumn("_slice", F.pmod(row_hash, F.col("_slices")))
    out = sliced.repartition(*[F.col(c) for c in by], F.col("_slice")).drop("_slices", "_slice")
    out.write.mode("overwrite").option("maxRecordsPerFile", max_rows).partitionBy(*by).parquet(dst)


def swap_in(spark: SparkSession, current: str, replacement: str, retired: str) -> None:
    """Make ``replacement`` the dataset at ``current``; the previous files move to ``retired``.

    Two renames through the Hadoop file system API, so readers see either the old or the new files. Nothing is
    deleted: the retired copy is left for the owner's retention policy.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    cur = jvm.org.apache.hadoop.fs.Path(current)
    fs = cur.getFileSystem(conf)
    if fs.exists(cur) and not fs.rename(cur, jvm.org.apache.hadoop.fs.Path(retired)):
        raise OSError(f"could not retire {current}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(replacement), cur):
        raise OSError(f"could not move {replacement} to {current}")
