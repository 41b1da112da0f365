"""Data layout and reuse: co-location by key, per-partition row counts, shared and checkpointed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redistribute(df: DataFrame, keys: Sequence[str], n: int | None = None, final_n: int | None = None) -> DataFrame:
    """Hash-partition rows by ``keys`` (co-locating each key for later joins or aggregates on it), then
    optionally narrow to ``final_n`` output partitions without another shuffle."""
    out = df.repartition(n, *keys) if n else df.repartition(*keys)
    return out.coalesce(final_n) if final_n else out


def partition_row_counts(df: DataFrame) -> DataFrame:
    """``(partition_id, row_count)`` of the current partitioning; empty partitions are absent."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))


def shared_result(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result that several outputs read, so it is computed once; call ``unpersist`` when done."""
    return df.persist(level)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage (reliable, survives executor
    loss), e.g. between repeated merges whose plans would otherwise grow with every step."""
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
