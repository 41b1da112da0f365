"""Bounded-memory sketches: heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float, capacity: int = 10_000) -> DataFrame:
    """Keys that hold at least ``min_share`` of the rows with a key, with their approximate ``row_count``.

    Spark's frequent-items sketch keeps ``capacity`` counters per task and merges them; its counts are off by at most
    about ``3.5 / capacity`` of the rows. Keys are reported from three quarters of the share on, so none that holds
    the full share is missed. Null keys are ignored; a table without keys has no heavy hitters.
    """
    least = 0.75 * min_share
    top = F.call_function("approx_top_k", F.col(key), F.lit(min(capacity, math.ceil(1 / least))), F.lit(capacity))
    found = df.where(F.col(key).isNotNull()).agg(top.alias("_top"), F.count(key).alias("_rows"))
    items = found.select(F.explode("_top").alias("_item"), "_rows").where(F.col("_item.count") >= least * F.col("_rows"))
    return items.select(F.col("_item.item").alias(key), F.col("_item.count").cast("bigint").alias("row_count"))
