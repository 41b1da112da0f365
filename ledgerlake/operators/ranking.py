"""Rankings, top-k, per-key latest/first rows and deduplication.

Per-key picks use aggregates over structs (partial aggregation shrinks a hot key to one row per task before
the shuffle). Rankings never put the whole table, or the whole of a hot key, through one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import materialize


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool = True,
                 columns: Sequence[str] | None = None, few_versions: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple, keeping ``columns``.

    Comparison is left to right with nulls lowest. Other atomic columns follow as further tie-breaks, so the
    pick is deterministic and exact copies collapse into one row. The filter on ``row_number() = 1`` lets Spark
    keep one row per key inside every task before the shuffle (WindowGroupLimit), so a hot key sends one row
    per task. That sorts each task's whole input, which takes memory with its size and saves nothing where keys have
    ``few_versions``: their rows are sorted only after the shuffle, a partition at a time.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in cols if c not in order]
    types = dict(df.dtypes)
    ties = [c for c in rest if not types[c].startswith(("map", "struct", "array", "variant"))]
    direction = (lambda c: F.col(c).desc_nulls_last()) if largest else (lambda c: F.col(c).asc_nulls_first())
    w = Window.partitionBy(*keys).orderBy(*[direction(c) for c in [*order, *ties]])
    named = [c for c in order if c in cols]
    out = df.select(*keys, *named, *rest, *[c for c in order if c not in cols and c not in keys])
    if few_versions:
        out = out.repartition(*keys)
    out = out.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == F.lit(1))
    return out.select(*keys, *named, *rest)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows of an ordering, with their 1-based ``position``.

    Sort and limit stay adjacent so Spark keeps only ``k`` rows per task (TakeOrderedAndProject); the position is
    numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must be a total order), numbered from 1.

    The filter sits directly on ``row_number`` so Spark limits each group inside every task before the shuffle
    (WindowGroupLimit), which also caps what a hot key sends.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= F.lit(n))


def rank_within(df: DataFrame, keys: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """``name`` = 1 + the number of rows in the same group with a strictly larger ``measure`` (SQL ``rank``).

    Rows are first counted per (group, value); the running count of larger values is a window over those
    distinct values, then joined back on (group, value). A hot group's rows are thus spread over many join
    partitions instead of being sorted in one task.
    """
    per_value = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + F.lit(1)).cast("int")).drop("_n")
    return df.join(ranks, [*keys, measure], "left")


def top_values_per_group(df: DataFrame, keys: Sequence[str], measure: str, n: int, name: str = "rank") -> DataFrame:
    """Rows whose ``measure`` has SQL ``rank`` (descending) at most ``n`` within their group; ties are all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= F.lit(n))


def dense_rank_desc(df: DataFrame, measure: str, name: str = "dense_rank", buckets: int | None = None) -> DataFrame:
    """Global dense rank of ``measure``, highest first, without a single-partition window.

    The distinct values are range-partitioned, highest first, and stored with their partition number. Each is ranked
    inside its partition, and a table with one row per partition adds the number of values before it. The ranks are
    joined back on the value, so equal values share one. Null measures get a null rank. The input is checkpointed
    first, so that it is computed once.
    """
    spark = df.sparkSession
    from ..session import checkpoint_root

    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    value = F.col("_value")
    values = df.select(F.col(measure).alias("_value")).where(value.isNotNull()).distinct()
    values = values.repartitionByRange(buckets, value.desc()).withColumn("_part", F.spark_partition_id())
    values = values.checkpoint(eager=True)
    counts = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(value.desc()))
    ranks = values.withColumn("_local", within).join(F.broadcast(offsets), "_part")
    ranks = ranks.select("_value", (F.col("_local") + F.col("_offset")).cast("bigint").alias(name))
    return df.join(ranks, F.col(measure) == value, "left").drop("_value")


def count_below(df: DataFrame, measure: str, name: str) -> DataFrame:
    """``df`` with the number of its rows that have a smaller ``measure``, without a window over all rows.

    Rows are counted per value, the values are range-partitioned, and a table with one row per partition adds the rows
    before it. ``measure`` must not be null. ``df`` is read twice, so it should be a stored table.
    """
    buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = df.groupBy(F.col(measure).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    values = values.repartitionByRange(buckets, "_value").withColumn("_part", F.spark_partition_id())
    values = materialize(values, work_dir(df.sparkSession, "value_counts"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("_part").agg(F.sum("_n").alias("_n"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    below = values.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(F.broadcast(offsets), "_part")
    below = below.select("_value", (F.col("_local") + F.col("_offset")).alias(name))
    return df.join(below, F.col(measure) == F.col("_value")).drop("_value")


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """A repeatable pseudo-random set of at most ``n`` rows: the ``n`` smallest hashes of (seed, key).

    Any row can be chosen, the same seed and input give the same rows, and only ``n`` rows per task are kept
    before the final merge.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
