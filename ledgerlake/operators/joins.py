"""Joins: size-checked broadcast lookups, enrichment, salted joins for hot keys and date-range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped whole to every task instead of shuffling the facts.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows; otherwise leave the choice to Spark.

    The check is a bounded count (it stops at ``max_rows + 1``), so it costs one small job on a lookup table and
    never materializes a large one. Beyond the bound the join shuffles both sides by key.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich_left(fact: DataFrame, dim: DataFrame, keys: Sequence[str], marker: str | None = None) -> DataFrame:
    """Every fact row with the dimension's attributes; ``marker`` is true when a dimension row matched.

    ``dim`` must hold at most one row per key, or fact rows multiply.
    """
    if marker:
        dim = dim.withColumn(marker, F.lit(True))
    out = fact.join(dim, list(keys), "left").select(*fact.columns, *[c for c in dim.columns if c not in keys])
    if marker:
        out = out.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return out


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows of ``df``.

    At most ``1 / min_share`` keys can qualify, so the result has a proven size bound and may be broadcast. The
    row total is a single control value read back to the driver; the per-key counts stay distributed.
    """
    rows = df.where(F.col(key).isNotNull())
    total = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(total * min_share)).select(key)


def join_salted(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    hot: DataFrame,
    salt_columns: Sequence[str],
    buckets: int = 16,
    how: str = "left",
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` with the rows of hot keys spread over ``buckets`` salts.

    Fact rows of a hot key get a salt from a hash of ``salt_columns`` (deterministic, so a retried task gives the
    same split); other keys get salt 0. Dimension rows of hot keys are replicated once per salt. The result equals
    the plain join. ``hot`` holds the hot keys (bounded, see :func:`hot_keys`) and is broadcast.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted joins support inner and left joins")
    hot_flag = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    f = fact.join(hot_flag, key, "left")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(buckets))
    f = f.withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)).cast("int")).drop("_hot")
    d = dim.join(hot_flag, key, "left")
    d = d.withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return f.join(d, [key, "_salt"], how).drop("_salt")


def join_within_days(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_date: str,
    anchor_date: str,
    days: int = 30,
) -> DataFrame:
    """Events of each key dated from the anchor date through ``days`` later, both ends included.

    An equi-join on the key plus a range condition: Spark hashes on the key and evaluates the range per match.
    """
    a = anchors.withColumnRenamed(key, "_anchor_key")
    cond = (
        (events[key] == a["_anchor_key"])
        & (events[event_date] >= a[anchor_date])
        & (events[event_date] <= F.date_add(a[anchor_date], days))
    )
    return events.join(a, cond, "inner").drop("_anchor_key")


def attach_group_min(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Attach the per-key minimum of ``value`` to every row.

    Computed as an aggregate joined back on the key, which keeps partial aggregation and lets a hot key's rows be
    split by adaptive skew handling; a window partitioned by the key would put all of a hot key's rows in one task.
    """
    mins = df.groupBy(key).agg(F.min(value).alias(name))
    return df.join(mins, key, "left")


def runs_by_key(versions: DataFrame, key: str, start: str, value: str, name: str = "runs") -> DataFrame:
    """One row per key with its ``name``: a list of ``(start, value)`` in order of ``start``, one for each change of value.

    ``versions`` holds at most one row for each key and start. Versions that repeat the value before them (null equals
    null) add nothing, so the list is as long as the value's history, not as the number of versions.
    """
    w = Window.partitionBy(key).orderBy(start)
    before = versions.withColumn("_n", F.row_number().over(w)).withColumn("_before", F.lag(value).over(w))
    changes = before.where((F.col("_n") == 1) | ~F.col("_before").eqNullSafe(F.col(value)))
    run = F.struct(F.col(start).alias("start"), F.col(value).alias("value"))
    return changes.groupBy(key).agg(F.sort_array(F.collect_list(run)).alias(name))


def run_at(runs: Column, when: Column) -> Column:
    """The value that a list of :func:`runs_by_key` has at ``when``; the first one before its start."""
    begun = F.filter(runs, lambda r: r["start"] <= when)
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(runs, 0))["value"]
