"""Incremental loads: marks, change classification, keyed upserts and additive Gold merges.

Without a transactional table format, an upsert is a DataFrame operator: the stored rows and the changes are
reduced together to the winning version per key. Replaying the same changes yields the same table, because the
winner of a set of versions does not depend on how often a version is seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import pick_per_key

DEFAULT_MARK = dt.date(1900, 1, 1)


def rows_after_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly later than the last processed value (a naive datetime is a wall-clock time)."""
    from ..functions.parse import wall_clock

    bound = wall_clock(mark) if isinstance(mark, dt.datetime) else F.lit(mark)
    return df.where(F.col(column) > bound)


def rows_from_mark(df: DataFrame, column: str, mark: dt.date, lookback_days: int = 0) -> DataFrame:
    """Rows dated on or after ``mark`` minus ``lookback_days``, so slightly late rows are not lost."""
    return df.where(F.col(column) >= F.date_sub(F.lit(mark), lookback_days))


def left_behind_count(df: DataFrame, column: str, mark: dt.date, lookback_days: int = 0) -> DataFrame:
    """One row: how many dated rows fall before the window of :func:`rows_from_mark`."""
    before = F.col(column) < F.date_sub(F.lit(mark), lookback_days)
    return df.agg(F.count_if(F.coalesce(before, F.lit(False))).cast("bigint").alias("rows_left_behind"))


def current_mark(run_log: DataFrame, column: str = "watermark_after", default: dt.date = DEFAULT_MARK) -> Column:
    """Aggregate Column: the last committed mark of a run log, or ``default`` for an empty log."""
    return F.coalesce(F.max(column), F.lit(default))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``keys``: per key, the version greatest by ``order`` wins.

    Matched keys take the winning change whole (nulls included), new keys are inserted and untouched keys stay.
    Nothing is deleted. Applying the same changes again changes nothing.
    """
    cols = target.columns
    both = target.unionByName(changes.select(*cols))
    rest = [c for c in cols if c not in keys]
    return pick_per_key(both, list(keys), list(order), columns=rest, few_versions=True).select(*cols)


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that only one of two versions of a table has, with ``count``: how many more times it has them.

    Both versions are dealt by ``keys`` first and compared a partition at a time, so no task holds the rows of a large file.
    """
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    counts = sides.repartition(*keys).groupBy(*before.columns).agg(F.abs(F.sum("_side")).alias("count"))
    return counts.where(F.col("count") > 0)


def upsert_replace(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Merge where a change always replaces the stored row of its key (MERGE ... WHEN MATCHED UPDATE).

    Among several changes of one key the greatest by ``version`` wins. Untouched target rows stay.
    """
    cols = target.columns
    latest = pick_per_key(changes.select(*cols), list(keys), list(version), columns=[c for c in cols if c not in keys])
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*cols))


def classify_changes(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    compare: Sequence[str],
    day: str,
    label: str = "change_type",
) -> DataFrame:
    """Label batch rows against a keyed target: ``unchanged``, ``updated``, ``late`` or ``new``.

    A known key is unchanged when every ``compare`` column equals the stored value (null equals null), else
    updated. An unknown key is late when its ``day`` is not after the target's latest day, else new. The latest
    day is one control value read from the target.
    """
    stored = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in compare]).withColumn("_t_hit", F.lit(True))
    latest = target.agg(F.max(day)).first()[0]
    j = batch.join(stored, key, "left").withColumn("_t_latest_day", F.lit(latest).cast("date"))
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    lab = (
        F.when(F.col("_t_hit") & same, "unchanged")
        .when(F.col("_t_hit"), "updated")
        .when(F.col(day) <= F.col("_t_latest_day"), "late")
        .otherwise("new")
    )
    return j.withColumn(label, lab).drop(*[f"_t_{c}" for c in compare], "_t_hit", "_t_latest_day")


def merge_additive(gold: DataFrame, batch: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add a batch's per-key measures to stored totals; a missing side counts as 0, null keys group together.

    A union followed by one aggregate: the shuffle carries one partial row per key and task.
    """
    both = gold.select(*keys, *measures).unionByName(batch.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def signed_delta(added: DataFrame, removed: DataFrame, keys: Sequence[str], count: str, total: str,
                 amount: str = "amount") -> DataFrame:
    """Per-key change of a (count, total) Gold table: rows added count +1 and +amount, rows removed -1 and -amount."""
    plus = added.select(*keys, F.lit(1).cast("bigint").alias(count), F.col(amount).cast("decimal(38,2)").alias(total))
    minus = removed.select(*keys, F.lit(-1).cast("bigint").alias(count), (-F.col(amount)).cast("decimal(38,2)").alias(total))
    return plus.unionByName(minus).groupBy(*keys).agg(
        F.sum(count).cast("bigint").alias(count), F.sum(total).cast("decimal(38,2)").alias(total)
    )


def merge_counted_totals(gold: DataFrame, delta: DataFrame, keys: Sequence[str], count: str, total: str) -> DataFrame:
    """Apply a signed delta to a (count, total) Gold table; keys whose count reaches 0 are removed."""
    merged = merge_additive(gold, delta, keys, [count, total])
    return merged.where(F.col(count) != 0).select(
        *keys, F.col(count).cast("bigint").alias(count), F.col(total).cast("decimal(38,2)").alias(total)
    )
