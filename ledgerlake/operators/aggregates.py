"""Aggregates: spend KPIs, daily KPIs, pivots, cohorts and token counts.

Every aggregate is a ``groupBy().agg()`` so Spark combines map-side before the shuffle. Money sums stay exact
decimals; averages are derived from the exact sum and count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.derive import money_avg, month_start, months_between_starts
from ..functions.parse import to_money_total


def spend_kpis(df: DataFrame, keys: Sequence[str], amount: str = "amount", extra: Sequence[Column] = ()) -> DataFrame:
    """``txn_count``, exact ``total_spend`` and ``avg_spend`` (half up to cents) per key, plus ``extra`` aggregates."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        to_money_total(F.sum(amount)).alias("total_spend"),
        *extra,
    )
    return out.withColumn("avg_spend", money_avg("total_spend", "txn_count"))


def totals_by(df: DataFrame, keys: Sequence[str | Column], amount: str = "amount",
              count_name: str = "txn_cnt", total_name: str = "total_amount") -> DataFrame:
    """Row count and exact amount total per group; null keys form their own group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        to_money_total(F.sum(amount)).alias(total_name),
    )


def daily_kpis(df: DataFrame, day: str = "txn_date", amount: str = "amount") -> DataFrame:
    """``daily_txn_count`` and exact ``daily_total_spend`` per calendar day."""
    return totals_by(df, [day], amount, "daily_txn_count", "daily_total_spend")


def velocity_alerts(df: DataFrame, key: str, day: str, min_count: int = 3) -> DataFrame:
    """(key, day, txn_count) groups with at least ``min_count`` rows."""
    return (
        df.groupBy(key, day)
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .where(F.col("txn_count") >= F.lit(min_count))
    )


def pivot_totals(
    df: DataFrame,
    key: str,
    pivot_col: str | Column,
    values: Sequence[str],
    amount: str = "amount",
    prefix: str = "spend_",
    other: str | None = "spend_other",
) -> DataFrame:
    """One row per key, one exact total per listed value plus one for all others, gaps filled with 0.00.

    The value list is an argument: discovering it would cost a job and make the schema depend on the data. Each
    column is a conditional sum in one aggregate, so there is a single shuffle whatever the width.
    """
    p = F.col(pivot_col) if isinstance(pivot_col, str) else pivot_col
    zero = F.lit(0).cast("decimal(38,2)")
    aggs = [
        F.coalesce(to_money_total(F.sum(F.when(p == F.lit(v), F.col(amount)))), zero).alias(
            prefix + v.replace(" ", "_")
        )
        for v in values
    ]
    if other:
        rest = ~p.isin(list(values)) | p.isNull()
        aggs.append(F.coalesce(to_money_total(F.sum(F.when(rest, F.col(amount)))), zero).alias(other))
    return df.groupBy(key).agg(*aggs)


def retention_cohorts(df: DataFrame, key: str, day: str) -> DataFrame:
    """Distinct active keys per (first active month, months since it); empty cells are absent.

    Activity is first reduced to distinct (key, month) pairs, then each key's first month is attached by an
    aggregate joined back on the key, and the last count is over those pairs, so no step holds a key's raw rows.
    """
    active = df.select(key, month_start(day).alias("activity_month")).where(F.col(key).isNotNull()).distinct()
    first = active.groupBy(key).agg(F.min("activity_month").alias("cohort_month"))
    cells = active.join(first, key).withColumn(
        "month_index", months_between_starts("cohort_month", "activity_month")
    )
    return cells.groupBy("cohort_month", "month_index").agg(F.count(F.lit(1)).alias("active_customers"))


def token_counts(df: DataFrame, by: Sequence[str], text: str, sep: str = ",",
                 name: str = "action", count_name: str = "action_count") -> DataFrame:
    """Count normalized tokens (trimmed, lower-cased, empty dropped) of delimited text per group.

    Every occurrence counts, repeats within a row included; null text gives no token. ``sep`` is a regular
    expression, as for ``split``.
    """
    tokens = df.select(*by, F.explode(F.split(F.col(text), sep)).alias("_tok"))
    tokens = tokens.select(*by, F.nullif(F.lower(F.trim("_tok")), F.lit("")).alias(name))
    return tokens.where(F.col(name).isNotNull()).groupBy(*by, name).agg(F.count(F.lit(1)).alias(count_name))
