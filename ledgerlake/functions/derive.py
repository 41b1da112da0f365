"""Derived columns: exact averages, display names, labels, buckets and calendar fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import MONEY_TOTAL, _col


def div_round_half_up(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, exactly.

    ``total`` must be a decimal with at most ``scale`` places. Spark's decimal division keeps only six places
    before a later ``round``, which can round twice for groups of ten thousand rows or more; integer arithmetic
    on the scaled total avoids that: ``q = (2 * |units| + n) div (2 * n)``.
    """
    units = (_col(total) * F.lit(10**scale)).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    # Column has no integral division operator; SQL 'div' is exact on decimals and returns a long.
    q = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})"))


def money_avg(total: str | Column, count: str | Column) -> Column:
    """Average money value rounded half up to cents, as decimal(38,2)."""
    return div_round_half_up(total, count, 2).cast(MONEY_TOTAL)


def full_name(first: str | Column, last: str | Column) -> Column:
    """Parts joined with one space, skipping null or empty parts; null when both are."""
    parts = [F.nullif(_col(first), F.lit("")), F.nullif(_col(last), F.lit(""))]
    joined = F.concat_ws(" ", *parts)
    return F.nullif(joined, F.lit(""))


def map_labels(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Replace known codes by their label; unknown or null codes get ``default``."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def bucket_values(c: str | Column, bounds: Sequence, labels: Sequence[str]) -> Column:
    """Label by upper bounds: ``labels[i]`` when value < ``bounds[i]``, the last label otherwise; null stays null."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < F.lit(bound), F.lit(label)) if expr is None else expr.when(c < F.lit(bound), F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``, as an int."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
