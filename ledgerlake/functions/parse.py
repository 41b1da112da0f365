"""Typing of raw text columns.

Raw feeds deliver timestamps, dates and money as text. Each parser accepts exactly one layout and turns anything
else into null, so a bad value never raises under ANSI mode and never slips through a lenient cast (a plain cast
would accept ``1e3`` as an amount or ``2024-3-1`` as a date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: timestamps 'yyyy-MM-dd HH:mm:ss', dates 'yyyy-MM-dd',
# amounts an optional '-', digits, then optionally '.' and one or two digits. A line break at the end is not accepted.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text of exactly 'yyyy-MM-dd HH:mm:ss' naming a real time, as timestamp_ntz; else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """Text of exactly 'yyyy-MM-dd' naming a real date, as a date; else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_amount(c: str | Column) -> Column:
    """Money text with outer spaces removed, as decimal(18,2); else null.

    Parsing straight to a decimal keeps ``NaN`` and thousands separators out: as a double ``NaN > 0`` is true.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))


def is_blank(c: str | Column) -> Column:
    """Null, or empty once leading and trailing spaces are removed. Tabs are not spaces. Never null."""
    return F.coalesce(F.trim(_col(c).cast("string")) == F.lit(""), F.lit(True))


def match_key(c: str | Column) -> Column:
    """Text lower-cased with outer spaces removed, for case- and padding-blind matching."""
    return F.lower(F.trim(_col(c)))


def state_code(c: str | Column) -> Column:
    """State code with outer spaces removed and upper-cased; empty becomes null."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def type_code(c: str | Column) -> Column:
    """Transaction type with outer spaces removed and lower-cased; empty becomes null."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def to_money_total(c: str | Column) -> Column:
    """Exact money total type used by every aggregate output."""
    return _col(c).cast(MONEY_TOTAL)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of the session time zone.

    ``F.lit(datetime)`` makes a zoned timestamp; compared with a ``timestamp_ntz`` column it is shifted by the
    session zone. Casting the text form keeps the wall clock.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
