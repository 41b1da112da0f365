"""Row selections and derived columns: amount ranges, merchants, customer sets, marks, buckets and labels.

Predicates compare stored columns with typed literals so Spark can push them into the scan where the column is
stored as such (``PushedFilters``), and every selection keeps only the columns it returns (``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.derive import bucket_values, full_name, map_labels, month_start, months_between_starts
from ..functions.parse import is_blank, match_key
from ..operators.incremental import rows_after_mark, rows_from_mark
from .ledger import LAYERS_SQL, Tables, typed_txns


def _sql(body: str) -> str:
    return LAYERS_SQL + "\n" + body


def _money(v: str):
    return F.lit(v).cast("decimal(18,2)")


def txns_amount_between(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with 10.00 <= amount <= 100.00."""
    led = Tables(spark, base).ledger
    return led.where(F.col("amount").between(_money("10.00"), _money("100.00"))).select(
        "txn_id", "customer_id", "amount", "merchant"
    )


TXNS_AMOUNT_BETWEEN_SQL = _sql("SELECT txn_id, customer_id, amount, merchant FROM ledger WHERE amount BETWEEN 10 AND 100")


def txns_above_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with amount strictly above 50.00."""
    led = Tables(spark, base).ledger
    return led.where(F.col("amount") > _money("50.00")).select("txn_id", "customer_id", "amount", "merchant")


TXNS_ABOVE_THRESHOLD_SQL = _sql("SELECT txn_id, customer_id, amount, merchant FROM ledger WHERE amount > 50")


def txns_excluding_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows outside one merchant (case and padding ignored, null excluded) with 10 <= amount <= 100."""
    led = Tables(spark, base).ledger
    keep = (match_key("merchant") != F.lit("lanternfish sushi")) & F.col("amount").between(
        _money("10.00"), _money("100.00")
    )
    return led.where(F.coalesce(keep, F.lit(False))).select("txn_id", "customer_id", "amount", "merchant")


TXNS_EXCLUDING_MERCHANT_SQL = _sql("""
SELECT txn_id, customer_id, amount, merchant FROM ledger
WHERE lower(trim(merchant)) <> 'lanternfish sushi' AND amount BETWEEN 10 AND 100""")


def txns_for_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of one merchant whatever its case or padding; longer names never match."""
    led = Tables(spark, base).ledger
    return led.where(match_key("merchant") == F.lit("copperpot cafe")).select(
        "txn_id", "customer_id", "txn_date", "amount", "merchant"
    )


TXNS_FOR_MERCHANT_SQL = _sql("""
SELECT txn_id, customer_id, txn_date, amount, merchant FROM ledger WHERE lower(trim(merchant)) = 'copperpot cafe'""")


def customers_in_set(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of a given set of customer ids."""
    led = Tables(spark, base).ledger
    return led.where(F.col("customer_id").isin(100000000, 100000017, 100000024)).select("txn_id", "customer_id", "amount")


CUSTOMERS_IN_SET_SQL = _sql(
    "SELECT txn_id, customer_id, amount FROM ledger WHERE customer_id IN (100000000, 100000017, 100000024)"
)


def customers_signed_up_since(spark: SparkSession, base: str) -> DataFrame:
    """Silver customers who signed up on or after 2025-03-01."""
    s = Tables(spark, base).silver_customers
    return s.where(F.col("signup_date") >= F.lit(dt.date(2025, 3, 1))).select(
        "customer_id", "first_name", "state", "signup_date"
    )


CUSTOMERS_SIGNED_UP_SINCE_SQL = _sql("""
SELECT customer_id, first_name, state, signup_date FROM silver_customers WHERE signup_date >= DATE '2025-03-01'""")


def blank_name_customers(spark: SparkSession, base: str) -> DataFrame:
    """Raw customer rows whose first name is null or only spaces."""
    feed = Tables(spark, base).customer_feed
    return feed.where(is_blank("first_name"))


BLANK_NAME_CUSTOMERS_SQL = "SELECT * FROM customer_feed WHERE coalesce(trim(first_name), '') = ''"


def txns_after_mark(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose parsed txn_ts is strictly after the last processed time 2025-06-30 12:00:00."""
    typed = typed_txns(Tables(spark, base).txn_feed)
    rows = rows_after_mark(typed, "txn_ts_ts", dt.datetime(2025, 6, 30, 12, 0, 0))
    return rows.select("txn_id", "customer_id", "txn_ts", "amount", "merchant", "ingest_ts", "txn_ts_ts")


TXNS_AFTER_MARK_SQL = _sql("""
SELECT txn_id, customer_id, txn_ts, amount, merchant, ingest_ts, txn_ts_ts FROM typed_txns
WHERE txn_ts_ts > TIMESTAMP '2025-06-30 12:00:00'""")


def txns_from_mark_lookback(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows dated on or after mark 2025-07-01 minus a 3-day lookback.

    The rows dated before the window, which this selection leaves behind, are counted by
    :func:`ledgerlake.operators.incremental.left_behind_count`.
    """
    typed = typed_txns(Tables(spark, base).txn_feed)
    rows = rows_from_mark(typed, "txn_date", dt.date(2025, 7, 1), lookback_days=3)
    return rows.select("txn_id", "customer_id", "txn_ts", "amount", "merchant", "ingest_ts", "txn_date")


TXNS_FROM_MARK_LOOKBACK_SQL = _sql("""
SELECT txn_id, customer_id, txn_ts, amount, merchant, ingest_ts, CAST(txn_ts_ts AS DATE) AS txn_date FROM typed_txns
WHERE CAST(txn_ts_ts AS DATE) >= DATE '2025-06-28'""")


def txn_amount_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row labelled small (< 20), medium (< 100) or large."""
    led = Tables(spark, base).ledger
    return led.select(
        "txn_id", "amount",
        bucket_values("amount", [_money("20.00"), _money("100.00")], ["small", "medium", "large"]).alias("amount_bucket"),
    )


TXN_AMOUNT_BUCKETS_SQL = _sql("""
SELECT txn_id, amount, CASE WHEN amount IS NULL THEN NULL WHEN amount < 20 THEN 'small'
                            WHEN amount < 100 THEN 'medium' ELSE 'large' END AS amount_bucket FROM ledger""")


# Readable names of the mapped state codes; every other code reads 'Other'.
STATE_NAMES = {"CA": "California", "NY": "New York", "TX": "Texas", "WA": "Washington"}


def customer_state_names(spark: SparkSession, base: str) -> DataFrame:
    """Silver state codes with readable names, 'Other' for unmapped or null codes."""
    s = Tables(spark, base).silver_customers
    return s.select("customer_id", "state", map_labels("state", STATE_NAMES, "Other").alias("state_full"))


CUSTOMER_STATE_NAMES_SQL = _sql("""
SELECT customer_id, state, CASE state WHEN 'CA' THEN 'California' WHEN 'NY' THEN 'New York'
  WHEN 'TX' THEN 'Texas' WHEN 'WA' THEN 'Washington' ELSE 'Other' END AS state_full FROM silver_customers""")


def customer_full_name(spark: SparkSession, base: str) -> DataFrame:
    """Display name from the Silver first and last name, skipping empty parts."""
    s = Tables(spark, base).silver_customers
    return s.select("customer_id", full_name("first_name", "last_name").alias("full_name"))


CUSTOMER_FULL_NAME_SQL = _sql("""
SELECT customer_id, nullif(concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')), '') AS full_name
FROM silver_customers""")


def txn_calendar_columns(spark: SparkSession, base: str) -> DataFrame:
    """Month start, month label, months since 2024-01 and a 30-day due date per ledger row."""
    led = Tables(spark, base).ledger
    m = month_start("txn_date")
    return led.select(
        "txn_id", "txn_date", m.alias("txn_month"),
        F.date_format(m, "yyyy-MM").alias("month_label"),
        months_between_starts(F.lit(dt.date(2024, 1, 1)), m).alias("months_since_anchor"),
        F.date_add("txn_date", 30).alias("due_date"),
    )


TXN_CALENDAR_COLUMNS_SQL = _sql("""
SELECT txn_id, txn_date, CAST(date_trunc('month', txn_date) AS DATE) AS txn_month,
       strftime(txn_date, '%Y-%m') AS month_label,
       CAST(date_diff('month', DATE '2024-01-01', txn_date) AS INT) AS months_since_anchor,
       CAST(txn_date + INTERVAL 30 DAY AS DATE) AS due_date FROM ledger""")
