"""Spend by where customers lived at the time, and transactions far above a customer's habit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import MONEY_TOTAL
from ..operators.joins import run_at, runs_by_key
from ..session import work_dir
from ..sources.sinks import materialize
from .customers import CUSTOMER_HISTORY_CTE, customer_versions
from .ledger import LAYERS_SQL, Tables

PRIOR_DAYS = 30
MIN_PRIOR_TXNS = 5
UNUSUAL_FACTOR = 5


def spend_by_state_then(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Transactions and spend per month and state, each in the state where its customer lived at that time.

    A customer's states go into one short list, so the ledger is joined on the customer id alone: no transaction is
    repeated for a customer's versions, and a hot customer's rows can be split over many tasks. A transaction from before
    the first version counts in the first state.
    """
    states = runs_by_key(versions, "customer_id", "updated_at", "state")
    placed = ledger.join(states, "customer_id", "left").select(
        F.trunc("txn_date", "month").alias("month"), run_at(F.col("runs"), F.col("txn_ts")).alias("state"), "amount"
    )
    return placed.groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(MONEY_TOTAL).alias("total_spend")
    )


def monthly_state_spend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly spend per state of residence at the time, written to Gold."""
    t = Tables(spark, base)
    return materialize(spend_by_state_then(t.ledger, customer_versions(t.customer_feed)), work_dir(spark, "monthly_state_spend"))


MONTHLY_STATE_SPEND_SQL = LAYERS_SQL + "," + CUSTOMER_HISTORY_CTE + """,
periods AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n FROM customer_history)
SELECT CAST(date_trunc('month', l.txn_date) AS DATE) AS month, p.state, count(*) AS txn_count,
       CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_spend
FROM ledger l JOIN periods p ON p.customer_id = l.customer_id AND (p.valid_from <= l.txn_ts OR p.n = 1)
  AND (p.valid_to IS NULL OR p.valid_to > l.txn_ts) GROUP BY 1, 2"""


def unusual_txns(ledger: DataFrame) -> DataFrame:
    """Transactions above 5 times the average of the customer's transactions of the 30 days before, at least 5 of them.

    The averages come from a sliding window over daily sums, so a hot customer has one row per day there. Only days whose
    largest amount is unusual are joined with their transactions.
    """
    day = F.datediff("txn_date", F.lit("1970-01-01").cast("date"))
    days = ledger.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_TOTAL).alias("total"), F.max("amount").alias("largest")
    )
    before = Window.partitionBy("customer_id").orderBy(day).rangeBetween(-PRIOR_DAYS, -1)
    days = days.withColumn("prior_txn_count", F.sum("n").over(before)).withColumn("prior_total", F.sum("total").over(before))
    unusual = lambda amount: F.col(amount) * F.col("prior_txn_count") > F.col("prior_total") * UNUSUAL_FACTOR
    suspect = days.where((F.col("prior_txn_count") >= MIN_PRIOR_TXNS) & unusual("largest"))
    suspect = suspect.select("customer_id", "txn_date", "prior_txn_count", F.col("prior_total").cast(MONEY_TOTAL).alias("prior_total"))
    return ledger.join(suspect, ["customer_id", "txn_date"]).where(unusual("amount")).select(
        "txn_id", "customer_id", "txn_ts", "amount", "prior_txn_count", "prior_total"
    )


def unusual_txn_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for unusually large transactions of the ledger."""
    return unusual_txns(materialize(Tables(spark, base).ledger, work_dir(spark, "unusual_txn_alerts")))


UNUSUAL_TXN_ALERTS_SQL = LAYERS_SQL + """
SELECT l.txn_id, any_value(l.customer_id) AS customer_id, any_value(l.txn_ts) AS txn_ts, any_value(l.amount) AS amount,
       count(*) AS prior_txn_count, CAST(sum(p.amount) AS DECIMAL(38,2)) AS prior_total
FROM ledger l JOIN ledger p ON p.customer_id = l.customer_id AND p.txn_date BETWEEN l.txn_date - 30 AND l.txn_date - 1
GROUP BY l.txn_id HAVING count(*) >= 5 AND any_value(l.amount) * count(*) > 5 * sum(p.amount)"""
