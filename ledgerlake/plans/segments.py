"""Customers over time and against one another: month-end snapshots and scores for marketing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import MONEY_TOTAL
from ..operators.ranking import count_below
from ..session import work_dir
from ..sources.sinks import materialize, write_overwrite
from .ledger import LAYERS_SQL, Tables

LAST_CLOSED_MONTH = dt.date(2025, 12, 1)

SNAPSHOT_DDL = "customer_id bigint, month date, txn_count bigint, month_spend decimal(38,2), spend_to_date decimal(38,2), status string"


def monthly_snapshot(ledger: DataFrame, last_month: dt.date) -> DataFrame:
    """A row per customer and month from its first transaction to ``last_month``, also for months without any.

    Transactions are added up per month first, so a hot customer has one row a month. Each of these rows then also gives
    the empty months up to the next one.
    """
    active = ledger.where(F.col("txn_date") < F.add_months(F.lit(last_month), 1))
    active = active.groupBy("customer_id", F.trunc("txn_date", "month").alias("active_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_TOTAL).alias("spend")
    )
    by_month = Window.partitionBy("customer_id").orderBy("active_month")
    before, after = F.lag("active_month").over(by_month), F.lead("active_month").over(by_month)
    status = F.when(before.isNull(), "new").when(F.add_months(before, 1) == F.col("active_month"), "retained").otherwise("returned")
    until = F.coalesce(F.add_months(after, -1), F.lit(last_month))
    rows = active.select(
        "*", F.sum("spend").over(by_month).cast(MONEY_TOTAL).alias("spend_to_date"), status.alias("active_status"), until.alias("until")
    )
    rows = rows.withColumn("month", F.explode(F.sequence("active_month", "until", F.expr("INTERVAL 1 MONTH"))))
    own = F.col("month") == F.col("active_month")
    return rows.select(
        "customer_id", "month", F.when(own, F.col("n")).otherwise(0).alias("txn_count"),
        F.when(own, F.col("spend")).otherwise(0).cast(MONEY_TOTAL).alias("month_spend"), "spend_to_date",
        F.when(own, F.col("active_status")).otherwise("inactive").alias("status"),
    )


def customer_monthly_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Month-end snapshots of all customers, written to Gold by month."""
    path = work_dir(spark, "customer_monthly_snapshot")
    write_overwrite(monthly_snapshot(Tables(spark, base).ledger, LAST_CLOSED_MONTH), path, ["month"], cluster=True)
    return spark.read.schema(SNAPSHOT_DDL).parquet(path).select("customer_id", "month", "txn_count", "month_spend", "spend_to_date", "status")


CUSTOMER_MONTHLY_SNAPSHOT_SQL = LAYERS_SQL + """,
firsts AS (SELECT customer_id, date_trunc('month', min(txn_date)) AS first_month FROM ledger
           WHERE txn_date < DATE '2026-01-01' GROUP BY customer_id),
grid AS (SELECT f.customer_id, f.first_month, CAST(m.month AS DATE) AS month
         FROM firsts f JOIN generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS m(month)
         ON m.month >= f.first_month),
filled AS (SELECT g.customer_id, g.month, g.first_month, count(l.txn_id) AS txn_count, coalesce(sum(l.amount), 0) AS spend
           FROM grid g LEFT JOIN ledger l ON l.customer_id = g.customer_id AND date_trunc('month', l.txn_date) = g.month
           GROUP BY ALL)
SELECT customer_id, month, txn_count, CAST(spend AS DECIMAL(38,2)) AS month_spend,
       CAST(sum(spend) OVER w AS DECIMAL(38,2)) AS spend_to_date,
       CASE WHEN month = first_month THEN 'new' WHEN txn_count = 0 THEN 'inactive'
            WHEN lag(txn_count) OVER w > 0 THEN 'retained' ELSE 'returned' END AS status
FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY month)"""


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores from 1 to 5 by how recently, how often and how much each customer bought; equal values share a score."""
    totals = Tables(spark, base).ledger.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_date"), F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(MONEY_TOTAL).alias("total_spend")
    )
    scored = materialize(totals, work_dir(spark, "customer_totals"))
    latest, n = scored.agg(F.max("last_date"), F.count(F.lit(1))).first()
    for measure, score in (("last_date", "recency_score"), ("txn_count", "frequency_score"), ("total_spend", "monetary_score")):
        scored = count_below(scored, measure, "_worse").withColumn(score, F.expr(f"int(1 + 5 * _worse div {max(n, 1)})")).drop("_worse")
    days = F.date_diff(F.lit(latest).cast("date"), "last_date").alias("recency_days")
    return scored.select("customer_id", days, "txn_count", "total_spend", "recency_score", "frequency_score", "monetary_score")


CUSTOMER_RFM_SCORES_SQL = LAYERS_SQL + """,
totals AS (SELECT customer_id, max(txn_date) AS last_date, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend
           FROM ledger GROUP BY customer_id)
SELECT customer_id, CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days, txn_count, total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM totals"""
