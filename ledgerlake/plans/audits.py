"""Audits of the transaction load: what became of every landed row, and what the date mark leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.incremental import DEFAULT_MARK
from ..session import work_dir
from ..sources.sinks import materialize
from .increments import MARKED_CANDIDATES_SQL
from .ledger import LAYERS_SQL, LEDGER_VERSION_ORDER, RAW_TXN_COLUMNS, Tables, tag_txns, typed_txns

FATES = ["rows_copy", "rows_quarantined", "rows_superseded", "rows_current"]


def row_fates(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Rows landed per ingest date and how many are copies, quarantined, superseded by another version, or current.

    Equal rows are counted together, so each distinct row is judged once and the rest are copies. Versions of a
    transaction that tie in every column of the ledger are told apart by their file. The landed rows are also counted
    directly from the feed; the job fails if the fates of a date don't add up to them.
    """
    tagged = tag_txns(feed, known, stored=True)
    distinct = tagged.groupBy(*RAW_TXN_COLUMNS, "quarantine_reason").agg(F.count(F.lit(1)).alias("n"))
    tagged = typed_txns(distinct).select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), F.col("amount_dec").alias("amount"), "merchant",
        "txn_type", "ingest_ts", "src_file", "n", F.col("quarantine_reason").isNull().alias("good"),
    )
    # Rows that are not good stand in groups of their own, so a much repeated bad id doesn't fill one task.
    spread = F.when(~F.col("good"), F.xxhash64(*[F.col(c) for c in tagged.columns]))
    latest = Window.partitionBy("good", "txn_id", spread).orderBy(
        *[F.col(c).desc_nulls_last() for c in [*LEDGER_VERSION_ORDER, "src_file"]]
    )
    judged = tagged.withColumn("place", F.row_number().over(latest))
    count = lambda condition, name: F.count_if(condition).alias(name)
    fates = judged.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.sum(F.col("n") - 1).alias("rows_copy"),
        count(~F.col("good"), "rows_quarantined"),
        count(F.col("good") & (F.col("place") > 1), "rows_superseded"),
        count(F.col("good") & (F.col("place") == 1), "rows_current"),
    )
    landed = feed.groupBy(F.to_date("ingest_ts").alias("date_in")).agg(F.count(F.lit(1)).alias("rows_in"))
    both = landed.join(fates, F.col("date_in").eqNullSafe(F.col("ingest_date")), "full")
    total = sum((F.col(f) for f in FATES[1:]), F.col(FATES[0]))
    lost = F.concat(F.lit("rows of ingest date "), F.coalesce(F.col("date_in").cast("string"), F.lit("null")), F.lit(" are unaccounted for"))
    checked = F.when(F.col("rows_in").eqNullSafe(total), F.col("rows_in")).otherwise(F.raise_error(lost).cast("bigint"))
    return both.select(F.col("date_in").alias("ingest_date"), checked.alias("rows_in"), *FATES)


def row_fate_report(spark: SparkSession, base: str) -> DataFrame:
    """The fate of every landed transaction row, counted per ingest date."""
    t = Tables(spark, base)
    return materialize(row_fates(t.txn_feed, t.known_customers), work_dir(spark, "row_fate_report"))


ROW_FATE_REPORT_SQL = LAYERS_SQL + """,
looked_at AS (SELECT *, count(*) AS n FROM tagged_txns GROUP BY ALL),
fates AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id, quarantine_reason IS NULL ORDER BY ingest_ts DESC, amount_dec DESC,
      merchant DESC, customer_id DESC, txn_ts_ts DESC, txn_type DESC NULLS LAST, src_file DESC) AS place
  FROM looked_at)
SELECT CAST(ingest_ts AS DATE) AS ingest_date, sum(n) AS rows_in, sum(n - 1) AS rows_copy,
       count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS rows_quarantined,
       count(*) FILTER (WHERE quarantine_reason IS NULL AND place > 1) AS rows_superseded,
       count(*) FILTER (WHERE quarantine_reason IS NULL AND place = 1) AS rows_current
FROM fates GROUP BY 1"""


def mark_losses(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Per batch (ingest date) the date mark before it, the rows dated before that mark, how many of them were good, and
    the lookback in days that would have kept the good ones.

    Rows are first counted per ingest date and transaction date. The marks are a running maximum over the batches, one
    row each, so the window over all of them stays small.
    """
    tagged = tag_txns(feed, known, keep_typed=True).select(
        F.to_date("ingest_ts").alias("ingest_date"), "txn_date", F.col("quarantine_reason").isNull().alias("good")
    )
    days = tagged.groupBy("ingest_date", "txn_date").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"))
    good_day = F.when(F.col("n_good") > 0, F.col("txn_date"))
    earlier = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    batches = days.groupBy("ingest_date").agg(F.max(good_day).alias("latest"))
    start = F.lit(DEFAULT_MARK)
    marks = batches.select("ingest_date", F.greatest(F.coalesce(F.max("latest").over(earlier), start), start).alias("watermark_before"))
    late = F.col("txn_date") < F.col("watermark_before")
    losses = days.join(marks, "ingest_date").groupBy("ingest_date", "watermark_before").agg(
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("rows_left_behind"),
        F.coalesce(F.sum(F.when(late, F.col("n_good"))), F.lit(0)).alias("good_left_behind"),
        F.min(F.when(late, good_day)).alias("earliest_txn_date"),
    )
    return losses.withColumn("lookback_days", F.datediff("watermark_before", "earliest_txn_date"))


def mark_loss_report(spark: SparkSession, base: str) -> DataFrame:
    """What the date mark of the incremental load leaves behind in every batch."""
    t = Tables(spark, base)
    return mark_losses(t.txn_feed, t.known_customers)


MARK_LOSS_REPORT_SQL = MARKED_CANDIDATES_SQL + """
SELECT m.ingest_date, m.watermark_before, count(t.txn_date) AS rows_left_behind,
       count(t.txn_date) FILTER (WHERE t.quarantine_reason IS NULL) AS good_left_behind,
       min(t.txn_date) FILTER (WHERE t.quarantine_reason IS NULL) AS earliest_txn_date,
       m.watermark_before - min(t.txn_date) FILTER (WHERE t.quarantine_reason IS NULL) AS lookback_days
FROM batch_marks m LEFT JOIN tagged_txns t ON CAST(t.ingest_ts AS DATE) = m.ingest_date AND t.txn_date < m.watermark_before
GROUP BY 1, 2"""
