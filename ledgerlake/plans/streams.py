"""Query entry points of the streaming jobs.

Each lands its source table into a Bronze folder in two steps, runs the stream over the first part, stops,
lands the rest and restarts the stream from its checkpoint: the result must equal the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.increments import GOLD_DAILY_DDL, SILVER_DDL, IncrementState
from ..plans.ledger import LAYERS_SQL, Tables
from ..plans.semistructured import EVENT_PAYLOAD_FLATTEN_SQL
from ..session import work_dir
from ..sources import layout
from ..sources.sinks import write_overwrite
from ..streaming.event_stream import final_events, start_event_stream
from ..streaming.txn_stream import read_latest, start_txn_stream

# Files per micro-batch in the entry points: small enough that the feed spans many micro-batches.
FILES_PER_TRIGGER = 256


def _halves(df: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    """Rows dated before and from the middle of the date range of ``ts``."""
    dates = df.select(F.min(F.to_date(ts)), F.max(F.to_date(ts))).first()
    if dates[0] is None:
        return df, df.limit(0)
    mid = dates[0] + (dates[1] - dates[0]) / 2
    return df.where(F.to_date(ts) < F.lit(mid)), df.where(F.to_date(ts) >= F.lit(mid))


def _run_txn_stream(spark: SparkSession, base: str, job: str) -> IncrementState:
    t = Tables(spark, base)
    root = work_dir(spark, job)
    bronze, ckpt = f"{root}/bronze", f"{root}/checkpoint"
    state = IncrementState(f"{root}/state")
    write_overwrite(t.known_customers, f"{root}/known_customers")
    known = spark.read.parquet(f"{root}/known_customers")
    first, rest = _halves(t.txn_feed, "ingest_ts")
    for part in (first, rest):
        layout.land(part, bronze, "ingest_date", "ingest_ts")
        q = start_txn_stream(spark, bronze, known, state, ckpt, FILES_PER_TRIGGER)
        q.awaitTermination()
    return state


def stream_txn_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver built by the transaction stream across a stop and restart."""
    return read_latest(spark, _run_txn_stream(spark, base, "stream_txn_silver"), "silver", SILVER_DDL)


STREAM_TXN_SILVER_SQL = LAYERS_SQL + "\nSELECT * FROM ledger"


def stream_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Daily Gold maintained by the transaction stream across a stop and restart."""
    return read_latest(spark, _run_txn_stream(spark, base, "stream_daily_gold"), "gold_daily", GOLD_DAILY_DDL)


STREAM_DAILY_GOLD_SQL = LAYERS_SQL + """
SELECT txn_date, count(*) AS daily_txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS daily_total_spend
FROM ledger GROUP BY txn_date"""


def stream_event_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Parsed, deduplicated events produced by the event stream across a stop and restart."""
    events = Tables(spark, base).app_events
    root = work_dir(spark, "stream_event_flatten")
    bronze, out, quarantine, ckpt = f"{root}/bronze", f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint"
    first, rest = _halves(events, "event_ts")
    for part in (first, rest):
        layout.land(part, bronze, "event_date", "event_ts")
        start_event_stream(spark, bronze, out, quarantine, ckpt, FILES_PER_TRIGGER).awaitTermination()
    return final_events(spark, out)


STREAM_EVENT_FLATTEN_SQL = EVENT_PAYLOAD_FLATTEN_SQL
