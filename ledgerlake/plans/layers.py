"""Layer jobs that write: Bronze landing and compaction, partitioned round trips, Gold backfill, customer
upserts, Gold comparisons and change classification.

Each job writes below the session's shared checkpoint folder (``spark.checkpoint.dir``) in a folder of its own
and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import to_money_total, wall_clock
from ..operators import aggregates as agg
from ..operators.incremental import changed_rows, classify_changes, upsert, upsert_replace
from ..operators.ranking import pick_per_key
from ..session import work_dir
from ..sources import layout
from ..sources.sinks import materialize, table_roundtrip as roundtrip, write_overwrite, write_partitions
from ..sources.tables import RAW_SCHEMAS
from .ledger import (
    LAYERS_SQL, LEDGER_COLUMNS, LEDGER_VERSION_ORDER, SILVER_CUSTOMER_COLUMNS, Tables, clean_customers,
    good_txns, latest_versions, ledger, known_customer_ids, silver_customers,
)

CUT = dt.datetime(2025, 7, 1, 0, 0, 0)
CUSTOMER_CUT = dt.datetime(2025, 1, 1, 0, 0, 0)


def _sql(body: str) -> str:
    return LAYERS_SQL + "\n" + body


# ------------------------------------------------------------------ Bronze

def land_bronze_txns(spark: SparkSession, base: str) -> DataFrame:
    """Land raw transaction files into Bronze unchanged, partitioned by ingest date, schema checked on read."""
    bronze = work_dir(spark, "bronze_txns")
    layout.land(Tables(spark, base).txn_feed, bronze, "ingest_date", "ingest_ts")
    return layout.read_landed(spark, bronze, RAW_SCHEMAS["txn_feed"], "ingest_date")


LAND_BRONZE_TXNS_SQL = "SELECT *, CAST(ingest_ts AS DATE) AS ingest_date FROM txn_feed"


def land_bronze_customers(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw customer extract into Bronze unchanged, partitioned by extract date."""
    bronze = work_dir(spark, "bronze_customers")
    layout.land(Tables(spark, base).customer_feed, bronze, "extract_date", "updated_at")
    return layout.read_landed(spark, bronze, RAW_SCHEMAS["customer_feed"], "extract_date")


LAND_BRONZE_CUSTOMERS_SQL = "SELECT *, CAST(updated_at AS DATE) AS extract_date FROM customer_feed"


def compact_bronze_files(spark: SparkSession, base: str) -> DataFrame:
    """Land Bronze, compact every ingest-date partition into files of at most 100,000 rows, swap the compacted
    copy in, and report rows and files per ingest date."""
    root = work_dir(spark, "compact_bronze")
    bronze = f"{root}/bronze"
    feed = Tables(spark, base).txn_feed
    layout.land(feed, bronze, "ingest_date", "ingest_ts")
    current = layout.read_landed(spark, bronze, RAW_SCHEMAS["txn_feed"], "ingest_date")
    layout.compact(current, f"{root}/compacted", ["ingest_date"], 100_000)
    layout.swap_in(spark, bronze, f"{root}/compacted", f"{root}/retired")
    after = layout.read_landed(spark, bronze, RAW_SCHEMAS["txn_feed"], "ingest_date")
    return layout.files_per_partition(after, ["ingest_date"])


# --------------------------------------------------------------- round trips

SILVER_CUSTOMER_DDL = (
    "customer_id bigint, first_name string, last_name string, state string, signup_date date, updated_at timestamp_ntz"
)


def state_partition_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write clean customers partitioned by state, read back with the declared schema, keep state 'CA'.

    Reading with the declared schema keeps partition values as text; the state filter prunes the scan to the
    one partition directory.
    """
    out = work_dir(spark, "customers_by_state")
    clean = clean_customers(Tables(spark, base).silver_customers).drop("quarantine_reason")
    write_overwrite(clean, out, ["state"])
    back = spark.read.schema(SILVER_CUSTOMER_DDL).parquet(out).where(F.col("state") == F.lit("CA"))
    return back.select("customer_id", "first_name", "last_name", "state", "signup_date", "updated_at")


STATE_PARTITION_ROUNDTRIP_SQL = _sql("""
SELECT customer_id, first_name, last_name, state, signup_date, updated_at FROM clean_customers WHERE state = 'CA'""")


def table_roundtrip(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Write the ledger in a named storage format and read it back unchanged."""
    return roundtrip(Tables(spark, base).ledger, work_dir(spark, "ledger_roundtrip"), fmt)


TABLE_ROUNDTRIP_SQL = _sql("SELECT * FROM ledger")


# ------------------------------------------------------------------- Gold

def read_daily_gold(spark: SparkSession, path: str) -> DataFrame:
    """Stored daily Gold; dates whose count is 0 (emptied by a backfill) read as absent."""
    g = spark.read.schema("daily_txn_count bigint, daily_total_spend decimal(38,2), txn_date date").parquet(path)
    return g.where(F.col("daily_txn_count") > 0).select("txn_date", "daily_txn_count", "daily_total_spend")


def backfill_daily(spark: SparkSession, ledger_path: str, gold_path: str, start: dt.date, end: dt.date) -> None:
    """Recompute daily Gold for ``start``..``end`` from a date-partitioned ledger and replace only those dates.

    The ledger scan is pruned to the range's partitions. Dates in the range are overwritten partition by
    partition; a range date that no longer has ledger rows is overwritten with a zero-count row, which readers
    treat as absent. Dates outside the range are not touched.
    """
    led = spark.read.parquet(ledger_path).where(F.col("txn_date").between(F.lit(start), F.lit(end)))
    fresh = agg.daily_kpis(led)
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("txn_date"))
    full = days.join(fresh, "txn_date", "left").select(
        F.coalesce("daily_txn_count", F.lit(0)).cast("bigint").alias("daily_txn_count"),
        F.coalesce("daily_total_spend", F.lit(0).cast("decimal(38,2)")).alias("daily_total_spend"),
        "txn_date",
    )
    write_partitions(full, gold_path, ["txn_date"])


def backfill_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Store daily Gold from the ledger landed before 2025-07-01, then backfill June 2024 from the current
    ledger; return the stored Gold rows of June 2024."""
    t = Tables(spark, base)
    root = work_dir(spark, "backfill_daily_gold")
    early = ledger(t.txn_feed.where(F.col("ingest_ts") < wall_clock(CUT)), t.known_customers)
    gold = f"{root}/gold_daily"
    write_overwrite(agg.daily_kpis(early).select("daily_txn_count", "daily_total_spend", "txn_date"), gold, ["txn_date"], True)
    led = f"{root}/ledger"
    write_overwrite(t.ledger, led, ["txn_date"], True)
    start, end = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    backfill_daily(spark, led, gold, start, end)
    return read_daily_gold(spark, gold).where(F.col("txn_date").between(F.lit(start), F.lit(end)))


BACKFILL_DAILY_GOLD_SQL = _sql("""
SELECT txn_date, count(*) AS daily_txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS daily_total_spend
FROM ledger WHERE txn_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY txn_date""")


# ---------------------------------------------------------------- customers

def upsert_customers(target: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Upsert raw customer versions into a Silver customer table by customer id.

    The current-row rule of Silver picks one change row per id from the raw versions; it replaces the target row
    whole, nulls included. New ids are inserted, other target rows stay, nothing is deleted.
    """
    changes = silver_customers(change_rows.where(F.col("customer_id").isNotNull()))
    return upsert_replace(target, changes, ["customer_id"], ["updated_at"])


def customer_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Build Silver customers from versions before 2025-01-01, upsert the later versions twice, and return the
    stored result (the second application changes nothing)."""
    t = Tables(spark, base)
    feed = t.customer_feed
    root = work_dir(spark, "customer_upsert")
    target = materialize(silver_customers(feed.where(F.col("updated_at") < wall_clock(CUSTOMER_CUT))), f"{root}/v0")
    changes = feed.where(F.col("updated_at") >= wall_clock(CUSTOMER_CUT))
    first = materialize(upsert_customers(target, changes), f"{root}/v1")
    second = materialize(upsert_customers(first, changes), f"{root}/v2")
    return second.select(*SILVER_CUSTOMER_COLUMNS)


CUSTOMER_UPSERT_SQL = _sql("SELECT * FROM silver_customers")


def _customer_totals(led: DataFrame) -> DataFrame:
    return agg.totals_by(led, ["customer_id"])


def customer_gold_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer totals of the ledger as landed before 2025-07-01 against the full ledger, on either side."""
    t = Tables(spark, base)
    old = _customer_totals(ledger(t.txn_feed.where(F.col("ingest_ts") < wall_clock(CUT)), t.known_customers))
    new = _customer_totals(t.ledger)
    o = old.select("customer_id", F.col("txn_cnt").alias("old_txn_cnt"), F.col("total_amount").alias("old_total"))
    n = new.select("customer_id", F.col("txn_cnt").alias("new_txn_cnt"), F.col("total_amount").alias("new_total"))
    return o.join(n, "customer_id", "full").select("customer_id", "old_txn_cnt", "old_total", "new_txn_cnt", "new_total")


# The ledger as built from the rows landed before 2025-07-01 (columns of tagged_txns).
EARLY_LEDGER_CTE = """
, early_ledger AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC, amount_dec DESC,
          merchant DESC, customer_id DESC, txn_ts_ts DESC, txn_type DESC NULLS LAST) AS rn
        FROM tagged_txns WHERE quarantine_reason IS NULL AND ingest_ts < TIMESTAMP '2025-07-01 00:00:00') WHERE rn = 1)"""

CUSTOMER_GOLD_DIFF_SQL = _sql(EARLY_LEDGER_CTE + """,
o AS (SELECT customer_id, count(*) AS c, CAST(sum(amount_dec) AS DECIMAL(38,2)) AS s FROM early_ledger GROUP BY 1),
n AS (SELECT customer_id, count(*) AS c, CAST(sum(amount) AS DECIMAL(38,2)) AS s FROM ledger GROUP BY 1)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, o.c AS old_txn_cnt, o.s AS old_total,
       n.c AS new_txn_cnt, n.s AS new_total FROM o FULL JOIN n ON o.customer_id = n.customer_id""")


# ------------------------------------------------------- changes and replay

def _split_at_cut(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Target ledger from rows landed before the cut, and the distinct good rows landed at or after it."""
    feed = t.txn_feed
    target = ledger(feed.where(F.col("ingest_ts") < wall_clock(CUT)), t.known_customers)
    # Dealt by key first: copies are dropped a partition at a time, not among all rows of a task's files.
    later = feed.where(F.col("ingest_ts") >= wall_clock(CUT)).repartition("txn_id", "ingest_ts").dropDuplicates()
    return target, good_txns(later, t.known_customers)


def classify_txn_changes(spark: SparkSession, base: str) -> DataFrame:
    """Label each good row landed from 2025-07-01 as new, late, updated or unchanged against the earlier ledger."""
    target, batch = _split_at_cut(Tables(spark, base))
    target = materialize(target, work_dir(spark, "classify_target"))
    labelled = classify_changes(target, batch, "txn_id", ["customer_id", "txn_ts", "amount", "merchant", "txn_type"], "txn_date")
    return labelled.select("txn_id", "ingest_ts", "txn_date", "amount", "change_type")


CLASSIFY_TXN_CHANGES_SQL = _sql(EARLY_LEDGER_CTE + """
SELECT b.txn_id, b.ingest_ts, b.txn_date, b.amount_dec AS amount,
  CASE WHEN o.txn_id IS NOT NULL AND b.customer_id IS NOT DISTINCT FROM o.customer_id
            AND b.txn_ts_ts IS NOT DISTINCT FROM o.txn_ts_ts AND b.amount_dec IS NOT DISTINCT FROM o.amount_dec
            AND b.merchant IS NOT DISTINCT FROM o.merchant AND b.txn_type IS NOT DISTINCT FROM o.txn_type THEN 'unchanged'
       WHEN o.txn_id IS NOT NULL THEN 'updated'
       WHEN b.txn_date <= (SELECT max(txn_date) FROM early_ledger) THEN 'late' ELSE 'new' END AS change_type
FROM (SELECT DISTINCT * FROM tagged_txns WHERE quarantine_reason IS NULL
      AND ingest_ts >= TIMESTAMP '2025-07-01 00:00:00') b LEFT JOIN early_ledger o USING (txn_id)""")


def replay_check(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the good rows landed from 2025-07-01 into the earlier ledger twice and compare the results."""
    target, changes = _split_at_cut(Tables(spark, base))
    root = work_dir(spark, "replay_check")
    changes = materialize(changes, f"{root}/changes")
    t1 = materialize(upsert(target, changes, ["txn_id"], LEDGER_VERSION_ORDER), f"{root}/t1")
    t2 = materialize(upsert(t1, changes, ["txn_id"], LEDGER_VERSION_ORDER), f"{root}/t2")
    dup = t2.groupBy("txn_id").count().where(F.col("count") > 1)
    changed = changed_rows(t1, t2, ["txn_id"]).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    counts = [t1.count(), t2.count(), dup.count(), changed]
    return spark.createDataFrame([tuple(counts)], "rows_after_first bigint, rows_after_replay bigint, duplicate_keys bigint, changed_rows bigint")


REPLAY_CHECK_SQL = _sql("""
SELECT count(*) AS rows_after_first, count(*) AS rows_after_replay, CAST(0 AS BIGINT) AS duplicate_keys,
       CAST(0 AS BIGINT) AS changed_rows FROM ledger""")
