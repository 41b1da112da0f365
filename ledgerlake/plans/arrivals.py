"""Transactions and customers loaded as both feeds arrive, in any number of batches.

A transaction may land before its customer. It then waits in quarantine, and a later batch of customers releases it. State
lives in one folder, and every batch adds its own part to each table:

``customers``
    Customer versions as delivered.
``waiting``
    After each batch, all rows that passed the row rules but whose customer was not known yet (reason ``bad_fk``).
``accepted``
    Rows whose customer is known, with the time from which they counted. Silver is the latest version of each ``txn_id``
    among them, chosen when it is read, so a batch never rewrites earlier rows.
``quarantine``
    Rows that broke a row rule, with the reason.
``batches``
    One row per finished batch, written last; parts of a batch that was cut off are not read.

When a row counts depends on its landing time and the customer's versions alone, so the way the feeds are cut into batches
never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.parse import is_blank, wall_clock
from ..operators.joins import runs_by_key
from ..operators.quality import reason_of
from ..operators.ranking import pick_per_key
from ..session import work_dir
from ..sources.sinks import read_or_empty, write_overwrite
from ..sources.tables import RAW_SCHEMAS, schema_of
from .ledger import LAYERS_SQL, LEDGER_VERSION_ORDER, Tables, txn_rules, typed_txns

ACCEPTED_DDL = (
    "txn_id string, customer_id bigint, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), merchant string, "
    "txn_type string, ingest_ts timestamp_ntz, accepted_at timestamp_ntz"
)
ACCEPTED_COLUMNS = [c.split()[0] for c in ACCEPTED_DDL.replace("(18,2)", "").split(", ")]
BATCHES_DDL = "customers_until timestamp_ntz, batch bigint"


def _finished(spark: SparkSession, root: str) -> tuple[int, dt.datetime | None]:
    """Number of finished batches, and the time up to which the customer feed was complete."""
    row = read_or_empty(spark, f"{root}/batches", BATCHES_DDL).agg(F.max("batch"), F.max("customers_until")).first()
    return row[0] or 0, row[1]


def _read(spark: SparkSession, root: str, table: str, schema: StructType | str, batches: int, last_only: bool = False) -> DataFrame:
    """The parts of a table that finished batches wrote, or only that of the last one."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = read_or_empty(spark, f"{root}/{table}", StructType([*schema.fields]).add("batch", "long"))
    return rows.where(F.col("batch") == batches if last_only else F.col("batch") <= batches).drop("batch")


def known_runs(versions: DataFrame) -> DataFrame:
    """Per customer id a list of times from which it was known (current first name present) or not known."""
    current = pick_per_key(versions.where(F.col("customer_id").isNotNull()), ["customer_id", "updated_at"],
                           ["first_name", "last_name", "state", "signup_date"], columns=["first_name"])
    return runs_by_key(current.withColumn("known", ~is_blank(F.trim("first_name"))), "customer_id", "updated_at", "known")


def accepted_at(runs: Column, landed: Column) -> Column:
    """The first time, not before ``landed``, at which the customer is known; null if there is none yet."""
    later = F.transform(
        runs, lambda r, i: F.when(r["value"] & F.coalesce(F.get(runs, i + 1)["start"] > landed, F.lit(True)), F.greatest(r["start"], landed))
    )
    return F.array_min(later)


def load_arrivals(spark: SparkSession, root: str, txns: DataFrame, customers: DataFrame, customers_until: dt.datetime) -> None:
    """Add one batch of raw transactions and raw customer versions, either of which may be empty.

    ``customers_until`` says that the customer feed is complete before that time, this batch included; it may not go back.
    A transaction that landed later waits, because a version still to come could decide about it. Repeating a batch of
    either feed changes nothing in Silver or in the waiting rows.
    """
    done, until = _finished(spark, root)
    batch = done + 1
    until = max(filter(None, (until, customers_until)))
    part = lambda table: f"{root}/{table}/batch={batch}"
    write_overwrite(customers.dropDuplicates(), part("customers"))
    versions = _read(spark, root, "customers", RAW_SCHEMAS["customer_feed"], batch)

    tagged = typed_txns(txns.dropDuplicates()).withColumn("quarantine_reason", reason_of(txn_rules()))
    raw = schema_of("txn_feed").names
    write_overwrite(tagged.where(F.col("quarantine_reason").isNotNull()).select(*raw, "quarantine_reason"), part("quarantine"))
    passed = tagged.where(F.col("quarantine_reason").isNull()).select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), "txn_date", F.col("amount_dec").alias("amount"),
        "merchant", "txn_type", "ingest_ts",
    )
    waiting = _read(spark, root, "waiting", f"{ACCEPTED_DDL}, quarantine_reason string", done, last_only=True)
    candidates = waiting.select(*passed.columns).unionByName(passed).dropDuplicates()
    judged = F.when(F.col("ingest_ts") < wall_clock(until), accepted_at(F.col("runs"), F.col("ingest_ts")))
    checked = candidates.join(known_runs(versions), "customer_id", "left").withColumn("accepted_at", judged)
    checked = checked.select(*ACCEPTED_COLUMNS, F.when(F.col("accepted_at").isNull(), F.lit("bad_fk")).alias("quarantine_reason"))
    staged = f"{root}/staging/batch={batch}"
    write_overwrite(checked, staged)
    checked = spark.read.schema(checked.schema).parquet(staged)
    write_overwrite(checked.where(F.col("accepted_at").isNotNull()).select(*ACCEPTED_COLUMNS), part("accepted"))
    write_overwrite(checked.where(F.col("accepted_at").isNull()), part("waiting"))
    write_overwrite(spark.range(1).select(wall_clock(until).alias("customers_until")), part("batches"))


def read_waiting(spark: SparkSession, root: str) -> DataFrame:
    """Rows that still wait for their customer, with reason ``bad_fk``."""
    done, _ = _finished(spark, root)
    return _read(spark, root, "waiting", f"{ACCEPTED_DDL}, quarantine_reason string", done, last_only=True)


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Silver: the latest accepted version of each transaction. A late release never replaces a newer version."""
    done, _ = _finished(spark, root)
    accepted = _read(spark, root, "accepted", ACCEPTED_DDL, done)
    order = [*LEDGER_VERSION_ORDER[:3], "customer_id", "txn_ts", "txn_type"]
    return pick_per_key(accepted, ["txn_id"], order, columns=ACCEPTED_COLUMNS[1:]).select(*ACCEPTED_COLUMNS)


# Where the query cuts both feeds in two: the second batch releases rows that the first one left waiting.
CUT = dt.datetime(2025, 1, 1)


def txn_load_late_customers(spark: SparkSession, base: str) -> DataFrame:
    """Load both feeds in two batches and return Silver with the time from which each transaction counted."""
    t = Tables(spark, base)
    root = work_dir(spark, "txn_load_late_customers")
    txns, customers, cut = t.txn_feed, t.customer_feed, wall_clock(CUT)
    load_arrivals(spark, root, txns.where(F.col("ingest_ts") < cut), customers.where(F.col("updated_at") < cut), CUT)
    load_arrivals(spark, root, txns.where(F.col("ingest_ts") >= cut), customers.where(F.col("updated_at") >= cut), dt.datetime.max)
    return read_accepted(spark, root)


TXN_LOAD_LATE_CUSTOMERS_SQL = LAYERS_SQL + """,
versions AS (
  SELECT customer_id, updated_at AS from_ts, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS until_ts,
         coalesce(trim(first_name), '') <> '' AS known
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY first_name DESC NULLS LAST,
          last_name DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
rule_valid AS (SELECT DISTINCT * FROM tagged_txns WHERE coalesce(quarantine_reason, 'bad_fk') = 'bad_fk'),
accepted AS (
  SELECT t.txn_id, t.customer_id, t.txn_ts_ts AS txn_ts, t.txn_date, t.amount_dec AS amount, t.merchant, t.txn_type,
         t.ingest_ts, min(greatest(v.from_ts, t.ingest_ts)) AS accepted_at
  FROM rule_valid t JOIN versions v ON v.customer_id = t.customer_id AND v.known
    AND (v.until_ts IS NULL OR v.until_ts > t.ingest_ts) GROUP BY ALL)
SELECT txn_id, customer_id, txn_ts, txn_date, amount, merchant, txn_type, ingest_ts, accepted_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC, amount DESC, merchant DESC,
        customer_id DESC, txn_ts DESC, txn_type DESC NULLS LAST) AS rn FROM accepted) WHERE rn = 1"""
