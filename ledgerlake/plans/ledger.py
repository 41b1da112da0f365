"""Silver layers: standardized current customers and the transaction ledger.

Silver customers
    One current row per customer id (greatest ``updated_at``; ties by the raw name, state and signup text with
    nulls lowest), names trimmed of spaces, state upper-cased, signup text typed, and a quarantine reason when the
    first name is missing. Rows without an id are quarantined apart.

Ledger (Silver transactions)
    Raw transactions typed and checked by the ordered rules below; good rows (every rule passed, customer known
    among clean Silver customers) are reduced to one row per ``txn_id``: the greatest ``ingest_ts``, then the
    greatest amount, then the greatest merchant. Updates, re-sends and copies therefore collapse into the latest
    good version.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_blank, parse_amount, parse_date, parse_timestamp, state_code
from ..operators.quality import Rule, failed, mark_known_keys, mark_known_keys_of_stored, reason_of
from ..operators.ranking import pick_per_key
from ..sources.tables import read_table

LEDGER_COLUMNS = ["txn_id", "customer_id", "txn_ts", "txn_date", "amount", "merchant", "txn_type", "ingest_ts"]
SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "state", "signup_date", "updated_at", "quarantine_reason",
]
RAW_TXN_COLUMNS = ["txn_id", "customer_id", "txn_ts", "amount", "merchant", "txn_type", "ingest_ts", "src_file"]


class Tables:
    """Raw tables of one folder, each read against its declared schema."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver_customers(self.customer_feed)

    @property
    def known_customers(self) -> DataFrame:
        return known_customer_ids(self.silver_customers)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger(self.txn_feed, self.known_customers)


# ---------------------------------------------------------------- customers

def silver_customers(feed: DataFrame) -> DataFrame:
    """Current standardized row per non-null customer id, with ``quarantine_reason`` for a missing first name."""
    current = pick_per_key(
        feed.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        ["updated_at", "first_name", "last_name", "state", "signup_date"],
    )
    first = F.trim("first_name")
    return current.select(
        "customer_id",
        first.alias("first_name"),
        F.trim("last_name").alias("last_name"),
        state_code("state").alias("state"),
        parse_date("signup_date").alias("signup_date"),
        "updated_at",
        F.when(is_blank(first), F.lit("missing_first_name")).cast("string").alias("quarantine_reason"),
    )


def customer_quarantine(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Quarantined customers: Silver rows with a reason, and raw rows without an id as ``missing_customer_id``."""
    no_id = feed.where(F.col("customer_id").isNull()).select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        state_code("state").alias("state"),
        parse_date("signup_date").alias("signup_date"),
        "updated_at",
        F.lit("missing_customer_id").alias("quarantine_reason"),
    )
    return silver.where(F.col("quarantine_reason").isNotNull()).unionByName(no_id)


def clean_customers(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("quarantine_reason").isNull())


def known_customer_ids(silver: DataFrame) -> DataFrame:
    """Ids of clean Silver customers: the keys every transaction must reference."""
    return clean_customers(silver).select("customer_id")


# ------------------------------------------------------------- transactions

def typed_txns(feed: DataFrame) -> DataFrame:
    """Raw transactions plus ``txn_ts_ts``, ``txn_date`` and ``amount_dec``; bad text becomes null."""
    ts = parse_timestamp("txn_ts")
    return feed.withColumns(
        {"txn_ts_ts": ts, "txn_date": F.to_date(ts), "amount_dec": parse_amount("amount")}
    )


def txn_rules() -> list[Rule]:
    """The five row rules of a transaction, in reporting order, over :func:`typed_txns` columns."""
    return [
        ("missing_txn_id", is_blank("txn_id")),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("bad_timestamp", F.col("txn_ts_ts").isNull()),
        ("bad_amount", F.col("amount_dec").isNull() | (F.col("amount_dec") <= F.lit(0))),
        ("missing_merchant", is_blank("merchant")),
    ]


def passes_row_rules() -> Column:
    """True when none of the five row rules fails."""
    verdict = F.lit(True)
    for _, cond in txn_rules():
        verdict = verdict & ~failed(cond)
    return verdict


def tag_txns(feed: DataFrame, known: DataFrame, keep_typed: bool = False, stored: bool = False) -> DataFrame:
    """Every raw row with ``quarantine_reason``: the first failing rule, then ``bad_fk``, else null.

    A ``stored`` feed is read twice, which saves the shuffle of its rows by customer.
    """
    mark = mark_known_keys_of_stored if stored else mark_known_keys
    typed = typed_txns(mark(feed, known, ["customer_id"], "_known"))
    rules = txn_rules() + [("bad_fk", ~F.col("_known"))]
    tagged = typed.withColumn("quarantine_reason", reason_of(rules)).drop("_known")
    if keep_typed:
        return tagged
    return tagged.drop("txn_ts_ts", "txn_date", "amount_dec")


def good_txns(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Typed rows passing every rule, in ledger columns (copies and older versions still present)."""
    typed = typed_txns(feed).where(passes_row_rules())
    typed = typed.join(known.select("customer_id").distinct(), "customer_id", "left_semi")
    return typed.select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), "txn_date",
        F.col("amount_dec").alias("amount"), "merchant", "txn_type", "ingest_ts",
    )


# Order that decides which good version of a txn_id wins: later landing, then larger amount, then merchant;
# the remaining columns only make the pick deterministic.
LEDGER_VERSION_ORDER = ["ingest_ts", "amount", "merchant", "customer_id", "txn_ts", "txn_type"]


def latest_versions(good: DataFrame) -> DataFrame:
    """One row per txn_id: its winning version by :data:`LEDGER_VERSION_ORDER`."""
    picked = pick_per_key(good, ["txn_id"], LEDGER_VERSION_ORDER, columns=[c for c in LEDGER_COLUMNS if c != "txn_id"],
                          few_versions=True)
    return picked.withColumn("txn_date", F.to_date("txn_ts")).select(*LEDGER_COLUMNS)


def ledger(feed: DataFrame, known: DataFrame) -> DataFrame:
    """The transaction ledger: latest good version of every txn_id."""
    return latest_versions(good_txns(feed, known))


# ------------------------------------------------------------------ queries

def write_silver_customers(feed: DataFrame, out: str) -> DataFrame:
    """Write Silver customers as ``outcome=clean`` and ``outcome=quarantine`` (null ids as
    ``missing_customer_id``) in one pass; return the Silver rows (every non-null id) read back."""
    from ..sources.sinks import write_overwrite

    silver = silver_customers(feed)
    everything = silver.unionByName(customer_quarantine(feed, silver).where(F.col("customer_id").isNull()))
    outcome = F.when(F.col("quarantine_reason").isNull(), "clean").otherwise("quarantine")
    write_overwrite(everything.withColumn("outcome", outcome), out, ["outcome"])
    back = feed.sparkSession.read.schema(SILVER_CUSTOMERS_DDL + ", outcome string").parquet(out)
    return back.where(F.col("customer_id").isNotNull()).select(*SILVER_CUSTOMER_COLUMNS)


SILVER_CUSTOMERS_DDL = (
    "customer_id bigint, first_name string, last_name string, state string, signup_date date, "
    "updated_at timestamp_ntz, quarantine_reason string"
)


def build_silver_customers(spark: SparkSession, base: str) -> DataFrame:
    """Silver customers of the raw customer extract in ``base``, written as clean and quarantine outputs."""
    from ..session import work_dir

    return write_silver_customers(Tables(spark, base).customer_feed, work_dir(spark, "silver_customers"))


def typed_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Raw transactions of ``base`` with parsed time, date and amount; bad text becomes null."""
    t = typed_txns(Tables(spark, base).txn_feed)
    return t.select("txn_id", "customer_id", "txn_ts_ts", "txn_date", F.col("amount_dec").alias("amount"), "merchant")


def customer_quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined customers: current Silver rows with a missing first name, and every raw row without an id."""
    feed = Tables(spark, base).customer_feed
    return customer_quarantine(feed, silver_customers(feed)).select(*SILVER_CUSTOMER_COLUMNS)


def write_ledger(feed: DataFrame, known: DataFrame, out: str) -> DataFrame:
    """Tag every raw transaction, write good rows and quarantined rows (with their reason) in one pass, then
    reduce the good rows to the ledger and write it; return the ledger read back."""
    from ..sources.sinks import write_overwrite

    spark = feed.sparkSession
    tagged = tag_txns(feed, known, keep_typed=True, stored=True)
    outcome = F.when(F.col("quarantine_reason").isNull(), "clean").otherwise("quarantine")
    tagged = tagged.withColumn("outcome", outcome)
    write_overwrite(tagged, f"{out}/tagged", ["outcome"])
    # The declared schema also reads an outcome, or a whole table, without rows.
    good = spark.read.schema(tagged.schema).parquet(f"{out}/tagged").where("outcome = 'clean'").select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), "txn_date", F.col("amount_dec").alias("amount"),
        "merchant", "txn_type", "ingest_ts",
    )
    write_overwrite(latest_versions(good), f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)


def build_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The transaction ledger of the raw tables in ``base``, written with its quarantine."""
    from ..session import work_dir

    t = Tables(spark, base)
    return write_ledger(t.txn_feed, t.known_customers, work_dir(spark, "silver_txns_current"))


# ---------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their names) that state the same layers.

SILVER_CUSTOMERS_CTE = r"""
silver_customers AS (
  SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
         nullif(upper(trim(state)), '') AS state,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
         updated_at,
         CASE WHEN coalesce(trim(first_name), '') = '' THEN 'missing_first_name' END AS quarantine_reason
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, state DESC NULLS LAST,
          signup_date DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
clean_customers AS (SELECT * FROM silver_customers WHERE quarantine_reason IS NULL)"""

TYPED_TXNS_CTE = r"""
typed_txns AS (
  SELECT *,
         CASE WHEN regexp_full_match(txn_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(txn_ts, '%Y-%m-%d %H:%M:%S') END AS txn_ts_ts,
         CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amount_dec
  FROM txn_feed),
tagged_txns AS (
  SELECT t.*, CAST(t.txn_ts_ts AS DATE) AS txn_date,
         CASE WHEN coalesce(trim(t.txn_id), '') = '' THEN 'missing_txn_id'
              WHEN t.customer_id IS NULL THEN 'missing_customer_id'
              WHEN t.txn_ts_ts IS NULL THEN 'bad_timestamp'
              WHEN t.amount_dec IS NULL OR t.amount_dec <= 0 THEN 'bad_amount'
              WHEN coalesce(trim(t.merchant), '') = '' THEN 'missing_merchant'
              WHEN NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = t.customer_id) THEN 'bad_fk'
         END AS quarantine_reason
  FROM typed_txns t)"""

LEDGER_CTE = r"""
ledger AS (
  SELECT txn_id, customer_id, txn_ts_ts AS txn_ts, txn_date, amount_dec AS amount, merchant, txn_type, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC, amount_dec DESC,
          merchant DESC, customer_id DESC, txn_ts_ts DESC, txn_type DESC NULLS LAST) AS rn
        FROM tagged_txns WHERE quarantine_reason IS NULL)
  WHERE rn = 1)"""

LAYERS_SQL = "WITH " + ",".join([SILVER_CUSTOMERS_CTE, TYPED_TXNS_CTE, LEDGER_CTE])

BUILD_SILVER_CUSTOMERS_SQL = LAYERS_SQL + "\nSELECT * FROM silver_customers"
BUILD_LEDGER_SQL = LAYERS_SQL + "\nSELECT * FROM ledger"
CUSTOMER_QUARANTINE_ROWS_SQL = LAYERS_SQL + r"""
SELECT * FROM silver_customers WHERE quarantine_reason IS NOT NULL
UNION ALL
SELECT customer_id, trim(first_name), trim(last_name), nullif(upper(trim(state)), ''),
       CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END,
       updated_at, 'missing_customer_id'
FROM customer_feed WHERE customer_id IS NULL"""
TYPED_TRANSACTIONS_SQL = LAYERS_SQL + """
SELECT txn_id, customer_id, txn_ts_ts, CAST(txn_ts_ts AS DATE) AS txn_date, amount_dec AS amount, merchant
FROM typed_txns"""
