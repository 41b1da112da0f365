"""Customer extracts over time: loads behind a quality gate, typed CSV landing, the full history, and a wide profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsontext
from ..functions.parse import parse_date, state_code
from ..operators.quality import QualityGateFailed
from ..operators.ranking import pick_per_key
from ..session import work_dir
from ..sources.sinks import materialize, read_or_empty, write_overwrite
from ..sources.tables import read_csv_typed, schema_of
from .ledger import (
    LAYERS_SQL, SILVER_CUSTOMER_COLUMNS, SILVER_CUSTOMERS_CTE, SILVER_CUSTOMERS_DDL, Tables, clean_customers, silver_customers,
)
from .semistructured import PROFILE_FIELDS, latest_profiles

# ------------------------------------------------------------- gated loads

VERDICT_DDL = "extract_date date, rows bigint, bad_rows bigint, passed boolean, version bigint, load bigint"


class ExtractRejected(QualityGateFailed):
    """The load of one extract date broke the gate and published nothing."""

    def __init__(self, extract_date: dt.date, bad_rows: int):
        super().__init__(f"customer extract of {extract_date}: {bad_rows} rows without a customer_id")
        self.extract_date, self.bad_rows = extract_date, bad_rows


def read_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One row per extract date that was loaded or rejected."""
    return read_or_empty(spark, f"{root}/verdicts", VERDICT_DDL)


def read_gated_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers as published by the last finished load."""
    version = read_verdicts(spark, root).agg(F.max("version")).first()[0]
    if not version:
        return spark.createDataFrame([], SILVER_CUSTOMERS_DDL)
    return spark.read.schema(SILVER_CUSTOMERS_DDL).parquet(f"{root}/silver/v={version}")


def load_extracts(spark: SparkSession, feed: DataFrame, root: str) -> list[ExtractRejected]:
    """Load every extract date of ``feed`` that has no verdict yet, and return the errors of those that the gate rejects.

    An extract date is the date of ``updated_at``; rows without one belong to no load. The gate allows no row without a
    ``customer_id``. It is checked before anything is merged: the rows of passing dates are then upserted into Silver by
    customer id, later versions winning, and written as a new version. The verdicts are written last and name that
    version, so a load that is cut off publishes nothing, and repeating a load changes nothing. A rejected date leaves
    Silver as it was and doesn't keep the other dates from loading.
    """
    verdicts = read_verdicts(spark, root)
    last = verdicts.agg(F.max("version"), F.max("load")).first()
    version, load = last[0] or 0, (last[1] or 0) + 1
    dated = feed.withColumn("extract_date", F.to_date("updated_at")).where(F.col("extract_date").isNotNull())
    # Verdicts have one row for each day.
    pending = dated.join(F.broadcast(verdicts.select("extract_date")), "extract_date", "left_anti")
    counts = pending.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("customer_id").isNull()).alias("bad_rows")
    )
    checked = materialize(counts.withColumn("passed", F.col("bad_rows") == 0), f"{root}/checked/load={load}")
    found = checked.agg(F.count(F.lit(1)), F.count_if("passed")).first()
    if not found[0]:
        return []
    if found[1]:
        passing = pending.join(F.broadcast(checked.where("passed").select("extract_date")), "extract_date", "left_semi")
        both = read_gated_silver(spark, root).unionByName(silver_customers(passing))
        merged = pick_per_key(both, ["customer_id"], ["updated_at"]).select(*SILVER_CUSTOMER_COLUMNS)
        version = load
        write_overwrite(merged, f"{root}/silver/v={version}")
    write_overwrite(checked.withColumn("version", F.lit(version).cast("bigint")).coalesce(1), f"{root}/verdicts/load={load}")
    rejected = checked.where(~F.col("passed")).orderBy("extract_date").collect()
    return [ExtractRejected(r.extract_date, r.bad_rows) for r in rejected]


def load_extract(spark: SparkSession, feed: DataFrame, root: str, extract_date: dt.date) -> None:
    """Load one extract date; raise :class:`ExtractRejected`, with Silver unchanged, when it fails the gate."""
    for error in load_extracts(spark, feed.where(F.to_date("updated_at") == F.lit(extract_date)), root):
        raise error


def gated_customer_load(spark: SparkSession, base: str) -> DataFrame:
    """Silver customers from the extract dates that pass the gate."""
    root = work_dir(spark, "gated_customer_load")
    load_extracts(spark, Tables(spark, base).customer_feed, root)
    return read_gated_silver(spark, root)


GATED_CUSTOMER_LOAD_SQL = """WITH passing_feed AS (
  SELECT * FROM customer_feed WHERE CAST(updated_at AS DATE) NOT IN (
    SELECT CAST(updated_at AS DATE) FROM customer_feed WHERE customer_id IS NULL)),""" + SILVER_CUSTOMERS_CTE.replace(
    "FROM customer_feed", "FROM passing_feed") + "\nSELECT * FROM silver_customers"


# -------------------------------------------------------------- CSV landing

# Quotes are doubled and a backslash is an ordinary character. An empty field is null, a quoted empty one is empty text.
CSV_DIALECT = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# What the reader takes an empty field for; text that a file can't hold by accident.
_NULL_MARK = "\x00null\x00"


def write_customer_csv(feed: DataFrame, path: str) -> None:
    """Write the customer extract as CSV files with a header row, values unchanged."""
    feed.write.options(**CSV_DIALECT, nullValue="", emptyValue='""', quoteAll=False).csv(path)


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer CSV files with their declared types.

    Every task compares the header of its file with the declared columns; one that differs in name, number or order fails
    the job. So does a value of another type than declared.
    """
    options = CSV_DIALECT | {"nullValue": _NULL_MARK, "emptyValue": "", "multiLine": True}
    return read_csv_typed(spark, path, schema_of("customer_feed"), options)


TYPED_CUSTOMERS_DDL = (
    "customer_id bigint, first_name string, last_name string, state string, signup_date_raw string, signup_date date, "
    "updated_at timestamp_ntz, types_ok boolean"
)


def land_customers(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Land customer CSV files, raw values beside typed ones, as ``types_ok=true`` (typed customers) and
    ``types_ok=false`` (quarantine: the id or the signup date is missing or has another type)."""
    typed = read_customer_csv(spark, csv).withColumnRenamed("signup_date", "signup_date_raw")
    typed = typed.withColumn("signup_date", parse_date("signup_date_raw"))
    ok = F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull()
    write_overwrite(typed.withColumn("types_ok", ok), out, ["types_ok"])
    columns = [c.split()[0] for c in TYPED_CUSTOMERS_DDL.split(", ")]
    return spark.read.schema(TYPED_CUSTOMERS_DDL).parquet(out).select(*columns)


def land_typed_customers(spark: SparkSession, base: str) -> DataFrame:
    """Write the customer extract as CSV files and land them with their declared types."""
    root = work_dir(spark, "land_typed_customers")
    write_customer_csv(Tables(spark, base).customer_feed, f"{root}/csv")
    return land_customers(spark, f"{root}/csv", f"{root}/landed")


LAND_TYPED_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, state, signup_date AS signup_date_raw, d AS signup_date, updated_at,
       customer_id IS NOT NULL AND d IS NOT NULL AS types_ok
FROM (SELECT *, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS d FROM customer_feed)"""


# ------------------------------------------------------------------ history

ATTRIBUTES = ["first_name", "last_name", "state", "signup_date"]


def customer_versions(feed: DataFrame) -> DataFrame:
    """One standardized row for each customer id and ``updated_at``; rows without an id are left out."""
    known = feed.where(F.col("customer_id").isNotNull())
    return pick_per_key(known, ["customer_id", "updated_at"], ATTRIBUTES).select(
        "customer_id", F.trim("first_name").alias("first_name"), F.trim("last_name").alias("last_name"),
        state_code("state").alias("state"), parse_date("signup_date").alias("signup_date"), "updated_at",
    )


def history_of(feed: DataFrame) -> DataFrame:
    """Periods in which a customer's attributes stayed the same, with ``valid_from`` and ``valid_to`` (null: until now).

    A version opens a period when an attribute differs from the version just before, null being equal to null. Copies and
    the order of delivery change nothing.
    """
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    now = F.struct(*ATTRIBUTES)
    marked = customer_versions(feed).select("*", F.lag(now).over(w).alias("_before"))
    opened = marked.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now))
    return opened.select(
        "customer_id", *ATTRIBUTES, F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(w).alias("valid_to")
    )


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's history, written as a table."""
    return materialize(history_of(Tables(spark, base).customer_feed), work_dir(spark, "customer_history"))


CUSTOMER_HISTORY_CTE = r"""
customer_versions AS (
  SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name, nullif(upper(trim(state)), '') AS state,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY first_name DESC NULLS LAST,
          last_name DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
customer_history AS (
  SELECT customer_id, first_name, last_name, state, signup_date, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
  FROM (SELECT *, row_number() OVER w AS n, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(state) OVER w AS s,
               lag(signup_date) OVER w AS d
        FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
  WHERE n = 1 OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR state IS DISTINCT FROM s
        OR signup_date IS DISTINCT FROM d)"""

CUSTOMER_HISTORY_SQL = "WITH " + CUSTOMER_HISTORY_CTE + "\nSELECT * FROM customer_history"


# ------------------------------------------------------------- wide profile

_WIDE = {
    "master": "struct<first_name:string,last_name:string,state:string,signup_date:date>",
    "profile": "struct<tier:string,email_opt_in:boolean>",
    "txn_count": "bigint", "total_spend": "decimal(38,2)", "last_txn_ts": "timestamp_ntz",
    "session_count": "bigint", "event_count": "bigint", "last_seen_ts": "timestamp_ntz",
}


def wide_customers(customers: DataFrame, ledger: DataFrame, profiles: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer of ``customers`` with the totals of its transactions, sessions and events.

    Each source is first reduced to one row per customer in a common shape; a union and one aggregate then bring them
    together, so no source multiplies another's counts. Activity of anyone else is left out.
    """

    def part(rows: DataFrame, **given: str) -> DataFrame:
        return rows.select("customer_id", *[F.expr(given.get(c, "null")).cast(t).alias(c) for c, t in _WIDE.items()])

    latest = latest_profiles(profiles)
    v = jsontext.parsed("profile_json")
    latest = latest.where(jsontext.well_formed(v, PROFILE_FIELDS)).select(
        "customer_id", jsontext.field(v, "tier", "string").alias("tier"),
        jsontext.field(v, "email_opt_in", "boolean").alias("email_opt_in"),
    )
    spend = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("txn_ts").alias("at"))
    visits = sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("session_start").alias("at"))
    seen = events.select("customer_id", "event_id", "event_ts").dropDuplicates(["event_id"])
    seen = seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("at"))
    parts = [
        part(customers, master="struct(first_name, last_name, state, signup_date)"),
        part(latest, profile="struct(tier, email_opt_in)"),
        part(spend, txn_count="n", total_spend="total", last_txn_ts="at", last_seen_ts="at"),
        part(visits, session_count="n", last_seen_ts="at"),
        part(seen, event_count="n", last_seen_ts="at"),
    ]
    everything = parts[0]
    for p in parts[1:]:
        everything = everything.unionByName(p)
    wide = everything.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*[F.max(c).alias(c) for c in _WIDE])
    count = lambda c: F.coalesce(c, F.lit(0)).cast(_WIDE[c]).alias(c)
    return wide.where(F.col("master").isNotNull()).select(
        "customer_id", "master.*", "profile.*", count("txn_count"), count("total_spend"), "last_txn_ts",
        count("session_count"), count("event_count"), "last_seen_ts",
    )


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """The wide profile of every clean customer, written to Gold."""
    t = Tables(spark, base)
    wide = wide_customers(clean_customers(t.silver_customers), t.ledger, t.customer_profiles, t.cart_sessions, t.app_events)
    return materialize(wide, work_dir(spark, "customer_360"))


CUSTOMER_360_SQL = LAYERS_SQL + """,
spend AS (SELECT customer_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(38,2)) AS total, max(txn_ts) AS at FROM ledger GROUP BY 1),
visits AS (SELECT customer_id, count(*) AS n, max(session_start) AS at FROM cart_sessions GROUP BY 1),
seen AS (SELECT customer_id, count(DISTINCT event_id) AS n, max(event_ts) AS at FROM app_events GROUP BY 1),
profiles AS (
  SELECT *, CASE WHEN profile_json IS NOT NULL AND json_valid(profile_json) THEN json_type(profile_json) = 'OBJECT'
      AND coalesce(json_type(profile_json, '$.tier'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(profile_json, '$.email_opt_in'), 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(json_type(profile_json, '$.tags'), 'NULL') IN ('ARRAY', 'NULL') ELSE FALSE END AS ok
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customer_profiles)
  WHERE rn = 1)
SELECT c.customer_id, c.first_name, c.last_name, c.state, c.signup_date,
       CASE WHEN p.ok THEN json_extract_string(p.profile_json, '$.tier') END AS tier,
       CASE WHEN p.ok THEN CAST(json_extract(p.profile_json, '$.email_opt_in') AS BOOLEAN) END AS email_opt_in,
       coalesce(s.n, 0) AS txn_count, coalesce(s.total, 0) AS total_spend, s.at AS last_txn_ts,
       coalesce(v.n, 0) AS session_count, coalesce(e.n, 0) AS event_count, greatest(s.at, v.at, e.at) AS last_seen_ts
FROM clean_customers c LEFT JOIN spend s USING (customer_id) LEFT JOIN visits v USING (customer_id)
LEFT JOIN seen e USING (customer_id) LEFT JOIN profiles p USING (customer_id)"""
