"""Quality checks on raw and Silver data: rule tags and flags, key checks, audits, profiles and gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_blank, parse_amount, parse_date, state_code, type_code
from ..operators import quality as q
from ..operators.joins import broadcast_if_small, enrich_left
from ..operators.ranking import pick_per_key, top_k
from ..session import work_dir
from ..sources.sinks import write_overwrite
from .ledger import LAYERS_SQL, RAW_TXN_COLUMNS, Tables, clean_customers, tag_txns, typed_txns


def _sql(body: str) -> str:
    return LAYERS_SQL + "\n" + body


TAGGED_COLUMNS = ["txn_id", "customer_id", "txn_ts", "amount", "merchant", "txn_type", "ingest_ts", "quarantine_reason"]


def tagged_txns(t: Tables) -> DataFrame:
    """Every raw transaction with its first failing rule (``bad_fk`` last), or null."""
    return tag_txns(t.txn_feed, t.known_customers)


def txn_quality_split(spark: SparkSession, base: str) -> DataFrame:
    """Tag every raw row with its first failing rule and write clean and quarantined rows in one pass.

    The tagged rows are written once, partitioned into ``outcome=clean`` and ``outcome=quarantine``; the
    returned DataFrame is both read back, so clean plus quarantined always equals the input.
    """
    t = Tables(spark, base)
    tagged = tag_txns(t.txn_feed, t.known_customers, stored=True)
    out = work_dir(spark, "txn_quality_split")
    outcome = F.when(F.col("quarantine_reason").isNull(), "clean").otherwise("quarantine")
    tagged = tagged.withColumn("outcome", outcome)
    write_overwrite(tagged, out, ["outcome"])
    return spark.read.schema(tagged.schema).parquet(out).select(*TAGGED_COLUMNS)


TXN_QUALITY_SPLIT_SQL = _sql(
    "SELECT txn_id, customer_id, txn_ts, amount, merchant, txn_type, ingest_ts, quarantine_reason FROM tagged_txns"
)


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows in, clean, quarantined and the quarantined percentage of the tagged load."""
    return q.reconcile_counts(tagged_txns(Tables(spark, base)))


RECONCILE_COUNTS_SQL = _sql("""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE quarantine_reason IS NULL) AS rows_clean,
       count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS rows_quarantined,
       CASE WHEN count(*) > 0 THEN CAST(CAST((2 * 10000 * count(*) FILTER (WHERE quarantine_reason IS NOT NULL)
            + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DOUBLE) END AS quarantine_pct
FROM tagged_txns""")


def txn_rule_flags(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with one never-null flag per rule and an any-flag verdict."""
    feed = Tables(spark, base).txn_feed
    amt = parse_amount("amount")
    rules = [
        ("is_missing_customer_id", F.col("customer_id").isNull()),
        ("is_nonpositive_amount", amt.isNull() | (amt <= F.lit(0))),
        ("is_missing_merchant", is_blank("merchant")),
    ]
    return q.flag_rules(feed.select("txn_id", "customer_id", "amount", "merchant", "ingest_ts"), rules)


TXN_RULE_FLAGS_SQL = _sql("""
SELECT txn_id, customer_id, amount, merchant, ingest_ts, a AS is_missing_customer_id, b AS is_nonpositive_amount,
       c AS is_missing_merchant, a OR b OR c AS any_flag FROM (
  SELECT *, customer_id IS NULL AS a, coalesce(amount_dec <= 0, TRUE) AS b,
         coalesce(trim(merchant), '') = '' AS c FROM typed_txns)""")


def amount_cast_split(spark: SparkSession, base: str) -> DataFrame:
    """Each raw amount beside its typed value, with ``cast_ok`` false where the cast failed."""
    feed = Tables(spark, base).txn_feed
    amt = parse_amount("amount")
    return feed.select(
        "txn_id", "ingest_ts", F.col("amount").alias("amount_raw"), amt.alias("amount"), amt.isNotNull().alias("cast_ok")
    )


AMOUNT_CAST_SPLIT_SQL = _sql("""
SELECT txn_id, ingest_ts, amount AS amount_raw, amount_dec AS amount, amount_dec IS NOT NULL AS cast_ok FROM typed_txns""")


def txn_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Verdict row for a load: rows failing any of the five row rules against an allowed maximum of 0.

    A load job calls :func:`ledgerlake.operators.quality.enforce_gate` on this verdict to stop when it fails.
    """
    typed = typed_txns(Tables(spark, base).txn_feed)
    from .ledger import passes_row_rules

    return q.quality_gate(typed, ~passes_row_rules(), max_bad=0)


TXN_QUALITY_GATE_SQL = _sql("""
SELECT count(*) FILTER (WHERE quarantine_reason IS NOT NULL AND quarantine_reason <> 'bad_fk') AS bad_rows,
       CAST(0 AS BIGINT) AS max_bad,
       count(*) FILTER (WHERE quarantine_reason IS NOT NULL AND quarantine_reason <> 'bad_fk') <= 0 AS passed
FROM tagged_txns""")


def amount_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, missing or unparseable amounts, and non-positive amounts, in one pass."""
    feed = Tables(spark, base).txn_feed
    amt = parse_amount("amount")
    return q.profile_counts(feed, {"null_amount_count": amt.isNull(), "nonpositive_amount_count": amt <= F.lit(0)})


AMOUNT_PROFILE_SQL = _sql("""
SELECT count(*) AS row_count, count(*) FILTER (WHERE amount_dec IS NULL) AS null_amount_count,
       count(*) FILTER (WHERE amount_dec <= 0) AS nonpositive_amount_count FROM typed_txns""")


def quality_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null customer ids, non-positive parsed amounts and unknown customer keys of raw rows, in one row."""
    t = Tables(spark, base)
    marked = q.mark_known_keys(t.txn_feed, t.known_customers, ["customer_id"], "_known")
    amt = parse_amount("amount")
    return marked.agg(
        F.count_if(F.col("customer_id").isNull()).cast("bigint").alias("null_customer_id_count"),
        F.count_if(F.coalesce(amt <= F.lit(0), F.lit(False))).cast("bigint").alias("non_positive_amount_count"),
        F.count_if(F.col("customer_id").isNotNull() & ~F.col("_known")).cast("bigint").alias("invalid_customer_fk_count"),
    )


QUALITY_COUNTS_SQL = _sql("""
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id_count,
       count(*) FILTER (WHERE amount_dec <= 0) AS non_positive_amount_count,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM clean_customers)) AS invalid_customer_fk_count
FROM typed_txns""")


def merchant_allow_list_split(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows flagged allowed when the merchant matches the allow-list (case and outer spaces ignored).

    Allowed rows and rejected rows (reason ``merchant_not_allowed``) are written in one pass, partitioned by
    outcome, and read back.
    """
    t = Tables(spark, base)
    flagged = q.split_allow_list(t.ledger.select("txn_id", "merchant"), t.allowed_merchants, "merchant")
    out = work_dir(spark, "merchant_allow_list_split")
    reason = F.when(~F.col("allowed"), F.lit("merchant_not_allowed"))
    flagged = flagged.withColumn("quarantine_reason", reason)
    write_overwrite(flagged, out, ["allowed"])
    return spark.read.schema(flagged.schema).parquet(out).select("txn_id", "merchant", "allowed")


MERCHANT_ALLOW_LIST_SPLIT_SQL = _sql("""
SELECT txn_id, merchant,
       coalesce(lower(trim(merchant)) IN (SELECT lower(trim(merchant)) FROM allowed_merchants), FALSE) AS allowed
FROM ledger""")


def state_txn_type_check(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row's normalized (state, txn_type) checked against the allowed pairs, with an ordered reason.

    Failing rows are written to a quarantine dataset with their reason.
    """
    t = Tables(spark, base)
    states = t.silver_customers.select("customer_id", "state")
    rows = t.ledger.join(states, "customer_id", "left").select(
        "txn_id", state_code("state").alias("state"), type_code("txn_type").alias("txn_type")
    )
    pairs = (
        t.allowed_pairs.select(state_code("state").alias("state"), type_code("txn_type").alias("txn_type"))
        .dropDuplicates()
        .withColumn("_pair_ok", F.lit(True))
    )
    checked = rows.join(broadcast_if_small(pairs), ["state", "txn_type"], "left")
    rules = [
        ("missing_state", F.col("state").isNull()),
        ("missing_txn_type", F.col("txn_type").isNull()),
        ("invalid_state_txn_type", F.col("_pair_ok").isNull()),
    ]
    out = checked.withColumn("pair_reason", q.reason_of(rules)).select("txn_id", "state", "txn_type", "pair_reason")
    write_overwrite(out.where(F.col("pair_reason").isNotNull()), work_dir(spark, "state_txn_type_quarantine"))
    return out


STATE_TXN_TYPE_CHECK_SQL = _sql("""
SELECT txn_id, state, txn_type,
       CASE WHEN state IS NULL THEN 'missing_state' WHEN txn_type IS NULL THEN 'missing_txn_type'
            WHEN NOT EXISTS (SELECT 1 FROM allowed_pairs p WHERE nullif(upper(trim(p.state)), '') = x.state
                             AND nullif(lower(trim(p.txn_type)), '') = x.txn_type) THEN 'invalid_state_txn_type' END
       AS pair_reason
FROM (SELECT l.txn_id, nullif(upper(trim(c.state)), '') AS state, nullif(lower(trim(l.txn_type)), '') AS txn_type
      FROM ledger l LEFT JOIN silver_customers c USING (customer_id)) x""")


def txn_customer_join_audit(spark: SparkSession, base: str) -> DataFrame:
    """Facts with and without a Silver customer, and Silver customers without facts, in one row."""
    t = Tables(spark, base)
    return q.audit_join(t.txn_feed, t.silver_customers, ["customer_id"])


TXN_CUSTOMER_JOIN_AUDIT_SQL = _sql("""
SELECT (SELECT count(*) FROM txn_feed WHERE customer_id IN (SELECT customer_id FROM silver_customers)) AS facts_with_dim,
       (SELECT count(*) FROM txn_feed WHERE customer_id IS NULL
          OR customer_id NOT IN (SELECT customer_id FROM silver_customers)) AS facts_without_dim,
       (SELECT count(*) FROM silver_customers s WHERE NOT EXISTS
          (SELECT 1 FROM txn_feed f WHERE f.customer_id = s.customer_id)) AS dims_without_facts""")


def active_vs_inactive_customers(spark: SparkSession, base: str) -> DataFrame:
    """Every clean customer with ``is_active``: true when it has at least one ledger row."""
    t = Tables(spark, base)
    active = t.ledger.select("customer_id").distinct().withColumn("is_active", F.lit(True))
    customers = clean_customers(t.silver_customers).select("customer_id")
    return customers.join(active, "customer_id", "left").select(
        "customer_id", F.coalesce("is_active", F.lit(False)).alias("is_active")
    )


ACTIVE_VS_INACTIVE_CUSTOMERS_SQL = _sql("""
SELECT customer_id, customer_id IN (SELECT customer_id FROM ledger) AS is_active FROM clean_customers""")


def orphan_txns(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose customer id is null or unknown among clean customers; each row once."""
    t = Tables(spark, base)
    return q.split_foreign_key(t.txn_feed, t.known_customers, ["customer_id"])[1]


ORPHAN_TXNS_SQL = _sql("""
SELECT * FROM txn_feed f WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = f.customer_id)""")


def txns_with_known_customer(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose customer id is a clean customer; each row once however many parents match."""
    t = Tables(spark, base)
    return q.split_foreign_key(t.txn_feed, t.known_customers, ["customer_id"])[0]


TXNS_WITH_KNOWN_CUSTOMER_SQL = _sql("""
SELECT * FROM txn_feed f WHERE EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = f.customer_id)""")


def customers_without_txns(spark: SparkSession, base: str) -> DataFrame:
    """Clean customers that no raw transaction names, whatever that row's quality."""
    t = Tables(spark, base)
    customers = clean_customers(t.silver_customers).select("customer_id", "first_name", "state")
    return q.split_active_parents(customers, t.txn_feed.where(F.col("customer_id").isNotNull()), ["customer_id"])[1]


CUSTOMERS_WITHOUT_TXNS_SQL = _sql("""
SELECT customer_id, first_name, state FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM txn_feed f WHERE f.customer_id = c.customer_id)""")


def txns_with_customer(spark: SparkSession, base: str) -> DataFrame:
    """Rule-valid raw rows (clean or ``bad_fk``) with clean customer attributes and a ``matched`` marker."""
    t = Tables(spark, base)
    rows = tag_txns(t.txn_feed, t.known_customers, keep_typed=True)
    rows = rows.where(F.col("quarantine_reason").isNull() | (F.col("quarantine_reason") == "bad_fk"))
    dim = clean_customers(t.silver_customers).select("customer_id", "first_name", "state")
    out = enrich_left(rows.select("txn_id", "customer_id", F.col("amount_dec").alias("amount")), dim, ["customer_id"], "matched")
    return out.select("txn_id", "customer_id", "amount", "first_name", "state", "matched")


TXNS_WITH_CUSTOMER_SQL = _sql("""
SELECT t.txn_id, t.customer_id, t.amount_dec AS amount, c.first_name, c.state, c.customer_id IS NOT NULL AS matched
FROM tagged_txns t LEFT JOIN clean_customers c USING (customer_id)
WHERE t.quarantine_reason IS NULL OR t.quarantine_reason = 'bad_fk'""")


def rows_per_ingest_date(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows and distinct landing files per ingest date."""
    feed = Tables(spark, base).txn_feed
    return feed.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("src_file").alias("file_count")
    )


ROWS_PER_INGEST_DATE_SQL = """
SELECT CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS row_count, count(DISTINCT src_file) AS file_count
FROM txn_feed GROUP BY 1"""


def hot_customers(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent customer ids of raw rows with their share of rows, to detect join skew.

    The share's denominator is one row count read back as a control value (a one-column scan); the per-key
    counts stay distributed and only ten rows per task reach the final top-k.
    """
    feed = Tables(spark, base).txn_feed.where(F.col("customer_id").isNotNull())
    counts = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = feed.count()
    top = top_k(counts, [F.col("row_count").desc(), F.col("customer_id").asc()], 10)
    return top.select(
        F.col("position").cast("int"), "customer_id", "row_count",
        (F.col("row_count") / F.lit(total)).cast("double").alias("share"),
    )


HOT_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id) AS INT) AS position, customer_id, row_count,
       row_count / (SELECT count(*) FROM txn_feed WHERE customer_id IS NOT NULL) AS share
FROM (SELECT customer_id, count(*) AS row_count FROM txn_feed WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY row_count DESC, customer_id LIMIT 10"""


def customer_dedupe_by_signup(spark: SparkSession, base: str) -> DataFrame:
    """One raw row per customer id: latest parsed signup date, then latest update, then greatest raw text."""
    feed = Tables(spark, base).customer_feed.where(F.col("customer_id").isNotNull())
    ranked = feed.withColumn("_signup", parse_date("signup_date"))
    picked = pick_per_key(
        ranked, ["customer_id"],
        ["_signup", "updated_at", "first_name", "last_name", "state", "signup_date"],
    )
    return picked.select("customer_id", "first_name", "last_name", "state", "signup_date", "updated_at")


CUSTOMER_DEDUPE_BY_SIGNUP_SQL = """
SELECT customer_id, first_name, last_name, state, signup_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END DESC NULLS LAST,
    updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, state DESC NULLS LAST,
    signup_date DESC NULLS LAST) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1"""
