"""Gold analytics over the ledger: spend KPIs, rankings, merchant and state totals, cohorts and pivots.

All amounts are the ledger's exact decimals; totals are decimal(38,2) and averages are rounded half up to cents
from the exact total and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.derive import month_start
from ..functions.parse import match_key, to_money_total, type_code
from ..operators import aggregates as agg
from ..operators import ranking
from ..operators.joins import broadcast_if_small, join_within_days
from ..session import work_dir
from ..sources.sinks import materialize
from .ledger import LAYERS_SQL, Tables, clean_customers


def _sql(body: str) -> str:
    return LAYERS_SQL + "\n" + body


def _avg_sql(total: str, n: str) -> str:
    """DuckDB: positive exact total / count, half up to cents, by integer arithmetic on cents."""
    return f"CAST(CAST((2 * CAST({total} * 100 AS HUGEINT) + {n}) // (2 * {n}) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


# ------------------------------------------------------------ per customer

def customer_spend_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Count, exact total, average and largest amount per customer over the ledger."""
    led = Tables(spark, base).ledger
    return agg.spend_kpis(led, ["customer_id"], extra=[F.max("amount").alias("max_spend")]).select(
        "customer_id", "txn_count", "total_spend", "avg_spend", "max_spend"
    )


CUSTOMER_SPEND_KPIS_SQL = _sql(f"""
SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
       {_avg_sql('sum(amount)', 'count(*)')} AS avg_spend, max(amount) AS max_spend
FROM ledger GROUP BY customer_id""")


def customer_kpis_last_activity(spark: SparkSession, base: str) -> DataFrame:
    """Count, exact total and average per customer with the time of its latest ledger transaction."""
    led = Tables(spark, base).ledger
    return agg.spend_kpis(led, ["customer_id"], extra=[F.max("txn_ts").alias("last_txn_ts")]).select(
        "customer_id", "txn_count", "total_spend", "avg_spend", "last_txn_ts"
    )


CUSTOMER_KPIS_LAST_ACTIVITY_SQL = _sql(f"""
SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
       {_avg_sql('sum(amount)', 'count(*)')} AS avg_spend, max(txn_ts) AS last_txn_ts
FROM ledger GROUP BY customer_id""")


def top10_customers(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with the highest exact total, ties by smaller id, numbered 1 to 10."""
    kpis = agg.spend_kpis(Tables(spark, base).ledger, ["customer_id"])
    top = ranking.top_k(kpis, [F.col("total_spend").desc(), F.col("customer_id").asc()], 10)
    return top.select(F.col("position").cast("int"), "customer_id", "txn_count", "total_spend", "avg_spend")


TOP10_CUSTOMERS_SQL = _sql(f"""
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id) AS INT) AS position, *
FROM (SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
             {_avg_sql('sum(amount)', 'count(*)')} AS avg_spend
      FROM ledger GROUP BY customer_id)
ORDER BY total_spend DESC, customer_id LIMIT 10""")


# Staged SQL over a named view: keep positive amounts, count, total and average per customer, top ten.
STAGED_TOP_CUSTOMERS_QUERY = """
WITH positive AS (
  SELECT customer_id, amount FROM ledger_view WHERE amount > 0
), per_customer AS (
  SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_spend
  FROM positive GROUP BY customer_id
)
SELECT customer_id, txn_count, total_spend, avg_spend FROM per_customer
ORDER BY total_spend DESC, customer_id LIMIT :k"""


def sql_top_customers(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with the highest positive spend, written as staged SQL over a view of the ledger.

    The average is left unrounded (a double). Catalyst inlines the stages into one plan: one scan, one
    aggregate, and a top-k that keeps ten rows per task.
    """
    from ..sources.tables import sql_over_views

    return sql_over_views(spark, STAGED_TOP_CUSTOMERS_QUERY, {"k": 10}, ledger_view=Tables(spark, base).ledger)


SQL_TOP_CUSTOMERS_SQL = _sql("""
SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_spend
FROM ledger WHERE amount > 0 GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10""")


def global_spend_rank(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of every customer's exact total, highest first, computed without a single-task window."""
    totals = Tables(spark, base).ledger.groupBy("customer_id").agg(to_money_total(F.sum("amount")).alias("total_spend"))
    return ranking.dense_rank_desc(totals, "total_spend", "spend_rank")


GLOBAL_SPEND_RANK_SQL = _sql("""
SELECT customer_id, total_spend, CAST(dense_rank() OVER (ORDER BY total_spend DESC) AS BIGINT) AS spend_rank
FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend FROM ledger GROUP BY customer_id)""")


def customer_top_spenders(spark: SparkSession, base: str) -> DataFrame:
    """Every clean customer with count, total, average and dense spend rank; written as a Gold table.

    Customers without ledger rows get zero KPIs and no rank.
    """
    t = Tables(spark, base)
    kpis = agg.spend_kpis(t.ledger, ["customer_id"])
    ranked = ranking.dense_rank_desc(kpis, "total_spend", "spend_rank")
    customers = clean_customers(t.silver_customers).select("customer_id", "first_name", "state")
    zero = F.lit(0).cast("decimal(38,2)")
    gold = customers.join(ranked, "customer_id", "left").select(
        "customer_id", "first_name", "state",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("total_spend", zero).alias("total_spend"),
        F.coalesce("avg_spend", zero).alias("avg_spend"),
        "spend_rank",
    )
    return materialize(gold, work_dir(spark, "customer_top_spenders"))


CUSTOMER_TOP_SPENDERS_SQL = _sql(f"""
SELECT c.customer_id, c.first_name, c.state, coalesce(k.txn_count, 0) AS txn_count,
       coalesce(k.total_spend, 0) AS total_spend, coalesce(k.avg_spend, 0) AS avg_spend, k.spend_rank
FROM clean_customers c LEFT JOIN (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_spend DESC) AS BIGINT) AS spend_rank
  FROM (SELECT customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
               {_avg_sql('sum(amount)', 'count(*)')} AS avg_spend
        FROM ledger GROUP BY customer_id)) k USING (customer_id)""")


def scaled_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact per-customer total of amount x 1.07, rounded half up to cents only at the end."""
    led = Tables(spark, base).ledger
    factor = F.lit(1.07).cast("decimal(3,2)")
    return led.groupBy("customer_id").agg(
        F.round(F.sum(F.col("amount") * factor), 2).cast("decimal(38,2)").alias("scaled_total")
    )


SCALED_TOTALS_SQL = _sql("""
SELECT customer_id, CAST(round(sum(amount * CAST(1.07 AS DECIMAL(3,2))), 2) AS DECIMAL(38,2)) AS scaled_total
FROM ledger GROUP BY customer_id""")


def latest_txn_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's row with the greatest txn_ts, ties by the greatest txn_id."""
    led = Tables(spark, base).ledger
    return ranking.pick_per_key(led, ["customer_id"], ["txn_ts", "txn_id"], columns=["txn_ts", "txn_id", "amount", "merchant"]).select(
        "customer_id", "txn_id", "txn_ts", "amount", "merchant"
    )


LATEST_TXN_PER_CUSTOMER_SQL = _sql("""
SELECT customer_id, txn_id, txn_ts, amount, merchant FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts DESC, txn_id DESC) AS rn FROM ledger)
WHERE rn = 1""")


def first_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's earliest ledger transaction time and its merchant, ties by the smallest txn_id."""
    led = Tables(spark, base).ledger
    first = ranking.pick_per_key(led, ["customer_id"], ["txn_ts", "txn_id"], largest=False, columns=["txn_ts", "txn_id", "merchant"])
    return first.select("customer_id", F.col("txn_ts").alias("first_txn_ts"), F.col("merchant").alias("first_merchant"))


FIRST_PURCHASE_SQL = _sql("""
SELECT customer_id, txn_ts AS first_txn_ts, merchant AS first_merchant FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts, txn_id) AS rn FROM ledger)
WHERE rn = 1""")


def txn_amount_rank(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row with its SQL rank by amount (largest first) within its customer."""
    led = Tables(spark, base).ledger.select("txn_id", "customer_id", "amount")
    return ranking.rank_within(led, ["customer_id"], "amount", "amount_rank").select(
        "txn_id", "customer_id", "amount", "amount_rank"
    )


TXN_AMOUNT_RANK_SQL = _sql("""
SELECT txn_id, customer_id, amount,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY amount DESC) AS INT) AS amount_rank
FROM ledger""")


def top2_txns_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's two largest ledger rows, ties by txn_id, numbered 1 and 2."""
    led = Tables(spark, base).ledger.select("customer_id", "txn_id", "amount")
    top = ranking.top_n_per_group(led, ["customer_id"], [F.col("amount").desc(), F.col("txn_id").asc()], 2)
    return top.select("customer_id", "txn_id", "amount", F.col("position").cast("int"))


TOP2_TXNS_PER_CUSTOMER_SQL = _sql("""
SELECT customer_id, txn_id, amount, CAST(position AS INT) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, txn_id) AS position FROM ledger)
WHERE position <= 2""")


# ------------------------------------------------------- merchants, states

def merchant_totals(spark: SparkSession, base: str) -> DataFrame:
    """Ledger count and exact total per merchant, case and outer spaces ignored."""
    led = Tables(spark, base).ledger.withColumn("merchant_key", match_key("merchant"))
    return agg.totals_by(led, ["merchant_key"])


MERCHANT_TOTALS_SQL = _sql("""
SELECT lower(trim(merchant)) AS merchant_key, count(*) AS txn_cnt, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM ledger GROUP BY 1""")


def top3_merchants(spark: SparkSession, base: str) -> DataFrame:
    """The three merchant keys with the highest exact total, ties by key, numbered 1 to 3."""
    led = Tables(spark, base).ledger.withColumn("merchant_key", match_key("merchant"))
    totals = led.groupBy("merchant_key").agg(to_money_total(F.sum("amount")).alias("total_amount"))
    top = ranking.top_k(totals, [F.col("total_amount").desc(), F.col("merchant_key").asc()], 3)
    return top.select(F.col("position").cast("int"), "merchant_key", "total_amount")


TOP3_MERCHANTS_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_key) AS INT) AS position, * FROM (
  SELECT lower(trim(merchant)) AS merchant_key, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
  FROM ledger GROUP BY 1) ORDER BY total_amount DESC, merchant_key LIMIT 3""")


def _ledger_with_state(t: Tables) -> DataFrame:
    """Ledger rows with their customer's Silver state (every ledger customer is a clean Silver customer)."""
    states = t.silver_customers.select("customer_id", "state")
    return t.ledger.join(states, "customer_id", "left")


def state_totals(spark: SparkSession, base: str) -> DataFrame:
    """Ledger count and exact total per customer state; a null state is its own group."""
    return agg.totals_by(_ledger_with_state(Tables(spark, base)), ["state"])


STATE_TOTALS_SQL = _sql("""
SELECT c.state, count(*) AS txn_cnt, CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_amount
FROM ledger l LEFT JOIN silver_customers c USING (customer_id) GROUP BY c.state""")


def state_merchant_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact ledger total per (customer state, merchant key)."""
    rows = _ledger_with_state(Tables(spark, base)).withColumn("merchant_key", match_key("merchant"))
    return rows.groupBy("state", "merchant_key").agg(to_money_total(F.sum("amount")).alias("total_amount"))


STATE_MERCHANT_TOTALS_SQL = _sql("""
SELECT c.state, lower(trim(l.merchant)) AS merchant_key, CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_amount
FROM ledger l LEFT JOIN silver_customers c USING (customer_id) GROUP BY 1, 2""")


def top3_merchants_per_state(spark: SparkSession, base: str) -> DataFrame:
    """Merchants ranked by exact total within each state, rank at most 3, ties kept."""
    totals = state_merchant_totals(spark, base)
    return ranking.top_values_per_group(totals, ["state"], "total_amount", 3, "merchant_rank").select(
        "state", "merchant_key", "total_amount", F.col("merchant_rank").cast("int")
    )


TOP3_MERCHANTS_PER_STATE_SQL = _sql("""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY total_amount DESC) AS INT) AS merchant_rank FROM (
    SELECT c.state, lower(trim(l.merchant)) AS merchant_key, CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_amount
    FROM ledger l LEFT JOIN silver_customers c USING (customer_id) GROUP BY 1, 2))
WHERE merchant_rank <= 3""")


def distinct_state_txn_types(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (customer state, normalized transaction type) pairs of ledger rows; null is a value."""
    rows = _ledger_with_state(Tables(spark, base))
    return rows.select("state", type_code("txn_type").alias("txn_type")).distinct()


DISTINCT_STATE_TXN_TYPES_SQL = _sql("""
SELECT DISTINCT c.state, nullif(lower(trim(l.txn_type)), '') AS txn_type
FROM ledger l LEFT JOIN silver_customers c USING (customer_id)""")


# Pivot columns: five named merchants, by their lower-cased key.
PIVOT_MERCHANTS = ["brightleaf grocers", "copperpot cafe", "voltline electronics", "sunmesa fuel", "lanternfish sushi"]


def merchant_spend_pivot(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: exact spend at five named merchants and at all others, gaps 0.00."""
    led = Tables(spark, base).ledger.withColumn("merchant_key", match_key("merchant"))
    return agg.pivot_totals(led, "customer_id", "merchant_key", PIVOT_MERCHANTS)


MERCHANT_SPEND_PIVOT_SQL = _sql(
    "SELECT customer_id, "
    + ", ".join(
        f"CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(merchant)) = '{m}'), 0) AS DECIMAL(38,2)) AS spend_{m.replace(' ', '_')}"
        for m in PIVOT_MERCHANTS
    )
    + ", CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(merchant)) NOT IN ("
    + ", ".join(f"'{m}'" for m in PIVOT_MERCHANTS)
    + ")), 0) AS DECIMAL(38,2)) AS spend_other FROM ledger GROUP BY customer_id"
)


def txns_with_category(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row with its merchant's category from the small merchant dimension (null when unknown)."""
    t = Tables(spark, base)
    dim = t.merchant_dim.select(match_key("merchant").alias("_mkey"), "category").dropDuplicates(["_mkey"])
    rows = t.ledger.withColumn("_mkey", match_key("merchant"))
    out = rows.join(broadcast_if_small(dim), "_mkey", "left")
    return out.select("txn_id", "customer_id", "amount", "merchant", "category")


TXNS_WITH_CATEGORY_SQL = _sql("""
SELECT l.txn_id, l.customer_id, l.amount, l.merchant, d.category
FROM ledger l LEFT JOIN merchant_dim d ON lower(trim(d.merchant)) = lower(trim(l.merchant))""")


def monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per (month, merchant category) row count, exact total and distinct customers; no category is a group."""
    t = Tables(spark, base)
    dim = t.merchant_dim.select(match_key("merchant").alias("_mkey"), "category").dropDuplicates(["_mkey"])
    rows = t.ledger.withColumn("_mkey", match_key("merchant")).join(broadcast_if_small(dim), "_mkey", "left")
    return rows.groupBy(month_start("txn_date").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("txn_cnt"),
        to_money_total(F.sum("amount")).alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


MONTHLY_CATEGORY_SPEND_SQL = _sql("""
SELECT CAST(date_trunc('month', l.txn_date) AS DATE) AS month, d.category, count(*) AS txn_cnt,
       CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_amount, count(DISTINCT l.customer_id) AS customers
FROM ledger l LEFT JOIN merchant_dim d ON lower(trim(d.merchant)) = lower(trim(l.merchant)) GROUP BY 1, 2""")


# ------------------------------------------------------------------- days

def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Ledger count and exact total per txn_date, written as the daily Gold table partitioned by date."""
    gold = agg.daily_kpis(Tables(spark, base).ledger)
    return materialize(gold, work_dir(spark, "daily_kpis")).select("txn_date", "daily_txn_count", "daily_total_spend")


DAILY_KPIS_SQL = _sql("""
SELECT txn_date, count(*) AS daily_txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS daily_total_spend
FROM ledger GROUP BY txn_date""")


def daily_velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """(customer, day) pairs with three or more ledger transactions."""
    return agg.velocity_alerts(Tables(spark, base).ledger, "customer_id", "txn_date", 3)


DAILY_VELOCITY_ALERTS_SQL = _sql("""
SELECT customer_id, txn_date, count(*) AS txn_count FROM ledger GROUP BY 1, 2 HAVING count(*) >= 3""")


# log2 of the sketch's bucket count: 0.4% relative standard error once a day outgrows the exact coupon mode.
HLL_LG_K = 16


def approx_daily_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customers per day with a mergeable HLL sketch per day.

    Small days are counted in the sketch's coupon mode, which is exact up to hash collisions of 26-bit coupons;
    large days switch to HLL buckets with a 0.4% relative standard error. Sketch memory per day is bounded, and
    partial sketches merge across tasks before the shuffle.
    """
    led = Tables(spark, base).ledger
    sketches = led.groupBy("txn_date").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch"))
    return sketches.select("txn_date", F.hll_sketch_estimate("_sketch").cast("bigint").alias("active_customers"))


# ---------------------------------------------------------------- cohorts

def first_30_days_txns(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows of clean customers dated from signup through signup + 30 days (31 dates)."""
    t = Tables(spark, base)
    anchors = clean_customers(t.silver_customers).where(F.col("signup_date").isNotNull()).select(
        "customer_id", "signup_date"
    )
    rows = join_within_days(t.ledger, anchors, "customer_id", "txn_date", "signup_date", 30)
    return rows.select("txn_id", "customer_id", "signup_date", "txn_date", "amount")


FIRST_30_DAYS_SQL_BODY = """
SELECT l.txn_id, l.customer_id, c.signup_date, l.txn_date, l.amount
FROM ledger l JOIN clean_customers c ON c.customer_id = l.customer_id
WHERE c.signup_date IS NOT NULL AND l.txn_date BETWEEN c.signup_date AND c.signup_date + INTERVAL 30 DAY"""
FIRST_30_DAYS_TXNS_SQL = _sql(FIRST_30_DAYS_SQL_BODY)


def signup_cohort_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per signup month: customers who bought within 30 days of signup and their exact spend."""
    rows = first_30_days_txns(spark, base)
    return rows.groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month")).agg(
        F.count_distinct("customer_id").alias("cohort_size"),
        to_money_total(F.sum("amount")).alias("cohort_total_spend"),
    )


SIGNUP_COHORT_SPEND_SQL = _sql(f"""
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(DISTINCT customer_id) AS cohort_size,
       CAST(sum(amount) AS DECIMAL(38,2)) AS cohort_total_spend
FROM ({FIRST_30_DAYS_SQL_BODY}) GROUP BY 1""")


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active customers per (first active month, months since it)."""
    return agg.retention_cohorts(Tables(spark, base).ledger, "customer_id", "txn_date")


RETENTION_COHORTS_SQL = _sql("""
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS month_index,
       count(DISTINCT customer_id) AS active_customers
FROM (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS m,
             min(CAST(date_trunc('month', txn_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month
      FROM ledger) GROUP BY 1, 2""")


def txns_with_first_month(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row with the first day of its customer's earliest active month."""
    led = Tables(spark, base).ledger.select("txn_id", "customer_id", "txn_date")
    firsts = led.groupBy("customer_id").agg(month_start(F.min("txn_date")).alias("first_month"))
    return led.join(firsts, "customer_id").select("txn_id", "customer_id", "txn_date", "first_month")


TXNS_WITH_FIRST_MONTH_SQL = _sql("""
SELECT txn_id, customer_id, txn_date,
       CAST(date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id)) AS DATE) AS first_month
FROM ledger""")


def sample_txns(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable pseudo-random batch of at most 200 ledger rows, seed 42."""
    led = Tables(spark, base).ledger
    return ranking.sample_rows(led, "txn_id", 200, 42).select("txn_id", "customer_id", "txn_date", "amount", "merchant")
