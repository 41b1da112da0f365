"""Skew: joining the ledger to customers when one customer holds a large share of rows, and finding such keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import hot_keys, join_salted
from ..operators.layout import partition_row_counts, redistribute
from ..operators.sketches import heavy_hitters
from .ledger import LAYERS_SQL, Tables

# Share of rows from which a customer counts as hot, and the number of salts its rows are spread over.
HOT_SHARE = 0.01
SALT_BUCKETS = 16


def skewed_customer_join(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows with their customer's Silver first name and state, hot customers joined through salts.

    Hot customers (at least 1% of rows; at most 100 keys, so the list is broadcast) have their ledger rows
    spread over 16 salts by a hash of txn_id and their single customer row replicated per salt; every other key
    joins unsalted. Each ledger row appears once, with the same values as a plain left join.
    """
    t = Tables(spark, base)
    led = t.ledger.select("txn_id", "customer_id", "amount")
    dim = t.silver_customers.select("customer_id", "first_name", "state")
    # Hot keys come from the raw feed's key column: a cheap one-column scan, and a key hot in the raw feed is
    # hot in the ledger. The set only decides which keys are salted; the join result does not depend on it.
    hot = hot_keys(t.txn_feed.select("customer_id"), "customer_id", HOT_SHARE)
    out = join_salted(led, dim, "customer_id", hot, ["txn_id"], SALT_BUCKETS, "left")
    return out.select("txn_id", "customer_id", "amount", "first_name", "state")


SKEWED_CUSTOMER_JOIN_SQL = LAYERS_SQL + """
SELECT l.txn_id, l.customer_id, l.amount, c.first_name, c.state FROM ledger l LEFT JOIN silver_customers c USING (customer_id)"""


def approx_hot_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids holding at least 1% of raw transaction rows, by one bounded-memory sketch pass."""
    feed = Tables(spark, base).txn_feed
    return heavy_hitters(feed, "customer_id", 0.01)


def partition_row_counts_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Rows per Spark partition of the ledger hash-partitioned by customer id (session shuffle partitions).

    A diagnostic of key skew: the partition holding the hot customer stands out. Empty partitions are absent;
    the counts add up to the ledger's rows.
    """
    led = Tables(spark, base).ledger
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partition_row_counts(redistribute(led, ["customer_id"], n)).select(
        F.col("partition_id").cast("int"), F.col("row_count").cast("bigint")
    )
