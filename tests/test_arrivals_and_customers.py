"""Gated and late loads, typed CSV and as-of values over small rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.joins import run_at, runs_by_key
from ledgerlake.plans import arrivals, audits, customers, trends
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import RAW_SCHEMAS

from .compare import rows_of_spark

day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)


def feed_of(spark, rows):
    """Customer versions as (id, first name, state, updated_at)."""
    return spark.createDataFrame([(i, f, "Long", s, "2024-01-01", at) for i, f, s, at in rows], RAW_SCHEMAS["customer_feed"])


def txns_of(spark, rows):
    """Transactions as (txn_id, customer_id, amount, ingest_ts)."""
    return spark.createDataFrame(
        [(t, c, "2024-01-01 08:00:00", a, "shop", "purchase", at, "f") for t, c, a, at in rows], RAW_SCHEMAS["txn_feed"])


def test_rejected_extract_publishes_nothing_and_the_next_one_loads(spark):
    root = work_dir(spark, "gated")
    feed = feed_of(spark, [(1, "Ann", "CA", day(1)), (2, "Bo", "NY", day(1)),
                           (1, "Ann", "TX", day(2)), (None, "Cy", "TX", day(2)), (3, "Di", "WA", day(2)),
                           (2, None, "FL", day(3))])
    silver = lambda: {r.customer_id: (r.state, r.quarantine_reason) for r in customers.read_gated_silver(spark, root).collect()}
    assert silver() == {}
    customers.load_extract(spark, feed, root, dt.date(2024, 1, 1))
    with pytest.raises(customers.ExtractRejected, match="2024-01-02: 1 rows"):
        customers.load_extract(spark, feed, root, dt.date(2024, 1, 2))
    assert silver() == {1: ("CA", None), 2: ("NY", None)}
    assert customers.load_extracts(spark, feed, root) == []  # the third date; the others have their verdict
    assert silver() == {1: ("CA", None), 2: ("FL", "missing_first_name")}
    assert customers.load_extracts(spark, feed, root) == []
    verdicts = [(r.extract_date.day, r.rows, r.bad_rows, r.passed) for r in customers.read_verdicts(spark, root).orderBy("extract_date").collect()]
    assert verdicts == [(1, 2, 0, True), (2, 3, 1, False), (3, 1, 0, True)]


CUSTOMER_VERSIONS = [(1, "Ann", "CA", day(5)), (1, None, "CA", day(10)), (1, "Ann", "CA", day(20)), (2, " ", "NY", day(1))]
LANDED = [("a", 1, "1.00", day(3)), ("b", 1, "2.00", day(6)), ("b", 1, "3.00", day(12)), ("c", 1, "4.00", day(12)),
          ("b", 1, "2.50", day(21)), ("d", 2, "5.00", day(2)), ("e", 9, "6.00", day(2)), ("f", 1, "-1", day(6)), ("a", 1, "1.00", day(3))]
ACCEPTED = {"a": (1.0, day(5)), "b": (2.5, day(21)), "c": (4.0, day(20))}


@pytest.mark.parametrize("cuts", [[31], [4, 31], [11, 13, 31]])
def test_late_customers_release_waiting_transactions(spark, cuts):
    root, start = work_dir(spark, "late"), 1
    within = lambda rows, a, b: [r for r in rows if day(a) <= r[3] < day(b)]
    for until in cuts:
        txns, versions = txns_of(spark, within(LANDED, start, until)), feed_of(spark, within(CUSTOMER_VERSIONS, start, until))
        arrivals.load_arrivals(spark, root, txns, versions, day(until))
        start = until
    state = lambda: ({r.txn_id: (float(r.amount), r.accepted_at) for r in arrivals.read_accepted(spark, root).collect()},
                     rows_of_spark(arrivals.read_waiting(spark, root).select("txn_id", "quarantine_reason")))
    assert state()[0] == ACCEPTED
    assert [tuple(v for _, v in r) for r in state()[1]] == [("d", "bad_fk"), ("e", "bad_fk")]
    before = state()
    arrivals.load_arrivals(spark, root, txns, versions, day(31))
    assert state() == before


def test_transactions_before_all_customers_give_the_same(spark):
    root = work_dir(spark, "late")
    arrivals.load_arrivals(spark, root, txns_of(spark, LANDED), feed_of(spark, []), day(1))
    assert arrivals.read_accepted(spark, root).count() == 0
    arrivals.load_arrivals(spark, root, txns_of(spark, []), feed_of(spark, CUSTOMER_VERSIONS), day(31))
    assert {r.txn_id: (float(r.amount), r.accepted_at) for r in arrivals.read_accepted(spark, root).collect()} == ACCEPTED


def test_csv_keeps_every_value(spark):
    names = [None, "", " ", " padded\t", 'a "quoted" one', "comma, here", "back\\slash\\", "\\", "two\nlines", "cr\rlf\r\n", '"', "#", "null", "é😀"]
    rows = [(i, n, n, "CA", "2024-02-30" if i % 2 else "2024-02-28", dt.datetime(2024, 1, 1, 0, 0, 0, i)) for i, n in enumerate(names)]
    feed = spark.createDataFrame(rows + [(None,) * 5 + (day(1),)], RAW_SCHEMAS["customer_feed"])
    root = work_dir(spark, "csv")
    customers.write_customer_csv(feed, f"{root}/csv")
    assert rows_of_spark(customers.read_customer_csv(spark, f"{root}/csv")) == rows_of_spark(feed)
    landed = customers.land_customers(spark, f"{root}/csv", f"{root}/landed")
    assert {r.customer_id for r in landed.where("types_ok").collect()} == set(range(0, len(names), 2))


@pytest.mark.parametrize("header", ["customer_id,first_name,last_name,state,signup_date", "customer_id,last_name,first_name,state,signup_date,updated_at",
                                    "customer_id,first_name,last_name,region,signup_date,updated_at"])
def test_one_file_with_other_columns_is_rejected(spark, tmp_path, header):
    good = "customer_id,first_name,last_name,state,signup_date,updated_at\n1,A,B,CA,2024-01-01,2024-01-01T00:00:00.000000\n"
    (tmp_path / "a.csv").write_text(good)
    (tmp_path / "b.csv").write_text(header + "\n" + good.split("\n")[1] + "\n")
    with pytest.raises(Exception, match="CSV header"):
        customers.land_customers(spark, str(tmp_path), work_dir(spark, "rejected"))


def test_values_as_of_a_time(spark):
    rows = [(1, day(2), "CA"), (1, day(4), "CA"), (1, day(6), None), (1, day(8), "NY")]
    runs = runs_by_key(spark.createDataFrame(rows, "k int, at timestamp_ntz, state string"), "k", "at", "state")
    assert len(runs.first().runs) == 3
    asked = spark.createDataFrame([(1, day(d)) for d in (1, 2, 5, 6, 7, 9)], "k int, t timestamp_ntz").join(runs, "k")
    found = asked.orderBy("t").select(run_at(F.col("runs"), F.col("t")).alias("s")).collect()
    assert [r.s for r in found] == ["CA", "CA", "CA", None, None, "NY"]


def test_unusual_amount_needs_five_earlier_transactions(spark):
    row = lambda i, d, amount: (str(i), 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), dt.date(2024, 1, 1) + dt.timedelta(days=d), amount)
    rows = [row(i, i, 10) for i in range(5)] + [row(5, 5, 51), row(6, 5, 50), row(7, 33, 999), row(8, 34, 9999)]
    ledger = spark.createDataFrame(rows, "txn_id string, customer_id bigint, txn_ts timestamp_ntz, txn_date date, amount int")
    ledger = ledger.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    assert [(r.txn_id, r.prior_txn_count, r.prior_total) for r in trends.unusual_txns(ledger).collect()] == [("5", 5, 50)]


def test_fates_tell_apart_tied_versions_and_copies(spark):
    rows = txns_of(spark, [("a", 1, "1.00", day(2)), ("a", 1, "1.00", day(2)), ("a", 1, "2.00", day(3)), (None, 1, "1.00", day(3)), ("x", 7, "1.00", day(3))])
    tied = rows.where("amount = '2.00'").withColumn("src_file", F.lit("g"))
    fates = audits.row_fates(rows.unionByName(tied), spark.createDataFrame([(1,)], "customer_id bigint"))
    assert sorted(tuple(r)[1:] for r in fates.collect()) == [(2, 1, 0, 1, 0), (4, 0, 2, 1, 1)]
