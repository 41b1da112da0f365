"""Jobs that write: restartable increments, replays, landing, compaction, gates and approximate queries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.parse import wall_clock
from ledgerlake.operators.incremental import left_behind_count
from ledgerlake.operators.quality import QualityGateFailed, enforce_gate
from ledgerlake.plans import checks, increments, layers, semistructured, skew, spend
from ledgerlake.plans.ledger import Tables, typed_txns
from ledgerlake.session import work_dir
from ledgerlake.sources import layout
from ledgerlake.sources.tables import RAW_SCHEMAS
from ledgerlake.streaming.event_stream import apply_event_batch, final_events
from ledgerlake.streaming.txn_stream import apply_micro_batch, read_latest, read_stream_log

from .compare import rows_of_spark


def _bronze(spark, base, job):
    path = f"{work_dir(spark, job)}/bronze"
    layout.land(Tables(spark, base).txn_feed, path, "ingest_date", "ingest_ts")
    return layout.read_landed(spark, path, RAW_SCHEMAS["txn_feed"], "ingest_date")


def test_increment_resumes_after_a_stop(spark, sf0001):
    t = Tables(spark, sf0001)
    bronze = _bronze(spark, sf0001, "increment_resume")
    known = t.known_customers
    once = increments.IncrementState(work_dir(spark, "increment_once"))
    increments.run_increments(spark, bronze, known, once, batches_per_commit=500)
    stopped = increments.IncrementState(work_dir(spark, "increment_stopped"))
    assert increments.run_increments(spark, bronze, known, stopped, batches_per_commit=40, max_batches=100) == 100
    rest = increments.run_increments(spark, bronze, known, stopped, batches_per_commit=500)
    assert rest > 0
    assert increments.run_increments(spark, bronze, known, stopped) == 0
    for name, ddl in [("silver", increments.SILVER_DDL), ("gold_daily", increments.GOLD_DAILY_DDL)]:
        assert rows_of_spark(increments.read_state(spark, once, name, ddl)) == rows_of_spark(
            increments.read_state(spark, stopped, name, ddl)
        )
    silver_rows = increments.read_state(spark, stopped, "silver", increments.SILVER_DDL).count()
    daily = increments.read_state(spark, stopped, "gold_daily", increments.GOLD_DAILY_DDL)
    per_customer = increments.read_state(spark, stopped, "gold_customer", increments.GOLD_CUSTOMER_DDL)
    assert daily.agg(F.sum("daily_txn_count")).first()[0] == silver_rows == per_customer.agg(F.sum("txn_cnt")).first()[0]
    log = increments.read_run_log(spark, stopped)
    assert log.count() == log.select("ingest_date").distinct().count() == bronze.select("ingest_date").distinct().count()
    bad = log.where(F.col("rows_candidates") != F.col("rows_good_fk") + F.col("rows_quarantine") + F.col("rows_bad_fk"))
    assert bad.count() == 0
    assert log.where(F.col("watermark_after") < F.col("watermark_before")).count() == 0
    recent = increments.recent_runs(log, 20)
    assert recent.count() == 20


def test_retried_commit_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    bronze = _bronze(spark, sf0001, "increment_retry")
    state = increments.IncrementState(work_dir(spark, "increment_retry_state"))
    dates = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    first = dates[:30]
    rows = bronze.where(F.col("ingest_date") <= F.lit(first[-1]))
    increments.commit_batches(spark, state, rows, first, t.known_customers, dt.datetime(2026, 1, 1))
    before = rows_of_spark(increments.read_state(spark, state, "silver", increments.SILVER_DDL))
    # A retry after the run log was written: the previous version is now this commit's own, so the
    # upsert finds nothing newer.
    increments.commit_batches(spark, state, rows, first, t.known_customers, dt.datetime(2026, 1, 1))
    assert rows_of_spark(increments.read_state(spark, state, "silver", increments.SILVER_DDL)) == before


def test_landing_twice_gives_the_same_bronze(spark, sf0001):
    feed = Tables(spark, sf0001).txn_feed
    path = f"{work_dir(spark, 'land_twice')}/bronze"
    layout.land(feed, path, "ingest_date", "ingest_ts")
    layout.land(feed.where(F.to_date("ingest_ts") == F.lit(dt.date(2024, 3, 1))), path, "ingest_date", "ingest_ts")
    back = layout.read_landed(spark, path, RAW_SCHEMAS["txn_feed"], "ingest_date").drop("ingest_date")
    assert rows_of_spark(back) == rows_of_spark(feed)


def test_compaction_keeps_rows_and_bounds_files(spark, sf0001):
    report = layers.compact_bronze_files(spark, sf0001)
    raw = Tables(spark, sf0001).txn_feed.groupBy(F.to_date("ingest_ts").alias("ingest_date")).count()
    got = {r["ingest_date"]: (r["row_count"], r["file_count"]) for r in report.collect()}
    want = {r["ingest_date"]: r["count"] for r in raw.collect()}
    assert {d: c for d, (c, _) in got.items()} == want
    assert all(f >= math.ceil(c / 100_000) for c, f in got.values())


def test_gate_stops_a_dirty_load(spark, sf0001):
    verdict = checks.txn_quality_gate(spark, sf0001)
    assert verdict.first()["passed"] is False
    with pytest.raises(QualityGateFailed):
        enforce_gate(verdict)


def test_left_behind_rows_are_counted(spark, sf0001):
    typed = typed_txns(Tables(spark, sf0001).txn_feed)
    n = left_behind_count(typed, "txn_date", dt.date(2025, 7, 1), 3).first()[0]
    assert n == typed.where(F.col("txn_date") < F.lit(dt.date(2025, 6, 28))).count() > 0


def test_approximate_daily_actives_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in spend.approx_daily_active_customers(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in Tables(spark, sf001).ledger.groupBy("txn_date").agg(F.count_distinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_hot_customers(spark, sf001):
    got = {r[0]: r[1] for r in skew.approx_hot_customers(spark, sf001).collect()}
    feed = Tables(spark, sf001).txn_feed.where(F.col("customer_id").isNotNull())
    n = feed.count()
    exact = {r[0]: r[1] for r in feed.groupBy("customer_id").count().collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(exact[k] - c) <= 0.001 * n for k, c in got.items())


def test_sample_is_whole_ledger_rows(spark, sf001):
    a = rows_of_spark(spend.sample_txns(spark, sf001))
    assert a == rows_of_spark(spend.sample_txns(spark, sf001)) and len(set(a)) == 200
    led = Tables(spark, sf001).ledger.select("txn_id", "customer_id", "txn_date", "amount", "merchant")
    assert set(a) <= set(rows_of_spark(led))


def test_redelivered_micro_batch_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    state = increments.IncrementState(work_dir(spark, "stream_redelivery"))
    feed = t.txn_feed
    first = feed.where(F.col("ingest_ts") < wall_clock(dt.datetime(2025, 1, 1)))
    second = feed.where(F.col("ingest_ts") >= wall_clock(dt.datetime(2025, 1, 1)))
    apply_micro_batch(spark, state, first, 0, t.known_customers)
    apply_micro_batch(spark, state, second, 1, t.known_customers)
    apply_micro_batch(spark, state, second, 1, t.known_customers)
    log = read_stream_log(spark, state)
    assert log.count() == 2
    got = rows_of_spark(read_latest(spark, state, "silver", increments.SILVER_DDL))
    assert got == rows_of_spark(t.ledger)
    entered, replaced = log.agg(F.sum("rows_entered"), F.sum("rows_replaced")).first()
    assert entered - replaced == len(got)


def test_event_batches_keep_each_event_once(spark, sf0001):
    events = Tables(spark, sf0001).app_events.withColumn("event_date", F.to_date("event_ts"))
    root = work_dir(spark, "event_batches")
    out, quarantine = f"{root}/events", f"{root}/quarantine"
    halves = events.randomSplit([0.5, 0.5], seed=1)
    apply_event_batch(spark, halves[0], 0, out, quarantine)
    apply_event_batch(spark, halves[1], 1, out, quarantine)
    apply_event_batch(spark, halves[1], 1, out, quarantine)
    got = final_events(spark, out)
    assert got.count() == got.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(semistructured.flatten_events(semistructured.dedupe_events(Tables(spark, sf0001).app_events)))


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from ledgerlake.plans import filters

    from .compare import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(filters.txns_after_mark(spark, sf0001), sf0001, filters.TXNS_AFTER_MARK_SQL)
        assert_same(layers.customer_gold_diff(spark, sf0001), sf0001, layers.CUSTOMER_GOLD_DIFF_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_partition_counts_add_up_and_show_the_hot_key(spark, sf001):
    counts = [r["row_count"] for r in skew.partition_row_counts_by_customer(spark, sf001).collect()]
    led = Tables(spark, sf001).ledger
    assert sum(counts) == led.count()
    hottest = led.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    assert max(counts) >= hottest


# Rows made up for the test: (txn_id, customer, time, amount, landed on this day of January 2024).
LATE_LANDINGS = [
    ("a", 1, "2024-01-01 10:00:00", "5.00", 2), ("b", 1, "2024-01-01 11:00:00", "6.00", 2),
    ("c", 2, "2024-01-03 09:00:00", "7.00", 3), ("a", 1, "2024-01-02 10:00:00", "8.00", 3),
    ("d", 2, "2024-01-04 09:00:00", "9.00", 4), ("b", 2, "2024-01-04 11:00:00", "1.00", 4), ("a", 1, "2024-01-04 10:00:00", "2.00", 4),
]


def _landed(spark, days):
    rows = [(i, c, ts, a, "shop", "purchase", dt.datetime(2024, 1, d, 12), "f") for i, c, ts, a, d in LATE_LANDINGS if d in days]
    return spark.createDataFrame(rows, RAW_SCHEMAS["txn_feed"]).withColumn("ingest_date", F.to_date("ingest_ts"))


@pytest.mark.parametrize("use_mark", [True, False])
def test_ingest_date_that_lands_late_is_loaded(spark, use_mark):
    known = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    late, whole = (increments.IncrementState(work_dir(spark, "late_landing")) for _ in range(2))
    increments.run_increments(spark, _landed(spark, {2, 4}), known, late, use_mark=use_mark)
    assert increments.run_increments(spark, _landed(spark, {2, 3, 4}), known, late, use_mark=use_mark) == 1
    assert increments.run_increments(spark, _landed(spark, {2, 3, 4}), known, late, use_mark=use_mark) == 0
    increments.run_increments(spark, _landed(spark, {2, 3, 4}), known, whole, use_mark=use_mark)
    for name, ddl in [("silver", increments.SILVER_DDL), ("gold_daily", increments.GOLD_DAILY_DDL), ("gold_customer", increments.GOLD_CUSTOMER_DDL)]:
        got = rows_of_spark(increments.read_state(spark, late, name, ddl))
        assert got and got == rows_of_spark(increments.read_state(spark, whole, name, ddl))


@pytest.mark.parametrize("batches_per_commit", [1, 2, 10])
def test_gold_after_every_batch_equals_silver_then(spark, batches_per_commit):
    known = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    state = increments.IncrementState(work_dir(spark, "gold_per_batch"))
    increments.run_increments(spark, _landed(spark, {2, 3, 4}), known, state, use_mark=False, batches_per_commit=batches_per_commit)
    for day in (2, 3, 4):
        latest = {}
        for txn, customer, ts, amount, landed in LATE_LANDINGS:
            if landed <= day:
                latest[txn] = (ts[:10], customer, float(amount))
        batch = dt.date(2024, 1, day)
        for k, name, ddl in [(0, "gold_daily", increments.GOLD_DAILY_DDL), (1, "gold_customer", increments.GOLD_CUSTOMER_DDL)]:
            want = {}
            for row in latest.values():
                n, total = want.get(str(row[k]), (0, 0.0))
                want[str(row[k])] = (n + 1, total + row[2])
            got = increments.read_gold_after(spark, state, name, ddl, batch).collect()
            assert {str(r[0]): (r[1], float(r[2])) for r in got} == want


def _copies_stored(spark, root):
    """How often each transaction is stored in the files of a state folder."""
    files = spark.read.schema("txn_id string").option("recursiveFileLookup", True).parquet(root)
    return {r[0]: r[1] for r in files.where("txn_id is not null").groupBy("txn_id").count().collect()}


FEED = [(t, 1, f"2024-0{m}-01 10:00:00", "5.00", "Shop", "purchase", dt.datetime(2024, m, 2), "f") for t, m in [("a", 1), ("b", 2), ("c", 2)]]


def test_micro_batch_stores_each_row_once(spark):
    state = increments.IncrementState(work_dir(spark, "stream_stored_once"))
    known = spark.createDataFrame([(1,)], "customer_id bigint")
    apply_micro_batch(spark, state, spark.createDataFrame(FEED, RAW_SCHEMAS["txn_feed"]), 0, known)
    assert _copies_stored(spark, state.root) == {"a": 1, "b": 1, "c": 1}
    # The second version of b moves it to March; c stays in February and is carried over.
    later = [("b", 1, "2024-03-01 10:00:00", "7.00", "Shop", "purchase", dt.datetime(2024, 3, 2), "f")]
    apply_micro_batch(spark, state, spark.createDataFrame(later, RAW_SCHEMAS["txn_feed"]), 1, known)
    silver = read_latest(spark, state, "silver", increments.SILVER_DDL).select("txn_id", F.month("txn_date")).collect()
    assert sorted(map(tuple, silver)) == [("a", 1), ("b", 3), ("c", 2)]


def test_increment_stores_each_row_once_beside_bronze(spark):
    state = increments.IncrementState(work_dir(spark, "increment_stored_once"))
    bronze = f"{work_dir(spark, 'increment_stored_once')}/bronze"
    layout.land(spark.createDataFrame(FEED, RAW_SCHEMAS["txn_feed"]), bronze, "ingest_date", "ingest_ts")
    bronze = layout.read_landed(spark, bronze, RAW_SCHEMAS["txn_feed"], "ingest_date")
    increments.run_increments(spark, bronze, spark.createDataFrame([(1,)], "customer_id bigint"), state)
    assert _copies_stored(spark, state.root) == {"a": 1, "b": 1, "c": 1}
