"""Readers reject mismatching files; partition-level writes touch only what they should."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans.layers import backfill_daily, read_daily_gold
from ledgerlake.session import work_dir
from ledgerlake.sources.dated import DatedVersions
from ledgerlake.sources.sinks import read_or_empty, write_overwrite
from ledgerlake.sources.tables import SchemaMismatch, read_csv_typed, read_parquet_checked, read_table


def test_table_with_other_columns_is_rejected(spark):
    root = work_dir(spark, "schema_check")
    spark.createDataFrame([(1, "x")], "txn_id bigint, amount string").write.parquet(f"{root}/txn_feed.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "txn_feed")
    with pytest.raises(SchemaMismatch):
        read_parquet_checked(spark, f"{root}/txn_feed.parquet", "txn_id string, amount string")


def test_csv_header_must_match_declared_schema(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text("merchant,category\nA,food\n")
    bad.write_text("category,merchant\nfood,A\n")
    assert read_csv_typed(spark, str(good), "merchant string, category string").collect()[0]["category"] == "food"
    with pytest.raises(Exception):
        read_csv_typed(spark, str(bad), "merchant string, category string").collect()


def test_read_or_empty_only_for_missing_paths(spark):
    root = work_dir(spark, "read_or_empty")
    assert read_or_empty(spark, f"{root}/nothing", "a int").count() == 0
    write_overwrite(spark.createDataFrame([(1,)], "a int"), f"{root}/t")
    assert read_or_empty(spark, f"{root}/t", "a int").count() == 1


def test_backfill_rewrites_only_its_range(spark):
    root = work_dir(spark, "backfill_range")
    d = dt.date
    gold = spark.createDataFrame(
        [(5, Decimal("50.00"), d(2024, 5, 31)), (9, Decimal("90.00"), d(2024, 6, 1)), (7, Decimal("70.00"), d(2024, 6, 2)),
         (3, Decimal("30.00"), d(2024, 7, 1))],
        "daily_txn_count bigint, daily_total_spend decimal(38,2), txn_date date",
    )
    write_overwrite(gold, f"{root}/gold", ["txn_date"])
    ledger = spark.createDataFrame(
        [("a", d(2024, 6, 1), Decimal("1.50")), ("b", d(2024, 6, 1), Decimal("2.50")), ("c", d(2024, 5, 31), Decimal("9.99"))],
        "txn_id string, txn_date date, amount decimal(18,2)",
    )
    write_overwrite(ledger, f"{root}/ledger", ["txn_date"])
    backfill_daily(spark, f"{root}/ledger", f"{root}/gold", d(2024, 6, 1), d(2024, 6, 30))
    got = {r["txn_date"]: (r["daily_txn_count"], r["daily_total_spend"]) for r in read_daily_gold(spark, f"{root}/gold").collect()}
    # June 1 recomputed, June 2 emptied, May 31 and July 1 as stored.
    assert got == {d(2024, 5, 31): (5, Decimal("50.00")), d(2024, 6, 1): (2, Decimal("4.00")), d(2024, 7, 1): (3, Decimal("30.00"))}


def test_dated_versions_keep_untouched_dates(spark):
    root = work_dir(spark, "dated_versions")
    store = DatedVersions(spark, root, "k string, d date, v int", "d")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    store.write("0001", spark.createDataFrame([("a", d1, 1), ("b", d2, 1)], "k string, d date, v int"), [d1, d2])
    # Version 2 moves b to d3 and empties d2; d1 is not touched.
    store.write("0002", spark.createDataFrame([("b", d3, 2)], "k string, d date, v int"), [d2, d3])
    # An uncommitted version is ignored.
    store.write("0003", spark.createDataFrame([("z", d1, 9)], "k string, d date, v int"), [d1])
    current = store.current_dates(["0001", "0002"])
    rows = sorted(tuple(r) for r in store.read(current).collect())
    assert rows == [("a", d1, 1), ("b", d3, 2)]
    assert sorted(tuple(r) for r in store.read(current, [d1]).collect()) == [("a", d1, 1)]
    assert store.read(store.current_dates([])).count() == 0
