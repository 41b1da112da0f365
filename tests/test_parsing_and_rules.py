"""Parsing, rule order, rounding and JSON checks on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import jsontext
from ledgerlake.functions.derive import bucket_values, div_round_half_up, full_name, map_labels
from ledgerlake.functions.parse import is_blank, parse_amount, parse_date, parse_timestamp, state_code
from ledgerlake.operators.quality import flag_rules, reason_of, split_invalid
from ledgerlake.plans.ledger import tag_txns
from ledgerlake.plans.semistructured import EVENT_PAYLOAD_FIELDS


def test_timestamp_accepts_one_layout_only(spark):
    rows = [("2024-03-01 10:00:00",), ("2024-02-30 10:00:00",), ("2024-3-01 10:00:00",), ("03/15/2024 10:12",),
            ("2024-06-31 25:61:00",), ("",), (None,), ("2024-03-01 10:00:00x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 0, 0)] + [None] * 7


def test_amount_parsing(spark):
    rows = [(" 12.5 ",), ("12,50",), ("NaN",), ("$15.00",), ("1e3",), ("-3.10",), ("7",), ("\t5.00",), ("1.234",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(parse_amount("a")).collect()]
    assert got == [Decimal("12.50"), None, None, None, None, Decimal("-3.10"), Decimal("7.00"), None, None, None]


def test_date_parsing(spark):
    rows = [("2024-02-29",), ("2024-02-30",), ("n/a",), ("15/03/2024",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(parse_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_blank_means_spaces_only(spark):
    rows = [(None,), ("",), ("   ",), ("\t",), (" a",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(is_blank("s")).collect()]
    assert got == [True, True, True, False, False]


def test_state_code(spark):
    rows = [(" ca ",), ("",), (None,), ("NY",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(state_code("s")).collect()]
    assert got == ["CA", None, None, "NY"]


def test_first_failing_rule_wins_and_unknown_fails(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, 5), (-1, 5)], "a int, b int")
    rules = [("a_missing", F.col("a").isNull()), ("a_negative", F.col("a") < 0), ("b_missing", F.col("b").isNull())]
    got = [r[0] for r in df.select(reason_of(rules)).collect()]
    assert got == ["a_missing", "b_missing", None, "a_negative"]
    clean, bad = split_invalid(df, F.col("a") < 0)
    assert clean.count() + bad.count() == df.count()


def test_flags_are_never_null(spark):
    df = spark.createDataFrame([(None,), (1,)], "a int")
    out = flag_rules(df, [("neg", F.col("a") < 0)]).collect()
    assert [(r["neg"], r["any_flag"]) for r in out] == [(True, True), (False, False)]


def test_reason_order_on_rows_breaking_several_rules(spark):
    # Made-up transactions, each breaking more than one rule.
    feed = spark.createDataFrame(
        [
            (" ", None, "bad", "n/a", None, "purchase", dt.datetime(2024, 1, 2), "f"),
            ("1", None, "bad", "n/a", None, "purchase", dt.datetime(2024, 1, 2), "f"),
            ("2", 7, "bad", "0.00", "shop", "purchase", dt.datetime(2024, 1, 2), "f"),
            ("3", 7, "2024-01-01 10:00:00", "0.00", " ", "purchase", dt.datetime(2024, 1, 2), "f"),
            ("4", 7, "2024-01-01 10:00:00", "5.00", " ", "purchase", dt.datetime(2024, 1, 2), "f"),
            ("5", 8, "2024-01-01 10:00:00", "5.00", "shop", "purchase", dt.datetime(2024, 1, 2), "f"),
            ("6", 7, "2024-01-01 10:00:00", "5.00", "shop", "purchase", dt.datetime(2024, 1, 2), "f"),
        ],
        "txn_id string, customer_id bigint, txn_ts string, amount string, merchant string, txn_type string, "
        "ingest_ts timestamp_ntz, src_file string",
    )
    known = spark.createDataFrame([(7,), (7,)], "customer_id bigint")
    got = {r["txn_id"]: r["quarantine_reason"] for r in tag_txns(feed, known).collect()}
    assert got == {" ": "missing_txn_id", "1": "missing_customer_id", "2": "bad_timestamp", "3": "bad_amount",
                   "4": "missing_merchant", "5": "bad_fk", "6": None}


def test_half_up_average_is_exact(spark):
    df = spark.createDataFrame([(Decimal("45.375"), 3), (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1"), 0)],
                               "t decimal(38,3), n bigint")
    got = [r[0] for r in df.select(div_round_half_up(F.col("t").cast("decimal(38,2)"), "n")).collect()]
    assert got == [Decimal("15.13"), Decimal("0.01"), Decimal("-0.01"), None]
    # A large group where rounding to six places first would round twice: 12345 * 0.005 - 0.01 over 12345 rows.
    big = spark.createDataFrame([(Decimal("61.71"), 12345)], "t decimal(38,2), n bigint")
    assert big.select(div_round_half_up("t", "n")).first()[0] == Decimal("0.00")


def test_labels_buckets_and_names(spark):
    df = spark.createDataFrame([("CA", Decimal("19.99"), " Ann", "Lee"), (None, None, "", "Lee"), ("ZZ", Decimal("100.00"), None, None)],
                               "s string, a decimal(18,2), f string, l string")
    out = df.select(
        map_labels("s", {"CA": "California"}, "Other"),
        bucket_values("a", [Decimal("20"), Decimal("100")], ["small", "medium", "large"]),
        full_name("f", "l"),
    ).collect()
    assert [tuple(r) for r in out] == [("California", "small", " Ann Lee"), ("Other", None, "Lee"), ("Other", "large", None)]


def test_json_checks_declared_types(spark):
    # Made-up payloads covering each malformed case.
    rows = [
        ('{"device":"ios","meta":{"ip":"10.0.0.1","lang":"en"},"extra":[1,2]}', True),
        ("{}", True),
        ('{"meta":null,"device":null}', True),
        ('{"device":5}', False),
        ('{"meta":"x"}', False),
        ('{"meta":{"ip":1}}', False),
        ("[1,2]", False),
        ('{"device":"a"', False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame(rows, "j string, want boolean")
    v = jsontext.parsed("j")
    got = df.select(jsontext.well_formed(v, EVENT_PAYLOAD_FIELDS).alias("ok"), "want").collect()
    assert [r["ok"] for r in got] == [r["want"] for r in got]
