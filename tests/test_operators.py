"""Operators against brute-force versions on small made rows: rankings, salted joins, sketches, upserts."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.incremental import changed_rows, classify_changes, merge_counted_totals, signed_delta, upsert
from ledgerlake.operators.joins import hot_keys, join_salted, join_within_days
from ledgerlake.operators.quality import mark_known_keys, mark_known_keys_of_stored
from ledgerlake.operators.ranking import dense_rank_desc, pick_per_key, rank_within, sample_rows, top_n_per_group
from ledgerlake.operators.sketches import heavy_hitters
from ledgerlake.plans.increments import apply_changes, version_moves


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dense_rank_matches_window(spark):
    rnd = random.Random(7)
    data = [(i, Decimal(rnd.choice([5, 10, 10, 20, 35, 35, 35, 90, 100])) + Decimal(rnd.randint(0, 3)) / 100) for i in range(500)]
    data.append((999, None))
    df = spark.createDataFrame(data, "id int, v decimal(18,2)")
    got = _rows(dense_rank_desc(df, "v", "r", buckets=5).select("id", "r"))
    want = _rows(df.where(F.col("v").isNotNull()).select("id", F.dense_rank().over(Window.orderBy(F.col("v").desc())).cast("bigint")))
    assert got == sorted(want + [(999, None)])


def test_rank_within_matches_sql_rank(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice([1, 2, 3]), rnd.choice([1, 2, 2, 3, 5])) for i in range(300)]
    df = spark.createDataFrame(data, "id int, k int, v int")
    got = _rows(rank_within(df, ["k"], "v", "r").select("id", "r"))
    want = _rows(df.select("id", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc()))))
    assert got == want


def test_top_n_and_pick(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, 1, "d"), (2, None, "e")], "k int, v int, t string")
    top = _rows(top_n_per_group(df, ["k"], [F.col("v").desc_nulls_last(), F.col("t")], 2).select("k", "t", "position"))
    assert top == [(1, "a", 1), (1, "b", 2), (2, "d", 1), (2, "e", 2)]
    picked = _rows(pick_per_key(df, ["k"], ["v", "t"]).select("k", "v", "t"))
    assert picked == [(1, 5, "b"), (2, 1, "d")]


def test_salted_join_equals_plain_join(spark):
    facts = [(i, 1 if i % 3 else (i % 7) + 2, i * 10) for i in range(2000)]
    fact = spark.createDataFrame(facts + [(5000, None, 1)], "row_id int, key int, amount int")
    dim = spark.createDataFrame([(1, "hot"), (2, "b"), (3, "c"), (4, None)], "key int, attr string")
    hot = hot_keys(fact, "key", 0.3)
    assert _rows(hot) == [(1,)]
    salted = join_salted(fact, dim, "key", hot, ["row_id"], 8, "left")
    plain = fact.join(dim, "key", "left")
    assert _rows(salted.select("row_id", "key", "amount", "attr")) == _rows(plain.select("row_id", "key", "amount", "attr"))


def test_range_join_includes_both_ends(spark):
    import datetime as dt

    ev = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1)), (2, dt.date(2024, 1, 5))],
                               "k int, d date")
    an = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "k int, s date")
    assert join_within_days(ev, an, "k", "d", "s", 30).count() == 2


def test_heavy_hitters_guarantee(spark):
    rnd = random.Random(11)
    keys = [1] * 3000 + [2] * 400 + [3] * 90 + [rnd.randint(10, 5000) for _ in range(16510)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 50, "customer_id long").repartition(8)
    n = len(keys)
    got = dict(_rows(heavy_hitters(df, "customer_id", 0.01, capacity=400)))
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert exact[k] - n / 401 <= est <= exact[k]


def test_sample_is_repeatable(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a, b = _rows(sample_rows(df, "k", 200, 42)), _rows(sample_rows(df, "k", 200, 42))
    assert a == b and len(set(a)) == 200
    assert _rows(sample_rows(df, "k", 200, 43)) != a


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, ver int")
    changes = spark.createDataFrame([(2, "B", 2), (2, "BB", 3), (3, "c", 1)], "k int, v string, ver int")
    once = upsert(target, changes, ["k"], ["ver", "v"])
    twice = upsert(once, changes, ["k"], ["ver", "v"])
    assert _rows(once) == _rows(twice) == [(1, "a", 1), (2, "BB", 3), (3, "c", 1)]


def test_gold_delta_nets_out_replay(spark):
    import datetime as dt

    cols = "txn_id string, customer_id bigint, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), merchant string, txn_type string, ingest_ts timestamp_ntz"
    t0 = dt.datetime(2024, 1, 1, 10)
    silver = spark.createDataFrame([("a", 1, t0, t0.date(), Decimal("5.00"), "m", "purchase", dt.datetime(2024, 1, 2))], cols)
    update = spark.createDataFrame([("a", 1, t0, t0.date(), Decimal("7.00"), "m", "purchase", dt.datetime(2024, 1, 9))], cols)
    new, entered, replaced = apply_changes(silver, update)
    gold = spark.createDataFrame([(t0.date(), 1, Decimal("5.00"))], "txn_date date, c bigint, s decimal(38,2)")
    gold = merge_counted_totals(gold, signed_delta(entered, replaced, ["txn_date"], "c", "s"), ["txn_date"], "c", "s")
    assert _rows(gold) == [(t0.date(), 1, Decimal("7.00"))]
    again, entered2, replaced2 = apply_changes(new, update)
    assert entered2.count() == 0 and replaced2.count() == 0 and _rows(again) == _rows(new)


def test_classify_changes(spark):
    import datetime as dt

    target = spark.createDataFrame([("a", 1, dt.date(2024, 1, 5)), ("b", None, dt.date(2024, 1, 9))], "txn_id string, v int, txn_date date")
    batch = spark.createDataFrame(
        [("a", 1, dt.date(2024, 1, 5)), ("b", 2, dt.date(2024, 1, 9)), ("c", 1, dt.date(2024, 1, 9)), ("d", 1, dt.date(2024, 1, 10))],
        "txn_id string, v int, txn_date date",
    )
    got = dict((r[0], r[1]) for r in classify_changes(target, batch, "txn_id", ["v"], "txn_date").select("txn_id", "change_type").collect())
    assert got == {"a": "unchanged", "b": "updated", "c": "late", "d": "new"}


def test_keys_of_stored_rows_are_marked_like_any(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "k bigint, v string")
    parents = spark.createDataFrame([(1,), (1,), (None,), (3,)], "k bigint")
    found = sorted(map(tuple, mark_known_keys_of_stored(child, parents, ["k"]).collect()), key=str)
    assert found == sorted(map(tuple, mark_known_keys(child, parents, ["k"]).collect()), key=str)
    assert [r[2] for r in found].count(True) == 3


def test_moves_follow_the_order_of_batches(spark):
    """One pass tells what enters, what a later batch overtakes and what leaves; older versions and copies move nothing."""
    columns = "txn_id string, customer_id bigint, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), merchant string, txn_type string, ingest_ts timestamp_ntz"
    day = lambda n: dt.datetime(2025, 1, n)
    row = lambda txn, n, amount: (txn, 1, day(1), day(1).date(), Decimal(amount), "m", None, day(n))
    stored = spark.createDataFrame([row("old", 2, 5), row("same", 2, 5), row("newer", 9, 5)], columns)
    good = [row("old", 3, 6), row("old", 3, 6), row("old", 4, 7), row("same", 2, 5), row("newer", 3, 6), row("new", 3, 1), row("new", 3, 2)]
    good = spark.createDataFrame(good, columns).withColumn("ingest_date", F.to_date("ingest_ts"))
    moves = version_moves(stored, good).select("txn_id", "side", F.col("amount").cast("int"), F.col("was.amount").cast("int")).collect()
    assert sorted(map(tuple, moves), key=str) == sorted(
        [("old", "passed", 6, 5), ("old", "entered", 7, 6), ("old", "replaced", 5, None), ("new", "entered", 2, None)], key=str)


def _before_the_shuffle(df):
    """The part of the plan that runs before the rows are dealt by key."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(k") == 1
    return plan.split("Exchange hashpartitioning(k")[1]


def test_few_versions_are_sorted_only_after_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 2), (None, 5), (None, 4)], "k string, v int")
    picked = pick_per_key(df, ["k"], ["v"], few_versions=True)
    assert "Sort" not in _before_the_shuffle(picked)
    assert "Sort" not in _before_the_shuffle(upsert(df, df, ["k"], ["v"]))
    assert sorted(map(tuple, picked.collect()), key=str) == sorted([("a", 3), ("b", 2), (None, 5)], key=str)


def test_changed_rows_count_copies_and_nulls(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2), ("c", 3)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", None), (None, 2), ("c", 4)], "k string, v int")
    changed = changed_rows(before, after, ["k"])
    assert "Aggregate" not in _before_the_shuffle(changed)
    assert _rows(changed) == [("a", 1, 1), ("c", 3, 1), ("c", 4, 1)]
    assert _rows(changed_rows(after, after, ["k"])) == []
