"""The smaller operators on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.functions.parse import parse_amount
from ledgerlake.operators.incremental import current_mark, merge_additive, rows_from_mark, upsert_replace
from ledgerlake.operators.joins import attach_group_min, broadcast_if_small, enrich_left
from ledgerlake.operators.layout import checkpoint_result, partition_row_counts, redistribute, shared_result
from ledgerlake.operators.quality import (
    audit_join, profile_counts, split_any_flag, split_cast_failures, split_required,
)
from ledgerlake.session import small_batches, work_dir
from ledgerlake.sources.sinks import write_append, write_overwrite
from ledgerlake.sources.tables import read_partition, sql_over_views


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_splits_conserve_rows(spark):
    df = spark.createDataFrame([(1, "a", "5.00"), (2, " ", "x"), (3, None, None)], "id int, name string, amount string")
    good, bad = split_required(df, ["name"])
    assert [r.id for r in good.collect()] == [1] and bad.count() == 2
    unknown = F.when(F.col("id") == 3, F.lit(None).cast("boolean")).otherwise(F.lit(False))
    flagged = df.withColumn("f1", F.col("id") == 2).withColumn("f2", unknown)
    clean, quarantined = split_any_flag(flagged, ["f1", "f2"])
    assert [r.id for r in clean.collect()] == [1] and sorted(r.id for r in quarantined.collect()) == [2, 3]
    typed_ok, typed_bad = split_cast_failures(df, {"amount_dec": parse_amount("amount")})
    assert [r.amount_dec for r in typed_ok.collect()] == [Decimal("5.00")] and typed_bad.count() == 2


def test_audit_and_profile(spark):
    facts = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    dims = spark.createDataFrame([(1,), (3,)], "k bigint")
    row = audit_join(facts, dims, ["k"]).first()
    assert (row.facts_with_dim, row.facts_without_dim, row.dims_without_facts) == (2, 2, 1)
    prof = profile_counts(facts, {"nulls": F.col("k").isNull()}).first()
    assert (prof.row_count, prof.nulls) == (4, 1)


def test_partitioned_read_and_sql_over_views(spark):
    root = work_dir(spark, "small_ops")
    df = spark.createDataFrame([("07", 1), ("CA", 2), ("CA", 3)], "state string, v int")
    write_overwrite(df, f"{root}/t", ["state"])
    back = read_partition(spark, f"{root}/t", "v int, state string", F.col("state") == "07")
    assert _rows(back) == [(1, "07")]
    out = sql_over_views(spark, "SELECT state, sum(v) AS s FROM t WHERE v > :m GROUP BY state", {"m": 1}, t=df)
    assert _rows(out) == [("CA", 5)]
    write_append(df, f"{root}/log")
    write_append(df, f"{root}/log")
    assert spark.read.parquet(f"{root}/log").count() == 6


def test_merges(spark):
    gold = spark.createDataFrame([(1, 2, Decimal("3.00")), (None, 1, Decimal("1.00"))], "k int, c bigint, s decimal(38,2)")
    batch = spark.createDataFrame([(1, 1, Decimal("1.50")), (2, 1, Decimal("2.00")), (None, 1, Decimal("1.00"))],
                                  "k int, c bigint, s decimal(38,2)")
    merged = _rows(merge_additive(gold, batch, ["k"], ["c", "s"]))
    assert merged == sorted([(1, 3, Decimal("4.50")), (2, 1, Decimal("2.00")), (None, 2, Decimal("2.00"))], key=repr)
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, ver int")
    changes = spark.createDataFrame([(2, None, 0), (3, "c", 5)], "k int, v string, ver int")
    assert _rows(upsert_replace(target, changes, ["k"], ["ver"])) == sorted([(1, "a", 1), (2, None, 0), (3, "c", 5)], key=repr)


def test_marks_and_group_minimum(spark):
    log = spark.createDataFrame([], "watermark_after date")
    assert log.agg(current_mark(log)).first()[0] == dt.date(1900, 1, 1)
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 3))], "k int, d date")
    got = _rows(attach_group_min(rows, "k", F.col("d"), "first_d").select("k", "d", "first_d"))
    assert got == sorted([(1, dt.date(2024, 1, 5), dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
                          (2, dt.date(2024, 1, 3), dt.date(2024, 1, 3))], key=repr)
    assert rows_from_mark(rows, "d", dt.date(2024, 1, 5), lookback_days=2).count() == 2


def test_layout_helpers(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    counts = partition_row_counts(redistribute(df, ["k"], 4, 2))
    assert counts.agg(F.sum("row_count")).first()[0] == 1000 and counts.count() <= 2
    kept = shared_result(df)
    assert kept.count() == 1000
    kept.unpersist()
    assert checkpoint_result(df.where(F.col("k") == 0)).count() == 143


def test_broadcast_is_size_checked(spark):
    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, 100)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(small, 5)._jdf.queryExecution().logical()).lower()
    fact = spark.createDataFrame([(1,), (4,)], "id long")
    out = _rows(enrich_left(fact, small.withColumn("x", F.lit(1)), ["id"], "matched").select("id", "x", "matched"))
    assert out == [(1, 1, True), (4, 1, True)]


def test_text_after_a_json_value_is_malformed(spark):
    from ledgerlake.functions.jsontext import parsed

    # Made-up payloads: the first two are sound, the others have something after the object.
    texts = ['{"device":"a"}', ' {"device":"a"} ', '{"device":"a"} xyz', '{"device":"a"}}', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", parsed("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.orderBy("i").collect()] == [True, True] + [False] * 6


def test_a_line_break_after_a_value_is_not_accepted(spark):
    from ledgerlake.functions import parse

    rows = spark.createDataFrame([("2024-01-02 03:04:05", "2024-01-02"), ("2024-01-02 03:04:05\n", "2024-01-02\n")], "t string, d string")
    got = rows.select(parse.parse_timestamp("t").isNotNull().alias("t"), parse.parse_date("d").isNotNull().alias("d")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_dense_rank_over_many_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerlake.operators.ranking import dense_rank_desc

    rows = spark.range(3000).select("id", F.when(F.col("id") % 50 > 0, F.col("id") % 1700).alias("v"))
    got = dense_rank_desc(rows, "v", "r", buckets=1000)
    want = rows.where("v is not null").withColumn("r", F.dense_rank().over(Window.orderBy(F.desc("v"))).cast("bigint"))
    assert got.where("v is not null").exceptAll(want).count() == 0 and got.count() == 3000
    assert got.where("v is null and r is null").count() == 60


def test_small_batches_bound_what_python_gets_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark, 100_000):
        found = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), 1000)).mapInArrow(sizes, "size bigint").collect()
    assert len(found) >= 10 and max(r.size for r in found) <= 110_000
    assert spark.conf.get(name) == before
