"""Property tests: each example is one small Spark job, so the example counts stay low."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.derive import div_round_half_up
from ledgerlake.functions.parse import parse_amount
from ledgerlake.operators.incremental import upsert
from ledgerlake.operators.quality import reason_of, split_tagged

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cents = st.integers(min_value=-10**12, max_value=10**12)


@SETTINGS
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=40))
def test_half_up_division_matches_python_decimals(spark, pairs):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in pairs], "t decimal(38,2), n bigint")
    got = [r[0] for r in df.select(div_round_half_up("t", "n")).collect()]
    want = [(Decimal(c) / 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for c, n in pairs]
    assert got == want


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-, $\tNa", max_size=8),
    st.decimals(min_value=-10**6, max_value=10**6, places=2).map(str),
)


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_quality_split_conserves_rows(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "amount string").withColumn("amt", parse_amount("amount"))
    tagged = df.withColumn(
        "quarantine_reason",
        reason_of([("bad_amount", F.col("amt").isNull() | (F.col("amt") <= 0)), ("big", F.col("amt") > 1000)]),
    )
    clean, bad = split_tagged(tagged)
    assert clean.count() + bad.count() == len(amounts)
    assert clean.where(F.col("amt").isNull()).count() == 0


versions = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=15)


@SETTINGS
@given(versions, versions, versions)
def test_upsert_does_not_depend_on_batching(spark, base, first, second):
    schema = "k int, ver int, v string"
    t0 = spark.createDataFrame(base, schema)
    b1, b2 = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    stepwise = upsert(upsert(t0, b1, ["k"], ["ver", "v"]), b2, ["k"], ["ver", "v"])
    at_once = upsert(t0, b1.unionByName(b2), ["k"], ["ver", "v"])
    replayed = upsert(stepwise, b2, ["k"], ["ver", "v"])
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, at_once.collect()), key=repr)
    assert sorted(map(tuple, replayed.collect()), key=repr) == sorted(map(tuple, stepwise.collect()), key=repr)
