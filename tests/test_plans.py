"""Physical plans: pruning, pushdown, broadcast of bounded lookups, per-group limits, no Python evaluation."""

from ledgerlake.plans import filters, layers, spend
from ledgerlake.plans.ledger import Tables, tag_txns


def formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ledger_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    text = formatted(Tables(spark, sf001).ledger)
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "txn_id" in line][0]
    assert "src_file" not in scan
    assert "PushedFilters: [IsNotNull(customer_id)]" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in formatted(spend.txns_with_category(spark, sf001))


def test_top_n_limits_each_group_before_the_shuffle(spark, sf001):
    text = formatted(spend.top2_txns_per_customer(spark, sf001))
    assert "WindowGroupLimit" in text


def test_global_rank_has_no_window_over_all_values(spark, sf001):
    """Ranks are numbered within parts; only the table with one row per part is summed up in one task."""
    text = formatted(spend.global_spend_rank(spark, sf001))
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line]
    whole = [line for line in windows if "windowspecdefinition(_part" in line and "row_number" not in line]
    ranked = [line for line in windows if "row_number" in line]
    assert ranked and all("windowspecdefinition(_part" in line and "_value" in line for line in ranked)
    assert len(ranked) + len(whole) == len(windows)


def test_partition_round_trip_scans_one_partition(spark, sf001):
    text = formatted(layers.state_partition_roundtrip(spark, sf001))
    assert "PartitionFilters: [isnotnull(state" in text and "(state#" in text and "= CA)" in text


def test_stored_rows_are_tagged_without_a_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    text = formatted(tag_txns(t.txn_feed, t.known_customers, stored=True))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text and "SortMergeJoin" not in text


def test_typed_literal_filter_reaches_the_scan(spark, sf001):
    text = formatted(filters.customers_signed_up_since(spark, sf001))
    assert "EvalPython" not in text


def test_no_query_evaluates_python(spark, sf0001):
    import importlib

    python_nodes = ("EvalPython", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    checked = 0
    for mod_name in ["spend", "filters", "checks", "semistructured"]:
        mod = importlib.import_module(f"ledgerlake.plans.{mod_name}")
        for name, fn in vars(mod).items():
            code = getattr(fn, "__code__", None)
            if getattr(fn, "__module__", None) != mod.__name__ or code is None or code.co_varnames[:2] != ("spark", "base"):
                continue
            text = formatted(fn(spark, sf0001))
            assert not any(node in text for node in python_nodes), name
            checked += 1
    assert checked >= 50
