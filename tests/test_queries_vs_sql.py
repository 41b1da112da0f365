"""Every query that has a DuckDB statement beside it returns exactly that statement's rows.

Light queries run on the sf0.01 tables and on the odd tables (nulls, repeats, repeated keys); jobs that land,
stream or commit many batches run on sf0.001.
"""

import importlib

import pytest

from .compare import assert_same

MODULES = ["ledger", "spend", "filters", "checks", "semistructured", "skew", "layers", "increments", "streams", "customers", "arrivals", "trends", "audits", "segments"]
HEAVY = {"layers", "increments", "streams"}


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"ledgerlake.plans.{mod_name}")
        for name, fn in vars(mod).items():
            if not callable(fn) or getattr(fn, "__module__", None) != mod.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "base"):
                continue
            sql_name = name.upper() + "_SQL"
            sql = getattr(mod, sql_name, None)
            if isinstance(sql, str):
                out.append(pytest.param(mod_name, name, sql, id=f"{mod_name}.{name}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("mod_name,name,sql", PAIRS)
def test_query_matches_sql(spark, sf001, sf0001, mod_name, name, sql):
    base = sf0001 if mod_name in HEAVY else sf001
    fn = getattr(importlib.import_module(f"ledgerlake.plans.{mod_name}"), name)
    assert_same(fn(spark, base), base, sql)


@pytest.mark.parametrize("mod_name,name,sql", [p for p in PAIRS if p.values[0] not in HEAVY])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, mod_name, name, sql):
    fn = getattr(importlib.import_module(f"ledgerlake.plans.{mod_name}"), name)
    assert_same(fn(spark, odd_dir), odd_dir, sql)
