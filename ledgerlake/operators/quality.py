"""Data quality: rules as Columns, first-failure reasons, splits that conserve rows, key checks and profiles.

A rule is a ``(name, failed)`` pair where ``failed`` is a boolean Column. A rule whose value is unknown (null)
counts as failed, so a clean output and its quarantine always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import materialize
from .joins import broadcast_if_small

Rule = tuple[str, Column]


def failed(condition: Column) -> Column:
    """A rule's failure flag with unknown treated as failed; never null."""
    return F.coalesce(condition, F.lit(True))


def reason_of(rules: Sequence[Rule]) -> Column:
    """Name of the first failing rule in order, or null when every rule passes."""
    return F.coalesce(*[F.when(failed(cond), F.lit(name)) for name, cond in rules], F.lit(None).cast("string"))


def tag_reason(df: DataFrame, rules: Sequence[Rule], column: str = "quarantine_reason") -> DataFrame:
    """Add the first failing rule's name as ``column``."""
    return df.withColumn(column, reason_of(rules))


def split_tagged(tagged: DataFrame, column: str = "quarantine_reason") -> tuple[DataFrame, DataFrame]:
    """Clean rows (null reason) and quarantined rows of one tagged DataFrame."""
    return tagged.where(F.col(column).isNull()), tagged.where(F.col(column).isNotNull())


def split_invalid(df: DataFrame, invalid: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``invalid`` is false, and the rest (unknown counts as invalid)."""
    bad = failed(invalid)
    return df.where(~bad), df.where(bad)


def flag_rules(df: DataFrame, rules: Sequence[Rule], any_flag: str | None = "any_flag") -> DataFrame:
    """One never-null boolean column per rule, named by the rule, plus an any-flag verdict."""
    flags = {name: failed(cond) for name, cond in rules}
    out = df.withColumns(flags)
    if any_flag:
        verdict = F.lit(False)
        for name in flags:
            verdict = verdict | F.col(name)
        out = out.withColumn(any_flag, verdict)
    return out


def mark_known_keys(
    child: DataFrame, parent_keys: DataFrame, keys: Sequence[str], marker: str = "_known"
) -> DataFrame:
    """Add ``marker``: true when the child's key occurs among ``parent_keys``.

    ``parent_keys`` is reduced to distinct keys first, so repeated parents never multiply child rows. Null child
    keys never match. The join strategy is left to the optimizer: a small parent is broadcast at run time, a large
    one is shuffled, and a hot child key is split by adaptive skew handling.
    """
    parents = parent_keys.select(*keys).dropna(subset=list(keys))
    parents = parents.dropDuplicates(list(keys)).withColumn(marker, F.lit(True))
    joined = child.join(parents, list(keys), "left").withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return joined.select(*child.columns, marker)


def mark_known_keys_of_stored(
    child: DataFrame, parent_keys: DataFrame, keys: Sequence[str], marker: str = "_known"
) -> DataFrame:
    """As :func:`mark_known_keys`, without a shuffle of the rows of ``child``, which is read twice and should be stored.

    The distinct child keys that no parent has are found and stored first. They are mostly few and then go to every
    task; more of them are joined by key.
    """
    parents = parent_keys.select(*keys).distinct()
    unknown = child.select(*keys).dropna(subset=list(keys)).distinct().join(parents, list(keys), "left_anti")
    unknown = materialize(unknown, work_dir(child.sparkSession, "unknown_keys")).withColumn(marker, F.lit(False))
    joined = child.join(broadcast_if_small(unknown), list(keys), "left")
    known = F.coalesce(F.col(marker), F.lit(True))
    for k in keys:
        known = known & F.col(k).isNotNull()
    return joined.withColumn(marker, known).select(*child.columns, marker)


def split_foreign_key(
    child: DataFrame, parent_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Children whose key exists among the parents, and orphans (null or unknown key); each child row once."""
    parents = parent_keys.select(*keys).dropDuplicates(list(keys))
    cols = child.columns
    return (
        child.join(parents, list(keys), "left_semi").select(*cols),
        child.join(parents, list(keys), "left_anti").select(*cols),
    )


def split_active_parents(
    parent: DataFrame, child_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parents with at least one child, and parents with none."""
    children = child_keys.select(*keys).dropDuplicates(list(keys))
    cols = parent.columns
    return (
        parent.join(children, list(keys), "left_semi").select(*cols),
        parent.join(children, list(keys), "left_anti").select(*cols),
    )


def split_allow_list(
    df: DataFrame, allowed: DataFrame, column: str, allowed_column: str | None = None, flag: str = "allowed"
) -> DataFrame:
    """Add ``flag``: the value, trimmed and lower-cased, equals some allow-list entry treated the same way.

    The allow-list is a bounded lookup, reduced to distinct match keys and broadcast. A null value is never allowed.
    """
    from ..functions.parse import match_key

    keys = (
        allowed.select(match_key(allowed_column or column).alias("_allow_key"))
        .where(F.col("_allow_key").isNotNull())
        .distinct()
        .withColumn("_allow_hit", F.lit(True))
    )
    out = df.withColumn("_allow_key", match_key(column))
    out = out.join(broadcast_if_small(keys), "_allow_key", "left")
    flagged = out.withColumn(flag, F.coalesce(F.col("_allow_hit"), F.lit(False)))
    return flagged.select(*df.columns, flag)


def profile_counts(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of conditional counts computed in a single pass: ``{name: condition}`` → ``count_if``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(name) for name, cond in measures.items()],
    )


def quality_gate(df: DataFrame, bad: Column, max_bad: int = 0) -> DataFrame:
    """One verdict row: ``bad_rows``, ``max_bad`` and ``passed`` (bad_rows <= max_bad)."""
    counted = df.agg(F.count_if(failed(bad)).cast("bigint").alias("bad_rows"))
    return counted.select(
        "bad_rows",
        F.lit(max_bad).cast("bigint").alias("max_bad"),
        (F.col("bad_rows") <= F.lit(max_bad)).alias("passed"),
    )


class QualityGateFailed(RuntimeError):
    """A load broke more rules than its gate allows."""


def enforce_gate(verdict: DataFrame) -> DataFrame:
    """Stop with an error when the verdict row did not pass; return the verdict otherwise."""
    row = verdict.first()
    if row is None or not row["passed"]:
        raise QualityGateFailed(f"quality gate failed: {row.asDict() if row else 'no verdict'}")
    return verdict


def reconcile_counts(tagged: DataFrame, column: str = "quarantine_reason") -> DataFrame:
    """Rows in, clean, quarantined and the quarantined percentage (half up to 2 places, null for no rows)."""
    from ..functions.derive import div_round_half_up

    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("rows_clean"),
        F.count_if(F.col(column).isNotNull()).cast("bigint").alias("rows_quarantined"),
    )
    pct = div_round_half_up(F.col("rows_quarantined") * F.lit(100), F.col("rows_in"), 2)
    return counts.withColumn("quarantine_pct", pct.cast("double"))


def audit_join(facts: DataFrame, dims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: facts with a dimension row, facts without one (null keys included), dimensions without facts.

    Both sides are reduced to per-key counts before one full join, so the shuffle carries one row per key and
    side rather than every fact row.
    """
    f = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_facts"))
    d = dims.select(*keys).dropDuplicates(list(keys)).withColumn("_dim", F.lit(True))
    # Null fact keys never equal a dimension key, so they land on the fact-only side of the full join.
    cond = None
    for k in keys:
        c = f[k] == d[k]
        cond = c if cond is None else cond & c
    j = f.join(d, cond, "full")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("_dim") & F.col("_facts").isNotNull(), F.col("_facts"))), F.lit(0))
        .cast("bigint")
        .alias("facts_with_dim"),
        F.coalesce(F.sum(F.when(F.col("_dim").isNull(), F.col("_facts"))), F.lit(0)).cast("bigint").alias(
            "facts_without_dim"
        ),
        F.count_if(F.col("_dim") & F.col("_facts").isNull()).cast("bigint").alias("dims_without_facts"),
    )


def split_required(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every column present (not null, not blank), and the rest."""
    from ..functions.parse import is_blank

    missing = F.lit(False)
    for c in columns:
        missing = missing | is_blank(c)
    return df.where(~missing), df.where(missing)


def split_any_flag(flagged: DataFrame, flags: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with no flag set, and rows with at least one (a null flag counts as set)."""
    any_set = F.lit(False)
    for f in flags:
        any_set = any_set | failed(F.col(f))
    return flagged.where(~any_set), flagged.where(any_set)


def split_cast_failures(df: DataFrame, casts: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Add each typed value beside its raw column (``{new_column: typed expression}``); rows where any typed
    value is null are bad, also when the raw value was null."""
    typed = df.withColumns(casts)
    bad = F.lit(False)
    for c in casts:
        bad = bad | F.col(c).isNull()
    return typed.where(~bad), typed.where(bad)
