"""The Bronze -> Silver -> Gold increment: batches of landed transactions applied with a stored date mark,
quarantine, keyed upsert, additive Gold and an audit trail.

State lives in one folder:

``silver/<version>/side=../part_date=..``
    Silver as date partitions: a commit rewrites only the dates holding rows that enter or leave, as a new
    version of those dates (see :class:`ledgerlake.sources.dated.DatedVersions`).
``gold_daily/v=<version>``, ``gold_customer/v=<version>``
    Gold versions written by each commit. A commit reads the previous versions and writes new ones, so no
    job overwrites a table it is reading, and a retried commit rewrites only its own version.
``gold_daily_changes/version=..``, ``gold_customer_changes/version=..``
    What each batch added to Gold and took from it. Gold as of any batch is the sum of the changes up to it (see
    :func:`read_gold_after`).
``quarantine/run_id=..``, ``dq_report/run_id=..``
    Per-batch outputs (each row carries its batch's ingest date), one partition per commit, replaced as a whole
    by a retry of the same commit.
``run_log/run_id=..``
    One row per batch, written last. The run log is the commit record: it names the version each batch
    committed and the mark after it; batches without a row are pending and run again after a stop.

The run id names a commit and is derived from its first and last batch, so a retry reuses it. Versions are numbered in
the order of commits. An ingest date that lands after later ones were loaded is a batch like any other: its mark is that
of the dates before it, and its rows join Silver as it is by then.

Batches are applied in order, several per commit. That is exact: the mark after a batch is the greatest of the
previous mark and the latest good date of that batch, so the marks of a chunk follow from one small aggregate
(one row per batch), and an upsert keeps the greatest version per key whatever the grouping of changes. What each batch
changes in Gold follows from the order of a transaction's versions, in one pass over the whole commit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import is_blank, wall_clock
from ..operators.incremental import DEFAULT_MARK, merge_counted_totals
from ..operators.quality import failed, mark_known_keys_of_stored, reason_of
from ..session import work_dir
from ..sources import layout
from ..sources.dated import OPEN_PARTITIONS, DatedVersions
from ..sources.sinks import read_or_empty, write_overwrite
from ..sources.tables import RAW_SCHEMAS
from .ledger import LAYERS_SQL, LEDGER_COLUMNS, LEDGER_VERSION_ORDER, Tables, passes_row_rules, txn_rules, typed_txns

SILVER_DDL = (
    "txn_id string, customer_id bigint, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), "
    "merchant string, txn_type string, ingest_ts timestamp_ntz"
)
GOLD_DAILY_DDL = "txn_date date, daily_txn_count bigint, daily_total_spend decimal(38,2)"
GOLD_CUSTOMER_DDL = "customer_id bigint, txn_cnt bigint, total_amount decimal(38,2)"
RUN_LOG_COLUMNS = [
    "ingest_date", "run_id", "run_ts", "watermark_before", "watermark_after", "rows_in_batch", "rows_candidates",
    "rows_good_fk", "rows_quarantine", "rows_bad_fk",
]
RUN_LOG_DDL = (
    "ingest_date date, run_ts timestamp_ntz, watermark_before date, watermark_after date, rows_in_batch bigint, "
    "rows_candidates bigint, rows_good_fk bigint, rows_quarantine bigint, rows_bad_fk bigint, version string, "
    "run_id string"
)
DQ_METRICS = ["null_txn_id_count", "bad_amount_count", "bad_timestamp_count", "bad_fk_count", "quarantine_total", "good_total"]


@dataclass(frozen=True)
class IncrementState:
    """Paths of one increment's state folder."""

    root: str

    def table(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    @property
    def run_log(self) -> str:
        return f"{self.root}/run_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def dq_report(self) -> str:
        return f"{self.root}/dq_report"


def read_run_log(spark: SparkSession, state: IncrementState) -> DataFrame:
    return read_or_empty(spark, state.run_log, RUN_LOG_DDL)


def recent_runs(log: DataFrame, n: int = 20) -> DataFrame:
    """The latest ``n`` run-log entries by run time; batches applied in one run are told apart by ingest date."""
    return log.orderBy(F.col("run_ts").desc(), F.col("ingest_date").desc(), F.col("run_id").desc()).limit(n)


def read_version(spark: SparkSession, state: IncrementState, name: str, ddl: str, version: str | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(state.table(name, version))


def latest_version(spark: SparkSession, state: IncrementState) -> str | None:
    """Version written by the last commit, or None before the first one."""
    return read_run_log(spark, state).agg(F.max("version")).first()[0]


def committed_versions(spark: SparkSession, state: IncrementState) -> list[str]:
    """Versions of the commits recorded in the run log."""
    return [r[0] for r in read_run_log(spark, state).select("version").distinct().collect()]


def marks_of(batches: list[dt.date], latest_good: dict, logged: list[tuple[dt.date, dt.date]]) -> list[tuple]:
    """``(batch, mark before, mark after)``: the mark before is the greatest one after any earlier ingest date."""
    logged, mark, out = sorted(logged), DEFAULT_MARK, []
    for b in batches:
        while logged and logged[0][0] < b:
            mark = max(mark, logged.pop(0)[1])
        before, mark = mark, max(mark, latest_good.get(b) or mark)
        out.append((b, before, mark))
    return out


# Silver partitions hold one calendar month of txn_date: a daily commit (late rows up to two months back)
# rewrites about three months, in a thirtieth of the files of day partitions.
SILVER_PARTITION = "month"


def silver_store(spark: SparkSession, state: IncrementState) -> DatedVersions:
    """Silver as date partitions; each commit rewrites only the partitions it touches."""
    return DatedVersions(spark, f"{state.root}/silver", SILVER_DDL, "txn_date", SILVER_PARTITION)


def upsert_dated(store: DatedVersions, current: dict, good: DataFrame, version: str, stage: str) -> DataFrame:
    """Upsert good rows into a date-partitioned Silver, rewriting only the touched dates, as ``version``.

    A two-column scan (txn_id, txn_date) finds the stored versions of incoming keys, kept under ``stage``; only their
    dates are read in full. What moves (see :func:`version_moves`) is written and returned: entering rows go straight to
    their Silver partitions, and the stored rows that stay in the touched dates are carried over beside them.
    """
    spark, month = good.sparkSession, store.partition_of("txn_date")
    stored = store.read(current, [])
    if current:
        met = store.read(current).select("txn_id", month.alias("month")).join(good.select("txn_id"), "txn_id", "left_semi")
        write_overwrite(met, stage)
        met = spark.read.schema(met.schema).parquet(stage)
        old_dates = [r[0] for r in met.select("month").distinct().collect()]
        stored = store.read(current, old_dates).join(met.select("txn_id"), "txn_id", "left_semi")
    moves = version_moves(stored, good).withColumn("part_date", F.when(F.col("side") == "entered", month))
    path = f"{store.root}/{version}"
    write_overwrite(moves, path, ["side", "part_date"], open_files=OPEN_PARTITIONS)
    moves = spark.read.schema(moves.schema).parquet(path).where(F.col("side") != "kept").drop("part_date")
    touched = [r[0] for r in moves.where(F.col("side") != "passed").select(month).distinct().collect()]
    kept = store.read(current, touched).join(rows_moved(moves, "replaced").select("txn_id"), "txn_id", "left_anti")
    store.carry_over(version, kept if current else None, touched)
    return moves


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("bigint")


def version_moves(stored: DataFrame, good: DataFrame) -> DataFrame:
    """What the good rows change in the stored ones, when batches (``ingest_date``, if there is one) are applied in order.

    A version replaces the one before it only when it is greater. ``side`` is ``entered`` for the version that a
    transaction ends with, ``passed`` for one that a later batch replaces and ``replaced`` for a stored row that leaves;
    ``was`` is the version that an entering one replaces. One shuffle by ``txn_id`` serves all of it: the best row of a
    batch comes first there, so the others of that batch are never greater than all rows before them.
    """
    date = F.lit(None).cast("date")
    version = F.struct(*LEDGER_VERSION_ORDER, "txn_date").alias("new")
    batch = F.col("ingest_date") if "ingest_date" in good.columns else date
    rows = good.select("txn_id", batch.alias("ingest_date"), F.lit(True).alias("incoming"), version).unionByName(
        stored.select("txn_id", date.alias("ingest_date"), F.lit(False).alias("incoming"), version)
    )
    each = Window.partitionBy("txn_id")
    in_order = each.orderBy("incoming", "ingest_date", F.desc("new")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("was", F.max("new").over(in_order)).withColumn("last", F.max("new").over(each))
    overtaken = F.col("last") > F.col("new")
    won = F.col("incoming") & (F.col("was").isNull() | (F.col("new") > F.col("was")))
    side = F.when(won, F.when(overtaken, "passed").otherwise("entered")).when(~F.col("incoming") & overtaken, "replaced")
    was = F.when(F.col("incoming"), F.struct("was.txn_date", "was.customer_id", "was.amount"))
    was = F.when(F.col("was").isNotNull(), was).alias("was")
    moved = rows.withColumn("side", side).where(F.col("side").isNotNull())
    return moved.select("txn_id", *[F.col(f"new.{c}").alias(c) for c in LEDGER_COLUMNS[1:]], "ingest_date", was, "side")


def rows_moved(moves: DataFrame, side: str) -> DataFrame:
    """The ledger rows on one side of :func:`version_moves`."""
    return moves.where(F.col("side") == side).select(*LEDGER_COLUMNS)


def apply_changes(silver: DataFrame, good: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert good rows into Silver by txn_id; a version replaces the stored row only when it is greater.

    Returns the new Silver, the rows that entered it, and the stored rows they replaced. Re-applying rows
    already in Silver enters nothing and replaces nothing.
    """
    moves = version_moves(silver, good.select(*LEDGER_COLUMNS))
    entered, replaced = rows_moved(moves, "entered"), rows_moved(moves, "replaced")
    kept = silver.join(replaced.select("txn_id"), "txn_id", "left_anti")
    return kept.unionByName(entered), entered, replaced


def batch_changes(moves: DataFrame) -> DataFrame:
    """What each batch adds to Silver (``sign`` 1) and takes from it (-1), for batches applied in one commit."""
    signed = lambda sign, row: F.struct(F.lit(sign).cast("bigint").alias("sign"), row.alias("row"))
    new = F.struct("txn_date", "customer_id", "amount")
    sides = moves.where(F.col("side").isin("entered", "passed")).select(
        "ingest_date", F.explode(F.array(signed(1, new), signed(-1, F.col("was")))).alias("c")
    )
    return sides.where("c.row is not null").select("ingest_date", "c.sign", "c.row.txn_date", "c.row.customer_id", "c.row.amount")


def merge_gold(spark: SparkSession, state: IncrementState, name: str, ddl: str, changes: DataFrame, previous: str | None, version: str) -> None:
    """Store the changes of every batch to a Gold table, then the table merged with them, as ``version``."""
    key, count, total = (c.split()[0] for c in ddl.split(", "))
    per_batch = changes.groupBy("ingest_date", key).agg(
        F.sum("sign").alias(count), F.sum(F.col("amount") * F.col("sign")).cast("decimal(38,2)").alias(total)
    )
    path = f"{state.root}/{name}_changes/version={version}"
    write_overwrite(per_batch, path)
    merged = merge_counted_totals(read_version(spark, state, name, ddl, previous),
                                  spark.read.schema(per_batch.schema).parquet(path), [key], count, total)
    write_overwrite(merged, state.table(name, version))


def read_gold_after(spark: SparkSession, state: IncrementState, name: str, ddl: str, batch: dt.date) -> DataFrame:
    """A Gold table as it was after one batch: the sum of the changes of all batches applied up to it."""
    key, count, total = (c.split()[0] for c in ddl.split(", "))
    log = read_run_log(spark, state).select("ingest_date", "version")
    own = log.where(F.col("ingest_date") == F.lit(batch)).select(F.struct("version", "ingest_date").alias("_own"))
    changes = read_or_empty(spark, f"{state.root}/{name}_changes", f"ingest_date date, {ddl}, version string")
    # The log has one row for each batch.
    until = log.join(F.broadcast(own), F.struct("version", "ingest_date") <= F.col("_own")).drop("_own")
    applied = changes.join(F.broadcast(until), ["version", "ingest_date"], "left_semi")
    return merge_counted_totals(spark.createDataFrame([], ddl), applied, [key], count, total)


COUNTS = ["rows_in_batch", "rows_good_fk", "rows_quarantine", "rows_bad_fk", "null_txn_id_count", "bad_amount_count",
          "bad_timestamp_count"]


def counts_by_date(tagged: DataFrame) -> DataFrame:
    """Counts of checked rows per batch and transaction date (null for undated rows), in :data:`COUNTS`."""
    reason = F.col("quarantine_reason")
    return tagged.groupBy("ingest_date", "txn_date").agg(
        F.count(F.lit(1)).alias("rows_in_batch"),
        _count_if(reason.isNull()).alias("rows_good_fk"),
        _count_if(reason.isNotNull() & (reason != "bad_fk")).alias("rows_quarantine"),
        _count_if(reason == "bad_fk").alias("rows_bad_fk"),
        _count_if(is_blank("txn_id")).alias("null_txn_id_count"),
        _count_if(failed(F.col("amount_dec") <= F.lit(0))).alias("bad_amount_count"),
        _count_if(F.col("txn_ts_ts").isNull()).alias("bad_timestamp_count"),
    )


def commit_batches(
    spark: SparkSession,
    state: IncrementState,
    rows: DataFrame,
    batches: list,
    known: DataFrame,
    run_ts: dt.datetime,
    use_mark: bool = True,
) -> None:
    """Apply the batches ``batches`` (ingest dates, ascending) of ``rows`` as one commit; those applied before are left out."""
    logged = [tuple(r) for r in read_run_log(spark, state).select("ingest_date", "watermark_after").collect()]
    applied = {d for d, _ in logged}
    batches = [b for b in batches if b not in applied]
    if not batches:
        return
    prev_version = latest_version(spark, state)
    version = f"{int(prev_version or 0) + 1:08d}"
    run_id = f"ingest-{batches[0].isoformat()}-{batches[-1].isoformat()}"
    rules = txn_rules() + [("bad_fk", ~F.col("_known"))]
    typed = typed_txns(mark_known_keys_of_stored(rows, known, ["customer_id"], "_known"))
    tagged = typed.withColumn("quarantine_reason", reason_of(rules))
    # Marks, run log and quality report all follow from one small table of counts.
    counts_path = f"{state.root}/staging/v={version}"
    counts = counts_by_date(tagged)
    write_overwrite(counts, counts_path)
    counts = spark.read.schema(counts.schema).parquet(counts_path)

    # Marks: one aggregate row per batch, read back as control values.
    latest_good = dict(counts.where("rows_good_fk > 0").groupBy("ingest_date").agg(F.max("txn_date")).collect())
    marks = marks_of(batches, latest_good if use_mark else {}, logged)
    marks_df = spark.createDataFrame(marks, "ingest_date date, watermark_before date, watermark_after date")

    candidate = F.col("txn_date").isNull() | (F.col("txn_date") >= F.col("watermark_before"))
    if not use_mark:
        candidate = F.lit(True)
    cand = tagged.join(F.broadcast(marks_df), "ingest_date").where(candidate)

    # Silver: only the partitions touched by this commit are rewritten.
    good = cand.where(F.col("quarantine_reason").isNull()).select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), "txn_date", F.col("amount_dec").alias("amount"),
        "merchant", "txn_type", "ingest_ts", "ingest_date",
    )
    store = silver_store(spark, state)
    current = store.current_dates(committed_versions(spark, state))
    changes = batch_changes(upsert_dated(store, current, good, version, f"{state.root}/changes/v={version}"))
    merge_gold(spark, state, "gold_daily", GOLD_DAILY_DDL, changes, prev_version, version)
    merge_gold(spark, state, "gold_customer", GOLD_CUSTOMER_DDL, changes, prev_version, version)

    # Quarantine: candidates failing a rule, orphans as bad_fk; one partition per commit, each row with its batch.
    raw_cols = ["txn_id", "customer_id", "txn_ts", "amount", "merchant", "txn_type", "ingest_ts", "src_file"]
    write_overwrite(cand.where(F.col("quarantine_reason").isNotNull()).select(*raw_cols, "quarantine_reason", "ingest_date"),
                    f"{state.quarantine}/run_id={run_id}")

    # Batches without rows still get their run-log row.
    counted = F.broadcast(marks_df).join(counts, "ingest_date", "left").groupBy(*marks_df.columns)
    sums = {c: F.sum(c if c == "rows_in_batch" else F.when(candidate, F.col(c))) for c in COUNTS}
    sums["rows_candidates"] = F.sum(F.when(candidate, F.col("rows_in_batch")))
    counts = counted.agg(*[F.coalesce(n, F.lit(0)).alias(c) for c, n in sums.items()])
    report = counts.select(
        "ingest_date",
        F.col("null_txn_id_count"), F.col("bad_amount_count"), F.col("bad_timestamp_count"),
        F.col("rows_bad_fk").alias("bad_fk_count"),
        (F.col("rows_quarantine") + F.col("rows_bad_fk")).alias("quarantine_total"),
        F.col("rows_good_fk").alias("good_total"),
    ).unpivot(["ingest_date"], DQ_METRICS, "metric_name", "metric_value")
    write_overwrite(report.coalesce(1), f"{state.dq_report}/run_id={run_id}")

    # The run log goes last: once it is written the batches are committed and the mark has moved.
    log = counts.select(
        "ingest_date", wall_clock(run_ts).alias("run_ts"), "watermark_before", "watermark_after",
        "rows_in_batch", "rows_candidates", "rows_good_fk", "rows_quarantine", "rows_bad_fk",
        F.lit(version).alias("version"),
    )
    write_overwrite(log.coalesce(1), f"{state.run_log}/run_id={run_id}")


def run_increments(
    spark: SparkSession,
    bronze: DataFrame,
    known: DataFrame,
    state: IncrementState,
    run_ts: dt.datetime | None = None,
    use_mark: bool = True,
    batches_per_commit: int = 64,
    max_batches: int | None = None,
) -> int:
    """Apply every pending batch of a Bronze table partitioned by ``ingest_date``; return how many were applied.

    Pending batches are the ingest dates without a run-log row, taken in ascending order, so a run stopped
    after any commit resumes with the first uncommitted batch. ``max_batches`` stops early (for scheduled
    runs with a bounded budget). The list of ingest dates is read to the driver: one value per batch.
    """
    run_ts = run_ts or dt.datetime.now()
    done = {r[0] for r in read_run_log(spark, state).select("ingest_date").collect()}
    dates = sorted(r[0] for r in bronze.select("ingest_date").distinct().collect())
    pending = [d for d in dates if d not in done]
    if max_batches is not None:
        pending = pending[:max_batches]
    for i in range(0, len(pending), batches_per_commit):
        chunk = pending[i : i + batches_per_commit]
        rows = bronze.where(F.col("ingest_date").isin(chunk))
        commit_batches(spark, state, rows, chunk, known, run_ts, use_mark)
    return len(pending)


def read_state(spark: SparkSession, state: IncrementState, name: str, ddl: str) -> DataFrame:
    """The latest committed version of a state table."""
    if name == "silver":
        store = silver_store(spark, state)
        return store.read(store.current_dates(committed_versions(spark, state))).select(*LEDGER_COLUMNS)
    return read_version(spark, state, name, ddl, latest_version(spark, state))


def _load(spark: SparkSession, base: str, use_mark: bool, job: str) -> IncrementState:
    t = Tables(spark, base)
    root = work_dir(spark, job)
    bronze_path = f"{root}/bronze"
    layout.land(t.txn_feed, bronze_path, "ingest_date", "ingest_ts")
    bronze = layout.read_landed(spark, bronze_path, RAW_SCHEMAS["txn_feed"], "ingest_date")
    state = IncrementState(f"{root}/state")
    known = spark.read.parquet(_known_ids(spark, t, f"{root}/known_customers"))
    run_increments(spark, bronze, known, state, use_mark=use_mark, batches_per_commit=INCREMENT_BATCHES_PER_COMMIT)
    return state


def _known_ids(spark: SparkSession, t: Tables, path: str) -> str:
    write_overwrite(t.known_customers, path)
    return path


# Ingest-date batches applied per commit by the query entry points below.
INCREMENT_BATCHES_PER_COMMIT = 366


def incremental_txn_load(spark: SparkSession, base: str) -> DataFrame:
    """Silver after applying every ingest-date batch with the date mark."""
    state = _load(spark, base, True, "incremental_txn_load")
    return read_state(spark, state, "silver", SILVER_DDL)


def incremental_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Daily Gold maintained alongside the marked increment."""
    state = _load(spark, base, True, "incremental_daily_gold")
    return read_state(spark, state, "gold_daily", GOLD_DAILY_DDL)


def incremental_run_log(spark: SparkSession, base: str) -> DataFrame:
    """One run-log row per batch of the marked increment."""
    state = _load(spark, base, True, "incremental_run_log")
    return read_run_log(spark, state).select(*RUN_LOG_COLUMNS)


def recent_load_runs(spark: SparkSession, base: str) -> DataFrame:
    """The latest 20 runs of the marked increment, read back from the run log that it stored."""
    state = _load(spark, base, True, "recent_load_runs")
    return recent_runs(read_run_log(spark, state)).select(*RUN_LOG_COLUMNS)


def incremental_dq_report(spark: SparkSession, base: str) -> DataFrame:
    """Six quality metrics per batch of the marked increment."""
    state = _load(spark, base, True, "incremental_dq_report")
    rep = spark.read.schema("ingest_date date, metric_name string, metric_value bigint, run_id string").parquet(state.dq_report)
    return rep.select("ingest_date", "metric_name", "metric_value")


def customer_gold_additive(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer Gold merged batch by batch from Silver changes (no date mark), equal to a full recompute."""
    state = _load(spark, base, False, "customer_gold_additive")
    return read_state(spark, state, "gold_customer", GOLD_CUSTOMER_DDL)


# ---------------------------------------------------- DuckDB statements
# DuckDB statement of the marked increment: the mark before a batch is the greatest latest-good-date of the
# earlier batches (1900-01-01 before the first); candidates are rows dated on or after it, or undated.

MARKED_CANDIDATES_SQL = LAYERS_SQL + r""",
batch_marks AS (
  SELECT ingest_date,
         coalesce(max(g) OVER (ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  DATE '1900-01-01') AS watermark_before,
         greatest(coalesce(max(g) OVER (ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  DATE '1900-01-01'), DATE '1900-01-01') AS watermark_after
  FROM (SELECT CAST(ingest_ts AS DATE) AS ingest_date,
               max(txn_date) FILTER (WHERE quarantine_reason IS NULL) AS g
        FROM tagged_txns GROUP BY 1)),
candidates AS (
  SELECT t.*, m.watermark_before, m.watermark_after FROM tagged_txns t
  JOIN batch_marks m ON m.ingest_date = CAST(t.ingest_ts AS DATE)
  WHERE t.txn_date IS NULL OR t.txn_date >= m.watermark_before),
marked_silver AS (
  SELECT txn_id, customer_id, txn_ts_ts AS txn_ts, txn_date, amount_dec AS amount, merchant, txn_type, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC, amount_dec DESC,
          merchant DESC, customer_id DESC, txn_ts_ts DESC, txn_type DESC NULLS LAST) AS rn
        FROM candidates WHERE quarantine_reason IS NULL) WHERE rn = 1)
"""

INCREMENTAL_TXN_LOAD_SQL = MARKED_CANDIDATES_SQL + "SELECT * FROM marked_silver"

INCREMENTAL_DAILY_GOLD_SQL = MARKED_CANDIDATES_SQL + """
SELECT txn_date, count(*) AS daily_txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS daily_total_spend
FROM marked_silver GROUP BY txn_date"""

INCREMENTAL_DQ_REPORT_SQL = MARKED_CANDIDATES_SQL + """
SELECT ingest_date, metric_name, metric_value FROM (
  SELECT CAST(ingest_ts AS DATE) AS ingest_date,
         count(*) FILTER (WHERE coalesce(trim(txn_id), '') = '') AS null_txn_id_count,
         count(*) FILTER (WHERE amount_dec IS NULL OR amount_dec <= 0) AS bad_amount_count,
         count(*) FILTER (WHERE txn_ts_ts IS NULL) AS bad_timestamp_count,
         count(*) FILTER (WHERE quarantine_reason = 'bad_fk') AS bad_fk_count,
         count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS quarantine_total,
         count(*) FILTER (WHERE quarantine_reason IS NULL) AS good_total
  FROM candidates GROUP BY 1
  UNION ALL
  SELECT m.ingest_date, 0, 0, 0, 0, 0, 0 FROM batch_marks m
  WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE CAST(c.ingest_ts AS DATE) = m.ingest_date))
UNPIVOT (metric_value FOR metric_name IN (null_txn_id_count, bad_amount_count, bad_timestamp_count, bad_fk_count,
                                          quarantine_total, good_total))"""

CUSTOMER_GOLD_ADDITIVE_SQL = LAYERS_SQL + """
SELECT customer_id, count(*) AS txn_cnt, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount FROM ledger GROUP BY 1"""
