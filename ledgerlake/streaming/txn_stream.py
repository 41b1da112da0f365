"""Streaming Silver and daily Gold from landed transaction files.

A file stream over Bronze feeds ``foreachBatch``. Every micro-batch is typed, checked and upserted by txn_id
exactly like the batch ledger, with no date mark, so late rows and updates reach Silver. Each micro-batch writes
new versions of Silver and Gold named by its batch id, its quarantine rows, and finally one run-log row. Spark's
checkpoint records which files each batch read; a batch re-delivered after a failure either finds its run-log
row and does nothing, or recomputes from the same previous versions and rewrites the same outputs. Silver is
kept as date partitions and a micro-batch rewrites only the dates it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.incremental import merge_counted_totals, signed_delta
from ..operators.quality import mark_known_keys_of_stored, reason_of
from ..plans.increments import (
    GOLD_CUSTOMER_DDL, GOLD_DAILY_DDL, IncrementState, rows_moved, silver_store, upsert_dated,
)
from ..plans.ledger import txn_rules, typed_txns
from ..sources.sinks import read_or_empty, write_overwrite
from ..sources.tables import RAW_SCHEMAS

STREAM_LOG_DDL = (
    "run_ts timestamp_ntz, rows_in_batch bigint, rows_good bigint, rows_quarantine bigint, rows_entered bigint, "
    "rows_replaced bigint, version string, batch_id bigint"
)


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def read_stream_log(spark: SparkSession, state: IncrementState) -> DataFrame:
    return read_or_empty(spark, state.run_log, STREAM_LOG_DDL)


def last_version(spark: SparkSession, state: IncrementState, before: int | None = None) -> str | None:
    log = read_stream_log(spark, state)
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    row = log.agg(F.max("batch_id")).first()
    return None if row[0] is None else _version(row[0])


def committed_stream_versions(spark: SparkSession, state: IncrementState, before: int | None = None) -> list[str]:
    """Versions of the micro-batches recorded in the stream's run log (before ``before`` when given)."""
    log = read_stream_log(spark, state)
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    return [r[0] for r in log.select("version").collect()]


def _read(spark: SparkSession, state: IncrementState, name: str, ddl: str, version: str | None) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(state.table(name, version))


def apply_micro_batch(spark: SparkSession, state: IncrementState, batch: DataFrame, batch_id: int, known: DataFrame) -> None:
    """Upsert one micro-batch of raw transactions into Silver and daily/customer Gold."""
    if read_stream_log(spark, state).where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0:
        return
    prev = last_version(spark, state, before=batch_id)
    version = _version(batch_id)
    typed = typed_txns(mark_known_keys_of_stored(batch, known, ["customer_id"], "_known"))
    tagged = typed.withColumn("quarantine_reason", reason_of(txn_rules() + [("bad_fk", ~F.col("_known"))]))

    good = tagged.where(F.col("quarantine_reason").isNull()).select(
        "txn_id", "customer_id", F.col("txn_ts_ts").alias("txn_ts"), "txn_date", F.col("amount_dec").alias("amount"),
        "merchant", "txn_type", "ingest_ts",
    )
    store = silver_store(spark, state)
    current = store.current_dates(committed_stream_versions(spark, state, before=batch_id))
    moves = upsert_dated(store, current, good, version, f"{state.root}/changes/v={version}")
    entered, replaced = rows_moved(moves, "entered"), rows_moved(moves, "replaced")
    daily = merge_counted_totals(
        _read(spark, state, "gold_daily", GOLD_DAILY_DDL, prev),
        signed_delta(entered, replaced, ["txn_date"], "daily_txn_count", "daily_total_spend"),
        ["txn_date"], "daily_txn_count", "daily_total_spend",
    )
    write_overwrite(daily, state.table("gold_daily", version))
    customers = merge_counted_totals(
        _read(spark, state, "gold_customer", GOLD_CUSTOMER_DDL, prev),
        signed_delta(entered, replaced, ["customer_id"], "txn_cnt", "total_amount"),
        ["customer_id"], "txn_cnt", "total_amount",
    )
    write_overwrite(customers, state.table("gold_customer", version))
    raw_cols = ["txn_id", "customer_id", "txn_ts", "amount", "merchant", "txn_type", "ingest_ts", "src_file"]
    write_overwrite(tagged.where(F.col("quarantine_reason").isNotNull()).select(*raw_cols, "quarantine_reason"),
                    f"{state.quarantine}/batch_id={batch_id}")
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_in_batch"),
        F.count_if(F.col("quarantine_reason").isNull()).cast("bigint").alias("rows_good"),
        F.count_if(F.col("quarantine_reason").isNotNull()).cast("bigint").alias("rows_quarantine"),
    ).first()
    sides = dict(moves.groupBy("side").count().collect())
    log_row = (dt.datetime.now(), counts[0], counts[1], counts[2], sides.get("entered", 0), sides.get("replaced", 0), version)
    log = spark.createDataFrame([log_row], STREAM_LOG_DDL.rsplit(",", 1)[0])
    write_overwrite(log, f"{state.run_log}/batch_id={batch_id}")


def bronze_txn_schema() -> StructType:
    return StructType(StructType.fromDDL(RAW_SCHEMAS["txn_feed"]).fields + StructType.fromDDL("ingest_date date").fields)


def start_txn_stream(
    spark: SparkSession,
    bronze_path: str,
    known: DataFrame,
    state: IncrementState,
    checkpoint: str,
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Process every Bronze file not yet recorded in ``checkpoint``, then stop (``availableNow``).

    Files are taken oldest first by modification time; the upsert keeps the latest version per txn_id whatever
    the order, so the final Silver does not depend on how files fall into micro-batches.
    """
    source = (
        spark.readStream.schema(bronze_txn_schema())
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(bronze_path)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_micro_batch(batch.sparkSession, state, batch, batch_id, known)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, state: IncrementState, name: str, ddl: str) -> DataFrame:
    """The state table as of the last committed micro-batch."""
    if name == "silver":
        store = silver_store(spark, state)
        return store.read(store.current_dates(committed_stream_versions(spark, state)))
    return _read(spark, state, name, ddl, last_version(spark, state))
