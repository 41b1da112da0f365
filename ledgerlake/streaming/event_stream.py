"""Streaming ingestion of app events: parse payloads, drop redelivered copies, quarantine malformed JSON.

Output and quarantine are partitioned by (event_date, batch_id). A micro-batch keeps an event only when no
earlier batch stored its event_id; that check reads only the event dates present in the micro-batch, because
copies of an event share its event time. A re-delivered micro-batch recomputes the same rows and replaces its
own partitions, so the output holds every event exactly once whatever the batch split or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.semistructured import EVENT_COLUMNS, flatten_events
from ..sources.sinks import path_exists, write_partitions
from ..sources.tables import RAW_SCHEMAS

EVENT_OUTPUT_DDL = (
    "event_id bigint, customer_id bigint, event_ts timestamp_ntz, device string, app_version string, ip string, "
    "lang string, parse_failed boolean, reason string, event_date date, batch_id bigint"
)


def bronze_event_schema() -> StructType:
    return StructType(StructType.fromDDL(RAW_SCHEMAS["app_events"]).fields + StructType.fromDDL("event_date date").fields)


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """Stored parsed events (empty when nothing has been written yet)."""
    from ..sources.sinks import read_or_empty

    return read_or_empty(spark, out, EVENT_OUTPUT_DDL)


def apply_event_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, quarantine: str) -> None:
    first_copy = batch.dropDuplicates(["event_id"])
    dates = [r[0] for r in first_copy.select("event_date").distinct().collect()]
    if not dates:
        return
    # Open only the folders of this batch's event dates: listing the whole output would grow with the stream.
    folders = [f"{out}/event_date={d.isoformat()}" for d in dates]
    folders = [p for p in folders if path_exists(spark, p)]
    if folders:
        seen = (
            spark.read.schema(EVENT_OUTPUT_DDL).option("basePath", out).parquet(*folders)
            .where(F.col("batch_id") < F.lit(batch_id))
            .select("event_id")
        )
    else:
        seen = spark.createDataFrame([], "event_id bigint")
    fresh = first_copy.join(seen, "event_id", "left_anti")
    flat = flatten_events(fresh, keep_payload=True).withColumn("event_date", F.to_date("event_ts"))
    flat = flat.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    staged = f"{out}_staging/batch_id={batch_id}"
    flat.write.mode("overwrite").parquet(staged)
    flat = spark.read.parquet(staged)
    write_partitions(flat.drop("payload_json"), out, ["event_date", "batch_id"])
    bad = flat.where(F.col("parse_failed")).select("event_id", "event_ts", "payload_json", "reason", "event_date", "batch_id")
    write_partitions(bad, quarantine, ["event_date", "batch_id"])


def start_event_stream(
    spark: SparkSession, bronze_path: str, out: str, quarantine: str, checkpoint: str, max_files_per_trigger: int = 64
) -> StreamingQuery:
    """Process every landed event file not yet in ``checkpoint``, then stop (``availableNow``)."""
    source = (
        spark.readStream.schema(bronze_event_schema()).option("maxFilesPerTrigger", max_files_per_trigger).parquet(bronze_path)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_event_batch(batch.sparkSession, batch, batch_id, out, quarantine)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def final_events(spark: SparkSession, out: str) -> DataFrame:
    return read_events(spark, out).select(*EVENT_COLUMNS)
