"""Declared schemas of the raw inputs and a reader that enforces them.

Every raw table is read against its declared schema. A file whose column names or types differ is rejected
instead of being bound by position, which would silently shift values into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared raw schemas of the landing tables, as the upstream systems deliver them.
RAW_SCHEMAS: dict[str, str] = {
    "customer_feed": "customer_id bigint, first_name string, last_name string, state string, "
    "signup_date string, updated_at timestamp_ntz",
    "txn_feed": "txn_id string, customer_id bigint, txn_ts string, amount string, merchant string, "
    "txn_type string, ingest_ts timestamp_ntz, src_file string",
    "app_events": "event_id bigint, customer_id bigint, event_ts timestamp_ntz, payload_json string",
    "customer_profiles": "customer_id bigint, profile_json string, interests array<string>, updated_at timestamp_ntz",
    "cart_sessions": "session_id bigint, customer_id bigint, state string, actions_csv string, "
    "session_start timestamp_ntz",
    "merchant_dim": "merchant string, category string",
    "allowed_merchants": "merchant string",
    "allowed_pairs": "state string, txn_type string",
}


class SchemaMismatch(ValueError):
    """A file's columns differ from the declared schema."""


def schema_of(name: str) -> StructType:
    """Declared schema of a raw table as a StructType."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, expected: StructType, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged when its columns and types equal ``expected``; raise otherwise."""
    got, want = _shape(df.schema), _shape(expected)
    if got != want:
        raise SchemaMismatch(f"{what}: columns {got} differ from declared {want}")
    return df


def read_parquet_checked(spark: SparkSession, path: str, schema: StructType | str, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` and reject it unless its stored schema equals ``schema``."""
    expected = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return check_schema(spark.read.parquet(path), expected, what or path)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<base>/<name>.parquet`` against its declared schema."""
    return read_parquet_checked(spark, table_path(base, name), RAW_SCHEMAS[name], name)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, dialect: dict | None = None) -> DataFrame:
    """Read CSV files with a header against a declared schema; a header that differs is rejected.

    Each task compares the header of its own file. ``dialect`` holds further options of Spark's CSV reader.
    """
    return (
        spark.read.schema(schema)
        .options(**(dialect or {}))
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header and inferred types (exploration only: inference scans the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def lookup_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small typed table built from literal rows, to join against facts."""
    return spark.createDataFrame(rows, schema)


def read_partition(spark: SparkSession, path: str, schema: StructType | str, predicate) -> DataFrame:
    """Read a partitioned dataset with its declared schema and keep the rows matching ``predicate``.

    With the schema given, partition values keep their declared types (text stays text: "07" is not 7), and a
    predicate on partition columns prunes the directories scanned.
    """
    return spark.read.schema(schema).parquet(path).where(predicate)


def sql_over_views(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run ``query`` over them, with bound parameters in ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args)
