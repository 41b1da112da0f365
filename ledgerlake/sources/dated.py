"""A keyed table stored as date partitions, where each commit rewrites only the partitions it touches.

Layout under ``root``::

    <version>/side=entered/part_date=<date>/*.parquet   rows that the version brings (the date column is kept)
    <version>/side=kept/part_date=<date>/*.parquet      rows carried over from the version before
    _manifest/version=<version>/*.parquet               (part_date, row_count) for every partition the version rewrote

A job that computes the entering rows may write them to their place itself, with columns and sides of its own beside
them, and then call :meth:`DatedVersions.carry_over`: nothing is written twice.

A partition holds one day or one calendar month of the date column (``granularity``); months give fewer,
larger files, days rewrite less when changes concentrate on few days. A partition's current rows are those of
the latest committed version that rewrote it; a partition rewritten with no rows has row_count 0 and reads as
empty. Which versions are committed is decided by the caller (from its run log), so files of an interrupted
commit are never read. The version strings must sort in commit order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import COMPRESSION, cluster_for_partitions, read_or_empty, write_overwrite

# Partitions of one version that a task writes side by side: two years of months.
OPEN_PARTITIONS = 24


class DatedVersions:
    def __init__(self, spark: SparkSession, root: str, ddl: str, date_column: str, granularity: str = "day"):
        if granularity not in ("day", "month"):
            raise ValueError("granularity is 'day' or 'month'")
        self.spark, self.root, self.ddl, self.date_column = spark, root.rstrip("/"), ddl, date_column
        self.granularity = granularity

    def partition_of(self, column: str) -> Column:
        """Partition key of a date column: the date itself, or the first day of its month."""
        c = F.col(column)
        return c if self.granularity == "day" else F.trunc(c, "month")

    def key_of(self, d: dt.date) -> dt.date:
        return d if self.granularity == "day" else d.replace(day=1)

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def current_dates(self, committed: Iterable[str]) -> dict[dt.date, tuple[str, int]]:
        """``{date: (version, row_count)}`` as of the given committed versions (one entry per date)."""
        committed = sorted(set(committed))
        if not committed:
            return {}
        m = read_or_empty(self.spark, self.manifest_path, "part_date date, row_count bigint, version string")
        latest = (
            m.where(F.col("version").isin(committed))
            .groupBy("part_date")
            .agg(F.max(F.struct("version", "row_count")).alias("v"))
            .collect()
        )
        return {r["part_date"]: (r["v"]["version"], r["v"]["row_count"]) for r in latest}

    def _paths(self, current: dict[dt.date, tuple[str, int]], dates: Iterable[dt.date] | None) -> list[str]:
        wanted = current.keys() if dates is None else {k for k in map(self.key_of, dates) if k in current}
        return [self._path(current[d][0], f"part_date={d.isoformat()}") for d in sorted(wanted) if current[d][1] > 0]

    def _path(self, version: str, partition: str) -> str:
        """Folders of a partition's rows: those that entered, those kept, or both."""
        return f"{self.root}/{version}/side={{entered,kept}}/{partition}"

    def read(self, current: dict[dt.date, tuple[str, int]], dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Current rows of the partitions holding ``dates`` (all when None); only those folders are scanned."""
        paths = self._paths(current, dates)
        if not paths:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def write(self, version: str, rows: DataFrame, touched: Iterable[dt.date]) -> None:
        """Write the complete new rows of the partitions holding the ``touched`` dates as ``version``, then its
        manifest. Every touched partition gets a manifest row, with 0 rows when nothing is left in it.
        """
        rows = rows.withColumns({"side": F.lit("entered"), "part_date": self.partition_of(self.date_column)})
        clustered = cluster_for_partitions(rows, ["part_date"])
        clustered.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("side", "part_date").parquet(f"{self.root}/{version}")
        self._record(version, touched)

    def carry_over(self, version: str, kept: DataFrame | None, touched: Iterable[dt.date]) -> None:
        """Complete a ``version`` whose entering rows are in place with the ``kept`` rows of the touched partitions."""
        if kept is not None:
            kept = kept.withColumn("part_date", self.partition_of(self.date_column))
            write_overwrite(kept, f"{self.root}/{version}/side=kept", ["part_date"], open_files=OPEN_PARTITIONS)
        self._record(version, touched)

    def _record(self, version: str, touched: Iterable[dt.date]) -> None:
        touched = sorted({self.key_of(d) for d in touched})
        written = read_or_empty(self.spark, f"{self.root}/{version}", "side string, part_date date")
        written = written.where(F.col("side").isin("entered", "kept"))
        counts = {r[0]: r[1] for r in written.groupBy("part_date").count().collect()}
        manifest = [(d, int(counts.get(d, 0))) for d in touched]
        (
            self.spark.createDataFrame(manifest, "part_date date, row_count bigint")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.manifest_path}/version={version}")
        )
