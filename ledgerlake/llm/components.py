"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize


def _followed(labels: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``label``) followed to the end: nodes whose label is another node's take that one's label."""
    while True:
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        new = labels.join(ahead, "label").select("node", F.col("label").alias("old"), F.col("far").alias("label"))
        new = materialize(new, work_dir(labels.sparkSession, "labels"))
        if new.where("label <> old").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable by ``links`` (columns ``a`` and ``b``).

    Each round points every node to its smallest neighbour, follows these pointers to their ends and merges the nodes
    that end alike. Only links between different ends go on to the next round, and two rounds leave at most half of the
    nodes, so a large group costs little more than its links once. The tables of every round are written to the shared
    work folder, which also cuts the lineage. Links to oneself and repeated links do no harm; nodes without links are not
    listed.
    """
    spark, found = links.sparkSession, None
    while True:
        both = links.select(F.col("a").alias("node"), "b").unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("b")))
        labels = both.groupBy("node").agg(F.least("node", F.min("b")).alias("label"))
        labels = _followed(materialize(labels, work_dir(spark, "labels")))
        if found is None:
            found = labels.select("node", F.col("label").alias("component"))
        else:
            further = labels.select(F.col("node").alias("component"), "label")
            found = found.join(further, "component", "left").select("node", F.coalesce("label", "component").alias("component"))
            found = materialize(found, work_dir(spark, "components"))
        ends = links.join(labels.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
        ends = ends.join(labels.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").where("x <> y")
        links = ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        links = materialize(links, work_dir(spark, "links"))
        if links.isEmpty():
            return found
