"""Connected components of a table of links, and a place for intermediate tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows of a table of ids or digests that may be broadcast.
BROADCAST_ROWS = 1_000_000


def small_or_shuffled(table: DataFrame) -> DataFrame:
    """Mark a table of a few short columns for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder in spark.checkpoint.dir and read it back, which ends its lineage."""
    session: SparkSession = table.sparkSession
    folder = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder.rstrip('/')}/{name}-{uuid4().hex}"
    table.write.parquet(path)
    return session.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node, component` for the ends of all `a, b` links; a component is its smallest node.

    Each round links every node's larger neighbours to the smallest around it,
    then does so for the smaller ones, until only stars are left.  Nodes are
    aggregated before they meet, so a node with very many links burdens no task.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
