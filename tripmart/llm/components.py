"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest reachable node.

    Each pass points the neighbours of every node at the smallest of them,
    which halves the distances inside a component, until every node points at
    its component's smallest one.  Only counts reach Spark's driver.  Links of
    a node to itself keep it as a component of its own.
    """
    edges = stored(_downward(links), "links")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.withColumn("least", F.least("least", "node"))
        # All neighbours of each node, and the node itself, move to the smallest one around it.
        moved = both.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        following = stored(_downward(moved.union(least.toDF("a", "b"))), "links")
        if _signature(following) == _signature(edges):
            return following.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        edges = following


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
