"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.llm.tables import keep


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node among that node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    above = both.where(F.col("other") > F.col("node")).join(smallest, "node")
    return above.select(F.col("other").alias("high"), "low").distinct()


def _to_lower(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").where(F.col("low") > F.col("least")).select("low", "least")
    return others.union(smallest.select("high", "least")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link; a component's name is its smallest node.

    ``links`` has the columns ``high`` and ``low`` with high > low. Two steps alternate until every node has one
    link, to the smallest node of its component: the number of rounds grows with the logarithm of the number of
    nodes. Each round is written to the shared folder, so a lost executor costs one round's work at most.
    """
    links, before = keep(links.select("high", "low").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.col("low").cast("decimal(38,0)")), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        links, before = keep(_to_lower(_to_smallest(links)), "links"), state
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
