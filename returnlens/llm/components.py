"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.sources.store import materialize


def _attach_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest node among each node and its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(smallest, "node").withColumn("low", F.least("low", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another: node, component (its smallest node).

    ``edges`` has two columns of one orderable type. Every pass first links all
    larger neighbours of a node to its smallest neighbour, then does the same
    for the smaller ones, until the graph consists of stars. Each pass is stored
    in the shared folder; no node's neighbours are ever gathered in one row.
    """
    a, b = edges.columns
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    links = materialize(links, "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_attach_smallest(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _attach_smallest(large)
        links = materialize(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .filter("node != other").distinct(), "links")
