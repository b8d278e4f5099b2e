"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """For each node ``u`` of ``(u, v)`` the smallest node among it and its ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (long columns ``a``, ``b``): its smallest reachable node.

    Each round points the larger neighbours of a node at its smallest neighbour,
    then the smaller ones, until every node points at the smallest of its
    component; that takes about log(n) rounds. Minimums are aggregated before
    they are joined back, so a node with very many links isn't one task's work.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        large = both.join(_lowest(both), "u").where("v > u").selectExpr("v AS u", "low AS v").distinct()
        small = large.join(_lowest(large), "u")
        small = small.where("v <> low").selectExpr("v AS u", "low AS v").union(small.selectExpr("u", "low"))
        edges = materialize(small.where("u <> v").distinct(), "links")
