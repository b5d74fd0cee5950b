"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflux.session import cut_lineage

SALTS = 16  # tasks that share the edges of one node


def _with_lowest(edges: DataFrame, lowest: Column) -> tuple[DataFrame, DataFrame]:
    """``edges(u, v)`` with ``low``, and each node's ``low``: ``lowest`` over its ``v``.

    A node's edges are grouped by salt first and meet their ``low`` again by salt, so no task gets all
    edges of a node that has very many.
    """
    edges = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    low = (edges.groupBy("u", "salt").agg(F.min("v").alias("v")).groupBy("u")
           .agg(lowest.alias("low"), F.collect_set("salt").alias("salts")))
    spread = low.select("u", "low", F.explode("salts").alias("salt"))
    return edges.join(spread, ["u", "salt"]).drop("salt"), low.drop("salts")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. All steps are joins and aggregations of the edge
    table, written to the shared folder after each round. Rounds grow with the logarithm of a
    component's diameter. Edges with a null end are ignored.
    """
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct())
    last = None
    while (state := tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())) != last:
        last = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, _ = _with_lowest(both, F.least(F.min("v"), F.col("u")))
        large = large.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small, lowest = _with_lowest(large, F.min("v"))
        small = small.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = cut_lineage(small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.unionByName(roots)
