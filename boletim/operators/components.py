"""Connected components of an edge list of any size.

Each round replaces every node's links by links to the smallest node it can
see: first larger neighbours are tied to the smallest neighbour, then smaller
ones. Chains halve with each round, so few rounds are needed, and the loop
ends only when nothing changes. Every round is written to the checkpoint
folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge between two different nodes;
    the component is its smallest node. Repeated edges and both directions are
    allowed; edges with a null end are ignored."""
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = cut_lineage(links.distinct())
    before = _state(links)
    while True:
        both = links.selectExpr("high AS node", "low AS other").unionAll(links.selectExpr("low AS node", "high AS other"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("other > node").selectExpr("other AS node", "least AS other").distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").where("other > least").selectExpr("other AS high", "least AS low")
        links = cut_lineage(small.unionAll(least.selectExpr("node AS high", "least AS low")).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.selectExpr("high AS node", "low AS component").unionAll(roots.withColumn("component", F.col("node")))
