"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.stored import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the smallest node it reaches.

    Alternates two star operations until nothing changes: every node first
    points its larger neighbours, then its smaller ones and itself, at its
    smallest neighbour.  The number of passes grows with the logarithm of the
    component size, every pass is a grouped minimum and a join, and no
    component is ever gathered anywhere.
    """
    edges = space.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (
            edges.select(F.col("root").alias("centre"), F.col("node").alias("leaf"))
            .join(lowest.withColumnRenamed("node", "centre"), "centre")
            .select(F.col("leaf").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        large = space.save(large, "large-star")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = space.save(small.where("node <> root").distinct(), "small-star")
        before, state = state, _state(edges)
        if state == before:
            return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame):
    """A fingerprint of the edge set that does not depend on row order."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node").cast("decimal(38,0)"))).first()
    return tuple(row)
