"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is no root, ``root`` being the
    smallest node of its component.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, rows with a null are ignored.  Alternates the large-
    and small-star steps: each links neighbours to the smallest neighbour, so
    every component shrinks to a star in a number of steps that grows with the
    logarithm of its size.  Each step is a map-side combined minimum and an
    equi-join, and its edges are written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = stage(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "components",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.where("root > node")
            .join(least, "node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"),
        )
        links = stage(small.unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "components")
