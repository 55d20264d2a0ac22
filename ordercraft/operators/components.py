"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercraft.sources.scratch import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to the smallest of them.  Both need only a minimum per node and a
    join, so no neighbourhood is ever gathered in one place; the graph ends as one
    star per component.  Links with a NULL end or equal ends add nothing; an empty
    input gives no rows.  Each step is kept in the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            links.select(F.col("b").alias("a"), F.col("a").alias("other")).join(nearest, "a")
            .select(F.col("other").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
