"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorscreen.llm.checkpoints import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``.

    The component is the smallest node reachable.  Alternates two steps until
    the edges stop changing: every node links its larger neighbours to its
    smallest one, then its smaller neighbours.  Each step is an aggregate with
    map-side combining and a join, so a node with very many edges is never
    gathered in one place.  Every round is written to the checkpoint folder,
    so a lost executor costs one round at most.  Nodes without an edge to
    another node are absent; nulls are ignored.
    """
    links = stored(
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .union(low.select("a", "low"))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("a")).distinct()
    return links.union(roots.select("a", "a")).toDF("node", "component")
