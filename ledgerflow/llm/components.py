"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import saved


def _toward_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (a, b), a > b, to the least node around it.

    With ``smaller_only`` a node moves its smaller neighbours and itself,
    otherwise its larger ones. The least node is an aggregate joined back, so
    a node with very many neighbours is combined and split like any other key.
    """
    around = links if smaller_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m"))
    least = least.withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    if smaller_only:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its least node.

    Links may repeat, point either way or join a node to itself. Each round
    writes its links, and the work ends when a round changes nothing.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = links.filter("a = b").select("a").distinct()
    links, before = links.filter("a > b"), None
    while True:
        links = saved(_toward_least(_toward_least(links, False), True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select("b").distinct()
    singles = centres.union(alone.join(links, "a", "left_anti")).distinct()
    return stars.union(singles.select("b", "b"))
