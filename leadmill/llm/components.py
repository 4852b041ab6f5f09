"""Connected components of a table of links, by repeatedly linking neighbours to their smallest one.

Every round is a minimum per node (summed up before the shuffle) and a join, so a node
with very many links is spread over tasks. Nothing is collected but one checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadmill.llm.lineage import stored


def _pull(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them; ``pairs`` has x > m."""
    around = pairs.select(F.col("x").alias("a"), F.col("m").alias("b")).union(pairs.select("m", "x"))
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("x"), "m")
    return moved.where("x != m").distinct()


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of links ``a``, ``b``.

    Links count in both directions; repeated links and links to oneself change nothing.
    Nodes may be of any type that has an order. No links give an empty result. After a
    given number of ``rounds`` the result may be too fine: nodes of one component are always
    connected, but a component may still be in parts.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("m"))
    before, done = None, 0
    while done != rounds:
        pairs = stored(_pull(pairs))
        done += 1
        if rounds is None:
            state = pairs.agg(F.count("*"), F.sum(F.xxhash64("x", "m").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
    # A smallest node belongs to itself, unless it has a smaller one.
    tops = pairs.select(F.explode(F.array("x", "m")).alias("node"), F.col("m").alias("component"))
    return tops.groupBy("node").agg(F.min("component").alias("component"))
