"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.scratch import Scratch


def _hang(links: DataFrame) -> DataFrame:
    """Hang each node's neighbours, and the node itself, on the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
    return links.join(lowest, "node")


def _pairs(rows: DataFrame, node: str, other: str) -> DataFrame:
    return rows.select(F.col(node).alias("node"), F.col(other).alias("other"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns node and other, in any order and with repeats.
    The result has node and component, for every node but the smallest of each
    component.  Large and small stars alternate: first every node hangs its
    larger neighbours on the smallest neighbour, then its smaller ones.  The
    links shrink to one star per component in a few rounds, and each round
    costs joins on the links alone.
    """
    current = scratch.write(
        links.filter("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(), "links-0")
    state, step = None, 0
    while True:
        new_state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                                ).first()
        if new_state == state:
            return current.withColumnRenamed("other", "component")
        state = new_state
        both = current.unionByName(_pairs(current, "other", "node"))
        large = _pairs(_hang(both).filter("other > node"), "other", "lowest").distinct()
        small = _hang(large)
        following = (_pairs(small, "other", "lowest").unionByName(_pairs(small, "node", "lowest"))
                     .filter("node <> other").distinct())
        step += 1
        current = scratch.write(following, f"links-{step}")
        scratch.drop(f"links-{step - 1}")
