"""Connected components over DataFrame edge lists.

Edges come from groups ("these rows share a key"). A group is linked as a
star to its smallest member, so a group of n nodes yields n - 1 edges rather
than all n^2 pairs; a key held by a third of all rows stays linear.

Components are found by alternating two steps on the edge list. A large step
links each node's larger neighbours to the smallest node it sees; a small step
does the same for its smaller neighbours. Both keep the components, and the
edge list shrinks to one star per component. Chains fold up as fast as dense
groups: the number of rounds grows with the logarithm of the node count, so
there is no cap on rounds. Each round is written to the shared checkpoint
folder, and the round before it is removed. All joins shuffle: edge files are
small for their number of rows, and broadcasts chosen by file size would pile up
in the driver round by round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch


def star_edges(members: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Edges ``(src, dst)`` linking every member of each ``keys`` group to the group's smallest node.

    Rows with a null key form no group.
    """
    m = members.select(F.col(node).alias("node"), *keys).where(F.col("node").isNotNull())
    for k in keys:
        m = m.where(F.col(k).isNotNull())
    hubs = m.groupBy(*keys).agg(F.min("node").alias("hub"))
    return (
        m.join(hubs.hint("merge"), list(keys))
        .where(F.col("node") != F.col("hub"))
        .select(F.col("node").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def _large_step(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("seen"))
    return (
        both.join(least.hint("merge"), "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("high", "seen").alias("low"))
        .distinct()
    )


def _small_step(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("seen"))
    moved = edges.join(least.hint("merge"), "high").where(F.col("low") != F.col("seen"))
    return (
        moved.select(F.col("low").alias("high"), F.col("seen").alias("low"))
        .unionByName(least.select("high", F.col("seen").alias("low")))
        .distinct()
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` in any direction; loops, repeats and
    nulls are allowed and change nothing.
    """
    scratch = Scratch(edges.sparkSession, "components")
    stars = scratch.keep(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct(),
        "stars",
    )
    state = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        stars = scratch.keep(_small_step(_large_step(stars)), "stars")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction). Nodes without edges are their own component; nodes that only
    edges name are included.
    """
    stars = component_stars(edges)
    alone = (
        nodes.select("node")
        .unionByName(stars.select(F.col("component").alias("node")))
        .distinct()
        .join(stars, "node", "left_anti")
    )
    return stars.unionByName(alone.select("node", F.col("node").alias("component")))
