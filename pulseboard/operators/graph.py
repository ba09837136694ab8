"""Connected components of an undirected graph given as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014) rewires edges until every node points straight at the
smallest node of its component. It needs O(log n) rounds rather than the
graph's diameter, and every step is a group-by or an equi-join, so a hub
node (a device id shared by many users) is reduced map-side by the
``min`` aggregates and split by adaptive skew-join handling in the joins.

Edges are kept oriented as (a, b) with a > b. Each round's edges are
checkpointed to the session's shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be recomputed from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct (a, b) with a > b, self-loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    n = _both_ways(e)
    m = n.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m")
    )
    # Duplicate edges are removed by the small-star step that follows.
    return n.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(e).where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (
        smaller.join(m, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    )
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge links a leaf to a root: no node is both a parent
    and a child, and no child has two parents. Each star is then a whole
    component and its root, the smaller end of every edge, is its smallest
    node, so the rounds can stop. One aggregation over the nodes decides."""
    roles = e.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        e.select(F.col("b").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p"))
    bad = per_node.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns src, dst; string labels).

    Returns (node, component, size): component is the smallest node label
    of the component, size its number of nodes.
    """
    checkpoint_dir(edges.sparkSession)
    e = _oriented(edges).checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    members = e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("node", "component", "size")
