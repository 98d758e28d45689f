"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is one aggregation with a map-side combine and one join whose skewed partitions can be split, so a
component may contain any fraction of the nodes. The edge count never grows, and the edges are written to shared
storage after each of the logarithmically many iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory


def find_connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root id to the smallest id in its component, given edges from an `id` to a smaller `anchor`."""
    edges = scratch.stage(edges.select("id", "anchor").distinct())
    while not _is_star_forest(edges):
        edges = scratch.stage(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("anchor", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one anchor or a root with none."""
    roles_df = edges.selectExpr(
        "stack(2, id, 1, 0, anchor, 0, 1) AS (node, anchors, is_anchor)"
    )
    return (
        roles_df.groupBy("node")
        .agg(F.expr("sum(anchors) + max(is_anchor) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )


def _min_anchor_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("anchor").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its anchor's own smallest anchor, if it has one."""
    joined_df = join_lookup_table(
        edges, _min_anchor_per_node(edges).withColumnRenamed("id", "anchor"), ["anchor"]
    )
    return joined_df.selectExpr("id", "coalesce(lowest, anchor) AS anchor")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other anchors to its smallest anchor."""
    joined_df = join_lookup_table(edges, _min_anchor_per_node(edges), ["id"], "inner")
    return joined_df.selectExpr(
        "if(anchor = lowest, id, anchor) AS id", "lowest AS anchor"
    )
