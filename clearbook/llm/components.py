"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from clearbook.llm.frames import lookup, store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to a node with a smaller id.

    `edge_list` has two id columns, and each component is labelled with its smallest id. In each
    iteration, a node takes its smallest neighbour as parent, its parent edge is shortcut to the
    grandparent, and all other edges are rewired to the parents of their endpoints. The edge count
    never grows, a long chain converges in O(log n) iterations, and a node's edges are never
    collected in a single task. Each iteration is materialized to the shared directory.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    ).filter("node > other")
    while True:
        parents = lookup(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("above", "other")
        updated_edges = with_parents.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        updated_edges = store(updated_edges, "edges")
        if updated_edges.filter("moved").isEmpty():
            return parents.toDF("node", "component")
        edges = updated_edges.filter("node > other").drop("moved")
