"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from ridemix.llm.staging import stage
from ridemix.operators.joins import LookupTable


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the smallest id in its component.

    That root id is the ``component_id`` and has no row of its own. Each step is a min aggregation
    and a join, so a node's neighbours are never collected in a single task. The number of steps is
    logarithmic in the length of the longest path.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("child"),
        least(*pairs_df.columns).alias("parent"),
    ).filter("child != parent")
    while True:
        edges_df = stage(edges_df.distinct(), "edges")
        adj_df = edges_df.selectExpr(
            "stack(2, child, parent, parent, child) AS (node, neighbour)"
        )
        nodes_df = adj_df.groupBy("node").agg(
            F.min("neighbour").alias("least"), count("*").alias("degree")
        )
        # Converged once the graph is a star forest: any node with a smaller neighbour has degree 1.
        internal_nodes = LookupTable(
            nodes_df.filter("least < node AND degree > 1").selectExpr(
                "node AS parent", "least"
            ),
            ["parent"],
            count=count("*"),
        )
        if not internal_nodes.figures["count"]:
            return edges_df.toDF("doc_id", "component_id")
        large_star_df = internal_nodes.join(edges_df, "left").selectExpr(
            "child", "coalesce(least, parent) AS parent"
        )
        min_parents = LookupTable(
            large_star_df.groupBy("child").agg(F.min("parent").alias("least")),
            ["child"],
        )
        edges_df = min_parents.join(large_star_df).selectExpr(
            "if(parent = least, child, parent) AS child", "least AS parent"
        )
