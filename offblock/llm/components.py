"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is a min
aggregation and a join, so no task collects a node's neighbours and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from offblock.llm.frames import with_first_occurrence
from offblock.operators.keyed import attach
from offblock.runtime import materialize_as_table


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_member)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_member").alias("is_member"), count("*").alias("n")
    )
    return degrees.filter("is_member AND n > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has ``node`` and ``other`` columns. Roots get no row of their own in the result.
    """
    orient_exprs = "greatest(node, other) AS node", "least(node, other) AS root"
    edges = materialize_as_table(
        input_edges.filter("node != other").selectExpr(*orient_exprs).distinct()
    )
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("below")
        )
        large_star_edges = attach(edges, min_neighbours, ["root"]).selectExpr(
            "node", "coalesce(below, root) AS root"
        )
        small_star_exprs = "if(root = earliest, node, root) AS node", "earliest AS root"
        edges = materialize_as_table(
            with_first_occurrence(large_star_edges, ["node"], "root")
            .selectExpr(*small_star_exprs)
            .distinct()
        )
    return edges


def map_to_roots(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with the root of its connected component."""
    joined_df = attach(df, components.withColumnRenamed("node", column), [column])
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")
