"""Distributed connected components over a document graph, without collecting edges to a single node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.frames import stage
from campaignmart.operators.joins import lookup_join, salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected `doc_id` to `component_id`, the smallest ID in its component. That root ID has no row.

    Each edge points from `doc_id` to a smaller `other_id`. Alternating large-star and small-star steps (Kiveris et al.,
    2014) reduce each component to a star. The edge count never grows, and a path of n nodes takes about log n rounds.
    """
    edges_df = stage(edges_df.select("doc_id", "other_id"))
    while not _is_star_forest(edges_df):
        min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed(
            "doc_id", "other_id"
        )
        large_star_df = salted_join(edges_df, min_neighbours_df, ["other_id"], "doc_id")
        large_star_df = stage(
            large_star_df.selectExpr(
                "doc_id", "coalesce(smallest, other_id) AS other_id"
            )
        )
        joined_df = lookup_join(
            large_star_df, _min_neighbours(large_star_df), ["doc_id"], "inner"
        )
        small_star_df = joined_df.selectExpr(
            "if(other_id = smallest, doc_id, other_id) AS doc_id",
            "smallest AS other_id",
        )
        edges_df = stage(small_star_df.distinct())
    return edges_df.withColumnRenamed("other_id", "component_id")


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a `component_id` column, defaulting to the row's `doc_id` if it has no match in `components_df`."""
    return df.join(components_df, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("doc_id").agg(F.min("other_id").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has no other edges."""
    nodes_df = edges_df.selectExpr(
        "stack(2, doc_id, true, other_id, false) AS (doc_id, points)"
    )
    return (
        nodes_df.groupBy("doc_id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
