"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.sources.scratch import Materializer


def connected_components(pairs_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with two node columns. Each iteration reconnects a node's other smaller neighbours
    to its smallest neighbour and applies pointer jumping, which halves long paths. Only aggregations and equi-joins
    are used, so Spark can handle high-degree nodes with partial aggregation and skew join splitting. Each iteration
    is materialized to truncate lineage.
    """
    edges_df = materializer(
        _orient_edges(
            pairs_df, *(pairs_df[name] for name in pairs_df.columns), F.lit(True)
        )
    )
    while not edges_df.filter("is_new").isEmpty():
        parents_df = materializer(
            edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("smallest")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("smallest"))
        has_changed = ~is_parent_edge | F.col("above").isNotNull()
        edges_df = materializer(
            _orient_edges(joined_df, new_src, F.coalesce("above", "root"), has_changed)
        )
    return edges_df.select("node", "root")


def _orient_edges(df: DataFrame, src: Column, dst: Column, is_new: Column) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate them.

    An edge is marked as new only if all of its duplicates are new.
    """
    edges_df = df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
        is_new.alias("is_new"),
    )
    return edges_df.groupBy("node", "root").agg(F.bool_and("is_new").alias("is_new"))
