"""Identity resolution for customers who appear under multiple user ids."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lower, struct

from ordermill.functions.lifecycle import SEGMENTS
from ordermill.functions.text import is_non_empty
from ordermill.operators.joins import lookup_join, salted_join, with_group_aggregate
from ordermill.operators.lifecycle import (
    segment_users_from_spans,
    aggregate_yearly_spans,
)
from ordermill.schema import PARENT_ORDER, USER
from ordermill.sources.workspace import checkpoint_rows, spill_to_parquet

CANONICAL_USER = "canonical_user_uuid"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return salted_join(edges, min_neighbours, ["low"], ["high"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return with_group_aggregate(
        edges, "high", F.min("low").alias("least"), ["low"]
    ).selectExpr("if(low = least, high, low) AS high", "least AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(other < node)").alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` has the columns ``high`` and ``low``, with ``high`` > ``low``. Star contraction
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) roughly halves every
    path per iteration and never adds edges. It runs to convergence, with no iteration limit.
    """
    # A checkpoint would keep Spark's size estimate, which every self-join squares: after a dozen
    # iterations, computing it takes longer than the joins. Parquet resets it to the actual size.
    edges = spill_to_parquet(edges.distinct())
    while not _has_converged(edges):
        edges = spill_to_parquet(
            _small_star(spill_to_parquet(_large_star(edges))).distinct()
        )
    return edges.selectExpr("high AS node", "low AS root")


def build_identity_clusters(standardised_orders: DataFrame) -> DataFrame:
    """Map each user id to its cluster's canonical (minimum) id and size.

    Ids are linked if they differ only in case or share a checkout. Only checkouts with multiple
    users enter the graph, so it scales with the number of aliases rather than orders.
    """
    user_lines = standardised_orders.filter(is_non_empty(USER)).select(
        USER, PARENT_ORDER, lower(USER).alias("node")
    )
    checkout_lines = user_lines.filter(is_non_empty(PARENT_ORDER))
    shared_checkouts = checkpoint_rows(
        checkout_lines.groupBy(PARENT_ORDER)
        .agg(F.min("node").alias("low"), F.max("node").alias("top"))
        .filter("low < top")
        .drop("top")
    )
    edges = lookup_join(
        checkout_lines, shared_checkouts, [PARENT_ORDER], ["node"], "inner"
    ).filter("node > low")
    cluster_members = checkpoint_rows(
        user_lines.select(USER)
        .distinct()
        .withColumn("node", lower(USER))
        .join(
            connected_components(edges.selectExpr("node AS high", "low")),
            "node",
            "left",
        )
        .select(USER, coalesce("root", "node").alias("root"))
    )
    cluster_agg = struct(
        F.min(USER).alias(CANONICAL_USER), count("*").alias("cluster_size")
    )
    return with_group_aggregate(
        cluster_members, "root", cluster_agg.alias("cluster"), spread_by=[USER]
    ).select(USER, "cluster.*")


def compare_merged_identity_segments(
    orders: DataFrame, clusters: DataFrame, as_of: date
) -> DataFrame:
    """Count customers per segment before and after merging each identity cluster's orders."""
    user_spans = checkpoint_rows(
        aggregate_yearly_spans(orders.filter(is_non_empty(USER)))
    )
    merged_spans = (
        user_spans.join(clusters, USER)
        .groupBy(col(CANONICAL_USER).alias(USER), "year")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )

    def count_by_segment(spans: DataFrame, count_col: str) -> DataFrame:
        counts = (
            count_if(col("customer_segment") == segment).alias(segment)
            for segment in SEGMENTS
        )
        totals = segment_users_from_spans(spans, as_of).agg(*counts)
        return totals.unpivot([], list(SEGMENTS), "customer_segment", count_col)

    return count_by_segment(user_spans, "customers_by_id").join(
        count_by_segment(merged_spans, "customers_merged"), "customer_segment"
    )
