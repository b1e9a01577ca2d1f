"""Exact ranking within groups, without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, rint, signum

from ordermill.operators.joins import null_safe_join

BUCKETS_PER_LOG_UNIT = 256

# Up to this rank, Spark applies a limit per window group before the shuffle.
RANK_PUSHDOWN_LIMIT = 1000


def _log_bucket(value_col: str) -> Column:
    """Map a value to an order-preserving bucket on a logarithmic scale.

    Each bucket is about 0.4% wide, so values up to a billion span roughly 5,000 buckets.
    """
    return signum(value_col) * rint(BUCKETS_PER_LOG_UNIT * log1p(F.abs(value_col)))


def with_cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to pre-aggregated rows with a ``count`` column.

    ``rows_before`` sums ``count`` over the group's preceding rows and ``group_rows`` over the whole
    group. ``bucket`` must split the sort order into a bounded number of contiguous ranges. Running
    totals are computed within each bucket and across the bucket totals, then added together.
    """
    bucketed = counts.withColumn("_band", bucket)
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum("count").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_before = col("_offset") + F.sum("count").over(bucket_window) - col("count")
    return (
        null_safe_join(bucketed, bucket_offsets, [*group_cols, "_band"], "inner")
        .withColumn("rows_before", rows_before)
        .drop("_band", "_offset")
    )


def compute_value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``count``, ``rows_before`` and ``group_rows`` per group and distinct numeric value."""
    counts = df.groupBy(*group_cols, value_col).count()
    return with_cumulative_counts(
        counts, group_cols, [value_col], _log_bucket(value_col)
    )
