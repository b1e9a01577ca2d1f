"""Deterministic stratified sampling of customers for manual checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, shiftright, when, xxhash64

from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_cumulative_counts
from ordermill.schema import ORDER, USER

SAMPLING_INTERVAL = 100
MAX_OCCASIONAL_ORDERS = 10

_BUCKET_BITS = 14


def sample_customers(
    orders: DataFrame, seed: int, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample exactly one in ``interval`` customers from each order-count stratum, rounded up.

    Customers are ranked by a hash of the seed and their id, and the lowest hashes are selected.
    This gives each customer an equal probability, independent of row order and partitioning.
    """
    line_count = count("*")
    stratum = (
        when(line_count == 1, "single")
        .when(line_count <= MAX_OCCASIONAL_ORDERS, "occasional")
        .otherwise("frequent")
    )
    users = (
        orders.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(stratum.alias("stratum"), line_count.alias("total_orders"))
        .withColumns({"lot": xxhash64(lit(seed).cast("long"), USER), "count": lit(1)})
    )
    bucket = shiftright("lot", 64 - _BUCKET_BITS)
    return (
        with_cumulative_counts(users, ["stratum"], ["lot", USER], bucket)
        .filter(col("rows_before") * interval < col("group_rows"))
        .select(
            USER, "stratum", "total_orders", col("group_rows").alias("stratum_size")
        )
    )


def get_customer_order_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all order lines of the given customers."""
    return lookup_join(
        orders, customers.select(USER), [USER], spread_by=[ORDER], how="left_semi"
    )
