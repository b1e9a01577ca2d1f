"""Approximate aggregations using fixed-size sketches that merge across tasks and periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    months_between,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    xxhash64,
)

from ordermill.functions.lifecycle import is_sale, order_month
from ordermill.operators.lifecycle import customer_lines
from ordermill.schema import CITY, COUNTRY, DATE, GROSS, PLATFORM, PROMO, FX_RATE, USER

# 2^14 registers or retained hashes give a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

FREQUENT_COLUMNS = (USER, PROMO, CITY)
# With this many counters the count error is under 0.05% of the rows. A 0.375% threshold then keeps
# every value with a frequency of 0.5% or more and none below 0.25%, so at most 400 values qualify.
FREQUENT_COUNTERS = 6000
MIN_FREQUENT_SHARE = 0.00375
MAX_FREQUENT_VALUES = 400
MERGE_PARTITIONS = 512


def _user_hash() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid customer ids here.
    return xxhash64(USER)


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of customers per country and month."""
    return (
        customer_lines(orders)
        .groupBy(COUNTRY, order_month())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("customers"),
        )
    )


def estimate_customer_counts(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_monthly_customer_sketches` to orders and customers at four levels."""
    levels_expr = f"""stack(4,
        'country_month', order_month, {COUNTRY},
        'country_year', trunc(order_month, 'year'), {COUNTRY},
        'year', trunc(order_month, 'year'), NULL,
        'total', NULL, NULL) AS (level, period_start, {COUNTRY})"""
    return (
        sketches.selectExpr(levels_expr, "orders", "customers")
        .groupBy("level", "period_start", COUNTRY)
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def build_quarterly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per quarter; unlike HyperLogLog, it can be intersected."""
    return (
        customer_lines(orders)
        .groupBy(trunc(DATE, "quarter").alias("quarter"))
        .agg(theta_sketch_agg(_user_hash(), SKETCH_BITS).alias("customers"))
    )


def estimate_quarter_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the customer overlap between each pair of quarters from the quarterly sketches."""
    last_quarter = sketches.agg(F.max("quarter")).scalar()
    horizon = (months_between(last_quarter, "quarter") / 3).cast("int")
    pairs = (
        sketches.select(
            col("quarter").alias("earlier_quarter"), horizon.alias("horizon")
        )
        .filter(col("horizon") > 0)
        .withColumn("quarters_apart", explode(sequence(lit(1), "horizon")))
        .withColumn(
            "later_quarter", add_months("earlier_quarter", 3 * col("quarters_apart"))
        )
    )
    for side in ("later", "earlier"):
        renamed = sketches.withColumnsRenamed(
            {"quarter": f"{side}_quarter", "customers": side}
        )
        pairs = pairs.join(renamed, f"{side}_quarter")
    return pairs.select(
        "earlier_quarter",
        "later_quarter",
        "quarters_apart",
        theta_sketch_estimate("earlier").alias("approx_earlier_customers"),
        theta_sketch_estimate(theta_intersection("earlier", "later")).alias(
            "approx_shared_customers"
        ),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of USD sale values per country and platform."""
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.withColumn("value", col(GROSS) * col(FX_RATE))
        .filter(is_sale() & col("value").isNotNull())
        .groupBy(COUNTRY, PLATFORM)
        .agg(
            count("*").alias("orders"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_values(orders: DataFrame) -> DataFrame:
    """Find the users, promo codes and cities on about 0.5% of the lines or more, in a single scan.

    Partial sketches are merged in two stages, so no single task has to read all of them.
    """
    partial_sketch = expr(f"approx_top_k_accumulate(value, {FREQUENT_COUNTERS})")
    merged_sketch = expr(f"approx_top_k_combine(summary, {FREQUENT_COUNTERS})")
    top_k = expr(f"approx_top_k_estimate(summary, {MAX_FREQUENT_VALUES})")
    return (
        orders.unpivot([], list(FREQUENT_COLUMNS), "column_name", "value")
        .filter(col("value").isNotNull())
        .withColumn("branch", spark_partition_id() % MERGE_PARTITIONS)
        .groupBy("column_name", "branch")
        .agg(count("*").alias("rows"), partial_sketch.alias("summary"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("non_null_rows"), merged_sketch.alias("summary"))
        .select("*", inline(top_k).alias("frequent_value", "approx_orders"))
        .filter(col("approx_orders") >= MIN_FREQUENT_SHARE * col("non_null_rows"))
        .select("column_name", "frequent_value", "non_null_rows", "approx_orders")
    )
