"""Approximate aggregation jobs with documented error bounds, and the audit sampling job."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import sampling, sketches
from ordermill.plans import SEED
from ordermill.sources.inputs import read_order_lines
from ordermill.sources.tables import Warehouse


def approx_customer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per country and month, and estimate distinct counts at four levels.

    The levels are country and month, country and year, year, and grand total. Order counts are
    exact; customer counts are distinct at every level, with a standard error under 1%.
    """
    monthly_sketches = sketches.build_monthly_customer_sketches(
        read_order_lines(spark, data_dir)
    )
    table = Warehouse(spark, output_dir).table("customer_sketches_monthly")
    return sketches.estimate_customer_counts(table.replace(monthly_sketches))


def approx_quarter_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per quarter, and estimate the customer overlap between quarters.

    Returns one row per pair of quarters that have order lines, with the earlier quarter first.
    """
    quarterly_sketches = sketches.build_quarterly_customer_sketches(
        read_order_lines(spark, data_dir)
    )
    table = Warehouse(spark, output_dir).table("customer_sketches_quarterly")
    return sketches.estimate_quarter_overlap(table.replace(quarterly_sketches))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country and platform.

    Only sales are included, in USD. Each estimate's rank error is at most 0.1% of its group size.
    """
    return sketches.estimate_order_value_quantiles(read_order_lines(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts, promo codes and cities (heavy hitters) in the orders.

    Returns every value found in at least 0.5% of a column's populated rows, and none below 0.25%.
    """
    return sketches.find_frequent_values(read_order_lines(spark, data_dir))


def audit_customer_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a 1% stratified sample of customers, along with all their order lines.

    The strata are customers with one line, two to ten lines, and more than ten. The sample is
    deterministic for a given ``seed``.
    """
    orders = read_order_lines(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    sample = warehouse.table("audit_customers").replace(
        sampling.sample_customers(orders, seed)
    )
    warehouse.table("audit_order_lines").replace(
        sampling.get_customer_order_lines(orders, sample)
    )
    return sample
