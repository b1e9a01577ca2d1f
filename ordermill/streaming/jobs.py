"""Entry points for the streaming jobs. Each reads a data directory and returns its output table.

By default a job processes the available input in about ``batches`` micro-batches and stops. When
rerun with the same ``output_dir``, it resumes from its checkpoint and reads only new files. If
``every`` is set, such as '1 minute', it keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.inputs import read_cities, read_order_lines
from ordermill.sources.tables import Warehouse
from ordermill.streaming.customers import CustomerActivity, OrderLabels
from ordermill.streaming.metrics import DailyBookings, LoadQuality
from ordermill.streaming.orders import (
    ChangeLog,
    CleanOrders,
    CurrentOrders,
    QuickRefunds,
)
from ordermill.streaming.sources import DEFAULT_BATCHES


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Clean feed rows as they arrive, and quarantine those without an id or a date.

    Rows are cast and standardised as in the batch pipeline. Countries are filled only from the city
    lookup table and duplicates are kept, so each row is processed independently.
    """
    job = CleanOrders(Warehouse(spark, output_dir), read_cities(spark, data_dir))
    return job.run(data_dir, batches, every)


def stream_drop_replays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate replayed deliveries so that each order change is emitted exactly once.

    The deduplication key is the change timestamp plus all order columns. Replays are detected
    however late they arrive.
    """
    return ChangeLog(Warehouse(spark, output_dir)).run(data_dir, batches, every)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Upsert the current state of each changed order.

    Returns one row per order with its latest version, first change timestamp and delivery count.
    """
    return CurrentOrders(Warehouse(spark, output_dir)).run(data_dir, batches, every)


def stream_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily bookings per country, correcting the totals as orders change.

    Each order is counted once, using its latest version. A new version retracts the previous
    version's contribution, even if that was to a different day.
    """
    return DailyBookings(Warehouse(spark, output_dir)).run(data_dir, batches, every)


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's recent activity and latest platform.

    Returns one row per user, aggregated over all their updates: first and last order date, and
    distinct counts of orders, checkouts and refunded orders. Replays do not affect the counts.
    """
    return CustomerActivity(Warehouse(spark, output_dir)).run(data_dir, batches, every)


def stream_order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Label incoming orders against stored history, relabelling when earlier orders arrive late.

    Returns one row per order that is not in the stored table, using the user and date of its
    earliest version.
    """
    stored_orders_df = read_order_lines(spark, data_dir, with_loads=False)
    return OrderLabels(Warehouse(spark, output_dir), stored_orders_df).run(
        data_dir, batches, every
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Validate the monetary amounts and keys of each hourly load, and count late updates.

    Returns one row per UTC load hour. An update is late if it was loaded over 24 hours after its
    change timestamp. An hour passes if no update is missing a key or violates a rule.
    """
    return LoadQuality(Warehouse(spark, output_dir)).run(data_dir, batches, every)


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Detect quick refunds by matching each refund to the open voucher that it reverses.

    Returns one row per pair of open and refund events that belong to the same order and are at
    most 14 days apart, regardless of arrival order.
    """
    return QuickRefunds(Warehouse(spark, output_dir)).run(data_dir, batches, every)
