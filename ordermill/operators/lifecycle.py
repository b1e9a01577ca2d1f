"""Customer lifecycle operators that classify orders and users by order history.

One reseller can account for a third of all order lines, so no window here runs over a customer's
*lines*. Lines are first aggregated by day or year, which bounds the size of each window partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lag, lit, struct, when, year

from ordermill.functions.lifecycle import (
    LAPSE_DAYS,
    order_type,
    lifecycle_status_columns,
)
from ordermill.operators.joins import null_safe_join
from ordermill.schema import DATE, GROSS, MARGIN, ORDER, FX_RATE, USER, VFM

USD_COLUMNS = {"gross_bookings_usd": GROSS, "margin_1_usd": MARGIN, "vfm_usd": VFM}


def customer_lines(orders: DataFrame, before: date | None = None) -> DataFrame:
    """Return the lines that have a user and a date, optionally only those earlier than ``before``."""
    date_filter = col(DATE).isNotNull() if before is None else col(DATE) < lit(before)
    return orders.filter(col(USER).isNotNull() & date_filter)


def user_period_window(period: str = DATE) -> WindowSpec:
    """Return a per-user window ordered by ``period``. Use only with one row per user and period."""
    return Window.partitionBy(USER).orderBy(period)


def ends_a_lapse() -> Column:
    """Return whether a span (``first_day`` to ``last_day``) starts after its user has lapsed.

    Two dates in one calendar year are never more than 365 days apart. A span within a year
    therefore cannot contain a lapse, and span boundaries are enough to detect every lapse.
    """
    preceding_spans = user_period_window("first_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return datediff("first_day", F.max("last_day").over(preceding_spans)) > LAPSE_DAYS


def aggregate_yearly_spans(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``first_day``, ``last_day`` and ``aggregates`` per user and calendar year."""
    return orders.groupBy(USER, year(DATE).alias("year")).agg(
        F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), *aggregates
    )


def segment_users_from_spans(spans: DataFrame, as_of: date) -> DataFrame:
    """Derive each user's lifecycle dates, reactivations and segment from :func:`aggregate_yearly_spans`."""
    return (
        spans.withColumn("ends_a_lapse", ends_a_lapse())
        .groupBy(USER)
        .agg(
            F.min("first_day").alias("first_order_date"),
            F.max("last_day").alias("last_order_date"),
            count_if("ends_a_lapse").alias("total_reactivations"),
        )
        .withColumns(lifecycle_status_columns(as_of))
    )


def get_first_daily_orders(orders: DataFrame) -> DataFrame:
    """Return the lowest order id per user and day, with nulls sorting first."""
    return orders.groupBy(USER, DATE).agg(F.min(struct(ORDER))[ORDER].alias(ORDER))


def with_previous_date(orders: DataFrame, first_daily_orders: DataFrame) -> DataFrame:
    """Add ``prev_order_date`` to orders with unique ids, given each user's first order per day.

    Only the first order of a day has its predecessor on an earlier date; all others use their own
    date. The lagged dates are joined back on order id, which is not affected by customer skew.
    """
    previous_dates = first_daily_orders.select(
        ORDER,
        lit(True).alias("opens_day"),
        lag(DATE).over(user_period_window()).alias("earlier_day"),
    )
    prev_order_date = when(col("opens_day"), col("earlier_day")).otherwise(col(DATE))
    return null_safe_join(orders, previous_dates, [ORDER], "left").select(
        *orders.columns, prev_order_date.alias("prev_order_date")
    )


def with_usd(orders: DataFrame) -> DataFrame:
    """Add each line's gross, margin and merchant share in USD, unrounded."""
    return orders.withColumns(
        {name: col(amount) * col(FX_RATE) for name, amount in USD_COLUMNS.items()}
    )


def label_orders(orders: DataFrame) -> DataFrame:
    """Return each line with its USD amounts, days since the user's previous order and order type."""
    lines = with_usd(orders).select(ORDER, USER, DATE, *USD_COLUMNS)
    return with_previous_date(lines, get_first_daily_orders(orders)).withColumns(
        {
            "days_since_prev_order": datediff(DATE, "prev_order_date").cast("long"),
            "order_type": order_type(DATE, "prev_order_date"),
        }
    )
