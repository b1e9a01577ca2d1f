"""SCD Type 2 history for attributes whose latest value is all that the main tables store."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    unix_seconds,
    when,
)

from ordermill.functions.lifecycle import last_non_null
from ordermill.functions.text import is_non_empty
from ordermill.operators.calendar import SECONDS_PER_HOUR
from ordermill.operators.lifecycle import customer_lines, user_period_window
from ordermill.operators.merges import filter_keyed_updates
from ordermill.schema import CHANGED_AT, COUNTRY, DATE, DELIVERY_ID, ORDER, STATUS, USER


def _matches_previous_row(
    current_col: str, previous_col: str, window: WindowSpec
) -> Column:
    """True if a previous row exists and its ``previous_col`` equals ``current_col`` (null-safe)."""
    return (row_number().over(window) > 1) & lag(previous_col).over(window).eqNullSafe(
        col(current_col)
    )


def country_periods(orders: DataFrame) -> DataFrame:
    """Build the validity periods of each customer's country from their order days."""
    return (
        customer_lines(orders)
        .filter(is_non_empty(COUNTRY))
        .groupBy(USER, DATE)
        .agg(last_non_null(COUNTRY)[COUNTRY].alias(COUNTRY))
        .withColumns(
            {
                "stays": _matches_previous_row(COUNTRY, COUNTRY, user_period_window()),
                "day_no": row_number().over(user_period_window()),
                "end_no": count("*").over(Window.partitionBy(USER)) + 1,
            }
        )
        .filter(~col("stays"))
        .select(
            USER,
            row_number().over(user_period_window()).alias("version"),
            COUNTRY,
            col(DATE).alias("valid_from"),
            lead(DATE).over(user_period_window()).alias("valid_to"),
            (
                coalesce(lead("day_no").over(user_period_window()), "end_no")
                - col("day_no")
            ).alias("order_days"),
        )
    )


def build_status_events(updates: DataFrame) -> DataFrame:
    """Deduplicate updates to one status per order and change time, keeping the latest delivery."""
    return (
        filter_keyed_updates(updates)
        .groupBy(ORDER, CHANGED_AT)
        .agg(
            F.max(DELIVERY_ID).alias(DELIVERY_ID),
            max_by(STATUS, DELIVERY_ID).alias(STATUS),
        )
    )


def build_status_periods(status_events: DataFrame) -> DataFrame:
    """Build each order's status validity periods from the output of :func:`build_status_events`.

    The number of events per order is unbounded, so they are never sorted in one window partition.
    Runs of the same status are found within hourly buckets, then linked via one summary per hour.
    """
    within_hour_window = Window.partitionBy(ORDER, "hour").orderBy(CHANGED_AT)
    status_runs = (
        status_events.withColumn(
            "hour", floor(unix_seconds(CHANGED_AT) / SECONDS_PER_HOUR)
        )
        .withColumn(
            "repeats", _matches_previous_row(STATUS, STATUS, within_hour_window)
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "run_no": row_number().over(within_hour_window),
                "next_run": lead(CHANGED_AT).over(within_hour_window),
            }
        )
    )
    across_hours_window = Window.partitionBy(ORDER).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(ORDER)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A bucket's first run starts no new period if it continues the previous bucket's final status.
    is_continuation = col("carries_on")
    first_period_start = when(is_continuation, col("second_run")).otherwise(
        col("first_run")
    )
    cumulative_periods = F.sum(col("runs") - is_continuation.cast("int")).over(
        across_hours_window
    )
    hourly_summaries = (
        status_runs.groupBy(ORDER, "hour")
        .agg(
            count("*").alias("runs"),
            F.min(CHANGED_AT).alias("first_run"),
            F.min("next_run").alias("second_run"),
            min_by(STATUS, CHANGED_AT).alias("first_status"),
            max_by(STATUS, CHANGED_AT).alias("final_status"),
        )
        .withColumn(
            "carries_on",
            _matches_previous_row("first_status", "final_status", across_hours_window),
        )
        .select(
            ORDER,
            "hour",
            is_continuation,
            (cumulative_periods - col("runs")).alias("base"),
            F.min(first_period_start).over(later_hours_window).alias("next_opening"),
        )
    )
    valid_to = coalesce("next_run", "next_opening")
    return (
        status_runs.join(hourly_summaries, [ORDER, "hour"])
        .filter((col("run_no") > 1) | ~is_continuation)
        .select(
            ORDER,
            (col("base") + col("run_no")).cast("int").alias("version"),
            STATUS,
            col(CHANGED_AT).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
