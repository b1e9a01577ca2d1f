"""Validation of the order table against its documented key, value and date range constraints."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from ordermill.functions.text import is_non_empty
from ordermill.operators.profitability import VOUCHER_STATUSES
from ordermill.operators.staging import PLATFORM_ALIASES
from ordermill.schema import (
    COUNTRY,
    DATE,
    HISTORICAL,
    ORDER,
    PARENT_ORDER,
    PLATFORM,
    RECENT,
    SOURCE,
    STATUS,
    USER,
)

# The documented date range (inclusive) of each feed.
FEED_PERIODS = {
    HISTORICAL: (date(2021, 1, 1), date(2023, 6, 30)),
    RECENT: (date(2023, 7, 1), date(2025, 2, 28)),
}


def _line_rules() -> dict[str, tuple[str, Column]]:
    """Map each row-level rule name to the column it checks and its violation condition."""
    date_range_checks = (
        when(col(SOURCE) == source, col(DATE).between(start_date, end_date))
        for source, (start_date, end_date) in FEED_PERIODS.items()
    )
    return {
        "missing_date": (DATE, col(DATE).isNull()),
        "missing_user": (USER, ~is_non_empty(USER)),
        "missing_parent": (PARENT_ORDER, ~is_non_empty(PARENT_ORDER)),
        "status_value": (
            STATUS,
            col(STATUS).isNull() | ~col(STATUS).isin(*VOUCHER_STATUSES),
        ),
        "platform_value": (PLATFORM, ~col(PLATFORM).isin(*PLATFORM_ALIASES)),
        "country_code": (COUNTRY, ~col(COUNTRY).rlike(r"\A[A-Z]{2}\z")),
        "source_value": (SOURCE, ~col(SOURCE).isin(*FEED_PERIODS)),
        "source_period": (DATE, ~coalesce(*date_range_checks)),
    }


def _single_line_checkout_id_mismatches(orders: DataFrame) -> DataFrame:
    """Find single-line checkouts whose id differs from their line's id, without a self-join."""
    return (
        orders.filter(is_non_empty(PARENT_ORDER))
        .groupBy(PARENT_ORDER)
        .agg(count("*").alias("lines"), F.min(ORDER).alias(ORDER))
        .filter((col("lines") == 1) & (col(ORDER) != col(PARENT_ORDER)))
        .select(ORDER, lit("single_line_parent"), PARENT_ORDER)
    )


def violations(orders: DataFrame) -> DataFrame:
    """Return one row per order line and violated rule, with the failing value as a string."""
    violation_structs = (
        when(is_violated, struct(lit(rule_name), col(column).cast("string")))
        for rule_name, (column, is_violated) in _line_rules().items()
    )
    return (
        orders.select(
            ORDER, inline(array(*violation_structs)).alias("rule_name", "failing_value")
        )
        .filter(col("rule_name").isNotNull())
        .union(_single_line_checkout_id_mismatches(orders))
    )
