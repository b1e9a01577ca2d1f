"""Column expressions for order types and customer lifecycle segments."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    datediff,
    expr,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    when,
    zip_with,
)

from ordermill.schema import DATE, ORDER, PARENT_ORDER, REFUNDED, STATUS

LAPSE_DAYS = 365
NEW_CUSTOMER_DAYS = 90
SEGMENTS = ("new", "regular", "reactivated", "churned")


def is_refund() -> Column:
    return col(STATUS) == REFUNDED


def is_sale() -> Column:
    """True for any status except 'refunded'. A null status is neither a sale nor a refund."""
    return col(STATUS) != REFUNDED


def order_month() -> Column:
    return trunc(DATE, "month").alias("order_month")


def checkout_id() -> Column:
    """Return the parent order id, falling back to the order id if the parent is null or empty."""
    return (
        when(col(PARENT_ORDER) != "", col(PARENT_ORDER))
        .otherwise(col(ORDER))
        .alias("checkout_id")
    )


def order_type_sql(order_date: str, previous_date: str) -> str:
    return f"""CASE WHEN {previous_date} IS NULL THEN 'activation'
                    WHEN datediff({order_date}, {previous_date}) > {LAPSE_DAYS} THEN 'reactivation'
                    ELSE 'retained' END"""


def order_type(order_date: str, previous_date: str) -> Column:
    """Return 'activation' with no previous date, 'reactivation' after a lapse, else 'retained'."""
    return expr(order_type_sql(order_date, previous_date))


def segment(
    first_order_date: Column,
    last_order_date: Column,
    has_reactivated: Column,
    as_of: Column,
) -> Column:
    """Return a customer's lifecycle segment on ``as_of``; customers without dates are 'regular'."""
    return (
        when(datediff(as_of, last_order_date) > LAPSE_DAYS, "churned")
        .when(datediff(as_of, first_order_date) <= NEW_CUSTOMER_DAYS, "new")
        .when(has_reactivated, "reactivated")
        .otherwise("regular")
    )


def lifecycle_status_columns(as_of: date) -> dict[str, Column]:
    """Return the customer columns that depend on ``as_of`` and change even without new orders."""
    as_of_date = lit(as_of)
    last_order_date = col("last_order_date")
    days_since_last_order = datediff(as_of_date, last_order_date).cast("long")
    return {
        "days_since_last_order": days_since_last_order,
        "is_active_last_12m": days_since_last_order <= LAPSE_DAYS,
        "customer_segment": segment(
            col("first_order_date"),
            last_order_date,
            col("total_reactivations") > 0,
            as_of_date,
        ),
    }


def lapse_count() -> Column:
    """Aggregate: count the gaps between consecutive order dates that exceed ``LAPSE_DAYS``."""
    order_dates = sort_array(collect_set(DATE))
    gaps = zip_with(
        order_dates, array_prepend(order_dates, lit(None).cast("date")), datediff
    )
    return size(F.filter(gaps, lambda gap: gap > LAPSE_DAYS)).cast("long")


def first_line(*columns: str) -> Column:
    """Aggregate: date, order id and ``columns`` of the earliest line; null dates sort first.

    The struct includes its sort key, so partial aggregates can be merged with another ``min``.
    """
    return F.min(struct(DATE, ORDER, *columns))


def last_non_null(column: str) -> Column:
    """Aggregate: date, order id and ``column`` of the latest line where ``column`` is not null."""
    return F.max(when(col(column).isNotNull(), struct(DATE, ORDER, column)))
