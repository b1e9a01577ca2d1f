"""The customer table: one row per user with identity, activity, revenue and retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    mode,
    nullif,
    struct,
    substr,
    trunc,
    when,
)

from ordermill.functions.lifecycle import (
    is_refund,
    is_sale,
    lapse_count,
    last_non_null,
    lifecycle_status_columns,
)
from ordermill.functions.money import (
    line_money,
    rounded_mean,
    rounded_ratio,
    rounded_usd,
    total_money,
)
from ordermill.functions.text import descending_key, pack_id_sql, unpack_id
from ordermill.operators.lifecycle import USD_COLUMNS
from ordermill.operators.validation import validate
from ordermill.schema import (
    CITY,
    COUNTRY,
    DATE,
    GROSS,
    ORDER,
    PARENT_ORDER,
    PLATFORM,
    PROMO,
    USER,
)

CUSTOMER_COLUMNS = (
    USER,
    CITY,
    COUNTRY,
    "primary_platform",
    "first_order_date",
    "cohort_month",
    "last_order_date",
    "days_since_last_order",
    "total_orders",
    "total_sessions",
    "first_platform",
    "is_multi_platform",
    "gross_bookings_usd",
    "margin_1_usd",
    "vfm_usd",
    "avg_order_value_usd",
    "promo_usage_rate",
    "total_refunds",
    "refund_rate",
    "total_reactivations",
    "is_active_last_12m",
    "customer_segment",
)

# The order columns that determine the set of customers and their segments.
SEGMENT_INPUTS = (USER, DATE)


def _aggregate_order_history(order_lines: DataFrame) -> DataFrame:
    """Compute all per-user aggregates except the session count in a single shuffle.

    Each map task emits one partial aggregate per user. Even for the largest account, that row grows
    only with the number of platforms and distinct order days, which is bounded by the date range.
    """
    # ``mode`` ignores nulls, so encode a null platform as the empty string, which sorts first.
    encoded_platform = coalesce(concat(lit("+"), PLATFORM), lit(""))
    modal_platform = nullif(mode(encoded_platform, deterministic=True), lit(""))
    # Break ties on date and order id by platform, descending.
    earliest_line = F.min(struct(DATE, ORDER, descending_key(PLATFORM), PLATFORM))
    return order_lines.groupBy(USER).agg(
        last_non_null(CITY)[CITY].alias(CITY),
        last_non_null(COUNTRY)[COUNTRY].alias(COUNTRY),
        substr(modal_platform, lit(2)).alias("primary_platform"),
        earliest_line[PLATFORM].alias("first_platform"),
        (~F.min(PLATFORM).eqNullSafe(F.max(PLATFORM))).alias("is_multi_platform"),
        F.min(DATE).alias("first_order_date"),
        F.max(DATE).alias("last_order_date"),
        lapse_count().alias("total_reactivations"),
        count("*").alias("total_orders"),
        count_if(is_refund()).alias("total_refunds"),
        count_if(is_sale()).alias("sales"),
        count_if(is_sale() & col(PROMO).isNotNull()).alias("promo_sales"),
        count(when(is_sale(), line_money(GROSS)["rest"])).alias("valued_sales"),
        total_money(GROSS, where=is_sale()).alias("sales_gross"),
        *(total_money(amount).alias(name) for name, amount in USD_COLUMNS.items()),
    )


def build_customer_table(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate order lines to one row per non-null user, as of a given day.

    Refunds count as orders and reduce the USD totals; the average order value and the promo rate
    cover sales only. A null platform is treated as a value and can be the first or primary platform.
    """
    packed_ids = {name: expr(pack_id_sql(name)) for name in (USER, PARENT_ORDER)}
    order_lines = orders.filter(col(USER).isNotNull()).withColumns(packed_ids)
    # Aggregate separately so the distinct count shuffles two ids instead of every partial aggregate.
    session_counts = order_lines.groupBy(USER).agg(
        count_distinct(PARENT_ORDER).alias("total_sessions")
    )
    derived_columns = {
        USER: unpack_id(USER),
        "cohort_month": trunc("first_order_date", "month"),
        "avg_order_value_usd": rounded_mean("sales_gross", "valued_sales"),
        "promo_usage_rate": rounded_ratio("promo_sales", "sales", 4),
        "refund_rate": rounded_ratio("total_refunds", "total_orders", 4),
        **{name: rounded_usd(name) for name in USD_COLUMNS},
        **lifecycle_status_columns(as_of),
    }
    customers = _aggregate_order_history(order_lines).join(session_counts, USER)
    return customers.withColumns(derived_columns).select(*CUSTOMER_COLUMNS)


def validate_customers(customers: DataFrame) -> None:
    """Validate that user ids are unique and every customer has a segment."""
    null_segment_check = {"no segment": col("customer_segment").isNull()}
    validate(customers, "master_customer", unique=USER, forbid=null_segment_check)


def segment_shares(customers: DataFrame) -> DataFrame:
    """Return the customer count and percentage per segment, largest first."""
    return (
        customers.groupBy("customer_segment")
        .agg(count("*").alias("customers"))
        .withColumn("everyone", F.sum("customers").over(Window.partitionBy()))
        .withColumn("pct", rounded_ratio("100 * customers", "everyone", 2))
        .drop("everyone")
        .orderBy(desc("customers"), "customer_segment")
    )
