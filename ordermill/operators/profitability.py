"""Bookings and margin breakdowns by market, customer, promotion, basket and voucher."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from ordermill.functions.lifecycle import (
    checkout_id,
    first_line,
    is_refund,
    last_non_null,
    order_month,
    order_type,
)
from ordermill.functions.money import (
    line_money,
    coalesce_zero,
    rounded_usd,
    sum_money,
    total_money,
    usd,
)
from ordermill.operators.joins import null_safe_join
from ordermill.operators.lifecycle import (
    USD_COLUMNS,
    customer_lines,
    user_period_window,
    aggregate_yearly_spans,
)
from ordermill.operators.ranking import RANK_PUSHDOWN_LIMIT, compute_value_positions
from ordermill.schema import (
    COUNTRY,
    DATE,
    DISCOUNT,
    GROSS,
    MARGIN,
    PLATFORM,
    PROMO,
    STATUS,
    USER,
)

CUBE_DIMENSIONS = ("order_year", COUNTRY, PLATFORM)
TOP_CUSTOMERS = 10
COUNTRY_SALTS = 256
VOUCHER_STATUSES = ("redeemed", "unredeemed", "refunded", "expired")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping set, nulling rolled-up dimensions and flagging them in ``totalled``.

    Unlike ``cube``, this preserves the partitioning of its input.
    """
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dimensions = {
        name: when(bit_get("totalled", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("totalled", grouping_ids).withColumns(masked_dimensions)


def profitability_cube(orders: DataFrame) -> DataFrame:
    """Compute orders, exact distinct customers and USD totals for every grouping set."""
    lines = orders.withColumn("order_year", year(DATE))
    group_keys = ["totalled", *CUBE_DIMENSIONS]
    cells = lines.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("orders"),
        *(total_money(amount).alias(name) for name, amount in USD_COLUMNS.items()),
    )
    totals = (
        _expand_grouping_sets(cells)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("orders"),
            *(usd(sum_money(name)).alias(name) for name in USD_COLUMNS),
        )
    )
    # Each user has few cells. Repartition by user first so the 8x expanded rows are never shuffled.
    user_cells = (
        lines.filter(col(USER).isNotNull()).select(USER, *CUBE_DIMENSIONS).distinct()
    )
    customer_counts = (
        _expand_grouping_sets(user_cells.repartition(USER))
        .distinct()
        .groupBy(*group_keys)
        .count()
    )
    return null_safe_join(totals, customer_counts, group_keys, "left").select(
        *group_keys,
        "orders",
        coalesce_zero("count").alias("customers"),
        *USD_COLUMNS,
        try_divide("margin_1_usd", "gross_bookings_usd").alias("margin_rate"),
    )


def profit_concentration(orders: DataFrame) -> DataFrame:
    """Compute the margin contributed by each percentile of customers, most profitable first.

    Customers with equal margins are interchangeable here. Each distinct margin therefore maps to
    a range of ranks, which is split across the percentiles that it overlaps.
    """
    margins = (
        orders.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(total_money(MARGIN).alias("margin"))
        .select(coalesce_zero(rounded_usd("margin")).alias("margin"))
    )
    rank_ranges = compute_value_positions(margins, [], "margin").selectExpr(
        "margin",
        "group_rows AS n",
        "group_rows - rows_before - count + 1 AS first_rank",
        "group_rows - rows_before AS last_rank",
    )
    percentiles_sql = (
        "sequence((100 * first_rank + n - 1) div n, (100 * last_rank + n - 1) div n)"
    )
    overlap_sql = (
        "least(last_rank, percentile * n div 100)"
        " - greatest(first_rank - 1, (percentile - 1) * n div 100)"
    )
    cumulative_margin = usd(sum_money("total", over=Window.orderBy("percentile")))
    total_margin = usd(sum_money("total", over=Window.partitionBy()))
    return (
        rank_ranges.withColumn("percentile", explode(expr(percentiles_sql)))
        .withColumn("users", expr(overlap_sql))
        .filter(col("users") > 0)
        .groupBy(col("percentile").cast("int").alias("percentile"))
        .agg(
            F.sum("users").alias("customers"),
            sum_money(line_money("margin", rate="double(users)")).alias("total"),
            F.min("margin").alias("min_customer_margin_usd"),
        )
        .select(
            "percentile",
            "customers",
            rounded_usd("total").alias("margin_1_usd"),
            "min_customer_margin_usd",
            try_divide(cumulative_margin, total_margin).alias("cumulative_share"),
        )
    )


def top_customers_by_country(
    orders: DataFrame, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the ``top_n`` customers by margin per country, using each one's last known country."""

    def get_top_n(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            desc("margin_1_usd"), USER
        )
        ranked_df = df.withColumn("position", row_number().over(rank_window))
        return ranked_df.filter(col("position") <= top_n)

    customers = (
        orders.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            last_non_null(COUNTRY)[COUNTRY].alias(COUNTRY),
            F.count("*").alias("total_orders"),
            total_money(MARGIN).alias("margin"),
            total_money(GROSS).alias("gross"),
        )
        .withColumns(_rounded_totals())
        .filter(col("margin_1_usd").isNotNull())
    )
    # Spark pushes a small rank limit down before the shuffle. For a larger one, take the top rows
    # per country and salt first, so that in neither case does one task receive a whole country.
    if top_n > RANK_PUSHDOWN_LIMIT:
        customers = get_top_n(customers, COUNTRY, pmod(F.hash(USER), COUNTRY_SALTS))
    return get_top_n(customers, COUNTRY).select(
        COUNTRY, "position", USER, "total_orders", "margin_1_usd", "gross_bookings_usd"
    )


def _rounded_totals() -> dict[str, Column]:
    return {
        "gross_bookings_usd": rounded_usd("gross"),
        "margin_1_usd": rounded_usd("margin"),
    }


def promo_effectiveness(orders: DataFrame) -> DataFrame:
    """Compute sales, discount cost, margin, activations and reactivations per promo code."""
    amounts = {
        "discount_usd": DISCOUNT,
        "gross_bookings_usd": GROSS,
        "margin_1_usd": MARGIN,
    }
    totals = orders.groupBy(PROMO).agg(
        F.count("*").alias("orders"),
        count_distinct(USER).alias("customers"),
        (count_if(is_refund()) / F.count("*")).alias("refund_rate"),
        *(usd(total_money(amount)).alias(name) for name, amount in amounts.items()),
    )
    # Only a user's first line of a year can be an activation or a reactivation.
    first_order_type = order_type("first_day", "previous_day")
    activation_counts = (
        aggregate_yearly_spans(
            customer_lines(orders), first_line(PROMO)[PROMO].alias(PROMO)
        )
        .withColumn("previous_day", lag("last_day").over(user_period_window("year")))
        .groupBy(PROMO)
        .agg(
            count_if(first_order_type == "activation").alias("activations"),
            count_if(first_order_type == "reactivation").alias("reactivations"),
        )
    )
    return (
        null_safe_join(totals, activation_counts, [PROMO], "left")
        .fillna(0, ["activations", "reactivations"])
        .select(
            PROMO,
            "orders",
            "customers",
            "refund_rate",
            "activations",
            "reactivations",
            *amounts,
        )
    )


def checkout_baskets(orders: DataFrame) -> DataFrame:
    """Return one row per checkout, with its size, value and refund state."""
    line_count = F.count("*")
    refund_count = count_if(is_refund())
    refund_state = (
        when(refund_count == 0, "none")
        .when(refund_count == line_count, "full")
        .otherwise("partial")
    )
    return (
        orders.groupBy(checkout_id())
        .agg(
            F.min(USER).alias(USER),
            F.min(DATE).alias("checkout_date"),
            line_count.alias("line_count"),
            refund_count.alias("refunded_lines"),
            refund_state.alias("refund_state"),
            (F.count(PROMO) > 0).alias("has_promo"),
            total_money(GROSS).alias("gross"),
            total_money(MARGIN).alias("margin"),
        )
        .withColumns(_rounded_totals())
        .drop("gross", "margin")
    )


def voucher_outcomes(orders: DataFrame) -> DataFrame:
    """Count vouchers by status per month and country, with their unredeemed and expired value."""
    status_counts = {
        status: count_if(col(STATUS) == status) for status in VOUCHER_STATUSES
    }
    redeemable_count = (
        status_counts["redeemed"]
        + status_counts["unredeemed"]
        + status_counts["expired"]
    )

    def sum_gross_usd(status: str) -> Column:
        return coalesce_zero(usd(total_money(GROSS, where=col(STATUS) == status)))

    return orders.groupBy(order_month(), COUNTRY).agg(
        F.count("*").alias("orders"),
        *(count.alias(status) for status, count in status_counts.items()),
        (F.count("*") - sum(status_counts.values())).alias("other_status"),
        try_divide(status_counts["redeemed"], redeemable_count).alias(
            "redemption_rate"
        ),
        sum_gross_usd("unredeemed").alias("open_value_usd"),
        sum_gross_usd("expired").alias("expired_value_usd"),
    )
