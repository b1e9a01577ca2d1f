"""Significance tests for differences between app and web metrics.

Each metric is a ratio of two sums over customers. A customer's orders are not independent, and one
customer can use both platforms, so standard errors are clustered by customer using the delta
method (Deng, Knoblich and Lu, "Applying the Delta Method in Metric Analytics", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    sqrt,
    try_divide,
    when,
)

from ordermill.functions.lifecycle import checkout_id, is_sale
from ordermill.functions.money import coalesce_zero, total_money, usd
from ordermill.models.evaluation import Z_95
from ordermill.schema import GROSS, MARGIN, PLATFORM, USER
from ordermill.sources.workspace import checkpoint_rows

COMPARED_PLATFORMS = ("app", "web")
# Maps each metric to the per-customer totals used as its numerator and denominator.
RATIOS = {
    "avg_order_value_usd": ("gross", "orders"),
    "purchase_frequency": ("orders", "customers"),
    "gross_profit_per_customer_usd": ("margin", "customers"),
}


def _platform_totals(platform: str) -> list[Column]:
    on_platform = col(PLATFORM) == platform
    totals = {
        "orders": count_if(on_platform),
        "customers": bool_or(on_platform & col(USER).isNotNull()),
        "gross": coalesce_zero(usd(total_money(GROSS, where=on_platform))),
        "margin": coalesce_zero(usd(total_money(MARGIN, where=on_platform))),
    }
    return [
        total.cast("double").alias(f"{platform}_{name}")
        for name, total in totals.items()
    ]


def _customer_ratio_terms(orders: DataFrame) -> DataFrame:
    """Return each customer's numerator (``top``) and denominator (``bottom``) terms per metric."""
    customers = checkpoint_rows(
        orders.filter(is_sale() & col(PLATFORM).isin(*COMPARED_PLATFORMS))
        .groupBy(
            USER, when(col(USER).isNull(), checkout_id()).alias("anonymous_checkout")
        )
        .agg(
            *(
                total
                for platform in COMPARED_PLATFORMS
                for total in _platform_totals(platform)
            )
        )
        .drop(USER, "anonymous_checkout")
    )
    stack_args = ", ".join(
        f"'{metric}', app_{numerator}, app_{denominator}, web_{numerator}, web_{denominator}"
        for metric, (numerator, denominator) in RATIOS.items()
    )
    return customers.selectExpr(
        f"stack({len(RATIOS)}, {stack_args}) AS (metric, app_top, app_bottom, web_top, web_bottom)"
    )


def platform_gap(orders: DataFrame) -> DataFrame:
    """Compute the app-minus-web difference and its significance for each metric, over all sales.

    An anonymous checkout adds to orders and amounts but not to the customer count, and is treated
    as an independent unit. ``top_customer_weight`` is the largest share of the variance
    contributed by a single customer.
    """
    ratio_terms = _customer_ratio_terms(orders)
    # One row per entry of RATIOS.
    overall = ratio_terms.groupBy("metric").agg(
        *(
            expr(f"try_divide(sum({p}_top), sum({p}_bottom)) AS {p}_value")
            for p in COMPARED_PLATFORMS
        ),
        *(F.sum(f"{p}_bottom").alias(f"{p}_size") for p in COMPARED_PLATFORMS),
    )
    app_influence, web_influence = (
        expr(f"try_divide({p}_top - {p}_value * {p}_bottom, {p}_size)")
        for p in COMPARED_PLATFORMS
    )
    variance = F.pow(app_influence - web_influence, 2)
    return (
        ratio_terms.join(broadcast(overall), "metric")
        .groupBy("metric", "app_value", "web_value")
        .agg(
            (col("app_value") - col("web_value")).alias("difference"),
            sqrt(F.sum(variance)).alias("standard_error"),
            try_divide(F.max(variance), F.sum(variance)).alias("top_customer_weight"),
        )
        .withColumn(
            "is_significant", F.abs("difference") > Z_95 * col("standard_error")
        )
    )
