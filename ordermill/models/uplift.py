"""The effect of a first-order promo code on the rest of a customer's first year.

Promotions are not randomly assigned, so customers are compared only within strata of pre-treatment
covariates: quarter, country, platform and price range of the first order. The estimate is causal
only if there are no other confounders.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    log,
    map_from_entries,
    struct,
    trunc,
)

from ordermill.functions.money import coalesce_zero, usd
from ordermill.models.evaluation import Z_95
from ordermill.operators.cohorts import first_year_totals
from ordermill.operators.ranking import compute_value_positions
from ordermill.schema import COUNTRY, DATE, LIST_PRICE, PLATFORM, PROMO, FX_RATE
from ordermill.sources.workspace import checkpoint_rows

# Unbounded outcomes are winsorised at this percentage in each tail. This keeps every customer but
# stops an outlier, such as a reseller or a wrong exchange rate, from dominating the estimate.
TAIL_PERCENT = 1
_BINARY_OUTCOME = "repeat_purchase"


def _customer_outcomes(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer and outcome, for customers with a complete first year."""
    first_line = col("first_line")
    stratum = struct(
        trunc(first_line[DATE], "quarter").alias("quarter"),
        first_line[COUNTRY].alias("country"),
        first_line[PLATFORM].alias("platform"),
        floor(log(4.0, first_line[LIST_PRICE] * first_line[FX_RATE])).alias(
            "price_range"
        ),
    )
    outcomes = {
        _BINARY_OUTCOME: (col("order_days") > 1).cast("double"),
        "later_orders": col("later_lines").cast("double"),
        "later_margin_usd": coalesce_zero(usd("later_margin")),
    }
    return (
        first_year_totals(orders, as_of, PROMO, COUNTRY, PLATFORM, LIST_PRICE, FX_RATE)
        .withColumns(
            {"stratum": stratum, "promo": first_line[PROMO].isNotNull(), **outcomes}
        )
        .unpivot(["stratum", "promo"], list(outcomes), "outcome", "value")
    )


def _winsorise_outcomes(outcomes: DataFrame) -> DataFrame:
    percentile_filter = "100 * (rows_before + count) >= {} * group_rows"
    lower, upper = (
        expr(f"min(value) FILTER (WHERE {percentile_filter.format(percent)})")
        for percent in (TAIL_PERCENT, 100 - TAIL_PERCENT)
    )
    limits = (
        compute_value_positions(
            outcomes.filter(col("outcome") != _BINARY_OUTCOME), ["outcome"], "value"
        )
        .groupBy("outcome")
        .agg(array(lower, upper).alias("range"))
        .agg(map_from_entries(collect_list(struct("outcome", "range"))))
    )
    return outcomes.withColumn("limits", limits.scalar()[col("outcome")]).withColumns(
        {
            "value": expr("least(greatest(value, limits[0]), limits[1])"),
            "whole": col("value"),
        }
    )


def promo_uplift(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate each outcome's naive difference and adjusted uplift with a 95% confidence interval.

    Each stratum's difference is weighted by its precision, so strata without both treated and
    control customers get zero weight; ``compared_customers`` counts customers in the other strata.
    ``uplift_with_extremes`` is the same estimate without winsorisation.
    """
    strata = (
        _winsorise_outcomes(checkpoint_rows(_customer_outcomes(orders, as_of)))
        .groupBy("outcome", "stratum")
        .agg(
            count_if("promo").alias("n1"),
            count_if(~col("promo")).alias("n0"),
            expr("avg(value) FILTER (WHERE promo)").alias("mean1"),
            expr("avg(value) FILTER (WHERE NOT promo)").alias("mean0"),
            expr("var_pop(value) FILTER (WHERE promo)").alias("var1"),
            expr("var_pop(value) FILTER (WHERE NOT promo)").alias("var0"),
            expr("avg(whole) FILTER (WHERE promo)").alias("whole1"),
            expr("avg(whole) FILTER (WHERE NOT promo)").alias("whole0"),
        )
        .withColumn("weight", expr("n1 / (n1 + n0) * n0"))
    )
    pooled_variance = "try_divide(sum(n1 * var1 + n0 * var0), sum(n1 + n0 - 2) FILTER (WHERE weight > 0))"
    metrics = {
        "promo_customers": "sum(n1)",
        "other_customers": "sum(n0)",
        "compared_customers": "sum(if(weight > 0, n1 + n0, 0))",
        "naive_difference": "try_divide(sum(n1 * mean1), sum(n1))"
        " - try_divide(sum(n0 * mean0), sum(n0))",
        "uplift_with_extremes": "try_divide(sum(weight * (whole1 - whole0)), sum(weight))",
        "adjusted_uplift": "try_divide(sum(weight * (mean1 - mean0)), sum(weight))",
        "standard_error": f"sqrt(try_divide({pooled_variance}, sum(weight)))",
    }
    uplift = col("adjusted_uplift")
    margin_of_error = Z_95 * col("standard_error")
    return (
        strata.groupBy("outcome")
        .agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
        .withColumns(
            {"ci_low": uplift - margin_of_error, "ci_high": uplift + margin_of_error}
        )
    )
