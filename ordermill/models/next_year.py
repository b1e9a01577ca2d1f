"""Churn and margin predictions for active customers over the year after a cutoff.

Both models train on an earlier snapshot whose labels are fully observed before the cutoff. It is
taken one year earlier or, for a short history, at its midpoint. Predictions for a shorter horizon
are scaled up to a year. No data dated on or after the cutoff leaks into a prediction.
"""

from datetime import date, timedelta
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    least,
    lit,
    median,
    when,
)

from ordermill.functions.lifecycle import is_refund
from ordermill.functions.money import (
    coalesce_zero,
    rounded_usd,
    sum_money,
    total_money,
    usd,
)
from ordermill.functions.money_rules import has_plausible_rate
from ordermill.models import regression
from ordermill.operators.lifecycle import customer_lines
from ordermill.schema import DATE, MARGIN, PLATFORM, PROMO, USER
from ordermill.sources.workspace import checkpoint_rows

YEAR_DAYS = 365
# Prior weight, in order days, for shrinking a customer's margin per order day towards the mean.
PRIOR_ORDER_DAYS = 3

FEATURES = {
    "silence": f"days_silent / {YEAR_DAYS}",
    "log_silence": "log1p(days_silent)",
    "log_tenure": "log1p(tenure)",
    "log_days_quarter": "log1p(days_last_quarter)",
    "log_days_year": "ln(days_last_year)",
    "log_days": "ln(order_days)",
    "missed_purchases": "log1p(days_silent * (order_days - 1) / (tenure - days_silent + 30))",
    "refund_share": "refunds / (lines + 1)",
    "promo_share": "promo_lines / lines",
    "app_share": "app_lines / lines",
}


def _training_horizon(orders: DataFrame, cutoff: date) -> int:
    """Return the label window in days: at most a year, leaving half the history for features."""
    order_days = customer_lines(orders, before=cutoff).select(USER, DATE).distinct()
    median_age = order_days.agg(median(datediff(lit(cutoff), DATE))).first()[0] or 0
    return max(1, min(YEAR_DAYS, int(median_age) - 1))


def _build_snapshots(orders: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build features and labels for active customers at two snapshot dates.

    The scoring snapshot (``is_current``) is taken at the cutoff and labelled with the next year.
    The training snapshot is taken ``horizon`` days earlier and labelled up to the cutoff.
    """
    daily_aggs = {
        "lines": count("*"),
        "refunds": count_if(is_refund()),
        "promo_lines": count(PROMO),
        "app_lines": count_if(col(PLATFORM) == "app"),
        "sound_margin": usd(total_money(MARGIN, where=has_plausible_rate())),
    }
    snapshot_date = when(col("is_current"), cutoff).otherwise(
        cutoff - timedelta(horizon)
    )
    daily = (
        customer_lines(orders, before=cutoff + timedelta(YEAR_DAYS))
        .groupBy(USER, DATE)
        .agg(
            total_money(MARGIN).alias("margin"),
            *(agg.alias(name) for name, agg in daily_aggs.items()),
        )
        .withColumn("is_current", explode(lit([False, True])))
        .withColumn("age", datediff(snapshot_date, DATE))
    )
    age = col("age")
    is_past = age > 0
    in_label_window = ~is_past & (col("is_current") | (col(DATE) < cutoff))

    def past_value(column: str) -> Column:
        return when(is_past, col(column))

    return checkpoint_rows(
        daily.groupBy(USER, "is_current")
        .agg(
            F.min(past_value("age")).alias("days_silent"),
            F.max(past_value("age")).alias("tenure"),
            count_if(is_past).alias("order_days"),
            count_if(age.between(1, 91)).alias("days_last_quarter"),
            count_if(age.between(1, YEAR_DAYS)).alias("days_last_year"),
            *(
                coalesce(F.sum(past_value(name)), lit(0)).alias(name)
                for name in daily_aggs
            ),
            count_if(in_label_window).alias("days_ahead"),
            sum_money(when(in_label_window, col("margin"))).alias("margin_ahead"),
        )
        .filter(col("days_last_year") > 0)
        .withColumns({name: expr(formula) for name, formula in FEATURES.items()})
        .withColumn("churned", col("days_ahead") == 0)
    )


def predict_churn(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each active customer's probability of not ordering within a year, and the outcome.

    For customers with the same features and exponentially distributed purchase rates, the odds of
    ordering again are proportional to the horizon. This is used to scale the prediction to a year.
    """
    horizon = _training_horizon(orders, cutoff)
    snapshots = _build_snapshots(orders, cutoff, horizon)
    log_odds = regression.fit(
        snapshots.filter("NOT is_current"), FEATURES, "churned", "binomial"
    )
    probability = regression.sigmoid(log_odds - log(YEAR_DAYS / horizon))
    return snapshots.filter("is_current").select(
        USER, "churned", probability.alias("churn_probability")
    )


def predict_margin(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each active customer's predicted and actual margin for the year after the cutoff.

    Margin is too heavy-tailed to regress on. The model predicts order days instead and multiplies
    them by the customer's margin per order day, shrunk towards the mean.
    """
    horizon = _training_horizon(orders, cutoff)
    snapshots = _build_snapshots(orders, cutoff, horizon)
    log_days = regression.fit(
        snapshots.filter("NOT is_current"), FEATURES, "days_ahead", "poisson"
    )
    predicted_days = least(exp(log_days) / horizon, lit(1.0)) * YEAR_DAYS
    current = snapshots.filter("is_current")
    prior_mean = current.agg(avg(col("sound_margin") / col("order_days"))).scalar()
    margin_per_day = (col("sound_margin") + PRIOR_ORDER_DAYS * prior_mean) / (
        col("order_days") + PRIOR_ORDER_DAYS
    )
    return current.select(
        USER,
        coalesce_zero(rounded_usd("margin_ahead")).alias("actual_margin_usd"),
        (predicted_days * margin_per_day).alias("predicted_margin_usd"),
    )
