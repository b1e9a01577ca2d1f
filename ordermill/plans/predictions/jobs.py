"""Prediction jobs. Those with a cutoff train only on earlier lines and include later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    clustering,
    evaluation,
    forecast,
    next_year,
    purchase_rhythm,
    refunds,
    uplift,
)
from ordermill.plans import AS_OF, FORECAST_START, PREDICTION_CUTOFF, SEED
from ordermill.schema import USER
from ordermill.sources.inputs import read_order_lines
from ordermill.sources.tables import Warehouse


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PREDICTION_CUTOFF,
) -> DataFrame:
    """Predict which active customers will not order for a year, and write evaluation metrics.

    A customer is active if they have an order line in the 365 days before ``cutoff``. A logistic
    regression on recency, frequency and behavioural features is trained on the history before the
    cutoff, however short. ``churned`` is the actual outcome after the cutoff.
    """
    scored = next_year.predict_churn(read_order_lines(spark, data_dir), cutoff)
    metrics = evaluation.evaluate_classifier(scored, "churned", "churn_probability")
    Warehouse(spark, output_dir).table("churn_prediction_quality").replace(metrics)
    return scored


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = PREDICTION_CUTOFF,
) -> DataFrame:
    """Predict each active customer's margin over the next year, and write evaluation metrics.

    A customer is active if they have an order line in the 365 days before ``cutoff``. The
    prediction is expected order days times the customer's typical margin per order day. The actual
    margin is included for comparison.
    """
    warehouse = Warehouse(spark, output_dir)
    predictions = next_year.predict_margin(read_order_lines(spark, data_dir), cutoff)
    scored = warehouse.table("customer_value_prediction").replace(predictions)
    metrics = evaluation.evaluate_regressor(
        scored, USER, "actual_margin_usd", "predicted_margin_usd"
    )
    warehouse.table("customer_value_prediction_quality").replace(metrics)
    return scored


def customer_alive_probability(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that each customer is still active from their purchase history.

    A month of inactivity is a stronger churn signal for a weekly buyer than for a yearly one. Each
    row contains the customer's history, the four fitted BG/NBD parameters and ``p_alive``.
    """
    return purchase_rhythm.alive_probabilities(read_order_lines(spark, data_dir), as_of)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend.

    Features are log-transformed and standardised. Cluster ids do not imply a ranking.
    """
    return clustering.cluster_customers(read_order_lines(spark, data_dir), as_of, seed)


def refund_risk(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict which order lines will be refunded, using features known at purchase time.

    A logistic regression on price, discount, promo code, platform and customer history is trained
    on lines before ``cutoff``. Returns one row per later line, with its actual outcome.
    """
    return refunds.predict_refunds(read_order_lines(spark, data_dir), cutoff)


def daily_buyers_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily buyers per country for the four weeks from ``start``.

    Uses only earlier lines to estimate the level, day-of-week pattern and prior-year seasonality.
    The actual count is included for comparison.
    """
    return forecast.forecast_buyers(read_order_lines(spark, data_dir), start)


def promo_uplift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Estimate the uplift in later orders and margin from a promo code on the first order.

    Customers are stratified by the quarter, country, platform and price range of their first order.
    Returns one row per outcome, with the raw difference, the adjusted difference and its 95%
    confidence interval.
    """
    return uplift.promo_uplift(read_order_lines(spark, data_dir), as_of)
