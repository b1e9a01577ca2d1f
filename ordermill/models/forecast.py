"""A top-down forecast of daily buying customers per country.

Per-country series are too noisy to model, so level, weekday pattern and yearly seasonality are
estimated from the total and allocated by each country's recency-weighted share. Medians make the
level robust to sales spikes and days without orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    get,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from ordermill.functions.money import coalesce_zero
from ordermill.operators.calendar import ONE_DAY, fill_gaps
from ordermill.operators.lifecycle import customer_lines
from ordermill.schema import COUNTRY, DATE, USER
from ordermill.sources.workspace import checkpoint_rows

HORIZON_DAYS = 28
# 52 weeks, so that weekdays align year over year.
SEASON_DAYS = 364
SHARE_HALF_LIFE_DAYS = 90
# Damping exponent for last year's seasonal change, since part of that change is noise.
SEASONAL_WEIGHT = 0.7


def _forecast_weekday_totals(history: DataFrame, start: date) -> DataFrame:
    """Return a single row with an array of forecast totals for Monday to Sunday."""
    totals = history.groupBy("day").agg(F.sum("buyers").alias("buyers"))
    age = datediff(lit(start), "day")
    buyers = col("buyers")
    # The small offset keeps the factor positive for a weekday without any orders.
    weekday_avg = avg(buyers).over(Window.partitionBy("weekday")) + 0.01
    daily = (
        fill_gaps(totals, [], "day", ONE_DAY, end=lit(start - timedelta(1)))
        .withColumn("weekday", weekday("day"))
        .withColumn("pattern", weekday_avg / avg(buyers).over(Window.partitionBy()))
    )

    def median_level(min_age: int) -> Column:
        in_window = age.between(min_age, min_age + HORIZON_DAYS - 1)
        return median(when(in_window, buyers / col("pattern")))

    seasonal_ratio = (median_level(SEASON_DAYS - HORIZON_DAYS + 1) + 1) / (
        median_level(SEASON_DAYS + 1) + 1
    )
    level = median_level(1) * coalesce(F.pow(seasonal_ratio, SEASONAL_WEIGHT), lit(1.0))
    factors = (F.max(when(col("weekday") == day, col("pattern"))) for day in range(7))
    return daily.agg(array(*(level * coalesce(factor, lit(1.0)) for factor in factors)))


def forecast_buyers(orders: DataFrame, start: date) -> DataFrame:
    """Return four weeks of forecasts and actuals from ``start``, fitted only on earlier orders."""
    end = start + timedelta(HORIZON_DAYS)
    daily = checkpoint_rows(
        customer_lines(orders, before=end)
        .filter(col(COUNTRY).isNotNull())
        .groupBy(COUNTRY, col(DATE).alias("day"))
        .agg(count_distinct(USER).alias("buyers"))
    )
    history = daily.filter(col("day") < lit(start))
    decay = F.pow(0.5, datediff(lit(start), "day") / SHARE_HALF_LIFE_DAYS)
    weight = F.sum(col("buyers") * decay)
    share = try_divide("weight", history.agg(weight).scalar())
    total = get(_forecast_weekday_totals(history, start).scalar(), weekday("day"))
    return (
        history.groupBy(COUNTRY)
        .agg(weight.alias("weight"))
        .withColumn("day", explode(sequence(lit(start), lit(end - timedelta(1)))))
        .join(daily, [COUNTRY, "day"], "left")
        .select(
            COUNTRY,
            col("day").alias("forecast_date"),
            coalesce_zero("buyers").alias("actual_customers"),
            coalesce_zero(share * total).alias("forecast_customers"),
        )
    )
