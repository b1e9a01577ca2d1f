"""Detection and correction of invalid exchange rates, and constant-currency growth reporting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    last,
    month,
    struct,
    try_divide,
    when,
    year,
)

from ordermill.functions.lifecycle import is_sale, order_month
from ordermill.functions.money import total_money, usd
from ordermill.functions.money_rules import has_plausible_rate
from ordermill.functions.text import is_non_empty
from ordermill.operators.joins import lookup_join
from ordermill.schema import COUNTRY, DATE, GROSS, ORDER, FX_RATE
from ordermill.sources.workspace import checkpoint_rows

# Rates that match when rounded to this many decimal places are treated as equal.
QUOTED_PLACES = 6


def _quoted_rate() -> Column:
    return F.round(FX_RATE, QUOTED_PLACES)


def _rate_counts(orders: DataFrame) -> DataFrame:
    """Count lines per country, day and rate. Rounding is slow, so it runs after this aggregation."""
    return (
        orders.filter(col(COUNTRY).isNotNull()).groupBy(COUNTRY, DATE, FX_RATE).count()
    )


def find_inconsistent_rates(orders: DataFrame) -> DataFrame:
    """Return the country and day combinations that have more than one distinct rate."""
    return (
        _rate_counts(orders)
        .groupBy(COUNTRY, DATE)
        .agg(
            count_distinct(_quoted_rate()).alias("distinct_rates"),
            F.min(FX_RATE).alias("min_rate"),
            F.max(FX_RATE).alias("max_rate"),
        )
        .filter(col("distinct_rates") > 1)
    )


def daily_modal_rates(orders: DataFrame) -> DataFrame:
    """Return the most frequent valid rate per country and order day, forward-filled if missing."""
    valid_rate = when(has_plausible_rate(), _quoted_rate()).alias("repaired_rate")
    sort_key = struct(-col("lines"), "repaired_rate", col(DATE).alias("rate_date"))
    forward_fill_window = Window.partitionBy(COUNTRY).orderBy(DATE)
    return (
        _rate_counts(orders.filter(col(DATE).isNotNull()))
        .groupBy(COUNTRY, DATE, valid_rate)
        .agg(F.sum("count").alias("lines"))
        .groupBy(COUNTRY, DATE)
        .agg(F.min(when(col("repaired_rate").isNotNull(), sort_key)).alias("usual"))
        .withColumn("usual", last("usual", ignorenulls=True).over(forward_fill_window))
        .select(COUNTRY, DATE, "usual.repaired_rate", "usual.rate_date")
    )


def propose_rate_corrections(orders: DataFrame) -> DataFrame:
    """Propose the daily modal rate for lines whose rate is missing, out of range or differs from it."""
    modal_rate = col("repaired_rate")
    issue_type = (
        when(col(FX_RATE).isNull(), "missing")
        .when(~has_plausible_rate(), "out_of_range")
        .when((col(FX_RATE) != modal_rate) & (_quoted_rate() != modal_rate), "deviant")
    )
    order_lines = orders.select(ORDER, COUNTRY, DATE, FX_RATE)
    return (
        lookup_join(
            order_lines,
            checkpoint_rows(daily_modal_rates(orders)),
            [COUNTRY, DATE],
            spread_by=[ORDER],
        )
        .select(
            ORDER,
            issue_type.alias("problem"),
            col(FX_RATE).alias("original_rate"),
            modal_rate,
            "rate_date",
        )
        .filter(col("problem").isNotNull())
    )


def constant_currency_growth(orders: DataFrame) -> DataFrame:
    """Compute year-over-year monthly bookings growth per country, reported and in constant currency."""
    has_date_and_country = col(DATE).isNotNull() & is_non_empty(COUNTRY)
    month_index = year("order_month") * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy(COUNTRY).orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_usd = F.max("gross_usd").over(prior_year_window)
    prior_local = F.max("gross_local").over(prior_year_window)
    return (
        orders.filter(
            has_date_and_country & is_sale() & (col(GROSS) > 0) & has_plausible_rate()
        )
        .groupBy(COUNTRY, order_month())
        .agg(
            F.sum(GROSS).alias("gross_local"),
            usd(total_money(GROSS)).alias("gross_usd"),
        )
        .withColumns(
            {
                "prior_gross_usd": prior_usd,
                "constant_currency_usd": col("gross_local") * prior_usd / prior_local,
            }
        )
        .withColumns(
            {
                "reported_growth_factor": try_divide("gross_usd", "prior_gross_usd"),
                "constant_growth_factor": try_divide(
                    "constant_currency_usd", "prior_gross_usd"
                ),
            }
        )
    )
