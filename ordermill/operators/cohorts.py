"""Cohort analysis: retention, lifetime value and repurchase behaviour after the first order."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    months_between,
    product,
    row_number,
    trunc,
    when,
    year,
)

from ordermill.functions.lifecycle import first_line, order_month
from ordermill.functions.money import (
    coalesce_zero,
    rounded_ratio,
    sum_money,
    total_money,
    usd,
)
from ordermill.operators.calendar import ONE_MONTH, fill_gaps
from ordermill.operators.lifecycle import customer_lines, user_period_window
from ordermill.schema import DATE, GROSS, MARGIN, PLATFORM, PROMO, USER

FIRST_YEAR_DAYS = 365


def _aggregate_cohort_months(orders: DataFrame, **money_aggs: Column) -> DataFrame:
    """Aggregate ``active_customers`` and the given ``money_aggs`` per cohort and order month."""
    aliased_aggs = (agg_expr.alias(name) for name, agg_expr in money_aggs.items())
    return (
        customer_lines(orders)
        .groupBy(USER, order_month())
        .agg(count("*").alias("lines"), *aliased_aggs)
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy(USER)))
        .groupBy("cohort_month", "order_month")
        .agg(
            count("*").alias("active_customers"),
            *(sum_money(n).alias(n) for n in money_aggs),
        )
    )


def _cohort_columns() -> list[Column]:
    # Every customer orders in their cohort month, so the maximum active count is the cohort size.
    return [
        col("cohort_month"),
        months_between("order_month", "cohort_month").cast("int").alias("period"),
        F.max("active_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size"),
    ]


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly cohort by months since the first order."""
    return (
        _aggregate_cohort_months(orders)
        .select(*_cohort_columns(), "active_customers")
        .withColumn(
            "retention_rate", rounded_ratio("active_customers", "cohort_size", 4)
        )
    )


def cohort_lifetime_value(orders: DataFrame) -> DataFrame:
    """Compute bookings and margin by cohort age, with cumulative totals per acquired customer."""
    cohort_months = _aggregate_cohort_months(
        orders, gross=total_money(GROSS), margin=total_money(MARGIN)
    )
    last_month = customer_lines(orders).agg(trunc(F.max(DATE), "month")).scalar()
    cumulative_window = Window.partitionBy("cohort_month").orderBy("period")

    def cumulative_per_customer(amount_col: str) -> Column:
        return coalesce_zero(usd(sum_money(amount_col, over=cumulative_window))) / col(
            "cohort_size"
        )

    return (
        fill_gaps(
            cohort_months, ["cohort_month"], "order_month", ONE_MONTH, end=last_month
        )
        .select(*_cohort_columns(), "gross", "margin")
        .withColumns(
            {
                "gross_bookings_usd": coalesce_zero(usd("gross")),
                "margin_1_usd": coalesce_zero(usd("margin")),
                "cumulative_gross_per_customer_usd": cumulative_per_customer("gross"),
                "cumulative_margin_per_customer_usd": cumulative_per_customer("margin"),
            }
        )
        .drop("gross", "margin")
    )


def repurchase_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the time to a second order day, by first-order platform.

    Customers who have not repurchased are right-censored at ``as_of``, not counted as churned.
    """
    durations = (
        customer_lines(orders, before=as_of)
        .groupBy(USER, DATE)
        .agg(first_line(PLATFORM)[PLATFORM].alias("first_platform"))
        .withColumns(
            {
                "day_no": row_number().over(user_period_window()),
                "next_day": lead(DATE).over(user_period_window()),
            }
        )
        .filter(col("day_no") == 1)
        .withColumn("duration_days", datediff(coalesce("next_day", lit(as_of)), DATE))
        .groupBy(
            "first_platform", col("duration_days").cast("long").alias("duration_days")
        )
        .agg(count("*").alias("users"), count("next_day").alias("repurchased"))
    )
    platform_window = Window.partitionBy("first_platform")
    conditional_survival = 1 - col("repurchased") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum("users").over(platform_window.orderBy(desc("duration_days"))),
        )
        .filter(col("repurchased") > 0)
        .select("first_platform", "duration_days", "at_risk", "repurchased")
        .withColumn(
            "survival",
            product(conditional_survival).over(
                platform_window.orderBy("duration_days")
            ),
        )
    )


def first_year_totals(orders: DataFrame, as_of: date, *columns: str) -> DataFrame:
    """Return first-year totals for each user whose first year ended before ``as_of``.

    ``first_line`` holds the date and ``columns`` of the customer's first order line. Gross and
    margin use the internal money representation, and the ``later_`` totals exclude the first day.
    """
    tenure_days = datediff(DATE, "first_day")
    return (
        customer_lines(orders, before=as_of)
        .groupBy(USER, DATE)
        .agg(
            first_line(*columns).alias("first_line"),
            count("*").alias("lines"),
            total_money(GROSS).alias("gross"),
            total_money(MARGIN).alias("margin"),
        )
        .withColumn("first_day", F.min(DATE).over(Window.partitionBy(USER)))
        .filter(
            (tenure_days < FIRST_YEAR_DAYS)
            & (datediff(lit(as_of), "first_day") >= FIRST_YEAR_DAYS)
        )
        .groupBy(USER)
        .agg(
            F.min("first_line").alias("first_line"),
            count("*").alias("order_days"),
            F.sum("lines").alias("lines"),
            *(sum_money(name).alias(name) for name in ("gross", "margin")),
            coalesce_zero(F.sum(when(tenure_days > 0, col("lines")))).alias(
                "later_lines"
            ),
            sum_money(when(tenure_days > 0, col("margin"))).alias("later_margin"),
        )
    )


def acquisition_channel_value(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute first-year repeat rate and customer value by acquisition year, platform and promo use."""
    customer_count = count("*")
    return (
        first_year_totals(orders, as_of, PLATFORM, PROMO)
        .groupBy(
            year(f"first_line.{DATE}").alias("cohort_year"),
            col(f"first_line.{PLATFORM}").alias("first_platform"),
            col(f"first_line.{PROMO}").isNotNull().alias("won_by_promo"),
        )
        .agg(
            customer_count.alias("customers"),
            (count_if(col("order_days") > 1) / customer_count).alias("repeat_rate"),
            (F.sum("lines") / customer_count).alias("orders_per_customer"),
            (coalesce_zero(usd(sum_money("gross"))) / customer_count).alias(
                "gross_per_customer_usd"
            ),
            (coalesce_zero(usd(sum_money("margin"))) / customer_count).alias(
                "margin_per_customer_usd"
            ),
        )
    )
