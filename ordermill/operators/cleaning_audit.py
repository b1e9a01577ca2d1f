"""Audits of cast failures, imputation and deduplication, used to improve the cleaning rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, try_divide, when

from ordermill.functions.lifecycle import last_non_null, order_month
from ordermill.functions.money import (
    subtract_money_sql,
    coalesce_zero,
    rounded_usd,
    sum_money,
    total_money,
)
from ordermill.functions.parsing import finite_or_null, parse_date, parse_number
from ordermill.functions.text import trim_whitespace
from ordermill.operators.staging import prepare_city_lookup
from ordermill.schema import CITY, COUNTRY, DATE, GROSS, NUMERIC_COLUMNS, SOURCE, USER


def malformed_patterns(raw_orders: DataFrame) -> DataFrame:
    """Count the format patterns of raw dates and numbers that become null when cast.

    In a pattern, '9' stands for a run of digits and 'a' for a run of ASCII letters: '9/9/9', '$9.9'.
    """
    text = col("text")
    is_malformed = when(
        col("column_name") == DATE, parse_date(text).isNull()
    ).otherwise(finite_or_null(parse_number(text)).isNull())
    pattern = regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")
    return (
        raw_orders.withColumns(
            {name: trim_whitespace(name) for name in (DATE, *NUMERIC_COLUMNS)}
        )
        .unpivot(SOURCE, [DATE, *NUMERIC_COLUMNS], "column_name", "text")
        .filter(text.isNotNull() & is_malformed)
        .groupBy(SOURCE, "column_name", pattern.alias("pattern"))
        .agg(count("*").alias("row_count"), F.min(text).alias("example"))
    )


def _impute_country_by_user(orders_with_country: DataFrame) -> DataFrame:
    """For each user, day and country, impute the user's latest country from any other day."""
    user_window = Window.partitionBy(USER)
    is_last_day = col(DATE).eqNullSafe(col(f"last.{DATE}"))
    latest_prior_line = F.max(when(~is_last_day, col("line"))).over(user_window)
    imputed_country = when(is_last_day, latest_prior_line).otherwise(col("last"))[
        COUNTRY
    ]
    return (
        orders_with_country.groupBy(USER, DATE, COUNTRY)
        .agg(count("*").alias("count"), last_non_null(COUNTRY).alias("line"))
        .withColumn("last", F.max("line").over(user_window))
        .withColumn("guess", when(col(USER).isNotNull(), imputed_country))
    )


def backfill_accuracy(standardised_orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Measure the coverage and accuracy of each backfill rule on rows with a known country.

    The user rule excludes lines from the row's own day, which would leak the true value.
    """
    orders_with_country = standardised_orders.filter(col(COUNTRY).isNotNull())
    imputed_by_city = (
        orders_with_country.groupBy(CITY, COUNTRY)
        .count()
        .join(prepare_city_lookup(cities), CITY, "left")
        .withColumnRenamed("city_country", "guess")
    )

    def evaluate_rule(rule_name: str, imputations: DataFrame) -> DataFrame:
        row_count = col("count")
        imputed_country = col("guess")
        return imputations.agg(
            lit(rule_name).alias("rule"),
            coalesce_zero(F.sum(row_count)).alias("tested_rows"),
            coalesce_zero(F.sum(when(imputed_country.isNotNull(), row_count))).alias(
                "answered_rows"
            ),
            coalesce_zero(
                F.sum(when(imputed_country == col(COUNTRY), row_count))
            ).alias("correct_rows"),
        )

    return (
        evaluate_rule("user", _impute_country_by_user(orders_with_country))
        .unionByName(evaluate_rule("city", imputed_by_city))
        .withColumn("coverage", try_divide("answered_rows", "tested_rows"))
        .withColumn("accuracy", try_divide("correct_rows", "answered_rows"))
    )


def control_totals(delivered: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile rows and bookings per feed and month: delivered, published and removed duplicates."""

    def aggregate_totals(df: DataFrame, layer: str) -> DataFrame:
        return df.groupBy(SOURCE, order_month()).agg(
            count("*").alias(f"{layer}_rows"),
            total_money(GROSS).alias(f"{layer}_gross"),
        )

    count_cols = ("delivered_rows", "published_rows")
    amount_cols = ("delivered_gross", "published_gross")
    return (
        aggregate_totals(delivered, "delivered")
        .unionByName(aggregate_totals(published, "published"), allowMissingColumns=True)
        .groupBy(SOURCE, "order_month")
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_cols),
            *(sum_money(name).alias(name) for name in amount_cols),
        )
        .withColumns(
            {
                "removed_rows": col("delivered_rows") - col("published_rows"),
                **{
                    f"{name}_usd": coalesce_zero(rounded_usd(name))
                    for name in amount_cols
                },
                "removed_gross_usd": rounded_usd(subtract_money_sql(*amount_cols)),
            }
        )
        .drop(*amount_cols)
    )
