"""Data quality checks for each warehouse layer. They report violations and never fail a job."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    map_from_arrays,
    when,
)

from ordermill.functions.money import coalesce_zero, rounded_ratio
from ordermill.functions.money_rules import MONEY_RULES, violates_any_rule
from ordermill.functions.parsing import parse_date
from ordermill.functions.text import trim_whitespace
from ordermill.operators.customers import SEGMENT_INPUTS, build_customer_table
from ordermill.operators.key_filter import KeyFilter
from ordermill.operators.staging import drop_duplicate_orders
from ordermill.schema import (
    CITY,
    COUNTRY,
    DATE,
    DISCOUNT,
    GROSS,
    LIST_PRICE,
    MARGIN,
    ORDER,
    PLATFORM,
    FX_RATE,
    SOURCE,
    STATUS,
    USER,
    VFM,
)
from ordermill.sources.workspace import spill_to_parquet

# Labels that dashboards match on.
PASSED, FAILED = "✓ PASS", "✗ FAIL"
DELIVERED = "a · original value"
BACKFILLED = "b · backfilled"
UNRESOLVED = "c · still null"

_CAST_COLUMNS = {
    "null_date": DATE,
    "null_fx_rate": FX_RATE,
    "null_list_price": LIST_PRICE,
    "null_deal_discount": DISCOUNT,
    "null_gross_bookings": GROSS,
    "null_margin_1": MARGIN,
    "null_vfm": VFM,
}

CHECK_NAMES = {
    "S1": "Raw row has no lineage tag",
    "S2": "Typed row lacks a number",
    "S3": "Standardised row names an unrecognised platform",
    "S4": "Clean row has no country even after filling",
    "S5": "Published order id is repeated or missing",
    "S6": "Published order has no platform",
    "S7a": "Customer is listed twice",
    "S7b": "Customer has no segment",
} | {rule_id: rule.title for rule_id, rule in MONEY_RULES.items()}


def _null_count(column: str) -> Column:
    return count_if(col(column).isNull())


def summarise_sources(raw: DataFrame) -> DataFrame:
    """Return the row count and the raw and parsed date ranges of each feed."""
    # Date strings have low cardinality, so group by them first and parse each only once.
    parsed_date = parse_date(trim_whitespace(DATE))
    return (
        raw.groupBy(SOURCE, DATE)
        .count()
        .groupBy(SOURCE)
        .agg(
            F.sum("count").alias("row_count"),
            F.min(DATE).alias("min_date"),
            F.max(DATE).alias("max_date"),
            F.min(parsed_date).alias("min_valid_date"),
            F.max(parsed_date).alias("max_valid_date"),
        )
        .orderBy(SOURCE)
    )


def count_nulls_after_cast(typed: DataFrame) -> DataFrame:
    """Count the nulls in the date and numeric columns after casting."""
    null_counts = (
        _null_count(column).alias(name) for name, column in _CAST_COLUMNS.items()
    )
    return typed.agg(*null_counts, F.count("*").alias("total_rows"))


def count_category_values(standardised: DataFrame) -> DataFrame:
    """Count the rows for each platform and status value."""
    unpivot_sql = (
        f"stack(2, '{PLATFORM}', {PLATFORM}, platform_unknown, '{STATUS}', {STATUS}, NULL)"
        " AS (field, field_value, platform_unknown)"
    )
    return (
        standardised.selectExpr(unpivot_sql)
        .groupBy("field", "field_value", "platform_unknown")
        .agg(F.count("*").alias("row_count"))
        .orderBy("field", desc("row_count"))
    )


def country_resolution(clean: DataFrame) -> DataFrame:
    """Count rows by whether their country is original, backfilled or still null."""
    outcome = (
        when(~col("country_was_null"), DELIVERED)
        .when(col(COUNTRY).isNotNull(), BACKFILLED)
        .otherwise(UNRESOLVED)
    )
    return (
        clean.groupBy(outcome.alias("country_resolution"))
        .agg(F.count("*").alias("row_count"))
        .orderBy("country_resolution")
    )


def count_city_lookup_hits(candidates: DataFrame) -> DataFrame:
    """Count, per lookup city, rows missing a country, filled by city, or overridden by user country."""
    return (
        candidates.filter(col("city_country").isNotNull())
        .groupBy(col(CITY).alias("city"), col("city_country").alias("country"))
        .agg(
            F.count("*").alias("missing_country_rows"),
            _null_count("user_country").alias("filled_by_city"),
            count_if(col("user_country") != col("city_country")).alias(
                "overruled_by_user"
            ),
        )
    )


def summarise_deduplication(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows, distinct orders and duplicates before and after deduplication."""

    def summarise_stage(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(stage).alias("stage"),
            F.count("*").alias("total_rows"),
            count_distinct(ORDER).alias("distinct_orders"),
        )

    return (
        summarise_stage("before dedup", before)
        .unionByName(summarise_stage("after dedup", after))
        .withColumn("duplicates_removed", col("total_rows") - col("distinct_orders"))
    )


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Return the row count, distinct key counts, date range and null counts of the order table."""
    return orders.agg(
        F.count("*").alias("total_rows"),
        count_distinct(USER).alias("distinct_users"),
        count_distinct(ORDER).alias("distinct_orders"),
        F.min(DATE).alias("min_date"),
        F.max(DATE).alias("max_date"),
        _null_count(COUNTRY).alias("null_country"),
        _null_count(PLATFORM).alias("null_platform"),
    )


def profile_customers(customers: DataFrame) -> DataFrame:
    """Profile the grain, null counts and value ranges of the customer table."""
    return customers.agg(
        F.count("*").alias("total_customers"),
        count_distinct(USER).alias("distinct_uuids"),
        _null_count("gross_bookings_usd").alias("null_bookings"),
        _null_count("first_order_date").alias("null_first_date"),
        _null_count("customer_segment").alias("null_segment"),
        F.min("first_order_date").alias("earliest_customer"),
        F.max("first_order_date").alias("latest_customer"),
        F.min("total_orders").alias("min_orders"),
        F.max("total_orders").alias("max_orders"),
        rounded_ratio("sum(total_orders)", "count(total_orders)", 2).alias(
            "avg_orders"
        ),
        F.min("gross_bookings_usd").alias("min_bookings_usd"),
        F.max("gross_bookings_usd").alias("max_bookings_usd"),
    )


def find_rule_violations(
    orders: DataFrame, rule_ids: Collection[str] = tuple(MONEY_RULES)
) -> DataFrame:
    """Return one row per line and violated money rule, with the offending column, in one scan."""
    findings = array(*(MONEY_RULES[rule_id].finding() for rule_id in rule_ids))
    return (
        orders.filter(violates_any_rule(rule_ids))
        .select("*", inline(findings))
        .filter(col("rule_id").isNotNull())
    )


class Layers(Protocol):
    """The warehouse tables that the dashboard checks."""

    raw: DataFrame
    typed: DataFrame
    standardised: DataFrame
    clean: DataFrame
    deduped: DataFrame
    published: DataFrame
    customers: DataFrame


def _staged_row_checks() -> dict[str, Column]:
    """Return one check for each of the raw, typed, standardised and clean layers."""
    return {
        "S1": _null_count(SOURCE),
        "S2": count_if(MONEY_RULES["F02"].is_broken()),
        "S3": count_if("platform_unknown"),
        "S4": _null_count(COUNTRY),
    }


def _order_checks() -> dict[str, Column]:
    rule_checks = {rule_id: rule.is_broken() for rule_id, rule in MONEY_RULES.items()}
    return {"S6": col(PLATFORM).isNull(), **rule_checks}


def _duplicate_count(key: str) -> Column:
    return F.count("*") - count_distinct(key)


def _get_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Filter to keys that may be duplicated or null, leaving :func:`_duplicate_count` unchanged."""
    keys = df.select(key)
    candidates, _ = KeyFilter.of_repeats(keys, key, with_null=True).split(keys)
    return candidates


def _count_violations(layer: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts = layer.agg(*(count.alias(check_id) for check_id, count in checks.items()))
    return counts.unpivot([], list(checks), "check_id", "violations")


def _build_check_results(
    deduped: DataFrame, customers: DataFrame, *violation_counts: DataFrame
) -> DataFrame:
    """Combine ``violation_counts`` with the order key and customer checks into pass/fail results.

    Key checks are aggregated separately so their distinct counts do not shuffle the other counters.
    """
    order_results = _count_violations(deduped, {"S5": _duplicate_count(ORDER)})
    customer_results = _count_violations(
        customers,
        {"S7a": _duplicate_count(USER), "S7b": _null_count("customer_segment")},
    )
    names_by_id = map_from_arrays(
        lit(list(CHECK_NAMES)), lit(list(CHECK_NAMES.values()))
    )
    return reduce(
        DataFrame.unionByName, (*violation_counts, order_results, customer_results)
    ).select(
        "check_id",
        names_by_id[col("check_id")].alias("check_name"),
        coalesce_zero("violations").alias("violations"),
        when(col("violations") > 0, FAILED).otherwise(PASSED).alias("status"),
    )


def build_dashboard(layers: Layers) -> DataFrame:
    """Return pass or fail for every check, evaluating each only against its own stored layer."""
    staging_layers = (layers.raw, layers.typed, layers.standardised, layers.clean)
    staging_results = (
        _count_violations(layer, {check_id: count})
        for layer, (check_id, count) in zip(
            staging_layers, _staged_row_checks().items(), strict=True
        )
    )
    order_checks = {
        check_id: count_if(condition) for check_id, condition in _order_checks().items()
    }
    order_ids = _get_duplicate_candidates(layers.deduped, ORDER)
    return _build_check_results(
        order_ids,
        layers.customers,
        *staging_results,
        _count_violations(layers.published, order_checks),
    )


def build_dashboard_from_clean_rows(clean: DataFrame, as_of: date) -> DataFrame:
    """Run the :func:`build_dashboard` checks in one pass when the layers are not persisted.

    Clean rows retain everything the earlier layers are checked for. Those violations are counted
    during order deduplication, so only ids, dates and counters are spilled.
    """
    staging_checks = _staged_row_checks()
    order_checks = _order_checks()
    flags = {
        check_id: condition.cast("byte") for check_id, condition in order_checks.items()
    }
    orders = spill_to_parquet(
        drop_duplicate_orders(clean, **staging_checks).withColumns(flags),
        only=[ORDER, *SEGMENT_INPUTS, *staging_checks, *flags],
    )
    violation_counts = _count_violations(
        orders, {check_id: F.sum(check_id) for check_id in (*staging_checks, *flags)}
    )
    return _build_check_results(
        orders, build_customer_table(orders, as_of), violation_counts
    )
