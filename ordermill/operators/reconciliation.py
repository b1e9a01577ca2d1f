"""Reconciliation between layers: missing rows, inflated customer counts, conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from ordermill.functions.lifecycle import checkout_id, is_sale
from ordermill.functions.money import coalesce_zero, rounded_usd, total_money
from ordermill.functions.text import is_non_empty, trim_whitespace
from ordermill.operators.joins import lookup_join, null_safe_join
from ordermill.operators.key_filter import KeyFilter
from ordermill.operators.merges import row_digest
from ordermill.schema import (
    COUNTRY,
    DATE,
    GROSS,
    HISTORICAL,
    LIST_PRICE,
    ORDER,
    ORDER_COLUMNS,
    PARENT_ORDER,
    PLATFORM,
    FX_RATE,
    SOURCE,
    USER,
)
from ordermill.sources.workspace import checkpoint_rows, spill_to_parquet

# Columns that should be identical across all lines of a checkout.
CHECKOUT_COLUMNS = (DATE, USER, COUNTRY, PLATFORM, FX_RATE)


def reconcile_customer_counts(
    raw: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count customers at each layer and measure how much id variants inflate the count."""
    raw_ids = raw.select(USER).distinct()
    published_ids = orders.select(USER).distinct()
    metrics = {
        "raw_users": raw_ids.agg(count(USER)),
        "trimmed_users": raw_ids.agg(count_distinct(trim_whitespace(USER))),
        "published_users": published_ids.agg(count(USER)),
        "customer_rows": customers.agg(count("*")),
        "duplicate_orders": orders.agg(count(ORDER) - count_distinct(ORDER)),
        "case_folded_users": published_ids.agg(count_distinct(lower(USER))),
    }
    excess_customers = col("customer_rows") - col("case_folded_users")
    return (
        raw.sparkSession.range(1, numPartitions=1)
        .select(*(metric.scalar().alias(name) for name, metric in metrics.items()))
        .withColumn(
            "inflation_pct", try_divide(100 * excess_customers, "case_folded_users")
        )
    )


def _aggregate_user_totals(df: DataFrame, layer: str) -> DataFrame:
    return (
        df.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(count("*").alias(f"{layer}_rows"), total_money(GROSS).alias("gross"))
        .select(USER, f"{layer}_rows", rounded_usd("gross").alias(f"{layer}_gross_usd"))
    )


def trace_customers(
    standardised: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare each user's row count and bookings across the feeds, order table and customer table.

    Filter the result on ``user_uuid`` for a spot check; Spark pushes that down to the three inputs.
    """
    customer_totals = customers.select(
        USER,
        col("total_orders").alias("customer_orders"),
        col("gross_bookings_usd").alias("customer_gross_usd"),
    )
    orders_match = col("published_rows").eqNullSafe(col("customer_orders"))
    gross_matches = col("published_gross_usd").eqNullSafe(col("customer_gross_usd"))
    return (
        _aggregate_user_totals(standardised, "raw")
        .join(_aggregate_user_totals(orders, "published"), USER, "left")
        .join(customer_totals, USER, "left")
        .select(
            USER,
            "raw_rows",
            coalesce_zero("published_rows").alias("published_rows"),
            "raw_gross_usd",
            "published_gross_usd",
            "customer_orders",
            "customer_gross_usd",
            (orders_match & gross_matches).alias("is_consistent"),
        )
    )


def _conflicting_columns(columns: Sequence[str]) -> Column:
    """Build an aggregate listing the ``columns`` with multiple values; null counts as a value."""
    conflict_exprs = (
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in columns
    )
    return expr(f"concat_ws(',', {', '.join(conflict_exprs)})").alias(
        "differing_columns"
    )


def duplicate_conflicts(standardised: DataFrame) -> DataFrame:
    """Return each duplicated order with its distinct version count and the columns that differ.

    Most orders are unique, so duplicate ids are found first and only their rows are compared.
    """
    value_cols = [name for name in ORDER_COLUMNS if name != ORDER]
    duplicate_ids = checkpoint_rows(
        standardised.groupBy(ORDER)
        .count()
        .filter(is_non_empty(ORDER) & (col("count") > 1))
    )
    versions = (
        lookup_join(
            standardised,
            duplicate_ids.select(ORDER),
            [ORDER],
            [USER, DATE],
            "left_semi",
        )
        .groupBy(ORDER, *value_cols)
        .agg(
            count("*").alias("rows"),
            count_if(col(SOURCE) == HISTORICAL).alias("historical_rows"),
        )
    )
    return versions.groupBy(ORDER).agg(
        F.sum("rows").alias("copies"),
        F.sum("historical_rows").between(1, F.sum("rows") - 1).alias("in_both_feeds"),
        count("*").alias("versions"),
        _conflicting_columns(value_cols),
    )


def find_checkout_conflicts(orders: DataFrame) -> DataFrame:
    """Return checkouts whose lines have conflicting values in a checkout-level column."""
    return (
        orders.filter(is_non_empty(PARENT_ORDER))
        .groupBy(PARENT_ORDER)
        .agg(count("*").alias("line_count"), _conflicting_columns(CHECKOUT_COLUMNS))
        .filter(is_non_empty("differing_columns"))
    )


def find_suspected_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find paid sales with the same user, date and price across multiple checkouts.

    A resubmitted checkout gets new ids, so deduplication by order id cannot detect it.
    Returns one row per group, regardless of its number of lines.
    """
    is_paid = is_sale() & (col(GROSS) > 0)
    return (
        orders.filter(is_non_empty(USER) & col(DATE).isNotNull() & is_paid)
        .groupBy(USER, DATE, LIST_PRICE, GROSS)
        .agg(
            count_distinct(checkout_id()).alias("checkouts"),
            count("*").alias("line_count"),
            F.min(ORDER).alias("first_order_uuid"),
            F.max(ORDER).alias("last_order_uuid"),
        )
        .filter(col("checkouts") > 1)
    )


def _find_updated_orders(old_release: DataFrame, new_release: DataFrame) -> DataFrame:
    """Return orders present in both releases that differ in at least one order column."""
    old_rows = old_release.select(ORDER, struct(*ORDER_COLUMNS).alias("old"))
    changed_cols = (
        when(expr(f"NOT {name} <=> old.{name}"), name) for name in ORDER_COLUMNS
    )
    return (
        null_safe_join(new_release, old_rows, [ORDER], "inner")
        .select(
            ORDER,
            lit("updated").alias("change_type"),
            concat_ws(",", *changed_cols).alias("changed_columns"),
            col(f"old.{COUNTRY}").alias("old_country"),
            col(COUNTRY).alias("new_country"),
            USER,
            SOURCE,
        )
        .filter(col("changed_columns") != "")
    )


def diff_releases(old_release: DataFrame, new_release: DataFrame) -> DataFrame:
    """Return inserted and updated orders with their changed columns, using null-safe comparison.

    Row digests are compared first, so full rows are shuffled only where the digests differ.
    """
    old_digests = old_release.select(ORDER, row_digest().alias("old_digest"))
    new_digests = new_release.select(
        ORDER,
        col(COUNTRY).alias("new_country"),
        USER,
        SOURCE,
        row_digest().alias("digest"),
    )
    change_type = when(col("old_digest").isNull(), "inserted").otherwise("updated")
    changes = spill_to_parquet(
        null_safe_join(new_digests, old_digests, [ORDER], "left")
        .filter("NOT digest <=> old_digest")
        .withColumn("change_type", change_type)
        .drop("digest", "old_digest")
    )
    updated_keys = KeyFilter.of(changes.filter("change_type = 'updated'"), ORDER)
    old_rows, new_rows = (
        updated_keys.split(release)[0] for release in (old_release, new_release)
    )
    inserted = changes.filter("change_type = 'inserted'")
    return _find_updated_orders(old_rows, new_rows).unionByName(
        inserted, allowMissingColumns=True
    )
