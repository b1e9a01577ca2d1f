"""Merge operators for incremental loads. Each returns only the rows that must be written."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    unix_date,
    unix_seconds,
    when,
)

from ordermill.functions.lifecycle import (
    is_refund,
    order_month,
    lifecycle_status_columns,
)
from ordermill.functions.money import (
    line_money,
    coalesce_zero,
    apply_sign,
    sum_money,
    usd,
)
from ordermill.operators.calendar import SECONDS_PER_DAY
from ordermill.operators.customers import build_customer_table
from ordermill.operators.joins import lookup_join, find_missing_rows
from ordermill.schema import (
    CHANGED_AT,
    DATE,
    DELIVERY_ID,
    GROSS,
    INCREMENTAL,
    LOADED_AT,
    NUMERIC_COLUMNS,
    ORDER,
    ORDER_COLUMNS,
    PUBLISHED_COLUMNS,
    SOURCE,
    USER,
)
from ordermill.sources.workspace import checkpoint_rows

VERSION_COLUMNS = (CHANGED_AT, DELIVERY_ID)
VALUE_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != ORDER)

_METRICS = ("orders", "refunds", "gross")


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null order id."""
    return updates.filter(col(ORDER).isNotNull())


def get_latest_versions(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest update for each order, by change time and then delivery id."""
    latest = F.max(struct(*VERSION_COLUMNS, *VALUE_COLUMNS)).alias("latest")
    orders = filter_keyed_updates(updates).groupBy(ORDER).agg(latest, *aggregates)
    return orders.select("*", "latest.*").drop("latest")


def with_stored_row(
    incoming: DataFrame, stored: DataFrame, key: str = ORDER
) -> DataFrame:
    """Add the stored row for each incoming key as the struct ``stored``, null if there is none.

    The table is filtered to the incoming keys first, so that a small load never shuffles it.
    """
    matched_rows = stored.join(incoming.select(key), key, "left_semi")
    stored_structs = matched_rows.select(key, struct(*stored.columns).alias("stored"))
    return incoming.join(stored_structs, key, "left")


def _stored_struct(columns: tuple[str, ...]) -> Column:
    return struct(*(f"stored.{name}" for name in columns))


def is_newer_than_stored() -> Column:
    """Return whether the incoming version is newer than the one added by :func:`with_stored_row`.

    A missing stored version is older than any other.
    """
    return struct(*VERSION_COLUMNS) > _stored_struct(VERSION_COLUMNS)


def is_older_than_stored() -> Column:
    return struct(*VERSION_COLUMNS) < _stored_struct(VERSION_COLUMNS)


def _get_first_loads(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first loaded update of each order that is not in ``stored``."""
    sort_columns = (LOADED_AT, DATE, DELIVERY_ID)
    first_load = F.min(
        struct(*sort_columns, *(name for name in VALUE_COLUMNS if name != DATE))
    )
    first_loads = (
        filter_keyed_updates(updates).groupBy(ORDER).agg(first_load.alias("first"))
    )
    return find_missing_rows(first_loads, stored, [ORDER]).select(ORDER, "first.*")


def new_orders(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to append: the first loaded version of each order not in ``stored``."""
    inserts = _get_first_loads(stored, updates).withColumn(SOURCE, lit(INCREMENTAL))
    return inserts.select(*PUBLISHED_COLUMNS)


def compute_load_completeness(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Count new orders by days from order date to first load (UTC), with a cumulative share."""
    load_day = floor(unix_seconds(LOADED_AT) / SECONDS_PER_DAY)
    order_count = F.sum("orders")
    loaded_share = order_count.over(Window.orderBy("days_to_load")) / order_count.over(
        Window.partitionBy()
    )
    return (
        _get_first_loads(stored, updates)
        .filter(col(DATE).isNotNull())
        .groupBy((load_day - unix_date(DATE)).alias("days_to_load"))
        .agg(count("*").alias("orders"))
        .withColumn("loaded_share", loaded_share)
    )


def row_digest() -> Column:
    """Return a 16-byte hash of the value columns for change detection. Adding 0 normalises -0.0."""
    values = (
        (col(name) + 0.0).alias(name) if name in NUMERIC_COLUMNS else name
        for name in VALUE_COLUMNS
    )
    return unhex(md5(to_json(struct(*values))))


def with_merge_metadata(orders: DataFrame) -> DataFrame:
    """Return the order table with null version columns and a digest of each row's original values."""
    return orders.select(
        *PUBLISHED_COLUMNS,
        lit(None).cast("timestamp").alias(CHANGED_AT),
        lit(None).cast("long").alias(DELIVERY_ID),
        row_digest().alias("original"),
    )


def newer_lines(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into a table built by :func:`with_merge_metadata`.

    An older version never overwrites a newer one. The stored value columns are not read.
    """
    stored_metadata = stored.select(ORDER, SOURCE, *VERSION_COLUMNS, "original")
    return (
        with_stored_row(get_latest_versions(updates), stored_metadata)
        .filter(is_newer_than_stored())
        .select(
            *ORDER_COLUMNS,
            coalesce(f"stored.{SOURCE}", lit(INCREMENTAL)).alias(SOURCE),
            *VERSION_COLUMNS,
            "stored.original",
        )
    )


def with_merge_action(merged: DataFrame) -> DataFrame:
    """Return the published columns of a :func:`with_merge_metadata` table, plus ``merge_action``.

    The action is the net effect of all merges on each row.
    """
    action = (
        when(col(CHANGED_AT).isNull(), "unchanged")
        .when(col("original").isNull(), "inserted")
        .when(col("original") == row_digest(), "unchanged")
        .otherwise("updated")
    )
    return merged.select(*PUBLISHED_COLUMNS, action.alias("merge_action"))


def compute_line_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return changed lines as ``before`` (null for inserts) and ``after``, skipping no-op updates."""
    return (
        with_stored_row(get_latest_versions(updates), orders.select(*ORDER_COLUMNS))
        .select(
            ORDER, col("stored").alias("before"), struct(*ORDER_COLUMNS).alias("after")
        )
        .filter(~col("before").eqNullSafe(col("after")))
    )


def get_affected_users(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the users who own an updated order, in the stored table or in any of its updates.

    Superseded versions are included, since an earlier refresh may have seen one as the latest.
    """
    update_owners = filter_keyed_updates(updates).select(ORDER, USER)
    stored_owners = orders.join(
        update_owners.select(ORDER).distinct(), ORDER, "left_semi"
    )
    return (
        update_owners.select(USER).union(stored_owners.select(USER)).dropna().distinct()
    )


def refresh_customers(
    customers: DataFrame, orders: DataFrame, updates: DataFrame, as_of: date
) -> DataFrame:
    """Return the customer table at ``as_of``, after applying all ``updates`` to ``orders``.

    Only users from :func:`get_affected_users` are rebuilt from their order lines. All others keep
    their stored row, with recency and segment recomputed.
    """
    affected_users = checkpoint_rows(get_affected_users(orders, updates))
    latest_versions = get_latest_versions(updates).select(*ORDER_COLUMNS)
    affected_lines = (
        lookup_join(orders, affected_users, [USER], spread_by=[ORDER], how="left_semi")
        .join(latest_versions.select(ORDER), ORDER, "left_anti")
        .select(*ORDER_COLUMNS)
        .unionByName(latest_versions)
    )
    unaffected = customers.join(affected_users, USER, "left_anti").withColumns(
        lifecycle_status_columns(as_of)
    )
    return unaffected.unionByName(build_customer_table(affected_lines, as_of))


def _aggregate_monthly_metrics(lines: DataFrame, weight: Column) -> DataFrame:
    return lines.groupBy(order_month()).agg(
        F.sum(weight).alias("orders"),
        F.sum(when(is_refund(), weight).otherwise(0)).alias("refunds"),
        sum_money(apply_sign(line_money(GROSS), weight)).alias("gross"),
    )


def build_reported_months(orders: DataFrame) -> DataFrame:
    """Build the baseline of monthly orders, refunds and gross (as money), with after equal to before."""
    metric_columns = (
        col(name).alias(f"{name}_{state}")
        for name in _METRICS
        for state in ("before", "after")
    )
    return _aggregate_monthly_metrics(orders, lit(1)).select(
        "order_month", *metric_columns, lit(False).alias("is_restated")
    )


def restate_months(reported: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated metrics for the :func:`build_reported_months` rows affected by ``changes``.

    Each change subtracts its old line and adds its new one; unchanged lines are not read again.
    A month whose earlier restatement has since been undone reverts to its original metrics.
    """
    deltas = (
        changes.selectExpr("stack(2, before, -1, after, 1) AS (line, weight)")
        .filter(col("line").isNotNull())
        .select("line.*", "weight")
    )
    metric_columns = []
    for name in _METRICS:
        sum_metric = (
            sum_money
            if name == "gross"
            else lambda column: coalesce_zero(F.sum(column))
        )
        before = sum_metric(f"{name}_before")
        after = sum_metric(coalesce(name, f"{name}_before"))
        metric_columns += [before.alias(f"{name}_before"), after.alias(f"{name}_after")]
    return (
        _aggregate_monthly_metrics(deltas, col("weight"))
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            *metric_columns,
            (count("orders") > 0).alias("is_restated"),
            bool_or("is_restated").alias("was_restated"),
        )
        .filter("is_restated OR was_restated")
        .drop("was_restated")
    )


def convert_months_to_usd(months: DataFrame) -> DataFrame:
    """Convert monthly gross to USD, dropping months with no orders either before or after."""
    usd_names = {
        f"gross_{state}": f"gross_{state}_usd" for state in ("before", "after")
    }
    return (
        months.filter("orders_before > 0 OR orders_after > 0")
        .withColumns({name: coalesce_zero(usd(name)) for name in usd_names})
        .withColumnsRenamed(usd_names)
    )
