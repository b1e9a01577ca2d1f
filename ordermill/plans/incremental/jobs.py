"""Idempotent incremental jobs. Each can safely be interrupted, rerun or given replayed loads.

A job writes its initial table on first use of an output directory and afterwards writes only the
rows that a batch of loads changes. The order tables are bucketed by order id, so a merge shuffles
only the incoming batch, not the target table. ``since`` lets a scheduled run skip loads from
earlier days. Report and customer jobs pointed at the output directory read the updated orders, as
do the report views in ``database``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.functions.money_rules import violates_any_rule
from ordermill.operators import history, merges, quarantine, revenue_views
from ordermill.operators.calendar import time_slices, utc_months
from ordermill.operators.customers import build_customer_table, validate_customers
from ordermill.operators.validation import validate
from ordermill.plans import AS_OF, AS_OF_AFTER_LOADS
from ordermill.schema import (
    CUSTOMER_TABLE,
    DELIVERY_ID,
    LOADED_AT,
    ORDER,
    PUBLISHED_COLUMNS,
)
from ordermill.sources.catalog import Catalog, refresh_order_views
from ordermill.sources.inputs import (
    get_appended_orders_table,
    get_merged_orders_table,
    read_order_lines,
    read_updates,
)
from ordermill.sources.tables import Table, Warehouse
from ordermill.sources.workspace import checkpoint_rows

DEFAULT_BATCHES = 2

# Takes the existing order lines and a batch of updates, and returns the rows to write.
ChangedRowsFn = Callable[[DataFrame, DataFrame], DataFrame]


def _split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    return [
        updates.filter(condition)
        for condition in time_slices(updates, col(LOADED_AT), num_batches)
    ]


def _read_lines_before_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines(spark, data_dir, with_loads=False)


def _quarantine_unkeyed_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    unkeyed = updates.filter(col(ORDER).isNull())
    warehouse.table("updates_without_order").append_missing(unkeyed, [DELIVERY_ID])


def _apply_batch(
    table: Table, batch: DataFrame, get_changed_rows: ChangedRowsFn
) -> None:
    """Write the rows a batch changes, comparing it only with existing lines for its order ids."""
    order_ids = merges.filter_keyed_updates(batch).select(ORDER).distinct()
    table.add(get_changed_rows(table.read(matching=order_ids), batch))


def _apply_loads(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    batches: int,
    get_changed_rows: ChangedRowsFn,
    database: str | None,
) -> DataFrame:
    """Apply the loads in batches and return the validated table."""
    _quarantine_unkeyed_updates(warehouse, updates)
    for batch in _split_into_batches(updates, batches):
        _apply_batch(table, batch, get_changed_rows)
        refresh_order_views(warehouse, database)
    orders = table.read()
    validate(orders, table.path, unique=ORDER)
    return orders


def append_new_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append orders that are not yet in the table, keeping the first loaded version of each.

    Existing lines are never updated, and new orders are tagged 'incremental'. Updates without an
    order id are quarantined in a separate table.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = read_updates(spark, data_dir, since)
    table = get_appended_orders_table(warehouse)
    table.read_or_create(
        _read_lines_before_loads(spark, data_dir).select(*PUBLISHED_COLUMNS)
    )
    return _apply_loads(warehouse, table, updates, batches, merges.new_orders, database)


def upsert_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert new orders, status changes and corrections so that each line has its latest state.

    Keeps the version with the latest change time, regardless of arrival order. ``merge_action``
    compares each line with the initial table. Updates without an order id are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = read_updates(spark, data_dir, since)
    table = get_merged_orders_table(warehouse)
    table.read_or_create(
        merges.with_merge_metadata(_read_lines_before_loads(spark, data_dir))
    )
    merged = _apply_loads(
        warehouse, table, updates, batches, merges.newer_lines, database
    )
    return merges.with_merge_action(merged)


def live_report_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge the loads month by month and snapshot the revenue mix views after each month.

    Both views are published once, before the first load. ``load_month`` is the UTC load month just
    merged, or null for the initial snapshot. Snapshots are immutable once written.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = read_updates(spark, data_dir)
    table = get_merged_orders_table(warehouse)
    snapshots = warehouse.table("report_readings")
    if table.exists() and not snapshots.exists() and len(table.commits()) > 1:
        raise ValueError(
            f"{table.path} already holds loads, so earlier readings cannot be taken."
        )
    table.read_or_create(
        merges.with_merge_metadata(_read_lines_before_loads(spark, data_dir))
    )
    _quarantine_unkeyed_updates(warehouse, updates)

    catalog = Catalog(warehouse, database)
    views = ("monthly_revenue_mix", "recent_revenue_mix")
    catalog.follow_orders(table)
    for name in views:
        catalog.publish_view(name, revenue_views.REPORTS[name](paired=True))

    def snapshot_views(month: date | None) -> None:
        label = (month or date.min).isoformat()
        if label > (snapshots.last_label() or ""):
            monthly, recent = (
                spark.table(catalog.name_of(name)).select(
                    lit(month).cast("date").alias("load_month"),
                    lit(name.removesuffix("_revenue_mix")).alias("report"),
                    "*",
                )
                for name in views
            )
            snapshots.append(
                monthly.unionByName(recent, allowMissingColumns=True), label
            )

    snapshot_views(None)
    for month, condition in utc_months(updates, col(LOADED_AT)).items():
        _apply_batch(table, updates.filter(condition), merges.newer_lines)
        catalog.follow_orders(table)
        snapshot_views(month)
    return snapshots.read()


def quarantine_bad_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's latest valid version and quarantine versions that violate a money rule.

    Returns one row per quarantined version, with its numeric values and violated rules. ``outcome``
    is 'superseded' if a later version was accepted, 'fell_back' if an earlier one was accepted, and
    'missing' otherwise.
    """
    warehouse = Warehouse(spark, output_dir)
    updates = read_updates(spark, data_dir)
    _quarantine_unkeyed_updates(warehouse, updates)
    versions = quarantine.union_order_versions(
        _read_lines_before_loads(spark, data_dir), updates
    )

    def validate_accepted(df: DataFrame) -> None:
        validate(
            df,
            "orders_accepted",
            unique=ORDER,
            forbid={"a broken rule": violates_any_rule()},
        )

    quarantined = warehouse.table("order_quarantine").replace(
        quarantine.get_quarantined_versions(versions)
    )
    latest_valid = quarantine.get_latest_valid_versions(versions)
    accepted = warehouse.table("orders_accepted").replace(
        latest_valid, check=validate_accepted
    )
    return quarantine.build_correction_report(quarantined, accepted)


def refresh_customers_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF_AFTER_LOADS,
) -> DataFrame:
    """Refresh the stored customer table, recomputing only the customers affected by updates.

    The result equals a full rebuild from the merged lines on ``as_of``: a line reassigned to
    another user affects both customers, and a customer with no remaining lines is removed.
    """
    orders = _read_lines_before_loads(spark, data_dir)
    table = Warehouse(spark, output_dir).table(CUSTOMER_TABLE)
    existing = table.read_or_create(build_customer_table(orders, AS_OF))
    refreshed = merges.refresh_customers(
        existing, orders, read_updates(spark, data_dir), as_of
    )
    return table.replace(refreshed, check=validate_customers)


def restate_monthly_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly figures as first reported and as restated for late orders and corrections.

    Only months affected by an actual change are rewritten and flagged ``is_restated``. Lines that
    are resent unchanged are ignored.
    """
    orders = _read_lines_before_loads(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("monthly_bookings", ["order_month"])
    reported = table.read_or_create(merges.build_reported_months(orders))
    changes = merges.compute_line_changes(orders, read_updates(spark, data_dir))
    table.upsert(merges.restate_months(reported, changes))
    return merges.convert_months_to_usd(table.read())


def order_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    since: date | None = None,
) -> DataFrame:
    """Maintain each order's status periods, correcting them for late-arriving versions.

    A late version can split a period, so the status event at every change time is also stored.
    Events are written last, so an interrupted batch is simply reprocessed on the next run.
    """
    warehouse = Warehouse(spark, output_dir)
    periods_table = warehouse.table(
        "order_status_history", [ORDER, "version"], bucket_by=[ORDER]
    )
    events_table = warehouse.table("order_status_points", bucket_by=[ORDER])
    for batch in _split_into_batches(read_updates(spark, data_dir, since), batches):
        batch_events = checkpoint_rows(history.build_status_events(batch))
        if not events_table.exists():
            periods_table.replace(
                checkpoint_rows(history.build_status_periods(batch_events))
            )
            events_table.replace(batch_events)
        else:
            order_ids = batch_events.select(ORDER).distinct()
            existing_events = checkpoint_rows(events_table.read(order_ids))
            old_periods = periods_table.read(order_ids)
            all_events = history.build_status_events(
                existing_events.unionByName(batch_events)
            )
            new_periods = checkpoint_rows(history.build_status_periods(all_events))
            periods_table.upsert(
                new_periods,
                deleted=old_periods.join(new_periods, periods_table.key, "left_anti"),
            )
            events_table.append(
                batch_events.join(existing_events, DELIVERY_ID, "left_anti").select(
                    *batch_events.columns
                )
            )
    return periods_table.read()


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load latency of new orders in days, showing when a day's figures are final.

    Returns one row per delay, with the cumulative share of new, dated orders loaded by then.
    """
    orders = _read_lines_before_loads(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return merges.compute_load_completeness(orders, updates)
