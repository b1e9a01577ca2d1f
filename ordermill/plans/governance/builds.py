"""Catalog metadata for a build, persisted in the warehouse so that it outlives Spark's catalog."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from ordermill.operators import dictionary, revenue_views
from ordermill.operators.customers import build_customer_table, validate_customers
from ordermill.schema import CUSTOMER_TABLE, ORDER_TABLE
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import get_appended_orders_table, get_merged_orders_table
from ordermill.sources.tables import Table, Warehouse

TABLES = (ORDER_TABLE, CUSTOMER_TABLE)

_ENTRIES_TABLE = "catalog_entries"
_FOLDER = "folder"
_DESCRIPTION = "description"
_VIEW = "view"


class CatalogEntry(NamedTuple):
    """A table path relative to the warehouse, a table or column description, or a view's SQL."""

    kind: str
    name: str
    column: str | None
    text: str


def store_customers(warehouse: Warehouse, orders: DataFrame, as_of: date) -> DataFrame:
    table = warehouse.table(CUSTOMER_TABLE)
    return table.replace(build_customer_table(orders, as_of), check=validate_customers)


def catalog_entries(warehouse: Warehouse, notes: DataFrame) -> list[CatalogEntry]:
    """Build entries for the order and customer tables, their descriptions and the report views."""
    tables = {name: warehouse.table(name) for name in TABLES}
    column = col("column_name")
    table_filters = (
        (col("table_name") == name)
        & (column.isNull() | column.isin(table.read().columns))
        for name, table in tables.items()
    )
    # Safe to collect: at most one row remains per published table or column.
    descriptions = dictionary.get_latest_descriptions(
        notes.filter(reduce(or_, table_filters))
    ).collect()
    entries = [CatalogEntry(_DESCRIPTION, *row) for row in descriptions]
    for name, table in tables.items():
        entries.append(
            CatalogEntry(
                _FOLDER, name, None, table.location().removeprefix(warehouse.path)
            )
        )
    for name, report_sql in revenue_views.REPORTS.items():
        entries.append(CatalogEntry(_VIEW, name, None, report_sql()))
    return entries


def publish(
    warehouse: Warehouse, entries: Sequence[CatalogEntry], database: str | None
) -> Catalog:
    """Register a build in the catalog. Its views read the most recently committed order table."""
    catalog = Catalog(warehouse, database)
    order_tables = (
        warehouse.table(ORDER_TABLE),
        get_appended_orders_table(warehouse),
        get_merged_orders_table(warehouse),
    )
    catalog.follow_orders(
        max(filter(Table.exists, order_tables), key=Table.committed_at)
    )
    for kind, name, _, text in entries:
        if kind == _FOLDER:
            catalog.register(name, warehouse.path + text)
            descriptions = (
                entry
                for entry in entries
                if (entry.kind, entry.name) == (_DESCRIPTION, name)
            )
            catalog.describe(name, {entry.column: entry.text for entry in descriptions})
        elif kind == _VIEW:
            catalog.publish_view(name, text)
    return catalog


def record(warehouse: Warehouse, entries: Sequence[CatalogEntry]) -> None:
    """Persist the catalog entries in the warehouse, which marks the build as complete."""
    structs = (
        struct(*(lit(value).cast("string") for value in entry)) for entry in entries
    )
    entries_df = warehouse.spark.range(1, numPartitions=1).select(
        inline(array(*structs))
    )
    warehouse.table(_ENTRIES_TABLE).replace(entries_df.toDF(*CatalogEntry._fields))


def restore(warehouse: Warehouse, database: str | None) -> Catalog:
    """Republish the warehouse's last complete build from its persisted catalog entries."""
    entries_table = warehouse.table(_ENTRIES_TABLE)
    if not entries_table.exists():
        raise FileNotFoundError(f"{warehouse.path} holds no complete build.")
    return publish(
        warehouse,
        [CatalogEntry(*row) for row in entries_table.read().collect()],
        database,
    )


def new_scratch_database_name(spark: SparkSession) -> str:
    """Return the name of a new database in the shared scratch directory."""
    return Catalog(Warehouse(spark)).database
