"""Jobs that fully refresh the warehouse, document its tables and restore its catalog."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.operators import dictionary, quality
from ordermill.operators.joins import null_safe_join
from ordermill.plans import AS_OF
from ordermill.plans.governance import builds
from ordermill.plans.staging.chain import StagingChain
from ordermill.plans.staging.layers import StoredLayers
from ordermill.schema import ORDER_TABLE
from ordermill.sources.inputs import find_order_lines, read_notes, read_order_lines
from ordermill.sources.tables import Warehouse


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    database: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild every layer from the raw feeds and return the customer table.

    Builds, in order, the staging chain with its quality log, the customer table, descriptions,
    report views and the quality dashboard. ``resume`` skips completed staging stages. Views and
    descriptions are also persisted in the warehouse so that ``open_warehouse`` can restore them.
    """
    warehouse = Warehouse(spark, output_dir)
    orders = StagingChain(data_dir, warehouse).run(resume)
    customers = builds.store_customers(warehouse, orders, as_of)
    entries = builds.catalog_entries(warehouse, read_notes(spark, data_dir))
    builds.publish(warehouse, entries, database)
    dashboard = quality.build_dashboard(StoredLayers(spark, warehouse.path))
    warehouse.table("quality_dashboard").replace(dashboard)
    builds.record(warehouse, entries)
    return customers


def open_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Restore a built warehouse's tables, views and descriptions using only its directory.

    No data is rebuilt or rewritten. Queries the restored tables and revenue mix views, and returns
    one row per object and per column with its description and populated row count.
    """
    catalog = builds.restore(Warehouse(spark, data_dir), database)
    names_by_type = {
        "table": builds.TABLES,
        "view": ("monthly_revenue_mix", "recent_revenue_mix"),
    }
    count_dfs = (
        dictionary.filled_rows(spark.table(catalog.name_of(name))).withColumns(
            {"object_name": lit(name), "object_type": lit(object_type)}
        )
        for object_type, names in names_by_type.items()
        for name in names
    )
    join_keys = ["object_name", "column_name"]
    descriptions = catalog.descriptions(*builds.TABLES).toDF(*join_keys, "description")
    joined = null_safe_join(
        reduce(DataFrame.unionByName, count_dfs), descriptions, join_keys, "left"
    )
    return joined.select(
        "object_name", "object_type", "column_name", "description", "filled_rows"
    )


def reopen_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Simulate a restart by building the warehouse and restoring it into a new, empty database.

    Returns the result of ``open_warehouse``, which cannot rely on names registered by the build.
    """
    warehouse_dir = Warehouse(spark, output_dir).path
    warehouse_full_refresh(spark, data_dir, warehouse_dir, as_of)
    return open_warehouse(spark, warehouse_dir, builds.new_scratch_database_name(spark))


def describe_published_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Write and document the order and customer tables, and return their catalog descriptions.

    The latest non-blank note on each table and column becomes its catalog comment; setting comments
    does not rewrite the data. Returns one row per table and column.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(ORDER_TABLE)
    source = find_order_lines(spark, data_dir)
    if isinstance(source, str) or source.path != table.path:
        table.replace(read_order_lines(spark, data_dir))
    builds.store_customers(warehouse, table.read(), as_of)
    entries = builds.catalog_entries(warehouse, read_notes(spark, data_dir))
    builds.record(warehouse, entries)
    return builds.publish(warehouse, entries, database).descriptions(*builds.TABLES)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the order table with its description and a profile of its values.

    The profile contains the null count, empty string count and exact distinct count.
    """
    orders = read_order_lines(spark, data_dir)
    notes = read_notes(spark, data_dir)
    return dictionary.build_data_dictionary(orders, ORDER_TABLE, notes)
