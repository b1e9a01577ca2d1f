"""Readers for input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

import logging
from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ordermill import schema
from ordermill.operators.joins import lookup_join
from ordermill.sources import files, starter_data
from ordermill.sources.tables import Table, Warehouse
from ordermill.sources.workspace import checkpoint_rows

log = logging.getLogger(__name__)

FEED_TABLES = {
    schema.HISTORICAL: "orders_historical",
    schema.RECENT: "orders_2024_2025",
}
UPDATES_TABLE = "order_updates"


class MissingColumnsError(ValueError):
    """Raised when an input feed is missing required order columns."""


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed, selecting the 15 order columns by name and casting them to strings.

    Falls back to ``<name>.csv``, which must be well formed and have a header.
    """
    parquet_path = table_path(data_dir, name)
    csv_path = table_path(data_dir, name, "csv")
    if files.exists(spark, parquet_path) or not files.exists(spark, csv_path):
        raw_df = spark.read.parquet(parquet_path)
    else:
        raw_df = spark.read.csv(
            csv_path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    missing = [
        column for column in schema.ORDER_COLUMNS if column not in raw_df.columns
    ]
    if missing:
        raise MissingColumnsError(
            f"Feed {name} in {data_dir} lacks the columns: {', '.join(missing)}"
        )
    return raw_df.to(schema.FEED_SCHEMA)


def read_feeds(
    spark: SparkSession, data_dir: str, tags: Collection[str] = tuple(FEED_TABLES)
) -> dict[str, DataFrame]:
    """Read the raw feeds into a dict keyed by lineage tag."""
    return {tag: read_feed(spark, data_dir, FEED_TABLES[tag]) for tag in tags}


def get_appended_orders_table(warehouse: Warehouse) -> Table:
    return warehouse.table(schema.APPENDED_TABLE, bucket_by=[schema.ORDER])


def get_merged_orders_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        schema.MERGED_TABLE, key=[schema.ORDER], bucket_by=[schema.ORDER]
    )


def find_order_lines(
    spark: SparkSession, data_dir: str, with_loads: bool = True
) -> Table | str:
    """Return the most recently committed order table, or the path of ``order_lines``.

    Incrementally loaded tables take precedence over ``order_lines``, which in turn takes
    precedence over the published order table.
    """
    warehouse = Warehouse(spark, data_dir)
    path = table_path(data_dir, "order_lines")
    has_order_lines = files.exists(spark, path)
    tables = (
        [get_appended_orders_table(warehouse), get_merged_orders_table(warehouse)]
        if with_loads
        else []
    )
    if not has_order_lines:
        tables.append(warehouse.table(schema.ORDER_TABLE))
    existing_tables = [table for table in tables if table.exists()]
    if not existing_tables and not has_order_lines:
        raise FileNotFoundError(
            f"{data_dir} has neither order_lines nor stored orders."
        )
    return max(existing_tables, key=Table.committed_at, default=path)


def read_order_lines(
    spark: SparkSession, data_dir: str, with_loads: bool = True
) -> DataFrame:
    """Read the typed order table (one row per order id), with or without incremental loads."""
    source = find_order_lines(spark, data_dir, with_loads)
    if isinstance(source, Table):
        return source.read().select(*schema.ORDER_LINES_SCHEMA.names)
    return spark.read.schema(schema.ORDER_LINES_SCHEMA).parquet(source)


def read_updates(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read incremental updates, optionally only those loaded on or after the UTC date ``since``.

    Each row is a complete version of one order line.
    """
    updates_df = spark.read.schema(schema.UPDATES_SCHEMA).parquet(
        table_path(data_dir, UPDATES_TABLE)
    )
    if since is None:
        return updates_df
    return updates_df.filter(
        col(schema.LOADED_AT) >= datetime.combine(since, time.min, UTC)
    )


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all revisions of the analysts' descriptions, falling back to the starter data."""
    path = table_path(data_dir, "column_notes")
    if files.exists(spark, path):
        return spark.read.schema(schema.NOTES_SCHEMA).parquet(path)
    log.warning("%s is missing; tables get the starter descriptions", path)
    notes = (
        (table, column, description)
        for table, descriptions in starter_data.DESCRIPTIONS.items()
        for column, description in descriptions.items()
    )
    rows = [(index, *note, None) for index, note in enumerate(notes)]
    return spark.createDataFrame(rows, schema.NOTES_SCHEMA)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated city-to-country lookup table, falling back to the starter data."""
    path = table_path(data_dir, "city_countries")
    if files.exists(spark, path):
        return spark.read.schema(schema.CITIES_SCHEMA).parquet(path)
    pairs = [
        (city, code) for code, cities in starter_data.CITIES.items() for city in cities
    ]
    log.warning(
        "%s is missing; only %d starter cities fill countries", path, len(pairs)
    )
    return spark.createDataFrame(pairs, schema.CITIES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw exports as one row per line, from ``order_csv_lines`` or else from CSV files."""
    path = table_path(data_dir, "order_csv_lines")
    if files.exists(spark, path):
        return spark.read.schema(schema.CSV_LINES_SCHEMA).parquet(path)
    return read_text_lines(spark, table_path(data_dir, "*", "csv"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with line numbers, without shuffling a whole file into one partition."""
    block_keys = ["file_name", "file_block_start"]
    lines_df = checkpoint_rows(
        spark.read.text(path, lineSep="\n").select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    # Row ids are consecutive within a block, so one offset per block turns them into line numbers.
    file_window = Window.partitionBy("file_name").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - col("last_row")).alias("offset"),
        )
    )
    return lookup_join(
        lines_df, checkpoint_rows(offsets_df), block_keys, spread_by=["row"]
    ).select("file_name", (col("row") + col("offset")).alias("line_no"), "line_text")
