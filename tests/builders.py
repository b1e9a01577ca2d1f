"""Builders for small test input tables. All ids, names and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill import schema

SCHEMAS = {
    "orders_historical": schema.FEED_SCHEMA,
    "orders_2024_2025": schema.FEED_SCHEMA,
    "order_csv_lines": schema.CSV_LINES_SCHEMA,
    "order_lines": schema.ORDER_LINES_SCHEMA,
    "order_updates": schema.UPDATES_SCHEMA,
    "city_countries": schema.CITIES_SCHEMA,
    "column_notes": schema.NOTES_SCHEMA,
}
COLUMN_ALIASES = dict(
    zip(
        "day user city country order parent platform rate price discount gross margin vfm promo"
        " status source".split(),
        schema.PUBLISHED_COLUMNS,
        strict=True,
    )
)
FIRST_LOAD = datetime(2025, 3, 1, tzinfo=UTC)

_VALID_LINE_DEFAULTS = {
    "day": date(2025, 1, 15),
    "user": "ann",
    "city": "Northby",
    "country": "US",
    "platform": "app",
    "rate": 1.0,
    "price": 12.0,
    "discount": 2.0,
    "gross": 10.0,
    "margin": 4.0,
    "vfm": 1.0,
    "promo": None,
    "status": "redeemed",
    "source": schema.HISTORICAL,
}
_ids = count(1)


def line(**overrides) -> dict:
    """Build a valid order line with a unique id; ``overrides`` are keyed by column alias."""
    order_id = f"o{next(_ids):07d}"
    row = _VALID_LINE_DEFAULTS | {"order": order_id, "parent": order_id} | overrides
    if isinstance(row["day"], str):
        row["day"] = date.fromisoformat(row["day"])
    return {COLUMN_ALIASES[alias]: value for alias, value in row.items()}


def make_feed_row(**overrides) -> dict:
    """Build a valid feed row of string columns; ``overrides`` are applied without conversion."""
    defaults = {
        name: None if value is None else str(value) for name, value in line().items()
    }
    return defaults | {
        COLUMN_ALIASES[alias]: value for alias, value in overrides.items()
    }


def update(loaded_hour: float, changed_hour: float, **overrides) -> dict:
    """Build an order update with load and change times given in hours after ``FIRST_LOAD``."""
    return line(**overrides) | {
        schema.DELIVERY_ID: next(_ids),
        schema.LOADED_AT: FIRST_LOAD + timedelta(hours=loaded_hour),
        schema.CHANGED_AT: FIRST_LOAD + timedelta(hours=changed_hour),
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        arrow_table = make_arrow_table(table_name, tables.get(table_name, ()))
        pq.write_table(arrow_table, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
