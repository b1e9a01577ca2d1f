"""Publish warehouse tables, views and their comments to the Spark catalog."""

from collections.abc import Mapping
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from ordermill.functions.text import sql_string_literal
from ordermill.schema import ORDER, ORDER_LINES_SCHEMA
from ordermill.sources.buckets import register_bucketed
from ordermill.sources.inputs import find_order_lines
from ordermill.sources.tables import TOMBSTONE_COLUMN, UPSERT, Commit, Table, Warehouse

# The base view for all report views, and the only one that must be redefined after a load.
CURRENT_ORDERS = "order_lines"

_PART_PREFIX = "ordermill_part_"


def _parquet_sql(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _order_lines_sql(source: Table | str, part_tables: Mapping[Commit, str]) -> str:
    """Build a query for the order lines in a Parquet path or in a table's current snapshot.

    Commits in ``part_tables`` are read through those catalog tables, the others directly by path.
    """
    columns = ", ".join(ORDER_LINES_SCHEMA.names)
    if isinstance(source, str):
        return f"SELECT {columns} FROM {_parquet_sql(source)}"
    base_queries, upsert_queries = [], []
    for commit in source.commits():
        select_body = f"{columns} FROM {part_tables.get(commit) or _parquet_sql(source.folder(commit))}"
        if commit.kind == UPSERT:
            upsert_queries.append(
                f"SELECT {commit.number} AS turn, {TOMBSTONE_COLUMN}, {select_body}"
            )
        else:
            base_queries.append(f"SELECT {select_body}")
    if not upsert_queries:
        return " UNION ALL ".join(base_queries)
    return f"""
        WITH changes AS ({" UNION ALL ".join(upsert_queries)})
        SELECT * FROM ({" UNION ALL ".join(base_queries)}) LEFT ANTI JOIN changes USING ({ORDER})
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, max(turn) OVER (PARTITION BY {ORDER}) AS last_turn FROM changes)
        WHERE turn = last_turn AND NOT {TOMBSTONE_COLUMN}"""


def _short_hash(path: str) -> str:
    return sha256(path.encode()).hexdigest()[:12]


def default_database(warehouse: Warehouse) -> str:
    return f"ordermill_{_short_hash(warehouse.path)}"


def refresh_order_views(warehouse: Warehouse, database: str | None) -> None:
    """Point the warehouse's views at its latest orders, if its catalog database exists."""
    if warehouse.spark.catalog.databaseExists(
        f"`{database or default_database(warehouse)}`"
    ):
        Catalog(warehouse, database).follow_orders()


class Catalog:
    """The catalog database of a warehouse.

    A named database uses Spark's default location. The default database is named from a hash of the
    warehouse path and located under that path. Tables are external and stored outside the database
    location in both cases, so dropping a table or the database deletes no data.
    """

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.database = database or default_database(warehouse)
        location_clause = (
            ""
            if database
            else f"LOCATION {sql_string_literal(f'{warehouse.path}/catalog')}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}"
        )

    def name_of(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def register(
        self, name: str, location: str, schema: StructType | None = None
    ) -> None:
        """Point a table at a Parquet directory. An existing table keeps its comments and views."""
        if self.spark.catalog.tableExists(self.name_of(name)):
            self.spark.sql(
                f"ALTER TABLE {self.name_of(name)} SET LOCATION {sql_string_literal(location)}"
            )
            self.spark.catalog.refreshTable(self.name_of(name))
        else:
            self.spark.catalog.createTable(
                self.name_of(name), location, "parquet", schema
            )

    def follow_orders(self, source: Table | str | None = None) -> None:
        """Point all report views at ``source``, which defaults to the warehouse's current orders."""
        source = source or find_order_lines(self.spark, self.warehouse.path)
        part_tables = self._register_parts(source) if isinstance(source, Table) else {}
        view_sql = _order_lines_sql(source, part_tables)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(CURRENT_ORDERS)} AS {view_sql}"
        )
        existing = self.spark.sql(
            f"SHOW TABLES IN `{self.database}` LIKE '{_PART_PREFIX}*'"
        ).collect()
        for stale_table in {self.name_of(row.tableName) for row in existing} - set(
            part_tables.values()
        ):
            self.spark.sql(f"DROP TABLE {stale_table}")

    def _register_parts(self, table: Table) -> dict[Commit, str]:
        """Register the bucketed commits of a table that has upserts, and return their table names.

        Spark only gets bucketing metadata from the catalog. If read by path, a commit's data would
        be shuffled for the join with the upserts every time a view is queried.
        """
        commits, part_tables = table.commits(), {}
        if not table.bucket_by or all(commit.kind != UPSERT for commit in commits):
            return part_tables
        for commit in commits:
            if commit.buckets:
                path = table.folder(commit)
                name = part_tables[commit] = self.name_of(
                    _PART_PREFIX + _short_hash(path)
                )
                register_bucketed(
                    self.spark,
                    name,
                    path,
                    ORDER_LINES_SCHEMA,
                    table.bucket_by,
                    commit.buckets,
                )
        return part_tables

    def publish_view(self, name: str, report_sql: str) -> DataFrame:
        """Create or replace a report view over the base view defined by :meth:`follow_orders`."""
        view_sql = report_sql.format(orders=self.name_of(CURRENT_ORDERS))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {view_sql}")
        return self.spark.table(self.name_of(name))

    def describe(self, name: str, descriptions: Mapping[str | None, str]) -> None:
        """Set the table comment (key None) and column comments from ``descriptions``.

        This is a metadata-only operation. Comments missing from ``descriptions`` are cleared.
        """
        table = self.name_of(name)
        self.spark.sql(
            f"COMMENT ON TABLE {table} IS {sql_string_literal(descriptions.get(None, ''))}"
        )
        for field in self.spark.table(table).schema:
            comment = descriptions.get(field.name, "")
            if comment != field.metadata.get("comment", ""):
                self.spark.sql(
                    f"ALTER TABLE {table} ALTER COLUMN `{field.name}` COMMENT {sql_string_literal(comment)}"
                )

    def descriptions(self, *names: str) -> DataFrame:
        """Return the comments stored in the catalog: one row per column and one per table."""
        comment_dfs = []
        for name in names:
            table = self.name_of(name)
            table_name = lit(name).alias("table_name")
            columns = self.spark.sql(f"DESCRIBE TABLE {table}")
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
            table_comment = F.max(when(col("col_name") == "Comment", col("data_type")))
            comment_dfs.append(columns.select(table_name, "col_name", "comment"))
            comment_dfs.append(details.agg(table_name, lit(None), table_comment))
        return reduce(DataFrame.union, comment_dfs).select(
            "table_name",
            col("col_name").alias("column_name"),
            nullif("comment", lit("")).alias("description"),
        )
