"""Bucketed Parquet directories, which Spark can join on the bucket key without a shuffle.

Spark only reads and writes bucketed data through a catalog table. A temporary external table is
registered and dropped right after use, which affects neither the files nor DataFrames over them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.functions.text import sql_string_literal
from ordermill.sources.workspace import COMPRESSION

MIN_BUCKETS = 8
MIN_ROWS_PER_BUCKET = 10_000
MAX_ROWS_PER_BUCKET = 4_000_000


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ordermill_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of buckets for a table of ``row_count`` rows, or 0 if it is empty.

    When both sides of a join are partitioned, Spark reshuffles the side with fewer partitions. A
    table therefore gets at least as many buckets as there are shuffle partitions, unless it is small.
    """
    if not row_count:
        return 0
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    lower_bound = min(
        shuffle_partitions, max(MIN_BUCKETS, ceil(row_count / MIN_ROWS_PER_BUCKET))
    )
    return min(max(lower_bound, ceil(row_count / MAX_ROWS_PER_BUCKET)), max_buckets)


def write_bucketed(
    df: DataFrame, path: str, bucket_by: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to a new directory."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.repartition(num_buckets, *bucket_by).write.bucketBy(
            num_buckets, *bucket_by
        )
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=COMPRESSION
        )


def register_bucketed(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> None:
    """Register :func:`write_bucketed` output as an external table, unless ``table_name`` exists."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet"
        f" CLUSTERED BY ({', '.join(bucket_by)}) INTO {num_buckets} BUCKETS LOCATION {sql_string_literal(path)}"
    )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_by: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read data written by :func:`write_bucketed` with the same ``bucket_by`` and ``num_buckets``."""
    with _temporary_table_name(spark) as table_name:
        register_bucketed(spark, table_name, path, schema, bucket_by, num_buckets)
        return spark.table(table_name)
