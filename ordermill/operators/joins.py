"""Skew-aware joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_BYTES = 32 * 1024 * 1024

# Keys are counted per hash bucket, which bounds the collected result regardless of key cardinality.
# A bucket with more than 1 / TARGET_PARTITIONS of the rows is salted into parts of that size.
HASH_BUCKETS = 65536
TARGET_PARTITIONS = 8192
MIN_PART_ROWS = 100

_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def find_missing_rows(df: DataFrame, table: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose non-null, unique ``ids`` are not in a much larger ``table``.

    An anti join can only broadcast its right side. Filtering ``table`` with a semi join first
    lets Spark avoid shuffling it when ``df`` is small.
    """
    existing_ids = table.select(*ids).join(df.select(*ids), list(ids), "left_semi")
    return df.join(existing_ids, list(ids), "left_anti").select(*df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, estimating its size in one aggregation.

    A DataFrame with nested columns is assumed to be too large.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        return False
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.schema)}L"] + [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return (
        df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Map each skewed bucket to its salt count. There are fewer than ``TARGET_PARTITIONS`` of them."""
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(f"count > {MIN_PART_ROWS}").collect()
    )
    target_size = max(MIN_PART_ROWS, sum(bucket_sizes.values()) / TARGET_PARTITIONS)
    return {
        bucket_id: ceil(size / target_size)
        for bucket_id, size in bucket_sizes.items()
        if size > target_size
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a shuffled :func:`null_safe_join`, salting only the skewed key buckets of ``df``.

    The salt is a hash of a row's partition id and its ``spread_by`` columns. The partition id
    separates exact duplicates, and unlike a random salt the hash is stable across task retries.
    """
    bucket = pmod(
        F.hash(*(col(key).cast(df.schema[key].dataType) for key in keys)), HASH_BUCKETS
    )
    skewed_buckets = _find_skewed_buckets(df, bucket)
    if not skewed_buckets:
        return null_safe_join(df, lookup, keys, how)
    values_sql = ", ".join(map(str, skewed_buckets.items()))
    salts_by_bucket = broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS slots (_slot, _salts)")
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = side_df.withColumn("_slot", bucket).join(
            salts_by_bucket, "_slot", "left"
        )
        return bucketed_df.select(*side_df.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(df, pmod(F.hash(spark_partition_id(), *spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, using null-safe equality.

    A small lookup is broadcast; any other uses :func:`salted_join`. The size check evaluates the
    lookup one extra time, so checkpoint it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, spread_by, how)


def with_group_aggregate(
    df: DataFrame, key: str, aggregate: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add each group's ``aggregate`` to its rows, like a window partitioned by ``key``.

    Unlike a window, this never sends a whole group to one task. Rows with a null key get null.
    """
    aggregated_df = df.filter(col(key).isNotNull()).groupBy(key).agg(aggregate)
    joined_df = salted_join(df, aggregated_df, [key], spread_by, "left")
    return joined_df.select(key, *(name for name in joined_df.columns if name != key))
