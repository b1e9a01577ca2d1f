"""Compare skew-safe joins, ranking and connected components with naive, non-scalable versions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, spark_partition_id, when

from ordermill.operators import joins
from ordermill.operators.calendar import time_slices
from ordermill.operators.identity import connected_components
from ordermill.operators.ranking import compute_value_positions
from tests.compare import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows with skewed keys in a session with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return session.range(30_000).selectExpr("id", key_expr)


def largest_partition_share(df) -> float:
    partitions = df.groupBy(spark_partition_id()).agg(count("*").alias("n"), F.max("v"))
    sizes = [partition.n for partition in partitions.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_lookup_join_matches_null_safe_join(skewed, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup = skewed.filter("id < 300").groupBy("key").agg(F.max("id").alias("v"))
    joined = joins.lookup_join(skewed, lookup, ["key"], ["id"], how)
    assert_same_rows(joined, joins.null_safe_join(skewed, lookup, ["key"], how))


def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = skewed.groupBy("key").agg(F.max("id").alias("v"))
    assert not joins.fits_broadcast(lookup)
    assert (
        largest_partition_share(joins.lookup_join(skewed, lookup, ["key"], ["id"]))
        < 0.16
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    duplicates_df = skewed.sparkSession.range(30_000, numPartitions=64).selectExpr(
        "'hot' AS key"
    )
    lookup = skewed.groupBy("key").agg(F.max("id").alias("v"))
    joined = joins.salted_join(duplicates_df, lookup, ["key"], ["key"], "left")
    assert largest_partition_share(joined) < 0.3


def test_group_aggregate_matches_window_and_avoids_skew(skewed):
    actual = joins.with_group_aggregate(skewed, "key", F.max("id").alias("v"), ["id"])
    window_max = when(
        col("key").isNotNull(), F.max("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual, skewed.select("key", "id", window_max.alias("v")))
    assert largest_partition_share(actual) < 0.16


def test_value_positions_match_window_rank(spark):
    rng = random.Random(3)
    numbers = [round(rng.gauss(0, 1) * 10 ** rng.randrange(4), 1) for _ in range(3000)]
    numbers += [0.0, -0.0, 1e300, -1e300, 1e-300, -1e-300, float("inf"), float("-inf")]
    groups = [rng.choice([None, "a"]) for _ in numbers]
    df = spark.createDataFrame(pa.table({"g": groups, "v": numbers}))
    rows_before = rank().over(Window.partitionBy("g").orderBy("v")) - 1
    expected = df.withColumn("rows_before", rows_before.cast("long")).distinct()
    assert_same_rows(
        compute_value_positions(df, ["g"], "v").select(*expected.columns), expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(1000), 1000)
    pairs = list(zip(chain, chain[1:]))
    pairs += [(2500, leaf) for leaf in range(2000, 3000) if leaf != 2500]
    pairs += [(4000 + n, 4000 + (n + 1) % 50) for n in range(50)]
    edges = pa.table({"high": list(map(max, pairs)), "low": list(map(min, pairs))})
    roots = values(connected_components(spark.createDataFrame(edges)), "node", "root")
    nodes = sorted({node for pair in pairs for node in pair} - {0, 2000, 4000})
    assert roots == [(node, node // 2000 * 2000) for node in nodes]


def test_connected_components_converges_on_long_chain(spark):
    edges = spark.range(10_000).selectExpr("id + 1 AS high", "id AS low")
    assert values(connected_components(edges), "root") == [0] * 10_000


def test_time_slices_cover_every_row_exactly_once(spark):
    df = spark.range(10).selectExpr("id", "timestamp_seconds(nullif(id, 0)) AS moment")
    slices = [
        values(df.filter(predicate), "id")
        for predicate in time_slices(df, col("moment"), 3)
    ]
    assert slices == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]
