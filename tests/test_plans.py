"""Check the physical plan properties that the jobs rely on to scale."""

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ordermill import registry
from ordermill.operators import joins, merges, quality
from ordermill.schema import DATE, GROSS, MARGIN, ORDER, PLATFORM, FX_RATE, STATUS, USER
from ordermill.sources.inputs import read_order_lines, read_updates
from ordermill.sources.tables import Warehouse
from tests.compare import assert_matches_sql

JOBS = registry.jobs()


@pytest.fixture
def large_scale(spark):
    """A session with automatic broadcast joins disabled, to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.exchange.reuse", False)
    return session


def find_plan_nodes(df: DataFrame, pattern: str) -> list:
    return [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node_name_matches(node, pattern)
    ]


def walk_plan(node) -> Iterator:
    yield node
    children = node.children()
    for index in range(children.size()):
        yield from walk_plan(children.apply(index))


def node_name_matches(node, pattern: str) -> bool:
    return re.fullmatch(pattern, node.nodeName().strip()) is not None


@pytest.mark.parametrize(
    ("name", "columns", "filtered"),
    [
        ("monthly_revenue_mix", {ORDER, USER, DATE, STATUS, GROSS, FX_RATE}, STATUS),
        (
            "platform_performance",
            {USER, PLATFORM, STATUS, GROSS, MARGIN, FX_RATE},
            PLATFORM,
        ),
        ("cohort_retention", {USER, DATE}, USER),
        ("segment_transitions", {USER, DATE}, DATE),
    ],
)
def test_column_pruning_and_predicate_pushdown(
    large_scale, small_dir, name, columns, filtered
):
    scans = find_plan_nodes(JOBS[name](large_scale, small_dir), "Scan parquet")
    assert scans
    for scan in scans:
        assert set(scan.requiredSchema().fieldNames()) == columns
        assert filtered in scan.metadata().apply("PushedFilters")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("financial_rule_violations", 0),
        ("checkout_baskets", 1),
        ("voucher_outcomes", 1),
        ("csv_load_report", 1),
        ("malformed_value_patterns", 1),
        ("platform_performance", 2),
        ("top_customers_by_country", 2),
        ("overdue_customers", 2),
    ],
)
def test_number_of_shuffles(large_scale, small_dir, name, shuffles):
    assert (
        len(find_plan_nodes(JOBS[name](large_scale, small_dir), "Exchange")) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_lifecycle",
        "monthly_revenue_mix",
        "recent_revenue_mix",
        "segment_distribution",
        "promo_effectiveness",
        "platform_switching",
        "bookings_bridge",
        "country_backfill_accuracy",
    ],
)
def test_windows_run_on_pre_aggregated_input(large_scale, small_dir, name):
    windows = find_plan_nodes(JOBS[name](large_scale, small_dir), "Window")
    assert windows
    for window in windows:
        assert any(
            node_name_matches(node, r"\w*Aggregate") for node in walk_plan(window)
        )


def test_dashboard_reads_only_materialised_key_and_check_columns(
    large_scale, small_dir
):
    paths = JOBS["quality_dashboard"](large_scale, small_dir).inputFiles()
    assert paths and not any(small_dir in path for path in paths)
    assert set(pq.read_schema(paths[0]).names) - set(quality.CHECK_NAMES) == {
        ORDER,
        USER,
        DATE,
    }


def test_large_top_n_uses_two_stage_ranking(large_scale, medium_dir):
    top_df = JOBS["top_customers_by_country"](large_scale, medium_dir, top=1001)
    assert len(find_plan_nodes(top_df, "Window")) == 2
    assert_matches_sql(
        top_df.filter("position <= 10"), "top_customers_by_country", medium_dir
    )


def test_merge_does_not_shuffle_target_table(large_scale, small_dir, tmp_path):
    table = Warehouse(large_scale, tmp_path).table(
        "orders", key=[ORDER], bucket_by=[ORDER]
    )
    table.replace(merges.with_merge_metadata(read_order_lines(large_scale, small_dir)))
    updates = read_updates(large_scale, small_dir)
    table.upsert(merges.newer_lines(table.read(), updates))

    def outputs_full_table(node) -> bool:
        if (
            node_name_matches(node, "SortMergeJoin")
            and node.joinType().toString() == "LeftSemi"
        ):
            return False
        children = node.children()
        return node_name_matches(node, r"Scan parquet .*buckets.*") or any(
            outputs_full_table(children.apply(index))
            for index in range(children.size())
        )

    matched_df = table.read(matching=updates.select(ORDER))
    for df in (
        table.read(),
        *(merges.newer_lines(s, updates) for s in (table.read(), matched_df)),
    ):
        assert find_plan_nodes(df, r"Scan parquet .*buckets.*")
        assert not any(map(outputs_full_table, find_plan_nodes(df, "Exchange")))
    for scan in find_plan_nodes(
        merges.newer_lines(matched_df, updates), r"Scan parquet .*buckets.*"
    ):
        assert not set(scan.requiredSchema().fieldNames()) & set(merges.VALUE_COLUMNS)


@pytest.mark.parametrize(
    "name",
    [
        "country_backfill",
        "duplicate_conflicts",
        "customer_identity_clusters",
        "fx_rate_repair",
        "order_value_outliers",
        "refresh_customers_incremental",
        "order_status_history",
        "stream_order_lifecycle",
        "stream_refund_matching",
    ],
)
def test_results_are_correct_without_broadcast_joins(
    large_scale, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_PART_ROWS", 5)
    large_scale.conf.set("spark.sql.exchange.reuse", True)
    assert_matches_sql(JOBS[name](large_scale, awkward_dir), name, awkward_dir)
