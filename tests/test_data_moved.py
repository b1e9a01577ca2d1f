"""Tests that warehouse jobs limit shuffle and write volume without changing their results."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, udf

from ordermill.functions.text import pack_id_sql
from ordermill.operators import (
    key_filter,
    quality,
    reconciliation,
    revenue_views,
    staging,
)
from ordermill.operators.customers import build_customer_table
from ordermill.operators.validation import ValidationError, validate
from ordermill.plans import AS_OF
from ordermill.plans.governance.jobs import reopen_warehouse
from ordermill.plans.incremental.jobs import live_report_views
from ordermill.plans.quality.jobs import audit_stored_stages
from ordermill.plans.staging.chain import StagingChain
from ordermill.plans.staging.jobs import publish_orders
from ordermill.schema import CITY, COUNTRY, GROSS, ORDER, PROMO, USER
from ordermill.sources.catalog import CURRENT_ORDERS, Catalog
from ordermill.sources.inputs import get_merged_orders_table, read_order_lines
from ordermill.sources.tables import Table, Warehouse
from tests.builders import make_feed_row, make_df, line, update, write_data_folder
from tests.compare import assert_matches_sql, values
from tests.test_plans import find_plan_nodes


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    df.collect()
    return sum(
        node.metrics().apply(metric).value() for node in find_plan_nodes(df, "Exchange")
    )


def get_compression_codecs(directory) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_tables_use_zstd_compression(session, tmp_path):
    Warehouse(session, tmp_path).table("numbers").replace(session.range(10))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_publish_deduplicates_only_orders_with_duplicate_ids(
    session, tmp_path, monkeypatch
):
    duplicates = [
        make_feed_row(order=order, parent="checkout", gross=gross)
        for order in ("twice", None)
        for gross in ("8", "7")
    ]
    data_dir = write_data_folder(
        tmp_path, orders_historical=duplicates + [make_feed_row() for _ in range(50)]
    )
    drop_duplicate_orders = staging.drop_duplicate_orders
    input_counts = []

    def spy_drop_duplicates(df: DataFrame) -> DataFrame:
        input_counts.append(df.count())
        return drop_duplicate_orders(df)

    monkeypatch.setattr(staging, "drop_duplicate_orders", spy_drop_duplicates)
    published_df = publish_orders(session, data_dir)
    assert (
        sorted(row[GROSS] for row in published_df.collect()) == [7.0] * 2 + [10.0] * 50
    )
    assert input_counts == [len(duplicates)]


def test_release_diff_shuffles_full_rows_only_for_changed_orders(session):
    unchanged = [line() for _ in range(200)]
    null_id_row = line(order=None, city="X", promo=None)
    zero_gross_row = line(gross=0.0)
    changed = [
        null_id_row | {CITY: None, PROMO: "X"},
        zero_gross_row | {GROSS: -0.0},
        line(order="new"),
    ]
    diff_df = reconciliation.diff_releases(
        make_df(session, "order_lines", [*unchanged, null_id_row, zero_gross_row]),
        make_df(session, "order_lines", unchanged + changed),
    )
    assert sum_shuffle_metric(diff_df) < 10
    assert {row[:3] for row in diff_df.collect()} == {
        (None, "updated", f"{CITY},{PROMO}"),
        ("new", "inserted", None),
    }


def test_saturated_key_filter_does_not_change_results(session, monkeypatch):
    monkeypatch.setattr(key_filter, "WORDS", 1)
    lines = [line() for _ in range(200)]
    repriced = [row | {GROSS: 1.0} for row in lines[:40]]
    old_df, new_df, combined_df = (
        make_df(session, "order_lines", rows)
        for rows in (lines, repriced + lines[40:], repriced + lines)
    )
    assert values(
        staging.deduplicate_stored_orders(combined_df), ORDER, GROSS
    ) == values(new_df, ORDER, GROSS)
    diff_df = reconciliation.diff_releases(old_df, new_df)
    assert values(diff_df, ORDER, "changed_columns") == [
        (row[ORDER], GROSS) for row in repriced
    ]


@pytest.mark.parametrize(
    ("odd_ids", "surplus"), [([None], 1), ([None, None, "a", "a", "a"], 4)]
)
def test_dashboard_shuffles_only_candidate_duplicate_ids(session, odd_ids, surplus):
    lines = [line() for _ in range(500)] + [line(order=order) for order in odd_ids]
    df = make_df(session, "order_lines", lines).withColumns(
        {"platform_unknown": lit(False), "customer_segment": lit("new")}
    )
    layers = SimpleNamespace(**dict.fromkeys(quality.Layers.__annotations__, df))
    checks_df = quality.build_dashboard(layers)
    assert sum_shuffle_metric(checks_df) < len(lines)
    assert {row.check_id: row.violations for row in checks_df.collect()}[
        "S5"
    ] == surplus


@pytest.mark.parametrize(
    ("ids", "surplus"),
    [([], 0), (["", " "], 0), ([None, ""], 1), ([None, None, "", ""], 3)],
)
def test_finds_null_and_duplicate_order_ids_in_one_scan(
    session, tmp_path, ids, surplus
):
    data_dir = write_data_folder(
        tmp_path, order_lines=[line(order=order) for order in ids]
    )
    candidates_df = quality._get_duplicate_candidates(
        read_order_lines(session, data_dir), ORDER
    )
    scans = find_plan_nodes(candidates_df, "Scan parquet")
    assert sum(ORDER in scan.requiredSchema().fieldNames() for scan in scans) == 1
    assert candidates_df.agg(quality._duplicate_count(ORDER)).first()[0] == surplus


def test_audit_runs_share_scans_of_uncorrupted_tables(session, tmp_path):
    rows = [
        make_feed_row(order=None, gross="n/a"),
        make_feed_row(user=None, country=None, platform="fax"),
    ]
    audit_df = audit_stored_stages(
        session, write_data_folder(tmp_path, orders_2024_2025=rows * 2)
    )
    scanned_tables = [
        scan.relation().location().rootPaths().head().getParent().getName()
        for scan in find_plan_nodes(audit_df, "Scan parquet")
    ]
    stages = ("raw_union", "typed", "standardised", "clean", "deduped")
    assert [scanned_tables.count(f"orders_{stage}") for stage in stages] == [
        2,
        1,
        1,
        1,
        2,
    ]
    stage_checks_df = audit_df.filter(col("check_id").between("S1", "S5"))
    assert values(
        stage_checks_df, "check_id", "violations_before", "violations_after"
    ) == [
        ("S1", 0, 4),
        ("S2", 2, 2),
        ("S3", 2, 2),
        ("S4", 2, 2),
        ("S5", 1, 3),
    ]


@pytest.mark.parametrize("size", [0, 5])
def test_feeds_are_read_once(session, tmp_path, monkeypatch, size):
    data_dir = write_data_folder(
        tmp_path, orders_historical=[make_feed_row(order=None)] * size
    )
    stack_feeds = staging.stack_feeds
    rows_read = session.sparkContext.accumulator(0)
    counting_filter = udf(lambda _: rows_read.add(1) is None, "boolean")(ORDER)
    monkeypatch.setattr(
        staging, "stack_feeds", lambda feeds: stack_feeds(feeds).filter(counting_filter)
    )
    assert StagingChain(data_dir, Warehouse(session)).run_step(0).count() == size
    assert rows_read.value == size


def test_incomplete_union_write_fails_validation(session, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, orders_historical=[make_feed_row(), make_feed_row()]
    )
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda self, df, *args: original_write(self, df.sample(0.0), *args),
    )
    with pytest.raises(
        ValidationError, match="orders_raw_union has 0 rows instead of 2"
    ):
        StagingChain(data_dir, Warehouse(session)).run_step(0)


def test_hash_collisions_are_not_reported_as_duplicates(session, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    df = make_df(
        session, "order_lines", [line(order="a"), line(order="b"), line(order=None)]
    )
    assert validate(df, "orders", unique=ORDER) == 3
    with pytest.raises(ValidationError, match=f"3 rows with a repeated {ORDER}"):
        validate(df.union(df), "orders", unique=ORDER)


def test_views_shuffle_updates_but_not_stored_orders(session, tmp_path):
    warehouse = Warehouse(session, tmp_path)
    lines = [line() for _ in range(200)]
    table = get_merged_orders_table(warehouse)
    catalog = Catalog(warehouse)
    table.replace(make_df(session, "order_lines", lines))
    for gross in (1.0, 2.0):
        table.upsert(make_df(session, "order_lines", [lines[0] | {GROSS: gross}]))
        catalog.follow_orders(table)
        current_df = session.table(catalog.name_of(CURRENT_ORDERS))
        assert sum_shuffle_metric(current_df) < 10
        assert values(current_df, GROSS) == [gross] + [10.0] * 199
        table.compact()
    assert len(session.catalog.listTables(catalog.database, "ordermill_part_*")) == 1
    assert len(list(tmp_path.glob("orders_merged/*-snapshot-*/_SUCCESS"))) == 3
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_live_report_views_share_scan_and_shuffles(session, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, order_lines=[line()], order_updates=[update(1, 0)]
    )
    original_append = Table.append
    scan_counts = []
    shuffle_counts = []

    def spy_append(table: Table, df: DataFrame, label: str) -> None:
        if table.path.endswith("report_readings"):
            locations = (
                scan.relation().location()
                for scan in find_plan_nodes(df, "Scan parquet.*")
            )
            scan_counts.append(
                sum(
                    "-snapshot-" in loc.rootPaths().head().getName()
                    for loc in locations
                )
            )
            partitionings = (
                node.outputPartitioning().toString()
                for node in find_plan_nodes(df, "Exchange")
            )
            shuffle_counts.append(
                sum(USER in partitioning for partitioning in partitionings)
            )
        original_append(table, df, label)

    monkeypatch.setattr(Table, "append", spy_append)
    assert_matches_sql(
        live_report_views(session, data_dir), "live_report_views", data_dir
    )
    assert scan_counts == [1, 1]
    # One shuffle groups order lines by user and day; the other partitions those days by user.
    assert shuffle_counts == [2, 2]


@pytest.mark.parametrize("name", ["monthly_revenue_mix", "recent_revenue_mix"])
def test_paired_revenue_mix_matches_standalone(session, name):
    days = (None, "2022-01-05", "2024-08-19", "2024-08-20", "2024-08-25", "2025-01-15")
    sales = [
        line(user=user, day=day, order=order, gross=gross)
        for user in (None, "", "ann")
        for day in days
        for order, gross in ((None, None), ("twice", 0.125), ("twice", 0.125))
    ]
    # The latest date has no sales but still sets the six-month window to start on 20 August.
    non_sales = [
        line(user=user, day=day, status=status)
        for user in (None, "ann")
        for day, status in (
            ("2024-01-01", "refunded"),
            ("2025-02-20", None),
            (None, "refunded"),
        )
    ]
    for lines in ([], non_sales, [*sales, *non_sales, line(user="new", gross=None)]):
        orders_df = make_df(session, "order_lines", lines)
        standalone_rows, paired_rows = (
            revenue_views.run_report(
                revenue_views.REPORTS[name](paired=paired), orders_df
            ).collect()
            for paired in (False, True)
        )
        assert sorted(paired_rows, key=str) == sorted(standalone_rows, key=str)


def test_recent_mix_does_not_shuffle_order_ids_outside_window(session):
    def measure_shuffle_bytes(id_length: int) -> int:
        old_lines = [
            line(user=f"u{n}", order=f"{n:0{id_length}}", day="2021-01-01")
            for n in range(20)
        ]
        orders_df = make_df(session, "order_lines", [*old_lines, line(user="u0")])
        report_df = revenue_views.run_report(
            revenue_views.recent_revenue_mix_sql(), orders_df
        )
        shuffle_bytes = sum_shuffle_metric(report_df, "dataSize")
        assert [tuple(row) for row in report_df.collect()] == [
            ("reactivation", 1, 1, 10.0, 100.0)
        ]
        return shuffle_bytes

    assert measure_shuffle_bytes(id_length=200) == measure_shuffle_bytes(id_length=2)


def test_packed_user_ids_do_not_collide(session):
    # Synthetic IDs: the UUID's 16 bytes equal the UTF-8 encoding of the text ID.
    uuid = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    text_id = "j" * 16
    users = [
        uuid,
        text_id,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "",
        " ",
        None,
    ]
    orders_df = make_df(session, "order_lines", [line(user=user) for user in users])
    assert orders_df.selectExpr(pack_id_sql(USER)).first()[0] == text_id.encode()
    report_df = revenue_views.run_report(
        revenue_views.monthly_revenue_mix_sql(), orders_df
    )
    assert values(report_df, "order_type", "customers", "orders") == [
        ("activation", 7, 8)
    ]


def test_reopened_warehouse_is_compressed_and_preserves_input_order(session, tmp_path):
    feed_rows = [make_feed_row() for _ in range(50)][::-1]
    warehouse_dir = tmp_path / "warehouse"
    data_dir = write_data_folder(tmp_path / "feeds", orders_historical=feed_rows)
    objects_df = reopen_warehouse(session, data_dir, str(warehouse_dir)).filter(
        "column_name IS NULL"
    )
    assert dict(values(objects_df, "object_name", "filled_rows")) == {
        "orders": 50,
        "master_customer": 1,
        "monthly_revenue_mix": 2,
        "recent_revenue_mix": 2,
    }
    assert get_compression_codecs(warehouse_dir) == {"ZSTD"}
    # The customer table and views partially aggregate a customer's adjacent rows before shuffling.
    stored_rows = Warehouse(session, warehouse_dir).table("orders").read().collect()
    assert [row[ORDER] for row in stored_rows] == [row[ORDER] for row in feed_rows]


def test_country_lookup_includes_only_users_with_missing_country(
    session, tmp_path, monkeypatch
):
    history = [
        make_feed_row(day="2024-01-01", country="DE"),
        make_feed_row(day="2024-02-01", country="FR"),
        make_feed_row(order="gap", country=None),
        make_feed_row(user=None, country="ES"),
        make_feed_row(user=None, order="gap of nobody", country=None),
    ]
    other_user_rows = [make_feed_row(user=f"u{n}") for n in range(50)]
    data_dir = write_data_folder(tmp_path, orders_historical=history + other_user_rows)
    country_per_user = staging.country_per_user
    lookup_users = []

    def spy_country_per_user(df: DataFrame) -> DataFrame:
        lookup_users.extend(values(country_per_user(df), USER))
        return country_per_user(df)

    monkeypatch.setattr(staging, "country_per_user", spy_country_per_user)
    imputed_df = publish_orders(session, data_dir).filter(col(ORDER).startswith("gap"))
    assert dict(values(imputed_df, ORDER, COUNTRY)) == {
        "gap": "FR",
        "gap of nobody": None,
    }
    assert lookup_users == ["ann"]


def test_customer_totals_shuffle_as_one_row_across_years_and_platforms(
    session, tmp_path
):
    lines = [
        line(day=f"{year}-06-01", platform=platform, parent="checkout")
        for year in range(2010, 2025, 2)
        for platform in ("web", "app", "touch")
    ]
    orders_df = read_order_lines(
        session, write_data_folder(tmp_path, order_lines=lines)
    )
    customers_df = build_customer_table(orders_df, AS_OF)
    # One shuffle record each for the totals, the distinct session and the session count.
    assert sum_shuffle_metric(customers_df) == 3
    columns = (
        "total_orders",
        "total_reactivations",
        "primary_platform",
        "first_platform",
    )
    assert values(customers_df, *columns) == [(24, 7, "app", "web")]


def test_id_packing_preserves_customer_ids_and_session_counts(session):
    # Synthetic IDs: the first UUID's 16 bytes equal the UTF-8 encoding of the text ID.
    uuid = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    text_id = "j" * 16
    ids = [
        uuid,
        text_id,
        "00112233-4455-6677-8899-aabbccddeeff",
        uuid.upper(),
        "ü ",
        "",
        " ",
    ]
    lines = [
        line(user=user, parent=parent) for user in ids for parent in (*ids, *ids, None)
    ]
    customers_df = build_customer_table(make_df(session, "order_lines", lines), AS_OF)
    assert dict(values(customers_df, USER, "total_sessions")) == dict.fromkeys(
        ids, len(ids)
    )


def test_platform_tie_breaking_is_independent_of_row_order(session):
    tied_platforms = {"ann": [None, ""], "bob": ["app", "ap"], "cy": ["", "web", "app"]}
    lines = [
        line(user=user, order=None, platform=p)
        for user in tied_platforms
        for p in tied_platforms[user]
    ]
    for rows in (lines, lines[::-1]):
        customers_df = build_customer_table(
            make_df(session, "order_lines", rows), AS_OF
        )
        assert values(customers_df, USER, "primary_platform", "first_platform") == [
            ("ann", None, ""),
            ("bob", "ap", "app"),
            ("cy", "", "web"),
        ]
