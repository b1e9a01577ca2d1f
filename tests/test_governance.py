"""Tests for the warehouse full refresh and the catalog's table and column descriptions."""

import shutil

import pyarrow.csv
import pytest

from ordermill.operators import revenue_views
from ordermill.plans.governance import jobs
from ordermill.plans.quality import jobs as quality
from ordermill.plans.staging.chain import StageNotReady
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import FEED_TABLES
from ordermill.sources.tables import Warehouse
from tests.builders import make_arrow_table, make_feed_row, line
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_table,
    run_sql,
    values,
)
from tests.faults import stop_before_commit


def test_second_refresh_overwrites_all_outputs(spark, small_dir, awkward_dir, tmp_path):
    jobs.warehouse_full_refresh(spark, small_dir, str(tmp_path), database="refreshed")
    jobs.warehouse_full_refresh(spark, awkward_dir, str(tmp_path), database="refreshed")

    warehouse = Warehouse(spark, tmp_path)
    reader_session = spark.newSession()
    assert_matches_sql(
        reader_session.table("refreshed.orders"), "publish_orders", awkward_dir
    )
    customers_df = reader_session.table("refreshed.master_customer")
    assert_matches_sql(customers_df, "warehouse_full_refresh", awkward_dir)
    for table in ("quality_log", "quality_dashboard"):
        assert_matches_sql(warehouse.table(table).read(), table, awkward_dir)
    for view in revenue_views.REPORTS:
        query = f"WITH order_lines AS ({REFERENCE_SQL['publish_orders']}) FROM ({REFERENCE_SQL[view]})"
        report_df = reader_session.table(f"refreshed.{view}")
        assert_same_table(report_df.toArrow(), run_sql(query, awkward_dir))
    descriptions_df = Catalog(warehouse, "refreshed").descriptions(
        "orders", "master_customer"
    )
    assert_matches_sql(descriptions_df, "describe_published_tables", awkward_dir)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    jobs.warehouse_full_refresh(spark, awkward_dir, str(warehouse_dir))
    return warehouse_dir


def test_relocated_warehouse_opens_from_its_directory_alone(
    spark, awkward_dir, built, tmp_path
):
    relocated_dir = shutil.copytree(built, tmp_path / "moved, 'odd'")
    mtimes = {path: path.stat().st_mtime_ns for path in relocated_dir.rglob("*")}
    for _ in range(2):
        result_df = jobs.open_warehouse(
            spark.newSession(), str(relocated_dir), "reopened"
        )
        assert_matches_sql(result_df, "reopen_warehouse", awkward_dir)
    assert {
        path: path.stat().st_mtime_ns for path in relocated_dir.rglob("*")
    } == mtimes
    with pytest.raises(FileNotFoundError, match="no complete build"):
        jobs.open_warehouse(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        quality.quality_dashboard,
        quality.source_summary,
        quality.cast_null_counts,
        quality.standardised_value_counts,
        quality.country_resolution,
        quality.dedup_summary,
    ],
)
def test_quality_checks_run_on_stored_stages_without_feeds(
    spark, awkward_dir, built, job
):
    assert_matches_sql(job(spark, str(built), stored=True), job.__name__, awkward_dir)


def test_sanity_checks_run_on_stored_customer_table(spark, awkward_dir, built):
    publish_sql = REFERENCE_SQL["publish_orders"]
    sanity_sql = REFERENCE_SQL["customer_table_sanity"]
    expected = run_sql(
        f"WITH order_lines AS ({publish_sql}) FROM ({sanity_sql})", awkward_dir
    )
    result_df = quality.customer_table_sanity(spark, str(built), stored=True)
    assert_same_table(result_df.toArrow(), expected)


def test_quality_checks_reject_incomplete_stage(spark, awkward_dir, built, tmp_path):
    warehouse_dir = str(shutil.copytree(built, tmp_path / "copy"))
    with stop_before_commit("orders_typed", number=2):
        jobs.warehouse_full_refresh(spark, awkward_dir, warehouse_dir)
    assert quality.source_summary(spark, warehouse_dir, stored=True).count() == 2
    with pytest.raises(StageNotReady, match="no complete 'typed' stage"):
        quality.quality_dashboard(spark, warehouse_dir, stored=True)


def test_describing_existing_warehouse_preserves_orders_and_quality_log(
    spark, awkward_dir, built, tmp_path
):
    warehouse_dir = str(shutil.copytree(built, tmp_path / "copy"))
    assert (
        jobs.describe_published_tables(spark, warehouse_dir, warehouse_dir).count()
        == 40
    )
    log_df = Warehouse(spark, warehouse_dir).table("quality_log").read()
    assert_matches_sql(log_df, "quality_log", awkward_dir)


def test_full_refresh_builds_documented_warehouse_from_two_csv_feeds(spark, tmp_path):
    rows = [
        make_feed_row(order="a", city="lyon", country=None),
        make_feed_row(user='b, "c"', country="NA"),
    ]
    for name in FEED_TABLES.values():
        pyarrow.csv.write_csv(make_arrow_table(name, rows), tmp_path / f"{name}.csv")
    output_dir = str(tmp_path / "warehouse")
    customers_df = jobs.warehouse_full_refresh(spark, str(tmp_path), output_dir)
    assert values(customers_df, "user_uuid", "customer_country") == [
        ("ann", "FR"),
        ('b, "c"', "NA"),
    ]

    descriptions_df = Catalog(Warehouse(spark, output_dir)).descriptions(
        "orders", "master_customer"
    )
    assert descriptions_df.dropna(subset="description").count() == 40
    assert quality.orders_summary(spark, output_dir).first().total_rows == 2


def test_dropping_database_preserves_table_data(spark, orders, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    stored_df = warehouse.table("orders").replace(orders(line()))
    catalog = Catalog(warehouse)
    catalog.register("orders", warehouse.table("orders").location(), stored_df.schema)
    spark.sql(f"DROP DATABASE {catalog.database} CASCADE")
    assert warehouse.table("orders").read().count() == 1


def test_describe_replaces_comments_without_modifying_files(spark, orders, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    stored_df = warehouse.table("orders").replace(orders(line()))
    catalog = Catalog(warehouse)
    catalog.register("orders", warehouse.table("orders").location(), stored_df.schema)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    catalog.describe("orders", {None: "Old", "platform": "Old", "user_uuid": "Old"})
    catalog.describe("orders", {"platform": "It's ${new}\\"})
    descriptions_df = catalog.descriptions("orders").dropna(subset="description")
    assert values(descriptions_df, "column_name", "description") == [
        ("platform", "It's ${new}\\")
    ]
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes
