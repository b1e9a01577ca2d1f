"""Tests that incremental load results do not depend on batching, order, interruptions or reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ordermill.operators import merges
from ordermill.operators.calendar import time_slices
from ordermill.operators.customers import build_customer_table
from ordermill.plans import AS_OF, AS_OF_AFTER_LOADS
from ordermill.plans.customers.jobs import master_customer
from ordermill.plans.incremental import jobs
from ordermill.plans.reports.jobs import monthly_revenue_mix
from ordermill.schema import GROSS, LOADED_AT, ORDER, USER
from ordermill.sources.inputs import read_order_lines, read_updates
from ordermill.sources.tables import Warehouse
from tests.builders import make_df, line, read_rows, update, write_data_folder
from tests.compare import assert_matches_sql, values
from tests.faults import stop_before_commit

JOBS = [
    jobs.append_new_orders,
    jobs.upsert_order_updates,
    jobs.refresh_customers_incremental,
    jobs.restate_monthly_bookings,
    jobs.order_status_history,
]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.append_new_orders, "orders_appended"),
        (jobs.upsert_order_updates, "orders_merged"),
        (jobs.refresh_customers_incremental, "master_customer"),
        (jobs.restate_monthly_bookings, "monthly_bookings"),
        (jobs.order_status_history, "order_status_points"),
    ],
)
def test_interrupted_job_resumes_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, table
):
    with stop_before_commit(table, number=2):
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
        )


@pytest.mark.parametrize("job", JOBS)
def test_subsequent_run_processes_new_loads(spark, awkward_dir, tmp_path, job):
    original = line(order="moved and put back", user="owner", day="2020-05-05")
    reassigned = update(24, 0, order=original[ORDER], user="borrower", day="2019-01-01")
    reverted = update(1400, 1) | original
    lines = [original, *read_rows(awkward_dir, "order_lines")]
    updates = [reassigned, reverted, *read_rows(awkward_dir, "order_updates")]
    early_updates = [row for row in updates if row[LOADED_AT] < reverted[LOADED_AT]]
    output_dir = str(tmp_path / "output")
    job(
        spark,
        write_data_folder(
            tmp_path / "early", order_lines=lines, order_updates=early_updates
        ),
        output_dir,
    )
    complete_dir = write_data_folder(
        tmp_path / "complete", order_lines=lines, order_updates=updates
    )
    assert_matches_sql(job(spark, complete_dir, output_dir), job.__name__, complete_dir)


@pytest.mark.parametrize(
    "job",
    [jobs.append_new_orders, jobs.upsert_order_updates, jobs.order_status_history],
)
def test_since_skips_earlier_loads(spark, tmp_path, job):
    updates = [update(23.9, 0, order="first day"), update(24, 0, order="second day")]
    data_dir = write_data_folder(tmp_path, order_updates=updates)
    assert values(job(spark, data_dir, since=date(2025, 3, 2)), ORDER) == ["second day"]


@pytest.mark.parametrize("job", [jobs.append_new_orders, jobs.upsert_order_updates])
def test_reports_views_and_customers_reflect_incremental_loads(
    spark, awkward_dir, tmp_path, job
):
    inputs = {
        name: read_rows(awkward_dir, name) for name in ("order_lines", "order_updates")
    }
    data_dir = write_data_folder(tmp_path / "live", **inputs)
    database = f"after_{job.__name__}"
    monthly_revenue_mix(spark, data_dir, database)
    loaded_rows = (
        job(spark, data_dir, data_dir, database=database).toArrow().to_pylist()
    )
    rebuilt_dir = write_data_folder(tmp_path / "rebuilt", order_lines=loaded_rows)

    view_df = spark.newSession().table(f"{database}.monthly_revenue_mix")
    for report_df in (view_df, monthly_revenue_mix(spark, data_dir)):
        assert_matches_sql(report_df, "monthly_revenue_mix", rebuilt_dir)
    assert_matches_sql(master_customer(spark, data_dir), "master_customer", rebuilt_dir)


def test_live_report_views_resume_after_interruption(spark, awkward_dir, tmp_path):
    with stop_before_commit("report_readings", number=3):
        jobs.live_report_views(spark, awkward_dir, str(tmp_path))
    snapshots_df = jobs.live_report_views(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(snapshots_df, "live_report_views", awkward_dir)


def test_invalid_versions_are_excluded_from_accepted_orders(spark, tmp_path):
    lines = [
        line(order="mended", gross=-1.0),
        line(order="spoilt"),
        line(order="bad", rate=None),
    ]
    updates = [update(1, 0, order="mended"), update(1, 0, order="spoilt", gross=99.0)]
    data_dir = write_data_folder(tmp_path, order_lines=lines, order_updates=updates)
    for _ in range(2):
        quarantined_df = jobs.quarantine_bad_orders(spark, data_dir, data_dir)
        assert values(
            quarantined_df, ORDER, "broken_rules", "outcome", "accepted_gross"
        ) == [
            ("bad", "F02", "missing", None),
            ("mended", "F06,F08,F10", "superseded", 10.0),
            ("spoilt", "F06", "fell_back", 10.0),
        ]
        accepted_df = Warehouse(spark, data_dir).table("orders_accepted").read()
        assert values(accepted_df, ORDER, GROSS) == [("mended", 10.0), ("spoilt", 10.0)]


def test_loads_can_be_merged_in_reverse_order(spark, awkward_dir, tmp_path):
    table = Warehouse(spark, tmp_path).table("orders", [ORDER])
    table.replace(merges.with_merge_metadata(read_order_lines(spark, awkward_dir)))
    updates_df = read_updates(spark, awkward_dir)
    for batch_filter in reversed(time_slices(updates_df, col(LOADED_AT), 3)):
        table.upsert(merges.newer_lines(table.read(), updates_df.filter(batch_filter)))
    assert_matches_sql(
        merges.with_merge_action(table.read()), "upsert_order_updates", awkward_dir
    )


def test_unaffected_customers_are_resegmented_but_not_reaggregated(spark, orders):
    orders_df = orders(
        line(user="idle", day="2024-04-01"), line(user="giver", order="gift")
    )
    sentinel_df = build_customer_table(orders_df, AS_OF).withColumn(
        "total_orders", lit(99).cast("long")
    )
    updates_df = make_df(
        spark, "order_updates", [update(1, 0, user="taker", order="gift")]
    )
    refreshed_df = merges.refresh_customers(
        sentinel_df, orders_df, updates_df, AS_OF_AFTER_LOADS
    )
    assert values(refreshed_df, USER, "total_orders", "customer_segment") == [
        ("idle", 99, "churned"),
        ("taker", 1, "regular"),
    ]


def test_completeness_counts_each_new_order_by_its_first_load(spark, orders):
    updates = [
        update(1, 0, order="prompt", day="2025-03-01"),
        update(99, 90, order="prompt", day="2025-03-01"),
        update(24, 0, order="late", day="2025-02-27"),
        update(1, 0, order="undated", day=None),
        update(1, 0, order="stored"),
    ]
    stored_df = orders(line(order="stored"))
    completeness_df = merges.compute_load_completeness(
        stored_df, make_df(spark, "order_updates", updates)
    )
    assert values(completeness_df, "days_to_load", "orders", "loaded_share") == [
        (0, 1, 0.5),
        (3, 1, 1.0),
    ]
