"""Streaming job tests, including exactly-once results after a mid-batch failure."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ordermill.schema import COUNTRY, DATE, GROSS, ORDER
from ordermill.session import STATE_STORE_SETTINGS
from ordermill.sources.tables import Table, Warehouse
from ordermill.streaming import jobs, ledger
from ordermill.streaming.customers import OrderLabels
from ordermill.streaming.metrics import DailyBookings, LoadQuality
from ordermill.streaming.orders import QuickRefunds
from ordermill.streaming.sources import FolderStreams, InputChanged
from tests.builders import (
    make_arrow_table,
    make_feed_row,
    line,
    update,
    write_data_folder,
)
from tests.compare import assert_matches_sql, values
from tests.faults import stop_after_commit, stop_before_commit


@pytest.mark.parametrize(
    ("job", "stop", "table"),
    [
        (jobs.stream_clean_orders, stop_after_commit, "stream_quarantine"),
        (jobs.stream_drop_replays, stop_before_commit, "order_change_log"),
        (jobs.stream_drop_replays, stop_after_commit, "order_change_log"),
        (jobs.stream_order_upsert, stop_after_commit, "current_orders"),
        (jobs.stream_daily_bookings, stop_after_commit, "daily_bookings"),
        (jobs.stream_customer_activity, stop_before_commit, "customer_activity"),
        (jobs.stream_customer_activity, stop_after_commit, "customer_activity"),
        (jobs.stream_order_lifecycle, stop_after_commit, "new_order_labels"),
        (jobs.stream_quality_monitor, stop_before_commit, "load_quality"),
        (jobs.stream_refund_matching, stop_after_commit, "quick_refunds"),
    ],
)
def test_stream_resumes_after_failure(spark, awkward_dir, tmp_path, job, stop, table):
    with stop(table, number=2):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )
    assert len(Warehouse(spark, tmp_path).table(table).commits()) == 3


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one update file, runs the job and returns its result table."""
    input_dir = tmp_path / "order_updates.parquet"
    input_dir.mkdir()

    def write_and_run(job, *updates):
        file_name = f"load-{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("order_updates", updates), input_dir / file_name
        )
        return job.run(str(tmp_path))

    return write_and_run


def test_corrected_order_is_retracted_from_previous_date(spark, deliver):
    job = DailyBookings(Warehouse(spark))
    columns = (DATE, "orders", "gross_bookings_usd")
    daily_df = deliver(job, update(1, 0, order="a", day="2025-03-01", gross=10.0))
    assert values(daily_df, *columns) == [(date(2025, 3, 1), 1, 10.0)]
    deliver(job, update(9, 8, order="a", day="2025-03-02", gross=12.0))
    daily_df = deliver(job, update(99, 4, order="a", day="2025-03-03", gross=99.0))
    assert values(daily_df, *columns) == [(date(2025, 3, 2), 1, 12.0)]


def test_bookings_use_native_state_operator(spark, tmp_path):
    job = DailyBookings(Warehouse(spark))
    data_dir = write_data_folder(tmp_path, order_updates=[update(1, 0)])
    query = job.start(FolderStreams(data_dir, job.warehouse).updates())
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]


def test_hot_key_is_deduplicated_to_one_version_per_task():
    hot_rows = [update(1, -n, order="flood", gross=float(n)) for n in range(100)]
    others = [update(1, 0) for _ in hot_rows]
    table = make_arrow_table(
        "order_updates", (row for pair in zip(hot_rows, others) for row in pair)
    )
    batches = ledger._latest_of_each_chunk(table.to_batches(max_chunksize=10))
    deduplicated = [
        (row[ORDER], row[GROSS]) for batch in batches for row in batch.to_pylist()
    ]
    assert sorted(deduplicated) == [
        ("flood", 0.0),
        *((row[ORDER], 10.0) for row in others),
    ]


def test_bookings_handle_nulls_duplicates_and_empty_batches(spark, deliver):
    job = DailyBookings(Warehouse(spark))
    columns = (COUNTRY, "orders", "refunds", "gross_bookings_usd")
    nulls = dict.fromkeys(("day", "country", "status", "rate", "gross", "margin"))
    inf_row = update(1, 0, order="endless", country="", gross=float("inf"))
    daily_df = deliver(
        job, update(1, 0, order="", **nulls), update(1, 0, order=None), inf_row, inf_row
    )
    assert set(values(daily_df, *columns)) == {
        (None, 1, 0, 0.0),
        ("", 1, 0, float("inf")),
    }
    deliver(job)
    daily_df = deliver(
        job, inf_row, update(2, 0, order="", status="refunded", gross=-10.0)
    )
    assert set(values(daily_df, *columns)) == {
        ("US", 1, 1, -10.0),
        ("", 1, 0, float("inf")),
    }


def test_labels_are_recomputed_for_late_orders_and_updates(spark, orders, deliver):
    job = OrderLabels(Warehouse(spark), orders(line(day="2023-01-01")))
    labels_df = deliver(job, update(1, 0, order="a", day="2025-03-01"))
    assert values(labels_df, ORDER, "order_type") == [("a", "reactivation")]
    labels_df = deliver(job, update(2, -10, order="b", day="2025-02-01"))
    assert values(labels_df, ORDER, "order_type") == [
        ("a", "retained"),
        ("b", "reactivation"),
    ]
    labels_df = deliver(
        job, update(3, -20, order="b", day="2025-02-01", user="someone else")
    )
    assert values(labels_df, ORDER, "order_type") == [
        ("a", "reactivation"),
        ("b", "activation"),
    ]


def test_refund_matching_handles_out_of_order_events(spark, deliver):
    job = QuickRefunds(Warehouse(spark))
    assert deliver(job, update(1, 336, order="a", status="refunded")).isEmpty()
    open_events = (
        update(2, h, order="a", status="unredeemed") for h in (-0.01, 0, 0, 336, 337)
    )
    assert values(deliver(job, *open_events), "hours_to_refund") == [0.0, 336.0]


def test_quarantine_keeps_raw_values_and_rejection_reason(spark, tmp_path):
    rows = [
        make_feed_row(order=" \t"),
        make_feed_row(order="b", day=" n/a"),
        make_feed_row(order="c "),
    ]
    data_dir = write_data_folder(tmp_path / "data", orders_historical=rows)
    assert values(jobs.stream_clean_orders(spark, data_dir, str(tmp_path)), ORDER) == [
        "c"
    ]
    quarantine_df = Warehouse(spark, tmp_path).table("stream_quarantine").read()
    assert values(quarantine_df, ORDER, DATE, "reason") == [
        (" \t", "2025-01-15", "no order id"),
        ("b", " n/a", "no valid date"),
    ]


def test_overwritten_input_file_raises(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", order_updates=[update(1, 0)])
    jobs.stream_quality_monitor(spark, data_dir, str(tmp_path))
    write_data_folder(tmp_path / "data", order_updates=[update(1, 0), update(2, 0)])
    with pytest.raises(InputChanged):
        jobs.stream_quality_monitor(spark, data_dir, str(tmp_path))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "order_updates.parquet"
    input_dir.mkdir()
    job = LoadQuality(Warehouse(spark))
    query = job.start(
        FolderStreams(str(tmp_path), job.warehouse).updates(), every="1 second"
    )
    try:
        for n in (1, 2):
            # Write to a hidden file and rename it, so the stream never reads a partial file.
            pq.write_table(
                make_arrow_table("order_updates", [update(30, 0)]),
                input_dir / ".arriving",
            )
            (input_dir / ".arriving").rename(input_dir / f"load-{n}.parquet")
            query.processAllAvailable()
            assert values(job.result(), "deliveries", "late_deliveries") == [(n, n)]
    finally:
        query.stop()


@pytest.mark.parametrize("setting", [None, "3"])
def test_local_state_defaults_to_one_partition_per_core(spark, tmp_path, setting):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    if setting:
        session.conf.set(conf_key, setting)
    data_dir = write_data_folder(tmp_path / "data", order_updates=[update(1, 0)])
    jobs.stream_quality_monitor(session, data_dir, str(tmp_path))
    partitions = list(tmp_path.glob("streams/load_quality/checkpoint/state/0/[0-9]*"))
    assert len(partitions) == int(setting or spark.sparkContext.defaultParallelism)
    assert session.conf.get(conf_key, None) == setting


def test_state_store_is_off_heap_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    for conf_key in STATE_STORE_SETTINGS:
        session.conf.unset(conf_key)
    data_dir = write_data_folder(tmp_path / "data", order_updates=[update(1, 0)])
    jobs.stream_quality_monitor(session, data_dir, str(tmp_path))
    assert list(tmp_path.glob("streams/load_quality/checkpoint/state/0/*/*.changelog"))


@pytest.mark.parametrize(
    "job", [jobs.stream_customer_activity, jobs.stream_refund_matching]
)
def test_micro_batches_do_not_read_target_table(spark, awkward_dir, monkeypatch, job):
    read_calls, original_read = [], Table.read
    monkeypatch.setattr(
        Table, "read", lambda table: read_calls.append(table) or original_read(table)
    )
    job(spark, awkward_dir)
    assert len(read_calls) == 1


def test_directory_feeds_are_streamed_in_place(spark, awkward_dir, tmp_path):
    for table in ("orders_historical", "orders_2024_2025", "city_countries"):
        df = spark.read.parquet(f"{awkward_dir}/{table}.parquet")
        df.repartition(7).write.parquet(str(tmp_path / f"{table}.parquet"))
    output_dir = tmp_path / "output"
    cleaned_df = jobs.stream_clean_orders(spark, str(tmp_path), str(output_dir))
    assert_matches_sql(cleaned_df, "stream_clean_orders", awkward_dir)
    assert len(Warehouse(spark, output_dir).table("stream_clean_orders").commits()) == 3
    assert not list((output_dir / "streams").rglob("*.parquet"))
