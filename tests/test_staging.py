"""Test the cleaning rules on small inputs, and the persisted staging pipeline and its recovery."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.operators import staging
from ordermill.operators.validation import ValidationError
from ordermill.plans.staging import chain, jobs
from ordermill.plans.staging.chain import StageNotReady, StagingChain
from ordermill.schema import (
    COUNTRY,
    DATE,
    GROSS,
    ORDER,
    ORDER_COLUMNS,
    PLATFORM,
    SOURCE,
    USER,
)
from ordermill.sources.inputs import MissingColumnsError, read_cities
from ordermill.sources.tables import Warehouse
from tests.builders import make_arrow_table, make_feed_row, make_df, write_data_folder
from tests.compare import assert_matches_sql, values
from tests.faults import stop_before_commit


@pytest.fixture
def clean(spark):
    def clean_feeds(historical=(), recent=()):
        feeds = {
            "historical": make_df(spark, "orders_historical", historical),
            "2024_2025": make_df(spark, "orders_2024_2025", recent),
        }
        cities_df = make_df(
            spark, "city_countries", [{"city": "Ash-On-Sea", "country": "GB"}]
        )
        df = staging.standardise(staging.cast_types(staging.stack_feeds(feeds)))
        return staging.fill_countries(df, cities_df)

    return clean_feeds


def test_only_non_null_unmapped_platforms_are_flagged_unknown(clean):
    df = clean(
        make_feed_row(platform=name) for name in (None, " ", "Kiosk", " Mobile App\t")
    )
    assert values(df, "platform_raw", PLATFORM, "platform_unknown") == [
        (None, None, False),
        ("", None, True),
        ("Kiosk", None, True),
        ("Mobile App", "app", False),
    ]


def test_country_backfill_prefers_user_history_over_city_lookup(clean):
    df = clean(
        [
            make_feed_row(
                order="by user",
                user=" a",
                country=None,
                city="ASH-ON-SEA",
                day="2021-1-1",
            ),
            make_feed_row(user="a", country="de", day="2022-01-01"),
            make_feed_row(user="a", country="fr", day="2023-01-01"),
            make_feed_row(user="a", country="zz", day="n/a"),
            make_feed_row(order="by city", user="b", country=None, city="ash-on-sea"),
            make_feed_row(order="not passed on", user="b", country=None),
            make_feed_row(order="by empty", user="c", country=None, city="Ash-On-Sea"),
            make_feed_row(user="c", country=" "),
            make_feed_row(order="nobody", user=None, country=None),
            make_feed_row(user=None, country="US"),
        ]
    )
    assert dict(values(df.filter("country_was_null"), ORDER, COUNTRY)) == {
        "by user": "FR",
        "by city": "GB",
        "not passed on": None,
        "by empty": "",
        "nobody": None,
    }


def test_deduplication_prefers_historical_then_earliest_then_smallest(clean):
    df = clean(
        [
            make_feed_row(order="a", day="2023-07-02"),
            make_feed_row(order="a ", day="2023-07-03"),
        ],
        [
            make_feed_row(order="a", day="2023-07-01"),
            make_feed_row(order="A", parent="p", gross="10"),
            make_feed_row(order="A", parent="p", gross="9"),
            make_feed_row(order=None, day="2023-01-01"),
            make_feed_row(order=None, day="n/a"),
        ],
    )
    assert values(staging.drop_duplicate_orders(df), ORDER, DATE, GROSS, SOURCE) == [
        (None, None, 10.0, "2024_2025"),
        ("A", date(2025, 1, 15), 9.0, "2024_2025"),
        ("a", date(2023, 7, 2), 10.0, "historical"),
    ]


def test_union_matches_by_name_and_requires_all_columns(spark, tmp_path):
    data_dir = write_data_folder(tmp_path)
    feed = make_arrow_table("orders_historical", [make_feed_row(user="ann", order="a")])
    pq.write_table(
        feed.select(sorted(ORDER_COLUMNS)), tmp_path / "orders_historical.parquet"
    )
    assert values(jobs.raw_union(spark, data_dir), USER, ORDER) == [("ann", "a")]

    pq.write_table(feed.drop_columns(GROSS), tmp_path / "orders_2024_2025.parquet")
    with pytest.raises(MissingColumnsError, match=f"orders_2024_2025.*{GROSS}"):
        jobs.raw_union(spark, data_dir)


def test_missing_city_lookup_falls_back_to_default_and_warns(spark, tmp_path, caplog):
    cities = dict(values(read_cities(spark, str(tmp_path)), "city", "country"))
    assert len(cities) == 22 and cities["Lyon"] == "FR"
    assert "only 22 starter cities" in caplog.text


def test_pipeline_resumes_and_reruns(spark, awkward_dir, tmp_path):
    def interrupt_clean_stage(stage):
        if stage is chain.CLEAN:
            raise InterruptedError

    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(InterruptedError):
        StagingChain(awkward_dir, warehouse, interrupt_clean_stage).run()

    pipeline = StagingChain(awkward_dir, warehouse)
    assert list((tmp_path / chain.CLEAN.table).glob("*/*.parquet"))
    assert pipeline.completed_runs() == [1, 1, 1]
    with pytest.raises(StageNotReady):
        pipeline.run_step(4)

    pipeline.run(resume=True)
    assert pipeline.completed_runs() == [1, 1, 1, 2, 2, 2]
    assert len(list((tmp_path / chain.TYPED.table).glob("0*"))) == 1

    jobs.run_staging_step(spark, awkward_dir, str(tmp_path), step=3)
    assert pipeline.completed_runs() == [1, 1, 1, 3]

    published_df = jobs.publish_orders(spark, awkward_dir, str(tmp_path))
    assert pipeline.completed_runs() == [4] * 6
    assert_matches_sql(published_df, "publish_orders", awkward_dir)
    assert_matches_sql(pipeline.read(chain.CLEAN), "country_backfill", awkward_dir)
    assert_matches_sql(
        warehouse.table(chain.QUALITY_LOG).read(), "quality_log", awkward_dir
    )


@pytest.fixture(scope="module")
def earlier_warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("earlier")
    data_dir = write_data_folder(
        base_dir / "feeds", orders_historical=[make_feed_row(order="old")]
    )
    jobs.publish_orders(spark, data_dir, str(base_dir / "warehouse"))
    return base_dir / "warehouse"


@pytest.mark.parametrize("step", range(len(chain.STAGES)))
def test_rerun_on_changed_feeds_recovers_from_any_step(
    spark, earlier_warehouse, tmp_path, step
):
    output_dir = str(shutil.copytree(earlier_warehouse, tmp_path / "warehouse"))
    rows = [make_feed_row(order=order) for order in "abb"]
    data_dir = write_data_folder(tmp_path, orders_historical=rows)
    warehouse = Warehouse(spark, output_dir)

    def read_published_order_ids():
        return [
            values(warehouse.table(name).read(), ORDER)
            for name in ("orders", "quality_log")
        ]

    with stop_before_commit(chain.STAGES[step].table, number=2):
        jobs.publish_orders(spark, data_dir, output_dir)
    assert read_published_order_ids() == [["old"], ["old"]]
    resumed_df = jobs.publish_orders(spark, data_dir, output_dir, resume=True)
    assert_matches_sql(resumed_df, "publish_orders", data_dir)
    assert read_published_order_ids() == [["a", "b"], ["a", "b"]]
    assert StagingChain(data_dir, warehouse).completed_runs() == [2] * step + [3] * (
        6 - step
    )


@pytest.mark.parametrize(
    ("job", "step", "result"),
    [(jobs.raw_union, 1, "typed_orders"), (jobs.country_backfill, 4, "deduped_orders")],
)
def test_next_step_runs_after_single_stage_job(
    spark, awkward_dir, tmp_path, job, step, result
):
    job(spark, awkward_dir, str(tmp_path))
    with pytest.raises(StageNotReady):
        jobs.run_staging_step(spark, awkward_dir, str(tmp_path), step + 1)
    stage_df = jobs.run_staging_step(spark, awkward_dir, str(tmp_path), step)
    assert_matches_sql(stage_df, result, awkward_dir)


def test_new_feed_can_change_country_of_published_order(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        orders_historical=[
            make_feed_row(order="gap", country=None),
            make_feed_row(order="same"),
        ],
        orders_2024_2025=[make_feed_row(order="new", country="FR", day="2025-02-01")],
    )
    changes_df = jobs.release_change_log(spark, data_dir)
    assert values(
        changes_df, ORDER, "changed_columns", "old_country", "new_country"
    ) == [
        ("gap", COUNTRY, "US", "FR"),
        ("new", None, None, "FR"),
    ]


def test_row_count_mismatch_prevents_stage_commit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    cast_types = staging.cast_types
    monkeypatch.setattr(
        staging, "cast_types", lambda raw_df: cast_types(raw_df).dropna()
    )
    pipeline = StagingChain(awkward_dir, Warehouse(spark, tmp_path))
    with pytest.raises(ValidationError, match="orders_typed has .* rows instead of"):
        pipeline.run()
    assert pipeline.completed_runs() == [1]


def test_csv_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.ingest_order_csv(spark, awkward_dir, str(tmp_path))
    records_df = jobs.ingest_order_csv(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(records_df, "ingest_order_csv", awkward_dir)

    quarantine_df = Warehouse(spark, tmp_path).table("export_quarantine").read()
    n_rejected = (
        jobs.csv_load_report(spark, awkward_dir).agg(F.sum("rejected_lines")).first()[0]
    )
    assert quarantine_df.count() == n_rejected
    assert {"unsound quoting", "16 fields, not 15"} <= set(
        values(quarantine_df, "reason")
    )


def test_csv_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    for name in ("a", "b"):
        lines = [",".join(ORDER_COLUMNS), "", '"unclosed']
        lines += [f",,,,{name}{line_no}" + "," * 10 for line_no in range(4, 500)]
        (tmp_path / f"{name}.csv").write_text(
            "\r\n".join(lines), encoding="utf-8-sig", newline=""
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    records_df = jobs.ingest_order_csv(session, str(tmp_path))
    expected = [
        (f"{name}.csv", n, f"{name}{n}") for name in "ab" for n in range(4, 500)
    ]
    assert values(records_df, "file_name", "line_no", ORDER) == expected
