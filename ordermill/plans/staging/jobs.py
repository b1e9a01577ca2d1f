"""Staging jobs: the full pipeline, individual stages, and CSV export ingestion."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ordermill.operators import csv_exports, reconciliation, staging
from ordermill.plans.staging import chain
from ordermill.plans.staging.chain import STAGES, Stage, StagingChain, StageStore
from ordermill.plans.staging.layers import FeedLayers
from ordermill.schema import COUNTRY, HISTORICAL, ORDER_COLUMNS, QUALITY_LOG, SOURCE
from ordermill.sources.inputs import read_cities, read_csv_lines
from ordermill.sources.tables import Warehouse


def publish_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the clean, deduplicated order table and its quality log from both raw feeds.

    Unions the feeds, casts types, standardises text, backfills countries and deduplicates by order
    ID. Every stage is persisted and validated; rows that violate financial rules are published
    unchanged. ``resume`` continues the last run, skipping the stages that it completed.
    """
    return StagingChain(data_dir, Warehouse(spark, output_dir)).run(resume)


def run_staging_step(
    spark: SparkSession, data_dir: str, output_dir: str, step: int
) -> DataFrame:
    """Rebuild one pipeline stage (0 to 5) from the persisted previous stage.

    The steps are raw union, typed, standardised, clean, deduped and published. Rebuilding a stage
    invalidates all downstream stages.
    """
    return StagingChain(data_dir, Warehouse(spark, output_dir)).run_step(step)


class _SimulatedFailure(Exception):
    """Raised to abort a run when simulating failure recovery."""


def _run_until_failure(
    data_dir: str, warehouse: Warehouse, failing_stage: Stage
) -> None:
    """Run the pipeline and simulate a crash after ``failing_stage`` is written, before its commit."""

    def inject_failure(stage: Stage) -> None:
        if stage is failing_stage:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        StagingChain(data_dir, warehouse, before_commit=inject_failure).run()


def resume_order_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_in_step: int = 3,
) -> DataFrame:
    """Simulate a mid-step failure, resume the pipeline, and report which run built each stage.

    The failure leaves the step's files written but uncommitted, as an application crash would.
    """
    warehouse = Warehouse(spark, output_dir)
    _run_until_failure(data_dir, warehouse, STAGES[stop_in_step])
    pipeline = StagingChain(data_dir, warehouse)
    pipeline.run(resume=True)
    stage_summaries = (
        pipeline.read(stage).agg(
            lit(step).alias("step"),
            lit(stage.name).alias("stage"),
            lit(run_id).alias("built_in_run"),
            count("*").alias("row_count"),
            count_if(col(COUNTRY).isNull()).alias("null_countries"),
        )
        for step, (stage, run_id) in enumerate(
            zip(STAGES, pipeline.completed_runs(), strict=True)
        )
    )
    return reduce(DataFrame.unionByName, stage_summaries)


def release_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate two releases, the historical feed and then both feeds, and write their diff.

    The second release is interrupted in its first step and resumed. Returns one row per order that
    it adds or changes; a new feed can change an existing order by supplying a more recent country
    for its customer.
    """
    warehouse = Warehouse(spark, output_dir)
    old_release = StagingChain(data_dir, warehouse, feeds=[HISTORICAL]).run()
    _run_until_failure(data_dir, warehouse, chain.RAW_UNION)
    new_release = StagingChain(data_dir, warehouse).run(resume=True)
    changes = reconciliation.diff_releases(old_release, new_release)
    return warehouse.table("release_change_log").replace(changes)


def _store_standalone_stage(
    stage: Stage, df: DataFrame, warehouse: Warehouse, row_count: int | None = None
) -> DataFrame:
    """Persist a stage computed directly from the feeds, invalidating all other stages."""
    stage_store = StageStore(warehouse)
    stage_store.store(stage, df, stage_store.begin_run(0), row_count)
    return stage_store.read(stage)


def raw_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of both raw feeds, tagged by source, and validate that no rows are lost.

    Columns are matched by name, and a feed with a missing column is rejected. Duplicate and
    malformed rows are kept, so that every downstream stage can be traced back to the source data.
    """
    raw = FeedLayers(spark, data_dir).raw
    return _store_standalone_stage(
        chain.RAW_UNION, raw, Warehouse(spark, output_dir), raw.count()
    )


def typed_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feeds with date and numeric columns cast; malformed values become null.

    Dates must be valid and in year-month-day format; numbers must be finite and in decimal or
    scientific notation. Surrounding whitespace is ignored. String columns and the row count are
    unchanged.
    """
    df = FeedLayers(spark, data_dir).typed
    return _store_standalone_stage(chain.TYPED, df, Warehouse(spark, output_dir))


def standardised_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed feeds with normalised strings and canonical platform names.

    Strings are trimmed; countries become upper case, statuses lower case and cities title case; IDs
    and promo codes keep their case. ``platform_raw`` and ``platform_unknown`` record the source
    platform value and whether it was unrecognised.
    """
    df = FeedLayers(spark, data_dir).standardised
    return _store_standalone_stage(chain.STANDARDISED, df, Warehouse(spark, output_dir))


def country_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest non-null country, used to backfill their other orders.

    Rows are ordered by date, then order ID; null dates sort as oldest. Users with no country on any
    order are excluded.
    """
    return staging.country_per_user(FeedLayers(spark, data_dir).standardised)


def country_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standardised feeds with null countries backfilled by user, then by city.

    A null country falls back to the user's latest country, then to the city lookup, and otherwise
    stays null; ``country_was_null`` flags all three cases. Empty strings are not backfilled.
    """
    df = FeedLayers(spark, data_dir).clean
    return _store_standalone_stage(chain.CLEAN, df, Warehouse(spark, output_dir))


def deduped_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean orders, deduplicated by order ID, with their audit columns.

    Duplicates are resolved by preferring the historical feed, then the earliest date, then the row
    that sorts first. Values from different duplicates are never merged.
    """
    df = FeedLayers(spark, data_dir).deduped
    return _store_standalone_stage(chain.DEDUPED, df, Warehouse(spark, output_dir))


def quality_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit log of the corrections applied to each published order.

    Returns one row per published order, with its source feed, whether its country was null, and its
    raw platform value. The order table is published together with the log.
    """
    warehouse = Warehouse(spark, output_dir)
    _store_standalone_stage(
        chain.PUBLISHED, FeedLayers(spark, data_dir).deduped, warehouse
    )
    return warehouse.table(QUALITY_LOG).read()


def ingest_order_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into an all-string source table and quarantine malformed lines.

    A line is accepted if it has 15 correctly quoted fields; blank lines and headers are skipped
    anywhere in the file. Lines are keyed by file name and line number, so reloading the same files
    is idempotent.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = csv_exports.classify_lines(read_csv_lines(spark, data_dir))
    quarantine = warehouse.table("export_quarantine")
    records = warehouse.table("export_records")
    quarantine.append_missing(csv_exports.rejected_lines(lines), csv_exports.LINE_KEY)
    records.append_missing(csv_exports.accepted_records(lines), csv_exports.LINE_KEY)
    return records.read()


def publish_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean order table from CSV exports, keeping the earliest export of each order.

    Accepted lines go through the same cleaning as the feeds, with the file name as their lineage
    tag. The quarantine table and a quality log are written alongside the result.
    """
    warehouse = Warehouse(spark, output_dir)
    records = ingest_order_csv(spark, data_dir, warehouse.path)
    raw = records.select(*ORDER_COLUMNS, col("file_name").alias(SOURCE))
    standardised = staging.standardise(staging.cast_types(raw))
    clean = staging.fill_countries(standardised, read_cities(spark, data_dir))
    deduped = warehouse.table("export_orders_deduped").replace(
        staging.drop_duplicate_orders(clean, source_rank=col(SOURCE)),
        check=chain.DEDUPED.validate,
    )
    warehouse.table("export_quality_log").replace(staging.select_audit_columns(deduped))
    return warehouse.table("export_orders").replace(
        staging.select_published_columns(deduped)
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load statistics for each CSV export, so that corrupt files can be requested again.

    Returns one row per file: its blank, header, accepted and rejected line counts, whether it
    starts with a header, and the first rejected line.
    """
    return csv_exports.build_load_report(
        csv_exports.classify_lines(read_csv_lines(spark, data_dir))
    )
