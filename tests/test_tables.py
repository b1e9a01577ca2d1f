"""Tests for warehouse tables: atomic replacement, upserts, validation and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from ordermill.operators.validation import ValidationError, validate
from ordermill.sources import files, tables
from ordermill.sources.tables import Warehouse
from ordermill.sources.workspace import get_shared_folder
from tests.compare import values


@pytest.fixture
def rows(spark):
    return lambda rows_sql: spark.sql(
        f"SELECT string(k), v FROM VALUES {rows_sql} AS t (k, v)"
    )


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, simulating a later run."""
    return lambda *key: Warehouse(spark, tmp_path / "odd, name").table("t", key)


def test_failed_write_or_validation_preserves_previous_snapshot(rows, reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().replace(rows("('a', 1)"))
    failing_df = (
        rows("('b', 2)")
        .repartition(2)
        .withColumn("v", expr("int(raise_error('lost'))"))
    )
    with pytest.raises(Exception, match="lost"):
        reopen().replace(failing_df)
    duplicates_df = rows("('b', 2), ('b', 3)")
    with pytest.raises(ValidationError):
        reopen().replace(duplicates_df, check=lambda df: validate(df, "t", unique="k"))
    assert values(reopen().read(), "k", "v") == [("a", 1)]


def test_replace_preserves_snapshot_isolation(rows, reopen):
    previous_df = reopen().replace(rows("('a', 1)"))
    reopen().replace(previous_df.withColumn("v", col("v") + 1))
    assert (values(previous_df, "v"), values(reopen().read(), "v")) == ([1], [2])


@pytest.mark.parametrize("pending", [2, tables.MAX_PARTS])
def test_upsert_inserts_updates_and_deletes_rows(rows, reopen, monkeypatch, pending):
    monkeypatch.setattr(tables, "MAX_PARTS", pending)
    reopen("k").replace(rows("('a', 1), ('b', 1), ('c', 1), (NULL, 1)"))
    reopen("k").upsert(
        rows("('a', 2), ('d', 2), (NULL, 2)"), deleted=rows("('b', 0), ('c', 0)")
    )
    reopen("k").upsert(
        rows("('a', NULL), ('c', 3)"), deleted=rows("('d', 0)"), label="load-2"
    )
    assert values(reopen("k").read(), "k", "v") == [(None, 2), ("a", None), ("c", 3)]
    assert reopen("k").last_label() == "load-2"
    assert len(reopen("k").commits()) == (1 if pending == 2 else 3)


def test_bucketed_table_supports_upsert_and_compaction(spark, rows, tmp_path):
    def open_table():
        return Warehouse(spark, tmp_path).table("t", key=["k"], bucket_by=["k"])

    open_table().replace(rows("('a', 1), ('b', 1), ('c', 1)"))
    open_table().upsert(
        rows("('a', 2), ('d', 2)"), deleted=rows("('b', 0)"), label="load"
    )
    open_table().compact()
    assert values(open_table().read(), "k", "v") == [("a", 2), ("c", 1), ("d", 2)]
    assert values(spark.read.parquet(open_table().location()), "k") == ["a", "c", "d"]
    assert (
        open_table().last_label() == "load" and len(open_table().unused_folders()) == 2
    )
    assert not spark.catalog.listTables(pattern="ordermill_buckets*")

    open_table().replace(open_table().read().filter("v > 9"))
    assert open_table().read().isEmpty()


@pytest.mark.parametrize("key", [["k"], []])
def test_small_batches_keep_commit_count_bounded_without_rewriting_snapshot(
    spark, rows, tmp_path, monkeypatch, key
):
    def open_table():
        return Warehouse(spark, tmp_path).table("t", key, bucket_by=["k"])

    table = open_table()
    table.replace(spark.range(100_000).selectExpr("string(id) AS k", "hash(id) AS v"))
    (snapshot,) = table.commits()
    for batch_id in range(100):
        if key:
            table.upsert(
                rows(f"('new{batch_id % 7}', {batch_id})"),
                deleted=rows(f"({batch_id}, 0)"),
            )
        else:
            table.append(rows(f"('new{batch_id}', {batch_id})"))
        assert (
            table.commits()[0] == snapshot and len(table.commits()) <= tables.MAX_PARTS
        )

    calls, list_names = [], files.list_names
    monkeypatch.setattr(
        files, "list_names", lambda *args: calls.append(args) or list_names(*args)
    )
    result_df = open_table().read()
    assert sum(len(list_names(*args)) for args in calls) <= 2 * tables.MAX_PARTS
    assert values(result_df.filter("k LIKE 'new%'"), "v") == list(
        range(93 if key else 0, 100)
    )
    assert result_df.count() == (100_000 - 100 + 7 if key else 100_100)


def test_read_by_keys_returns_latest_records(rows, reopen):
    reopen("k").replace(rows("('a', 1), ('b', 1), ('c', 1), ('d', 1)"))
    reopen("k").upsert(rows("('a', 2), ('e', 2)"), deleted=rows("('b', 0)"))
    reopen("k").upsert(rows("('a', 3)"))
    keys_df = rows("('a', 0), ('b', 0), ('c', 0), ('z', 0)").select("k")
    assert values(reopen("k").read(keys_df), "k", "v") == [("a", 3), ("c", 1)]


def test_commit_folder_without_marker_is_ignored(rows, reopen, tmp_path):
    reopen().replace(rows("('a', 1)"))
    (tmp_path / "odd, name/t/_commits/00000002").mkdir()
    reopen().append(rows("('b', 2)"))
    assert values(reopen().read(), "k") == ["a", "b"]


def test_reading_upserted_table_requires_key(rows, reopen):
    reopen("k").upsert(rows("('a', 1)"))
    with pytest.raises(ValueError, match="open it with its key"):
        reopen().read()


def test_append_missing_skips_existing_keys(rows, reopen):
    reopen().append_missing(rows("('a', 1)"), ["k"])
    reopen().append_missing(rows("('a', 2), ('b', 2)"), ["k"])
    assert values(reopen().read(), "k", "v") == [("a", 1), ("b", 2)]


def test_validation_reports_all_failed_checks(rows):
    invalid_df = rows("('a', -1), (NULL, 1), (NULL, 1)")
    expected = (
        "t has 1 rows with a negative; 1 rows with a repeated k; 3 rows instead of 2"
    )
    with pytest.raises(ValidationError, match=expected):
        validate(
            invalid_df,
            "t",
            unique="k",
            row_count=2,
            forbid={"a negative": col("v") < 0},
        )


def test_warehouse_defaults_to_unique_path_in_shared_folder(spark):
    first_path = Warehouse(spark).path
    second_path = Warehouse(spark).path
    assert first_path != second_path and get_shared_folder(spark) in first_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
