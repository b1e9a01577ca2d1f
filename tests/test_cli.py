"""Tests that the CLI exposes every registered job and its parameters."""

from datetime import date

import pytest

from ordermill import cli, registry
from tests.builders import line, write_data_folder
from tests.compare import values


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in registry.jobs())


def test_options_match_job_signature():
    argv = ["warehouse_full_refresh", "in", "--as-of", "2024-12-31", "--resume"]
    options = cli.build_parser().parse_args(argv)
    assert (options.as_of, options.resume, options.output_dir) == (
        date(2024, 12, 31),
        True,
        None,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["run_staging_step", "in", "--step", "1"])


def test_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_data_folder(
        tmp_path / "data", order_lines=[line(day="2025-01-15")]
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "segment_distribution",
            data_dir,
            "--as-of",
            "2026-06-01",
            "--save",
            output_path,
        ]
    )
    assert values(spark.read.parquet(output_path), "customer_segment", "pct") == [
        ("churned", 100.0)
    ]
