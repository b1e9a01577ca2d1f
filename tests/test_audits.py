"""Test audits of the cleaning steps and the order table against hand-computed results.

The malformed values are synthetic.
"""

from datetime import date

import pytest

from ordermill.operators import documented_rules
from ordermill.plans.quality import jobs
from ordermill.schema import DATE, GROSS, PARENT_ORDER, SOURCE, USER
from tests.builders import make_feed_row, line, write_data_folder
from tests.compare import values


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_data_folder(tmp_path, **tables))


def test_malformed_values_are_grouped_by_pattern(run):
    rows = [
        make_feed_row(gross=text) for text in ("$5.00", " $12.5", "1e3", None, "1e999")
    ]
    rows.append(make_feed_row(day="31/01/2024"))
    patterns = run(jobs.malformed_value_patterns, orders_historical=rows)
    assert values(patterns, "column_name", "pattern", "row_count", "example") == [
        (GROSS, "$9.9", 2, "$12.5"),
        (GROSS, "9a9", 1, "1e999"),
        (DATE, "9/9/9", 1, "31/01/2024"),
    ]


def test_user_backfill_accuracy_excludes_same_day_lookups(run):
    rows = [
        make_feed_row(user="one day"),
        make_feed_row(user="one day"),
        make_feed_row(user="stayer", day="2024-01-01"),
        make_feed_row(user="stayer", day="2024-02-01"),
        make_feed_row(user="mover", day="2024-01-01", country="FR"),
        make_feed_row(user="mover", day="2024-02-01", city="Unlisted"),
    ]
    cities = [{"city": "Northby", "country": "US"}]
    scores = run(
        jobs.country_backfill_accuracy, orders_historical=rows, city_countries=cities
    )
    assert values(scores, "rule", "tested_rows", "answered_rows", "correct_rows") == [
        ("city", 6, 5, 4),
        ("user", 6, 4, 2),
    ]


def test_control_totals_attribute_dropped_duplicate_to_its_source_feed(run):
    totals = run(
        jobs.staging_control_totals,
        orders_historical=[make_feed_row(order="a", day="2023-06-30")],
        orders_2024_2025=[make_feed_row(order="a", day="2023-07-01", gross="11")],
    )
    assert values(
        totals, SOURCE, "order_month", "removed_rows", "removed_gross_usd"
    ) == [
        ("2024_2025", date(2023, 7, 1), 1, 11.0),
        ("historical", date(2023, 6, 1), 0, 0.0),
    ]


def test_identical_lines_in_one_checkout_are_not_duplicate_orders(run):
    lines = [
        *(line(user="two vouchers", parent="p") for _ in range(2)),
        *(line(user="two clicks") for _ in range(2)),
        *(line(user="two days", day=day) for day in ("2025-01-01", "2025-01-02")),
        *(line(user="put right", status=status) for status in ("redeemed", "refunded")),
    ]
    suspected_duplicates = run(jobs.suspected_double_orders, order_lines=lines)
    assert values(suspected_duplicates, USER, "checkouts") == [("two clicks", 2)]


def test_null_conflicts_only_with_non_null_value(run):
    lines = [
        *(line(parent="alike", country=None, gross=gross) for gross in (1.0, 2.0)),
        line(parent="unlike", user="bob", platform=None),
        line(parent="unlike"),
        *(line(parent="", user=user) for user in ("ann", "bob")),
    ]
    conflicts = run(jobs.checkout_conflicts, order_lines=lines)
    assert values(conflicts, PARENT_ORDER, "differing_columns") == [
        ("unlike", "user_uuid,platform")
    ]


def test_financial_violations_include_context_columns_when_requested(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, order_lines=[line(), line(gross=99.0, country="FR")]
    )
    violations = jobs.financial_rule_violations(spark, data_dir, context=True)
    columns = ("rule_id", "failing_value", "customer_country", "expected_gross")
    assert values(violations, *columns) == [("F06", 99.0, "FR", 10.0)]


def test_documented_rules_use_exact_string_matching_and_inclusive_date_ranges(orders):
    lines = orders(
        line(day="2023-06-30"),
        line(day="2023-07-01", source="2024_2025", country=None, platform=None),
        line(day="2023-07-01", parent="lonely", country="US\n", status="Redeemed"),
        line(day=None, parent="shared", user=""),
        line(day="2021-01-01", parent="shared", source="incremental", platform="kiosk"),
    )
    assert values(documented_rules.violations(lines), "rule_name", "failing_value") == [
        ("country_code", "US\n"),
        ("missing_date", None),
        ("missing_user", ""),
        ("platform_value", "kiosk"),
        ("single_line_parent", "lonely"),
        ("source_period", "2023-07-01"),
        ("source_value", "incremental"),
        ("status_value", "Redeemed"),
    ]
