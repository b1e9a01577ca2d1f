"""Test the bookings bridge and the platform comparison against known results."""

import random
import statistics
from datetime import date

import pytest

from ordermill.models.platform_gap import platform_gap
from ordermill.operators.bridges import bookings_bridge
from ordermill.plans.reports import jobs
from tests.builders import line
from tests.compare import values


def test_bridge_classifies_every_movement_type(orders):
    spend = {2018: 10.0, 2019: 15.0, 2020: 15.0, 2021: 4.0, 2024: 7.0}
    lines_df = orders(
        *(line(day=date(year, 3, 1), gross=gross) for year, gross in spend.items())
    )
    bridge = values(
        bookings_bridge(lines_df, date(2025, 3, 20)),
        "period_start",
        "movement",
        "change_usd",
    )
    assert [(start.year, *rest) for start, *rest in bridge] == [
        (2018, "new", 10.0),
        (2019, "grew", 5.0),
        (2020, "level", 0.0),
        (2021, "shrank", -11.0),
        (2022, "lost", -4.0),
        (2024, "returned", 7.0),
    ]


def test_bridge_flags_partial_periods_as_not_comparable(orders):
    months = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in range(1, 13)
    ]
    bridge = bookings_bridge(
        orders(*(line(day=day) for day in months)), date(2023, 3, 1)
    )
    assert values(
        bridge, "prior_months_covered", "months_covered", "is_comparable"
    ) == [
        (0, 2, False),
        (2, 12, False),
        (12, 12, True),
    ]


def test_gap_metrics_match_platform_performance_report(spark, awkward_dir):
    app, web = (
        jobs.platform_performance(spark, awkward_dir).orderBy("platform").collect()
    )
    for gap in jobs.platform_gap_significance(spark, awkward_dir).collect():
        assert (gap.app_value, gap.web_value) == pytest.approx(
            (app[gap.metric], web[gap.metric])
        )


@pytest.mark.parametrize("repeats", [1, 5])
def test_gap_standard_error_is_clustered_by_customer(orders, repeats):
    rng = random.Random(4)
    spend = {
        platform: [round(rng.gauss(mean, 5), 2) for _ in range(200)]
        for platform, mean in (("app", 30), ("web", 27))
    }
    lines = [
        line(user=f"{platform}{i}", platform=platform, gross=gross)
        for platform, amounts in spend.items()
        for i, gross in enumerate(amounts)
        for _ in range(repeats)
    ]
    gaps = {row.metric: row for row in platform_gap(orders(*lines)).collect()}
    expected_se = (
        sum(statistics.pvariance(amounts) / 200 for amounts in spend.values()) ** 0.5
    )
    assert gaps["avg_order_value_usd"].standard_error == pytest.approx(expected_se)
    assert gaps["avg_order_value_usd"].is_significant
    assert not gaps["purchase_frequency"].is_significant
