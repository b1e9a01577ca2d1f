"""Tests for lifecycle labels, the customer table and revenue reports using hand-computed cases."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from ordermill.operators import revenue_views
from ordermill.operators.customers import build_customer_table
from ordermill.operators.lifecycle import label_orders
from ordermill.operators.validation import validate_share_totals
from ordermill.schema import ORDER, USER
from tests.builders import line
from tests.compare import values

AS_OF = date(2025, 3, 1)


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def test_order_types(orders):
    orders_df = orders(
        line(order="1", day=None),
        line(order="2", day=None),
        line(order="3", day="2021-01-01"),
        line(order="4", day="2022-01-01"),
        line(order="5", day="2023-01-02"),
        line(order="6", day="2023-01-02"),
    )
    assert values(
        label_orders(orders_df), ORDER, "days_since_prev_order", "order_type"
    ) == [
        ("1", None, "activation"),
        ("2", None, "activation"),
        ("3", None, "activation"),
        ("4", 365, "retained"),
        ("5", 366, "reactivation"),
        ("6", 0, "retained"),
    ]


def test_segment_boundaries(orders):
    histories = {
        "silent 365": [365],
        "silent 366": [366],
        "joined 90": [90],
        "joined 91": [91],
        "gap 365": [375, 10],
        "gap 366": [376, 10],
    }
    lines = [
        line(user=user, day=days_ago(n))
        for user, days in histories.items()
        for n in days
    ]
    lines += [line(user="undated", day=None), line(user=None)]
    customers_df = build_customer_table(orders(*lines), AS_OF)
    assert values(customers_df, USER, "customer_segment", "is_active_last_12m") == [
        ("gap 365", "regular", True),
        ("gap 366", "reactivated", True),
        ("joined 90", "new", True),
        ("joined 91", "regular", True),
        ("silent 365", "regular", True),
        ("silent 366", "churned", False),
        ("undated", "regular", None),
    ]


def test_reactivation_gap_is_measured_across_platforms(orders):
    orders_df = orders(
        line(day="2020-01-01", platform="app"),
        line(day="2020-12-31", platform="app"),
        line(day="2020-02-01", platform="web"),
        line(day="2021-12-31", platform="web"),
    )
    assert build_customer_table(orders_df, AS_OF).first().total_reactivations == 0


def test_null_platform_wins_ties_but_does_not_count_as_multi_platform(orders):
    orders_df = orders(
        line(day=days_ago(2), platform=None), line(day=days_ago(1), platform="app")
    )
    columns = ("primary_platform", "first_platform", "is_multi_platform")
    assert values(build_customer_table(orders_df, AS_OF), *columns) == [
        (None, None, False)
    ]


def test_refunds_reduce_totals_but_not_average_order_value(orders):
    orders_df = orders(
        line(gross=10.0, rate=2.0, promo="SAVE", parent="p"),
        line(gross=10.01, parent="p"),
        line(gross=None, parent=None),
        line(gross=-5.0, status="refunded", promo="SAVE"),
        line(gross=100.0, status=None),
    )
    customer = build_customer_table(orders_df, AS_OF).first()
    assert (customer.total_orders, customer.total_sessions, customer.total_refunds) == (
        5,
        3,
        1,
    )
    assert (customer.gross_bookings_usd, customer.avg_order_value_usd) == (
        125.01,
        15.01,
    )
    assert (customer.promo_usage_rate, customer.refund_rate) == (0.3333, 0.2)


def test_revenue_mix_lookback_ignores_refunds(orders):
    orders_df = orders(
        line(day="2023-01-01"),
        line(day="2023-12-01", status="refunded"),
        line(day="2024-06-01", gross=10.0),
        line(day="2024-06-20", gross=20.0),
    )
    mix_df = revenue_views.run_report(
        revenue_views.monthly_revenue_mix_sql(), orders_df
    )
    assert values(mix_df, "order_month", "order_type", "share_pct") == [
        (date(2023, 1, 1), "activation", 100.0),
        (date(2024, 6, 1), "reactivation", 33.33),
        (date(2024, 6, 1), "retained", 66.67),
    ]


def test_shares_are_null_when_month_nets_to_zero(orders):
    orders_df = orders(line(gross=0.1), line(gross=0.2), line(gross=-0.3))
    mix_df = revenue_views.run_report(
        revenue_views.monthly_revenue_mix_sql(), orders_df
    )
    assert values(validate_share_totals(mix_df), "share_pct") == [None, None]


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (6, [("retained", 1)]),
        (48, [("activation", 1), ("reactivation", 1), ("retained", 1)]),
    ],
)
def test_recent_window_ends_at_latest_order_of_any_status(orders, months, expected):
    orders_df = orders(
        line(day="2022-01-01"),
        line(day="2024-02-28"),
        line(day="2024-02-29"),
        line(day="2024-08-31", status="refunded"),
    )
    mix_df = revenue_views.run_report(
        revenue_views.recent_revenue_mix_sql(months), orders_df
    )
    assert values(mix_df, "order_type", "orders") == expected


def test_validation_fails_when_shares_do_not_sum_to_100(spark):
    report_df = spark.sql("VALUES (60D), (39.9D) AS report (share_pct)")
    with pytest.raises(PySparkException, match="do not add up to 100"):
        validate_share_totals(report_df).collect()
