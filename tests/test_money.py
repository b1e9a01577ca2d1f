"""Check money arithmetic against Decimal for typical, high-precision and very large values."""

import random
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from ordermill import registry
from ordermill.functions import money
from ordermill.schema import GROSS, FX_RATE, USER
from tests.builders import make_feed_row, line, update, write_data_folder
from tests.compare import values
from tests.test_functions import evaluate

JOBS = registry.jobs()

# Order lines per customer, as (gross amount, FX rate) pairs.
CUSTOMERS = {
    "fine rate": [(1_500_000.0, 1 / 15600)] * 1000,
    "fine amount": [(1.00496, 1.0)],
    "fine half": [(1.00005, 100.0)],
    "just under half": [(0.004999999999999999, 1.0)],
    "large": [(1e20, 1.0)],
    "larger": [(1e25, 1.0), (3.0, 1.0)],
    "cancelled": [(1e25, 1.0), (0.125, 1.0), (-1e25, 1.0)],
}


@pytest.fixture(autouse=True)
def long_decimals():
    with localcontext(prec=700):
        yield


def product(amount: float, rate: float) -> Decimal:
    return Decimal(repr(amount)) * Decimal(repr(rate))


def half_up(number: Decimal, places: int = 2) -> float:
    return float(number.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    rows = [
        {"user": user, "parent": user, "gross": gross, "margin": gross, "rate": rate}
        | {"day": "2024-01-15" if "large" in user else "2024-02-15"}
        for user, lines in CUSTOMERS.items()
        for gross, rate in lines
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("extreme"),
        order_lines=[line(**row) for row in rows],
        order_updates=[update(1, 0, **row) for row in rows],
        orders_historical=[
            make_feed_row(**{k: str(v) for k, v in row.items()}) for row in rows
        ],
    )


def test_typical_amounts_convert_to_exact_fixed_point_units(spark):
    rng = random.Random(1)
    amounts = [
        rng.randrange(-(10**12), 10**12) // 10 ** rng.randrange(12) / 1000
        for _ in range(5000)
    ]
    rates = [rng.randrange(10**15) // 10 ** rng.randrange(12) / 10**10 for _ in amounts]
    expected = [
        {"units": product(*pair).scaleb(money.UNIT_PLACES), "rest": 0}
        for pair in zip(amounts, rates)
    ]
    assert (
        evaluate(spark, money.line_money(GROSS), **{GROSS: amounts, FX_RATE: rates})
        == expected
    )


def test_conversion_preserves_value_at_any_precision_and_magnitude(spark):
    rng = random.Random(2)
    amounts, rates = (
        [rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 20) for _ in range(5000)]
        for _ in range(2)
    )
    columns = {GROSS: amounts, FX_RATE: rates}
    products = list(map(product, amounts, rates))
    unrounded = evaluate(spark, money.usd(money.line_money(GROSS)), **columns)
    assert unrounded == pytest.approx(list(map(float, products)), rel=1e-15, abs=1e-20)
    rounded = evaluate(spark, money.rounded_usd(money.line_money_sql(GROSS)), **columns)
    assert rounded == pytest.approx(list(map(half_up, products)), rel=1e-15, abs=0)


def test_very_large_values_do_not_overflow(spark):
    columns = {
        GROSS: [2.5, 1e17, 19.99, 1e300, None],
        FX_RATE: [1e12, 1.0, 123456789.5, 1.0, 1.0],
    }
    usd_expr = money.rounded_usd(money.line_money_sql(GROSS))
    assert evaluate(spark, usd_expr, **columns) == [
        2.5e12,
        1e17,
        2467901222.11,
        1e300,
        None,
    ]


def test_cents_round_half_away_from_zero(spark):
    columns = {
        GROSS: [1.005, -1.005, 2.675, 0.01, 0.004],
        FX_RATE: [1.0, 1.0, 1.0, 0.5, 1.0],
    }
    usd_expr = money.rounded_usd(money.line_money_sql(GROSS))
    assert evaluate(spark, usd_expr, **columns) == [1.01, -1.01, 2.68, 0.01, 0.0]


def test_ratios_avoid_double_rounding(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in (-16, 3, 8, 200)]
    pairs += [(4_999_999_999, 10**12), (2**62, 3 * 2**60)]
    dividends, divisors = zip(*pairs, (1, 0), (None, 1))
    ratios = evaluate(spark, money.rounded_ratio("n", "d", 2), n=dividends, d=divisors)
    assert ratios == [half_up(Decimal(n) / d) for n, d in pairs] + [None, None]
    assert evaluate(spark, money.rounded_ratio("9E37BD", "8E37BD", 2), unused=[0]) == [
        1.13
    ]


def test_totals_match_decimal_arithmetic(spark, extreme_dir):
    totals = {
        user: sum(product(*pair) for pair in lines) for user, lines in CUSTOMERS.items()
    }
    for name in ("master_customer", "checkout_baskets"):
        actual = values(JOBS[name](spark, extreme_dir), USER, "gross_bookings_usd")
        assert dict(actual) == {user: half_up(total) for user, total in totals.items()}
    means = values(
        JOBS["master_customer"](spark, extreme_dir), USER, "avg_order_value_usd"
    )
    assert dict(means) == {
        user: half_up(totals[user] / len(CUSTOMERS[user])) for user in totals
    }

    january_total = totals["large"] + totals["larger"]
    daily_df = JOBS["stream_daily_bookings"](spark, extreme_dir)
    assert values(daily_df, "gross_bookings_usd") == pytest.approx(
        [half_up(sum(totals.values()) - january_total), half_up(january_total)],
        rel=1e-15,
    )
    mix_df = JOBS["monthly_revenue_mix"](spark, extreme_dir).filter(
        "month(order_month) = 1"
    )
    assert values(mix_df, "order_type", "gross_bookings_usd", "share_pct") == [
        ("activation", pytest.approx(1.00001e25, rel=1e-15), 100.0),
        ("retained", 3.0, 0.0),
    ]


def test_very_large_amounts_are_flagged_as_outliers(spark, extreme_dir):
    outliers_df = JOBS["order_value_outliers"](spark, extreme_dir)
    assert values(outliers_df, "gross_bookings_usd") == [100.01, 1e20, 1e25, 1e25]


def test_money_aggregation_jobs_do_not_overflow(spark, extreme_dir):
    job_names = """
        recent_revenue_mix platform_performance platform_share_monthly revenue_share_checks
        cohort_lifetime_value acquisition_channel_value metric_trend profitability_cube
        promo_effectiveness voucher_outcomes constant_currency_growth restate_monthly_bookings
        customer_table_sanity trace_customers rfm_scores profit_concentration bookings_bridge
        top_customers_by_country customer_value_prediction customer_clusters promo_uplift
        staging_control_totals platform_gap_significance refresh_customers_incremental
    """.split()
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert all(
            pool.map(lambda name: JOBS[name](spark, extreme_dir).collect(), job_names)
        )
