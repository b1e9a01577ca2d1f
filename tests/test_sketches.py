"""Check that sketches stay within their error bounds and samples are exact-size and unbiased."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ordermill.operators import sampling, sketches
from ordermill.plans.sketches import jobs
from ordermill.schema import COUNTRY, DATE, GROSS, PLATFORM, FX_RATE, STATUS, USER
from ordermill.sources.tables import Warehouse
from tests.builders import read_rows
from tests.compare import values


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def data(request):
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return data_dir, read_rows(data_dir, "order_lines")


def extract_visits(lines):
    return [
        (r[USER], r[DATE], r[COUNTRY]) for r in lines if r[USER] is not None and r[DATE]
    ]


def test_customer_counts(spark, data):
    data_dir, lines = data
    groups = defaultdict(list)
    for user, day, country in extract_visits(lines):
        month = day.replace(day=1)
        year = day.replace(month=1, day=1)
        groups["country_month", month, country].append(user)
        groups["country_year", year, country].append(user)
        groups["year", year, None].append(user)
        groups["total", None, None].append(user)
    estimates = jobs.approx_customer_counts(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for row in estimates:
        users = groups[row[:3]]
        assert row.orders == len(users)
        assert row.approx_customers == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_quarter_overlap(spark, data):
    data_dir, lines = data
    users_by_quarter = defaultdict(set)
    for user, day, _ in extract_visits(lines):
        users_by_quarter[day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)].add(
            user
        )
    estimates = jobs.approx_quarter_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(users_by_quarter), 2)
    )
    for first, second, quarters_apart, approx_size, approx_overlap in estimates:
        earlier = users_by_quarter[first]
        later = users_by_quarter[second]
        assert (
            quarters_apart
            == (second.year - first.year) * 4 + (second.month - first.month) // 3
        )
        assert approx_size == pytest.approx(len(earlier), rel=0.05, abs=2)
        assert abs(approx_overlap - len(earlier & later)) <= max(
            2, 0.03 * len(earlier | later)
        )


def test_order_value_quantiles(spark, data):
    data_dir, lines = data
    groups = defaultdict(list)
    for row in lines:
        if row[STATUS] not in (None, "refunded") and None not in (
            row[GROSS],
            row[FX_RATE],
        ):
            groups[row[COUNTRY], row[PLATFORM]].append(row[GROSS] * row[FX_RATE])
    estimates = jobs.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(groups.keys())
    for country, platform, n, *quantiles in estimates:
        amounts = sorted(groups[country, platform])
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert amounts[low - 1] <= estimate <= amounts[high - 1]


def test_frequent_values(spark, data):
    data_dir, lines = data
    estimates = jobs.approx_frequent_values(spark, data_dir).collect()
    for column in sketches.FREQUENT_COLUMNS:
        counts = Counter(row[column] for row in lines if row[column] is not None)
        total = counts.total()
        reported = {
            row.frequent_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.non_null_rows == total and counts[value] >= 0.0025 * total
            assert abs(row.approx_orders - counts[value]) <= 0.0025 * total


def test_stratified_sample_has_exact_sizes_and_all_order_lines(spark, data, tmp_path):
    data_dir, lines = data
    order_counts = Counter(row[USER] for row in lines if row[USER] is not None)
    strata = {
        user: "single" if n == 1 else "occasional" if n <= 10 else "frequent"
        for user, n in order_counts.items()
    }
    sizes = Counter(strata.values())
    sample = jobs.audit_customer_sample(spark, data_dir, str(tmp_path)).collect()
    assert Counter(r.stratum for r in sample) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    for user, *fields in sample:
        assert fields == [strata[user], order_counts[user], sizes[strata[user]]]
    audit_df = Warehouse(spark, tmp_path).table("audit_order_lines").read()
    assert Counter(values(audit_df, USER)) == {
        row[USER]: row.total_orders for row in sample
    }


def test_sample_depends_on_seed_not_partitioning(spark):
    lines_df = spark.range(30_000).selectExpr(f"format_string('%05d', id) AS {USER}")
    sample = values(sampling.sample_customers(lines_df, seed=1), USER)
    assert sample == values(
        sampling.sample_customers(lines_df.repartition(5), seed=1), USER
    )
    assert (
        len(
            set(sample) & set(values(sampling.sample_customers(lines_df, seed=2), USER))
        )
        < 15
    )
    assert 0.4 < sum(user < "15000" for user in sample) / len(sample) < 0.6
