"""Model tests covering holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from ordermill.models import purchase_rhythm
from ordermill.plans import FORECAST_START, PREDICTION_CUTOFF
from ordermill.plans.predictions import jobs
from ordermill.schema import COUNTRY, DATE, GROSS, MARGIN, ORDER, STATUS, USER, VFM
from ordermill.sources.tables import Warehouse
from tests.builders import line, read_rows, write_data_folder
from tests.compare import REFERENCE_SQL, assert_same_table, run_sql

CUSTOMER_LINES_SUBQUERY = f"({REFERENCE_SQL['customer_lines']})"

# Reference SQL for each job's ground-truth columns (model estimates are excluded).
GROUND_TRUTH_SQL = {
    jobs.churn_prediction: REFERENCE_SQL["actual_churn"],
    jobs.customer_value_prediction: REFERENCE_SQL["actual_margins"],
    jobs.customer_alive_probability: REFERENCE_SQL["purchase_histories"],
    jobs.customer_clusters: REFERENCE_SQL["behaviour_scores"],
    jobs.refund_risk: REFERENCE_SQL["actual_refunds"],
    jobs.daily_buyers_forecast: REFERENCE_SQL["actual_daily_buyers"],
}


def roc_area(labels, scores) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.fixture(scope="module")
def lonely_dir(tmp_path_factory):
    lines = [
        line(day="2024-01-01", gross=None, margin=None, price=None),
        line(day="2024-06-01"),
    ]
    return write_data_folder(tmp_path_factory.mktemp("lonely"), order_lines=lines)


@pytest.fixture(scope="module")
def young_dir(tmp_path_factory, large_dir):
    """Order history starting one year before the cutoff, plus one much older outlier date."""
    rows = read_rows(large_dir, "order_lines")
    lines = [row for row in rows if row[DATE] and row[DATE] >= date(2023, 3, 2)]
    outlier = line(day="2001-01-01")
    return write_data_folder(
        tmp_path_factory.mktemp("young"), order_lines=[outlier, *lines]
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("job", GROUND_TRUTH_SQL)
def test_ground_truth_matches_sql_and_estimates_are_finite(spark, request, job, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    result = job(spark, data_dir).toArrow()
    expected = run_sql(GROUND_TRUTH_SQL[job], data_dir)
    assert_same_table(result.select(expected.column_names), expected)
    assert np.isfinite(
        result.drop_columns(expected.column_names).to_pandas().to_numpy(float)
    ).all()


@pytest.mark.parametrize("job", GROUND_TRUTH_SQL)
def test_models_handle_single_customer(spark, lonely_dir, job):
    result = job(spark, lonely_dir).toPandas()
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize(
    ("job", "cutoff", "key"),
    [
        (jobs.churn_prediction, PREDICTION_CUTOFF, [USER]),
        (jobs.customer_value_prediction, PREDICTION_CUTOFF, [USER]),
        (jobs.refund_risk, PREDICTION_CUTOFF, [ORDER]),
        (jobs.daily_buyers_forecast, FORECAST_START, [COUNTRY, "forecast_date"]),
    ],
)
def test_no_data_leakage_from_holdout_period(
    spark, medium_dir, tmp_path, job, cutoff, key
):
    overrides = {STATUS: "refunded", GROSS: -1.0, MARGIN: -1.0, VFM: -1.0}
    if job is not jobs.refund_risk:
        overrides |= {USER: "stranger", DATE: cutoff}
    lines = [
        (
            row | overrides
            if row[DATE] and row[DATE] >= cutoff and row[STATUS] is not None
            else row
        )
        for row in read_rows(medium_dir, "order_lines")
    ]
    before, after = (
        job(spark, data_dir).orderBy(*key).toPandas().iloc[:, -1]
        for data_dir in (medium_dir, write_data_folder(tmp_path, order_lines=lines))
    )
    assert before.nunique() > 20
    np.testing.assert_allclose(after, before, rtol=1e-9)


@pytest.mark.parametrize(
    ("data", "least_area"), [("medium", 0.62), ("large", 0.67), ("young", 0.67)]
)
def test_churn_accuracy_and_reported_metrics(
    spark, request, tmp_path, data, least_area
):
    data_dir = request.getfixturevalue(f"{data}_dir")
    scored = jobs.churn_prediction(spark, data_dir, str(tmp_path)).toPandas()
    report = Warehouse(spark, tmp_path).table("churn_prediction_quality").read().first()
    mse = ((scored.churn_probability - scored.churned) ** 2).mean()
    assert report.roc_area == pytest.approx(
        roc_area(scored.churned, scored.churn_probability)
    )
    assert report.mean_squared_error == pytest.approx(mse)
    assert report.roc_area >= least_area and mse < scored.churned.var(ddof=0)


@pytest.mark.parametrize(
    ("data", "least_correlation"), [("medium", 0.15), ("large", 0.3), ("young", 0.3)]
)
def test_value_accuracy_and_reported_metrics(
    spark, request, tmp_path, data, least_correlation
):
    data_dir = request.getfixturevalue(f"{data}_dir")
    scored = jobs.customer_value_prediction(spark, data_dir, str(tmp_path)).toPandas()
    report = (
        Warehouse(spark, tmp_path)
        .table("customer_value_prediction_quality")
        .read()
        .first()
    )
    correlation = scored.actual_margin_usd.rank().corr(
        scored.predicted_margin_usd.rank()
    )
    assert report.rank_correlation == pytest.approx(correlation)
    assert correlation >= least_correlation


@pytest.mark.parametrize("data", ["medium", "large"])
def test_refund_risk_auc_and_calibration(spark, request, data):
    scored = jobs.refund_risk(spark, request.getfixturevalue(f"{data}_dir")).toPandas()
    assert roc_area(scored.refunded, scored.refund_probability) >= 0.6
    assert scored.refund_probability.mean() == pytest.approx(
        scored.refunded.mean(), abs=0.04
    )


def test_refund_risk_learns_from_small_training_set(spark, tmp_path):
    train = [
        line(day="2024-01-01", user=None, platform="web", status="refunded")
        for _ in range(4)
    ]
    train += [line(day="2024-01-01", user=None) for _ in range(4)]
    holdout = [line(order=name, user=None, platform=name) for name in ("app", "web")]
    scored = jobs.refund_risk(
        spark, write_data_folder(tmp_path, order_lines=train + holdout)
    )
    app, web = scored.orderBy(ORDER).collect()
    assert 0 < app.refund_probability < 0.4 and 0.6 < web.refund_probability < 1


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    last_week = run_sql(
        f"""SELECT customer_country, isodow(day), count(DISTINCT user_uuid) FROM {CUSTOMER_LINES_SUBQUERY}
            WHERE day BETWEEN '2025-01-25' AND '2025-01-31' GROUP BY ALL""",
        large_dir,
    )
    naive = {
        (country, day): n for country, day, n in map(dict.values, last_week.to_pylist())
    }
    error = naive_error = 0
    for country, day, actual, forecast in jobs.daily_buyers_forecast(
        spark, large_dir
    ).collect():
        assert forecast >= 0
        error += abs(forecast - actual)
        naive_error += abs(naive.get((country, day.isoweekday()), 0) - actual)
    assert error <= 0.95 * naive_error


def bg_nbd_log_likelihood(customers, r, alpha, a, b) -> float:
    log_gamma = np.vectorize(math.lgamma)
    x, t_x, age = customers[["repeat_days", "last_repeat_age", "age_days"]].to_numpy().T
    common = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha)
    common += log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x)
    log_alive = -(r + x) * np.log(alpha + age)
    log_dropout = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + t_x)
    return (
        common + np.where(x > 0, np.logaddexp(log_alive, log_dropout), log_alive)
    ).sum()


@pytest.mark.parametrize("data", ["small", "medium", "awkward"])
def test_bg_nbd_fit_maximises_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    customers = jobs.customer_alive_probability(spark, data_dir).toPandas()
    (params,) = customers.filter(like="model_").drop_duplicates().to_numpy()
    best_ll = bg_nbd_log_likelihood(customers, *params)
    for factor in (1.05, 3):
        for powers in product((-1, 0, 1), repeat=4):
            perturbed = params * float(factor) ** np.array(powers)
            assert bg_nbd_log_likelihood(customers, *perturbed) <= best_ll + 1e-6 * abs(
                best_ll
            )

    r, alpha, a, b = params
    x = customers.repeat_days
    age_ratio = (alpha + customers.age_days) / (alpha + customers.last_repeat_age)
    expected = np.where(x == 0, 1, 1 / (1 + a / (b + x - 1) * age_ratio ** (r + x)))
    np.testing.assert_allclose(customers.p_alive, expected, rtol=1e-9)


def test_bg_nbd_fit_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(purchase_rhythm, "MAX_STEPS", 1)
    with pytest.raises(purchase_rhythm.ConvergenceError):
        jobs.customer_alive_probability(spark, small_dir)


@pytest.mark.parametrize("data", ["medium", "large"])
def test_clusters_have_low_within_cluster_variance(spark, request, data):
    customers = jobs.customer_clusters(
        spark, request.getfixturevalue(f"{data}_dir")
    ).toPandas()
    points = customers.filter(like="_z")
    centroids = points.groupby(customers.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers.cluster_id]
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).to_numpy().sum()


def test_uplift_recovers_known_effect_despite_confounding(spark, tmp_path):
    # Platform is a confounder: app customers get more promo codes and also order more
    # regardless. The true treatment effect of a code is one extra order.
    rng, lines = random.Random(2), []
    for i in range(3000):
        on_app = rng.random() < 0.5
        has_promo = rng.random() < (0.8 if on_app else 0.2)
        first_day = date(2022, 1, 1) + timedelta(rng.randrange(300))
        customer = {"user": f"u{i}", "platform": "app" if on_app else "web"}
        lines.append(
            line(day=first_day, promo="WELCOME" if has_promo else None, **customer)
        )
        for _ in range(rng.randrange(3) + 4 * on_app + has_promo):
            lines.append(
                line(day=first_day + timedelta(rng.randrange(1, 365)), **customer)
            )
    effects = jobs.promo_uplift(
        spark, write_data_folder(tmp_path, order_lines=lines)
    ).collect()
    orders, margin = (
        next(row for row in effects if row.outcome == name)
        for name in ("later_orders", "later_margin_usd")
    )
    assert orders.naive_difference > 3 and orders.compared_customers == 3000
    assert 0.8 < orders.ci_low < 1 < orders.ci_high < 1.2
    assert orders.uplift_with_extremes == pytest.approx(1, abs=0.1)
    assert margin.adjusted_uplift == pytest.approx(4 * orders.adjusted_uplift)


def test_uplift_detects_rare_repeat_purchases(spark, tmp_path):
    lines = [
        line(user=f"u{n}", day="2022-01-01", promo="A" if n % 2 else None)
        for n in range(400)
    ]
    data_dir = write_data_folder(
        tmp_path, order_lines=[*lines, line(user="u1", day="2022-02-01")]
    )
    repeat = (
        jobs.promo_uplift(spark, data_dir).where("outcome = 'repeat_purchase'").first()
    )
    assert repeat.adjusted_uplift == pytest.approx(1 / 200)


@pytest.mark.parametrize(
    ("data", "outcomes"), [("awkward", 3), ("lonely", 3), ("empty", 0)]
)
def test_uplift_handles_edge_case_inputs(spark, request, data, outcomes):
    data_dir = request.getfixturevalue(f"{data}_dir")
    assert len(jobs.promo_uplift(spark, data_dir).collect()) == outcomes
