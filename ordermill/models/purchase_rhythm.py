"""The BG/NBD model of repeat purchases and unobserved dropout (Fader, Hardie and Lee, 2005).

A customer has ``x`` repeat purchase days, the last of them ``t`` days after the first purchase,
and has been observed for ``age`` days. Purchase rates follow Gamma(r, alpha) and dropout
probabilities Beta(a, b). Spark sums the log-likelihood and its derivatives over all customers in
one pass per Newton step; each pass collects only those 15 sums to the driver.
"""

from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, expr, lit

from ordermill.operators.lifecycle import customer_lines
from ordermill.schema import DATE, USER
from ordermill.sources.workspace import checkpoint_rows

PARAMETERS = ("r", "alpha", "a", "b")
TOLERANCE = 1e-7
MAX_STEPS = 1000
# Maximum change in any log-parameter per step.
MAX_STEP_SIZE = 1.5
MIN_STEP_SIZE = 1e-9

# Log-odds that a repeat buyer dropped out right after the last purchase, with derivatives.
_LOG_ODDS = "ln(a / (b + x - 1)) + (r + x) * ln((alpha + age) / (alpha + t))"
_LOG_ODDS_GRADIENT = {
    "r": "ln((alpha + age) / (alpha + t))",
    "alpha": "(r + x) * (1 / (alpha + age) - 1 / (alpha + t))",
    "a": "1 / a",
    "b": "-1 / (b + greatest(x - 1, 0))",
}
_LOG_ODDS_HESSIAN = {
    ("r", "alpha"): "1 / (alpha + age) - 1 / (alpha + t)",
    ("alpha", "alpha"): "(r + x) * (pow(alpha + t, -2) - pow(alpha + age, -2))",
    ("a", "a"): "-pow(a, -2)",
    ("b", "b"): "pow(b + greatest(x - 1, 0), -2)",
}
# Log-likelihood of staying active, excluding terms whose only data input is x, with derivatives.
_LOG_ACTIVE = "r * ln(alpha) - (r + x) * ln(alpha + age)"
_LOG_ACTIVE_GRADIENT = {
    "r": "ln(alpha / (alpha + age))",
    "alpha": "r / alpha - (r + x) / (alpha + age)",
}
_LOG_ACTIVE_HESSIAN = {
    ("r", "alpha"): "1 / alpha - 1 / (alpha + age)",
    ("alpha", "alpha"): "(r + x) * pow(alpha + age, -2) - r * pow(alpha, -2)",
}
_PARAMETER_PAIRS = list(combinations_with_replacement(PARAMETERS, 2))


class ConvergenceError(RuntimeError):
    """Raised when the maximum-likelihood fit does not converge."""


class Likelihood(NamedTuple):
    """The total log-likelihood, with its gradient and Hessian with respect to log-parameters."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _with_parameters(df: DataFrame, parameters: np.ndarray) -> DataFrame:
    return df.withColumns(
        {n: lit(float(value)) for n, value in zip(PARAMETERS, parameters)}
    )


def _sum_likelihood_terms(histories: DataFrame, parameters: np.ndarray) -> list[float]:
    terms = [f"{_LOG_ACTIVE} + greatest(odds, 0) + log1p(exp(-abs(odds)))"]
    terms += [
        f"{_LOG_ACTIVE_GRADIENT.get(p, 0)} + gone * ({_LOG_ODDS_GRADIENT[p]})"
        for p in PARAMETERS
    ]
    terms += [
        f"{_LOG_ACTIVE_HESSIAN.get((p, q), 0)} + gone * ({_LOG_ODDS_HESSIAN.get((p, q), 0)})"
        f" + gone * (1 - gone) * ({_LOG_ODDS_GRADIENT[p]}) * ({_LOG_ODDS_GRADIENT[q]})"
        for p, q in _PARAMETER_PAIRS
    ]
    return list(
        _with_parameters(histories, parameters)
        .selectExpr("*", f"if(x = 0, double('-inf'), {_LOG_ODDS}) AS odds")
        .selectExpr("*", "1 / (1 + exp(-odds)) AS gone")
        .selectExpr(*(f"sum(count * ({term}))" for term in terms))
        .first()
    )


def _compute_likelihood(
    histories: DataFrame, tail_counts: np.ndarray, log_params: np.ndarray
) -> Likelihood:
    """Evaluate the log-likelihood, gradient and Hessian at ``log_params``.

    ``tail_counts[k]`` is the number of customers with more than k repeats, which is used to
    compute the gamma function terms.
    """
    parameters = np.exp(log_params)
    value, *derivatives = _sum_likelihood_terms(histories, parameters)
    gradient = np.array(derivatives[:4])
    hessian = np.zeros((4, 4))
    hessian[np.triu_indices(4)] = derivatives[4:]
    hessian += np.triu(hessian, 1).T
    # The k-th repeat adds ln(r + k) + ln(b + k) - ln(a + b + k).
    for sign, coeffs in ((1, (1, 0, 0, 0)), (1, (0, 0, 0, 1)), (-1, (0, 0, 1, 1))):
        factors = np.dot(coeffs, parameters) + np.arange(len(tail_counts))
        value += sign * tail_counts @ np.log(factors)
        gradient += sign * (tail_counts @ factors**-1) * np.array(coeffs)
        hessian -= sign * (tail_counts @ factors**-2) * np.outer(coeffs, coeffs)
    gradient *= parameters
    hessian = hessian * np.outer(parameters, parameters) + np.diag(gradient)
    return Likelihood(value, gradient, hessian)


def fit(customers: DataFrame) -> np.ndarray:
    """Estimate r, alpha, a and b by maximum likelihood from rows of ``x``, ``t`` and ``age``.

    Raises :class:`ConvergenceError` if the fit does not converge.
    """
    histories = checkpoint_rows(customers.groupBy("x", "t", "age").count())
    # Safe to collect: x counts distinct days, so there is at most one row per calendar day.
    by_repeats = (
        histories.groupBy("x").agg(F.sum("count"), expr("sum(count * age)")).collect()
    )
    if not by_repeats:
        return np.ones(4)
    repeats, counts, observed_days = np.array(by_repeats).T
    tail_counts = counts.sum() - np.cumsum(np.bincount(repeats, weights=counts))

    log_params = np.log([1.0, observed_days.sum() / (repeats @ counts + 1), 1.0, 5.0])
    best = _compute_likelihood(histories, tail_counts, log_params)
    trust_radius = MAX_STEP_SIZE
    for _ in range(MAX_STEPS):
        # Using absolute eigenvalues makes the Newton step an ascent direction from any point.
        eigvals, eigvecs = np.linalg.eigh(best.hessian)
        step = eigvecs @ (eigvecs.T @ best.gradient / np.maximum(np.abs(eigvals), 1e-9))
        if best.gradient @ step <= TOLERANCE * max(abs(best.value), 1e-3):
            return np.exp(log_params)
        if trust_radius < MIN_STEP_SIZE:
            break
        step *= min(1.0, trust_radius / np.abs(step).max())
        trial = _compute_likelihood(histories, tail_counts, log_params + step)
        if trial.value > best.value:
            log_params = log_params + step
            best = trial
            trust_radius = min(2 * trust_radius, MAX_STEP_SIZE)
        else:
            trust_radius = np.abs(step).max() / 4
    raise ConvergenceError(
        f"The purchase rhythm model got no further than {np.exp(log_params)}."
    )


def alive_probabilities(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's probability of still being active, given their purchase history."""
    customers = checkpoint_rows(
        customer_lines(orders, before=as_of)
        .groupBy(USER)
        .agg(
            (count_distinct(DATE) - 1).alias("x"),
            datediff(F.max(DATE), F.min(DATE)).cast("long").alias("t"),
            datediff(lit(as_of), F.min(DATE)).cast("long").alias("age"),
        )
    )
    return _with_parameters(customers, fit(customers)).selectExpr(
        USER,
        "x AS repeat_days",
        "t AS last_repeat_age",
        "age AS age_days",
        *(f"{name} AS model_{name}" for name in PARAMETERS),
        f"if(x = 0, 1D, 1 / (1 + exp({_LOG_ODDS}))) AS p_alive",
    )
