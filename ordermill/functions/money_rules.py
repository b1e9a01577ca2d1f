"""Row-level money validation rules, shared by the violation list, dashboard and stream monitor."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from ordermill.schema import (
    DISCOUNT,
    GROSS,
    LIST_PRICE,
    MARGIN,
    NUMERIC_COLUMNS,
    FX_RATE,
    REFUNDED,
    STATUS,
    VFM,
)

# Rule thresholds and tolerances; amounts are in local currency.
MAX_RATE = 10000
CENT = 0.01
PRICE_TOLERANCE = 0.10
PRICE_TOLERANCE_SHARE = 0.01

ALL_LINES = "true"
SALES = f"{STATUS} <> '{REFUNDED}'"
REFUNDS = f"{STATUS} = '{REFUNDED}'"


@dataclass(frozen=True)
class MoneyRule:
    """A validation rule for the lines matching ``scope``.

    ``faults`` maps each checked column to the SQL predicate that detects a violation in it.
    """

    rule_id: str
    title: str
    scope: str
    faults: dict[str, str]

    def is_broken(self) -> Column:
        """True where the rule is violated; a predicate that evaluates to null is no violation."""
        return expr(f"({self.scope} AND ({' OR '.join(self.faults.values())})) IS TRUE")

    def finding(self) -> Column:
        """Return the rule id, first failing column and its value; null where the rule passes."""
        cases = " ".join(
            f"WHEN {self.scope} AND {predicate} THEN struct("
            f"'{self.rule_id}' AS rule_id, '{column}' AS failing_column, {column} AS failing_value)"
            for column, predicate in self.faults.items()
        )
        return expr(f"CASE {cases} END")


def _negative_check(column: str) -> dict[str, str]:
    return {column: f"{column} < 0"}


def _upper_bound_check(column: str, upper_bound: str) -> dict[str, str]:
    return {column: f"{column} > {upper_bound} + {CENT}D"}


_IMPLAUSIBLE_RATE = {FX_RATE: f"NOT ({FX_RATE} > 0 AND {FX_RATE} <= {MAX_RATE})"}
_MISSING_NUMBER = {column: f"{column} IS NULL" for column in NUMERIC_COLUMNS}
_PRICE_DIFF = f"abs({GROSS} - ({LIST_PRICE} - {DISCOUNT}))"
_PRICE_MISMATCH = {
    GROSS: f"({_PRICE_DIFF} > {PRICE_TOLERANCE}D"
    f" AND {_PRICE_DIFF} > {PRICE_TOLERANCE_SHARE}D * abs({LIST_PRICE}))"
}
_POSITIVE_EARNINGS = {column: f"{column} > 0" for column in (MARGIN, VFM)}

MONEY_RULES = {
    rule.rule_id: rule
    for rule in (
        MoneyRule("F01", "Exchange rate is implausible", ALL_LINES, _IMPLAUSIBLE_RATE),
        MoneyRule("F02", "Rate or an amount is missing", ALL_LINES, _MISSING_NUMBER),
        MoneyRule(
            "F03", "List price is below zero", ALL_LINES, _negative_check(LIST_PRICE)
        ),
        MoneyRule(
            "F04", "Discount is below zero", ALL_LINES, _negative_check(DISCOUNT)
        ),
        MoneyRule(
            "F05",
            "Discount is above the list price",
            SALES,
            _upper_bound_check(DISCOUNT, LIST_PRICE),
        ),
        MoneyRule(
            "F06", "Amount paid is not list price less discount", SALES, _PRICE_MISMATCH
        ),
        MoneyRule("F07", "Refund pays nothing back", REFUNDS, {GROSS: f"{GROSS} >= 0"}),
        MoneyRule("F08", "Sale pays money back", SALES, _negative_check(GROSS)),
        MoneyRule("F09", "Refund still earns a margin", REFUNDS, _POSITIVE_EARNINGS),
        MoneyRule(
            "F10",
            "Margin is above the amount paid",
            SALES,
            _upper_bound_check(MARGIN, GROSS),
        ),
        MoneyRule(
            "F11",
            "Merchant share is above the margin",
            SALES,
            _upper_bound_check(VFM, MARGIN),
        ),
    )
}


def violates_any_rule(rule_ids: Iterable[str] = tuple(MONEY_RULES)) -> Column:
    return reduce(or_, (MONEY_RULES[rule_id].is_broken() for rule_id in rule_ids))


def has_plausible_rate() -> Column:
    return (col(FX_RATE) > 0) & (col(FX_RATE) <= MAX_RATE)


def expected_gross() -> Column:
    """Return the expected gross amount of a sale: list price minus discount."""
    return (col(LIST_PRICE) - col(DISCOUNT)).alias("expected_gross")
