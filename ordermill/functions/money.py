"""USD arithmetic that is exact to the cent at any input precision and never overflows.

Summing doubles is order-dependent, so a distributed sum can round to a different cent from run to
run. *Money* is therefore a struct of two fields, which are summed separately and combined only in
the final projection. ``units`` is a decimal count of whole 1e-14 USD, which Spark sums without
precision loss. ``rest`` is a double for what ``units`` cannot represent: additional decimal places,
and values so large that a double has no cent precision anyway. Both fields are null for a missing
value.

Each ``*_sql`` function returns the SQL equivalent of its Column function, for use in catalog views.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from ordermill.schema import FX_RATE

UNIT_PLACES = 14

# Nearly all amounts and rates fit these scales, so their product is a whole number of units.
_AMOUNT_PLACES, _RATE_PLACES = 4, 10

# A double guarantees 15 significant digits, leaving none for decimals at or above the threshold.
_SIGNIFICANT_DIGITS = 15
_LARGE_VALUE_THRESHOLD = "1E14"

_MONEY_FIELDS = ("units", "rest")


def _money_struct(units: Column, rest: Column) -> Column:
    return struct(units.alias("units"), rest.alias("rest"))


def _money_struct_sql(units: str, rest: str) -> str:
    return f"named_struct('units', {units}, 'rest', {rest})"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def line_money_sql(amount: str, rate: str = FX_RATE) -> str:
    # The fast path casts via BIGINT, since a double-to-decimal cast formats the number as a string.
    factors = ((amount, _AMOUNT_PLACES), (rate, _RATE_PLACES))
    fits_fast_path = " AND ".join(
        f"abs({value}) < 1E{_SIGNIFICANT_DIGITS - places} AND rint({value} * 1E{places}) / 1E{places} = {value}"
        for value, places in factors
    )
    fast_path_units = " * ".join(
        f"bigint(rint({value} * 1E{places}))::DECIMAL({_SIGNIFICANT_DIGITS}, 0)"
        for value, places in factors
    )
    fits_decimals = (
        f"abs({amount}) BETWEEN 1E-5 AND 1E15 AND abs({rate}) BETWEEN 1E-8 AND 1E12"
    )
    decimal_units = (
        f"({amount}::DECIMAL(38, 22) * {10**UNIT_PLACES}BD * {rate}::DECIMAL(38, 25))"
    )
    product = f"{amount} * {rate}"

    def build_case_sql(fast_path_sql: str, decimal_sql: str, fallback_sql: str) -> str:
        return f"""CASE WHEN abs({product}) >= {_LARGE_VALUE_THRESHOLD} THEN {fallback_sql}
                        WHEN {fits_fast_path} THEN {fast_path_sql}
                        WHEN {fits_decimals} THEN {decimal_sql}
                        WHEN {product} IS NOT NULL THEN {fallback_sql} END"""

    return _money_struct_sql(
        build_case_sql(fast_path_units, f"round({decimal_units})", "0"),
        build_case_sql(
            "0D",
            f"double({decimal_units} - round({decimal_units})) / 1E{UNIT_PLACES}",
            product,
        ),
    )


def line_money(amount: str, rate: str = FX_RATE) -> Column:
    """Convert a local-currency ``amount`` to a USD money struct by multiplying it by ``rate``.

    Doubles are interpreted as their shortest decimal representation.
    """
    return expr(line_money_sql(amount, rate))


def sum_money_sql(money: str, over: str = "") -> str:
    return _money_struct_sql(
        *(f"sum({money}.{field}) {over}" for field in _MONEY_FIELDS)
    )


def sum_money(money: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum money as an aggregate or ``over`` a window; both fields are null without any values."""
    totals = (F.sum(_to_column(money)[field]) for field in _MONEY_FIELDS)
    return _money_struct(*(total.over(over) if over else total for total in totals))


def total_money(amount: str, where: Column | None = None) -> Column:
    """Aggregate: sum ``amount`` in USD, optionally only over the lines matching ``where``."""
    fields = (line_money(amount)[field] for field in _MONEY_FIELDS)
    return _money_struct(
        *(F.sum(field if where is None else when(where, field)) for field in fields)
    )


def apply_sign(money: Column | str, sign: Column) -> Column:
    """Multiply ``money`` by ``sign``, which is 1 or -1."""
    return _money_struct(*(_to_column(money)[field] * sign for field in _MONEY_FIELDS))


def subtract_money_sql(left: str, right: str) -> str:
    """Return SQL that subtracts money ``right`` from ``left``, treating null as zero."""
    return _money_struct_sql(
        *(
            f"coalesce({left}.{field}, 0) - coalesce({right}.{field}, 0)"
            for field in _MONEY_FIELDS
        )
    )


def usd_sql(money: str) -> str:
    return f"(double({money}.units) / 1E{UNIT_PLACES} + {money}.rest)"


def usd(money: Column | str) -> Column:
    """Convert a money struct to unrounded dollars."""
    return (
        _to_column(money)["units"].cast("double") / 10.0**UNIT_PLACES
        + _to_column(money)["rest"]
    )


def _has_cent_precision_sql(money: str) -> str:
    return f"({money}.rest = 0 OR greatest(abs({money}.rest), abs({usd_sql(money)})) < {_LARGE_VALUE_THRESHOLD})"


def _whole_units_sql(money: str) -> str:
    """Combine both fields and truncate to whole units, which never crosses a half-cent boundary."""
    total = f"({money}.units + {money}.rest::DECIMAL(38, 22) * {10**UNIT_PLACES}BD)"
    return (
        f"if({money}.rest = 0, {money}.units, ({total} - {total} % 1)::DECIMAL(38, 0))"
    )


def rounded_usd_sql(money: str) -> str:
    exact_usd = (
        f"round({_whole_units_sql(money)}, {2 - UNIT_PLACES}) * 1E-{UNIT_PLACES}BD"
    )
    return f"if({_has_cent_precision_sql(money)}, double({exact_usd}), round({usd_sql(money)}, 2))"


def rounded_usd(money: str) -> Column:
    """Convert a money struct to dollars, rounded to the cent (half away from zero)."""
    return expr(rounded_usd_sql(money))


def rounded_ratio_sql(dividend: str, divisor: str, places: int) -> str:
    estimate = f"double({dividend}) / double({divisor})"
    max_operand = f"greatest(abs(double({dividend})), abs(double({divisor})))"
    numerator, denominator = (
        f"abs(({operand})::DECIMAL(38, 0))" for operand in (dividend, divisor)
    )
    scaled_quotient = (
        f"({numerator} * {2 * 10**places} + {denominator}) div ({denominator} * 2)"
    )
    # Adding zero turns -0.0 into 0.0.
    return f"""CASE WHEN {divisor} = 0 THEN NULL
                    WHEN abs({estimate}) >= {_LARGE_VALUE_THRESHOLD} OR {max_operand} >= 1E{37 - places}
                        THEN round({estimate}, {places})
                    ELSE sign({estimate}) * ({scaled_quotient}) / 1E{places} + 0D END"""


def rounded_ratio(dividend: str, divisor: str, places: int) -> Column:
    """Divide two integer SQL expressions, rounding half away from zero; null for a zero divisor.

    Integer division determines the last digit, which avoids double rounding near a tie.
    """
    return expr(rounded_ratio_sql(dividend, divisor, places))


def rounded_mean(money: str, count: str) -> Column:
    """Divide ``money`` by ``count``, in dollars rounded to the cent; null if ``count`` is 0."""
    exact = rounded_ratio_sql(
        _whole_units_sql(money), f"{count} * {10**UNIT_PLACES}BD", 2
    )
    approximate = f"round(try_divide({usd_sql(money)}, {count}), 2)"
    return expr(f"if({_has_cent_precision_sql(money)}, {exact}, {approximate})")


def rounded_percent_sql(part: str, total: str) -> str:
    """Return SQL for money ``part`` as a percentage of ``total``, to two decimal places.

    The result is null if ``total`` is zero.
    """
    exact_conditions = (
        f"{money}.rest = 0 AND abs(double({money}.units)) < 1E35"
        for money in (part, total)
    )
    exact = rounded_ratio_sql(f"100 * {part}.units", f"{total}.units", 2)
    # Round to 12 places first, so that a tie with a small floating-point error still rounds as one.
    approximate = (
        f"round(round(100 * try_divide({usd_sql(part)}, {usd_sql(total)}), 12), 2)"
    )
    return f"if({' AND '.join(exact_conditions)}, {exact}, {approximate})"
