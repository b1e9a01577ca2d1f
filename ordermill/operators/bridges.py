"""Year-over-year bookings bridge, broken down by customer movement."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    struct,
    trunc,
    when,
    year,
)

from ordermill.functions.lifecycle import is_sale
from ordermill.functions.money import (
    subtract_money_sql,
    coalesce_zero,
    rounded_usd,
    sum_money,
    total_money,
    usd,
)
from ordermill.operators.lifecycle import customer_lines, user_period_window
from ordermill.schema import DATE, GROSS, USER

PERIOD_MONTHS = 12


def _bridge_entry(
    period_start: Column,
    movement: Column,
    prior: Column,
    current: Column,
    month_mask: Column,
) -> Column:
    return struct(
        period_start.alias("period_start"),
        movement.alias("movement"),
        prior.alias("prior"),
        current.alias("current"),
        month_mask.alias("months"),
    )


def bookings_bridge(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate sales by twelve-month period and customer movement relative to the prior period.

    Periods are counted back from the start of the month of ``as_of``, so the last one is complete.
    The movement is 'new', 'returned' (after a period without sales), 'grew', 'shrank', 'level'
    (unchanged) or 'lost'. A period's ``change_usd`` sums to its sales minus the prior period's.
    ``is_comparable`` is true only if both periods had sales in all twelve months.
    """
    end = as_of.replace(day=1)
    periods_back = ceil(months_between(lit(end), trunc(DATE, "month")) / PERIOD_MONTHS)
    start = add_months(lit(end), (-PERIOD_MONTHS * periods_back).cast("int"))
    user_window = user_period_window("start")
    month_mask = expr(f"bit_or(shiftleft(1, month({DATE})))")
    periods = (
        customer_lines(orders, before=end)
        .filter(is_sale())
        .groupBy(USER, start.alias("start"))
        .agg(total_money(GROSS).alias("gross"), month_mask.alias("months"))
        .withColumns(
            {
                "last_start": lag("start").over(user_window),
                "last_gross": lag("gross").over(user_window),
                "next_start": lead("start").over(user_window),
            }
        )
    )
    gross = col("gross")
    next_period = add_months("start", PERIOD_MONTHS)
    is_consecutive = add_months("last_start", PERIOD_MONTHS) == col("start")
    prior = when(is_consecutive, col("last_gross"))
    change = usd(expr(subtract_money_sql("gross", "last_gross")))
    movement = (
        when(col("last_start").isNull(), "new")
        .when(~is_consecutive, "returned")
        .when(change > 0, "grew")
        .when(change < 0, "shrank")
        .otherwise("level")
    )
    is_lost = (next_period < lit(end)) & ~next_period.eqNullSafe(col("next_start"))
    entries = array(
        _bridge_entry(col("start"), movement, prior, gross, col("months")),
        when(
            is_lost, _bridge_entry(next_period, lit("lost"), gross, lit(None), lit(0))
        ),
    )

    def months_covered(years_back: int) -> Column:
        window = Window.orderBy(year("period_start")).rangeBetween(
            -years_back, -years_back
        )
        return coalesce_zero(bit_count(bit_or("months").over(window)))

    return (
        periods.select(inline(entries))
        .filter(col("movement").isNotNull())
        .groupBy("period_start", "movement")
        .agg(
            count("*").alias("customers"),
            bit_or("months").alias("months"),
            *(sum_money(name).alias(name) for name in ("prior", "current")),
        )
        .withColumns(
            {
                "prior_gross_usd": coalesce_zero(rounded_usd("prior")),
                "gross_usd": coalesce_zero(rounded_usd("current")),
                "change_usd": rounded_usd(subtract_money_sql("current", "prior")),
                "months_covered": months_covered(0),
                "prior_months_covered": months_covered(1),
                "is_comparable": least(months_covered(0), months_covered(1))
                == PERIOD_MONTHS,
            }
        )
        .drop("months", "prior", "current")
    )
