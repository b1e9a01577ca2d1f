"""Historical and projected customer transitions between lifecycle segments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    col,
    count,
    date_add,
    datediff,
    element_at,
    explode,
    first,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    struct,
    when,
)

from ordermill.functions.lifecycle import (
    LAPSE_DAYS,
    NEW_CUSTOMER_DAYS,
    SEGMENTS,
    segment,
)
from ordermill.operators.calendar import ONE_MONTH, fill_gaps
from ordermill.operators.lifecycle import customer_lines, user_period_window
from ordermill.schema import DATE, USER

NO_SEGMENT = "none"
LOOKBACK_MONTHS = 12
PROJECTED_MONTHS = 12


def _next_snapshot_date(day: Column) -> Column:
    return date_add(last_day(day), 1)


def _count_segment_changes(orders: DataFrame, last_snapshot: date) -> DataFrame:
    """Count the customers per snapshot whose segment changed from the previous month.

    Between two months with orders, a segment can change at only three snapshots: the first after
    the orders, the first after the new-customer period ends, and the first after a lapse.
    """
    user_window = user_period_window("seen_from")
    is_reactivation = (
        datediff("first_day", lag("last_day").over(user_window)) > LAPSE_DAYS
    )
    state = struct(
        first("first_day").over(user_window).alias("first_day"),
        "last_day",
        F.max("returned").over(user_window).alias("has_returned"),
    )
    states = (
        customer_lines(orders, before=last_snapshot)
        .groupBy(USER, _next_snapshot_date(col(DATE)).alias("seen_from"))
        .agg(F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"))
        .withColumn("returned", is_reactivation)
        .withColumn("state", state)
        .withColumns(
            {
                "earlier_state": lag("state").over(user_window),
                "replaced_at": lead("seen_from").over(user_window),
            }
        )
    )

    def segment_at(history: Column, snapshot: Column) -> Column:
        return when(history.isNull(), NO_SEGMENT).otherwise(
            segment(
                history["first_day"],
                history["last_day"],
                history["has_returned"],
                snapshot,
            )
        )

    candidate_snapshots = array(
        "seen_from",
        _next_snapshot_date(date_add("state.first_day", NEW_CUSTOMER_DAYS)),
        _next_snapshot_date(date_add("state.last_day", LAPSE_DAYS)),
    )
    snapshot = col("snapshot_date")
    valid_to = least(add_months("replaced_at", -1), lit(last_snapshot))
    previous_state = when(snapshot == col("seen_from"), col("earlier_state")).otherwise(
        col("state")
    )
    return (
        states.withColumn("snapshot_date", explode(array_distinct(candidate_snapshots)))
        .filter(snapshot.between(col("seen_from"), valid_to))
        .groupBy(
            snapshot,
            segment_at(previous_state, add_months(snapshot, -1)).alias("from_segment"),
            segment_at(col("state"), snapshot).alias("to_segment"),
        )
        .agg(count("*").alias("customers"))
        .filter(col("from_segment") != col("to_segment"))
    )


def segment_transitions(orders: DataFrame, as_of: date) -> DataFrame:
    """Count segment transitions at each month start up to ``as_of``, including self-transitions.

    Only changes are computed per customer. Self-transitions are derived as a segment's running
    total minus its inflow, so the cost does not scale with customers times months.
    """
    last_snapshot = as_of.replace(day=1)
    changes = _count_segment_changes(orders, last_snapshot)
    unpivot_expr = (
        "stack(2, to_segment, customers, 0L, from_segment, 0L, customers)"
        " AS (segment, arrived, departed)"
    )
    flows = (
        changes.selectExpr("snapshot_date", unpivot_expr)
        .filter(col("segment") != NO_SEGMENT)
        .groupBy("segment", "snapshot_date")
        .agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    )
    cumulative_window = Window.partitionBy("segment").orderBy("snapshot_date")
    segment_size = F.sum(col("arrived") - col("departed")).over(cumulative_window)
    self_transitions = fill_gaps(
        flows, ["segment"], "snapshot_date", ONE_MONTH, end=lit(last_snapshot)
    ).select(
        "snapshot_date",
        col("segment").alias("from_segment"),
        col("segment").alias("to_segment"),
        (segment_size - col("arrived")).alias("customers"),
    )
    return changes.unionByName(self_transitions.filter(col("customers") > 0))


def project_segments(
    transitions: DataFrame, as_of: date, months: int = PROJECTED_MONTHS
) -> DataFrame:
    """Project segment sizes for the next ``months`` using a Markov chain with constant inflow."""

    def sum_customers_sql(condition: str) -> str:
        return f"coalesce(sum(customers) FILTER (WHERE {condition}), 0D)"

    def transition_rate_sql(origin: str, target: str) -> str:
        pair_total = sum_customers_sql(
            f"from_segment = '{origin}' AND to_segment = '{target}'"
        )
        origin_total = sum_customers_sql(f"from_segment = '{origin}'")
        return f"coalesce(try_divide({pair_total}, {origin_total}), {int(origin == target)})"

    last_snapshot = as_of.replace(day=1)
    exprs = {}
    for target in SEGMENTS:
        is_target = f"to_segment = '{target}'"
        exprs[target] = sum_customers_sql(
            f"{is_target} AND snapshot_date = DATE '{last_snapshot}'"
        )
        exprs[f"{NO_SEGMENT}_to_{target}"] = (
            sum_customers_sql(f"{is_target} AND from_segment = '{NO_SEGMENT}'")
            + f" / {LOOKBACK_MONTHS}"
        )
        exprs |= {
            f"{origin}_to_{target}": transition_rate_sql(origin, target)
            for origin in SEGMENTS
        }
    markov_params = transitions.filter(
        col("snapshot_date") > add_months(lit(last_snapshot), -LOOKBACK_MONTHS)
    ).selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))

    def append_next_month(acc: Column, _: Column) -> Column:
        sizes = element_at(acc, -1)
        next_sizes = (
            sum(
                (
                    sizes[i] * col(f"{origin}_to_{target}")
                    for i, origin in enumerate(SEGMENTS)
                ),
                col(f"{NO_SEGMENT}_to_{target}"),
            )
            for target in SEGMENTS
        )
        return array_append(acc, array(*next_sizes))

    initial_sizes = array(array(*SEGMENTS)).cast("array<array<double>>")
    forecast = aggregate(array_repeat(lit(0), months), initial_sizes, append_next_month)
    by_segment = explode(map_from_arrays(lit(list(SEGMENTS)), "sizes"))
    return markov_params.select(
        posexplode_outer(forecast).alias("months_ahead", "sizes")
    ).select("months_ahead", by_segment.alias("customer_segment", "expected_customers"))
