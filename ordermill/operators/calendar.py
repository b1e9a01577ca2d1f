"""Calendar helpers for filling gaps in time series and splitting data into time ranges."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import NumericType

ONE_DAY = "INTERVAL 1 DAY"
ONE_MONTH = "INTERVAL 1 MONTH"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 10**6


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    step: str,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add rows for each group's missing periods, with 0 in numeric columns and null elsewhere.

    ``df`` must have one row per group and period. Each row is exploded into the periods up to the
    next row. ``start`` and ``end`` extend a group's range; they must not lie inside it.
    """
    period, interval = col(period_col), expr(step)
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    range_start = period if start is None else start
    range_end = period if end is None else end
    spans = df.withColumns(
        {
            "_from": when(lag(period_col).over(window).isNull(), range_start).otherwise(
                period
            ),
            "_to": coalesce(lead(period_col).over(window) - interval, range_end),
        }
    )
    fill_values = {
        field.name: 0 if isinstance(field.dataType, NumericType) else None
        for field in df.drop(*group_cols, period_col).schema
    }
    value_cols = [
        when(col("_period") == period, col(name)).otherwise(fill_value).alias(name)
        for name, fill_value in fill_values.items()
    ]
    return spans.withColumn(
        "_period", explode(sequence("_from", "_to", interval))
    ).select(*group_cols, col("_period").alias(period_col), *value_cols)


def time_slices(df: DataFrame, timestamp: Column, num_slices: int) -> list[Column]:
    """Return predicates that split ``df`` into ``num_slices`` consecutive, equal time ranges.

    Every row matches exactly one predicate; rows with a null timestamp match the first.
    """
    min_ts, max_ts = df.agg(
        unix_micros(F.min(timestamp)), unix_micros(F.max(timestamp))
    ).first()
    if min_ts == max_ts:
        return [lit(True)]
    bounds = (
        timestamp_micros(lit(min_ts + (max_ts - min_ts) * k // num_slices))
        for k in range(1, num_slices)
    )
    cumulative = [
        lit(False),
        *(timestamp.isNull() | (timestamp <= bound) for bound in bounds),
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(cumulative)]


def utc_months(df: DataFrame, timestamp: Column) -> dict[date, Column]:
    """Map the first day of each UTC month in ``df`` to its filter predicate, in date order."""
    day = date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))
    predicates = {}
    for (month,) in sorted(
        df.select(trunc(day, "month")).dropna().distinct().collect()
    ):
        start = datetime.combine(month, time.min, UTC)
        predicates[month] = (timestamp >= start) & (
            timestamp < (start + timedelta(31)).replace(day=1)
        )
    return predicates
