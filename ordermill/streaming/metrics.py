"""Streaming aggregations: daily bookings and data quality metrics for each hourly load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from ordermill.functions.lifecycle import is_refund
from ordermill.functions.money import (
    line_money,
    coalesce_zero,
    rounded_usd,
    apply_sign,
    sum_money,
)
from ordermill.functions.money_rules import violates_any_rule
from ordermill.functions.text import is_non_empty
from ordermill.operators.calendar import MICROS_PER_HOUR, SECONDS_PER_HOUR
from ordermill.operators.joins import null_safe_join
from ordermill.schema import (
    CHANGED_AT,
    COUNTRY,
    DATE,
    GROSS,
    LOADED_AT,
    MARGIN,
    ORDER,
    FX_RATE,
    STATUS,
    USER,
)
from ordermill.sources.workspace import checkpoint_rows
from ordermill.streaming.base import StreamJob, TableWrite
from ordermill.streaming.ledger import build_signed_entries

LATE_AFTER_HOURS = 24

_COUNTS = ("orders", "refunds")
_AMOUNTS = ("gross", "margin")
_METRICS = (*_COUNTS, *_AMOUNTS)


class DailyBookings(StreamJob):
    """Aggregates bookings by day and country, counting only the latest version of each order.

    The state store holds each order's contribution. A newer version retracts that entry and adds
    its own, so a micro-batch reads no other orders and writes only the affected days.
    """

    name = "daily_bookings"
    key = (DATE, COUNTRY)

    def transform(self, stream: DataFrame) -> DataFrame:
        day = unix_date(DATE).alias("day")
        sign = col("sign")
        return build_signed_entries(
            stream, day, COUNTRY, STATUS, FX_RATE, GROSS, MARGIN
        ).select(
            date_from_unix_date("day").alias(DATE),
            COUNTRY,
            sign.alias("orders"),
            when(is_refund(), sign).otherwise(0).alias("refunds"),
            apply_sign(line_money(GROSS), sign).alias("gross"),
            apply_sign(line_money(MARGIN), sign).alias("margin"),
        )

    def digest(self, batch: DataFrame) -> DataFrame:
        """Aggregate the micro-batch into net deltas per day and country."""
        return checkpoint_rows(self._summed(batch))

    def writes(self) -> list[TableWrite]:
        return [(self.table, self._new_totals)]

    def _new_totals(self, deltas: DataFrame) -> DataFrame:
        stored_totals = self.table.read_or_empty(deltas).select(*self.key, *_METRICS)
        previous_totals = null_safe_join(
            stored_totals, deltas.select(*self.key), self.key, "left_semi"
        )
        return self._summed(deltas.unionByName(previous_totals)).withColumns(
            {
                "gross_bookings_usd": coalesce_zero(rounded_usd("gross")),
                "margin_1_usd": coalesce_zero(rounded_usd("margin")),
            }
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            *(sum_money(name).alias(name) for name in _AMOUNTS),
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(col("orders") > 0).drop(*_AMOUNTS)


class LoadQuality(StreamJob):
    """Counts late updates, missing keys and rule violations in each hourly load."""

    name = "load_quality"
    key = ("load_hour",)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Truncate epoch seconds so that hours are in UTC regardless of the session time zone.
        hour_start = (
            floor(unix_seconds(LOADED_AT) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        delay_micros = unix_micros(LOADED_AT) - unix_micros(CHANGED_AT)
        is_late = delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR
        has_keys = is_non_empty(ORDER) & is_non_empty(USER) & col(DATE).isNotNull()
        return (
            stream.groupBy(timestamp_seconds(hour_start).alias("load_hour"))
            .agg(
                count("*").alias("deliveries"),
                count_if(is_late).alias("late_deliveries"),
                count_if(~has_keys).alias("missing_keys"),
                count_if(violates_any_rule()).alias("rule_breakers"),
            )
            .withColumn("passed", col("missing_keys") + col("rule_breakers") == 0)
        )
