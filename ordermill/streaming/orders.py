"""Order-level streaming jobs: cleaning, the change log, current state and quick refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    unix_micros,
    when,
)

from ordermill.functions.parsing import parse_date
from ordermill.functions.text import trim_whitespace
from ordermill.operators import staging
from ordermill.operators.calendar import MICROS_PER_HOUR
from ordermill.operators.joins import lookup_join
from ordermill.operators.merges import (
    VERSION_COLUMNS,
    filter_keyed_updates,
    get_latest_versions,
)
from ordermill.schema import (
    AUDIT_COLUMNS,
    CHANGED_AT,
    CITY,
    COUNTRY,
    DATE,
    ORDER,
    ORDER_COLUMNS,
    PUBLISHED_COLUMNS,
    REFUNDED,
    STATUS,
)
from ordermill.sources.tables import Warehouse
from ordermill.streaming.base import (
    StreamJob,
    TableWrite,
    deduplicate_stream,
    mark_first_seen,
)
from ordermill.streaming.sources import FolderStreams

OPEN_STATUS = "unredeemed"
QUICK_REFUND_DAYS = 14

# Keep this small: each refund is replicated in the join state once per salt.
PAIR_SALTS = 8


class CleanOrders(StreamJob):
    """Casts and standardises tagged feed rows, quarantining those without an id or a valid date."""

    name = "stream_clean_orders"

    def __init__(self, warehouse: Warehouse, cities: DataFrame):
        super().__init__(warehouse)
        self.cities = cities
        self.quarantine = warehouse.table("stream_quarantine")

    def source(self, streams: FolderStreams) -> DataFrame:
        return streams.feeds()

    def writes(self) -> list[TableWrite]:
        return [(self.quarantine, self._rejected), (self.table, self._cleaned)]

    @staticmethod
    def _reason() -> Column:
        return when(
            coalesce(trim_whitespace(ORDER), lit("")) == "", "no order id"
        ).when(parse_date(trim_whitespace(DATE)).isNull(), "no valid date")

    def _rejected(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn("reason", self._reason()).filter(
            col("reason").isNotNull()
        )

    def _cleaned(self, raw_df: DataFrame) -> DataFrame:
        valid_df = staging.standardise(
            staging.cast_types(raw_df.filter(self._reason().isNull()))
        )
        country_columns = {
            COUNTRY: coalesce(COUNTRY, "city_country"),
            "country_was_null": col(COUNTRY).isNull(),
        }
        return (
            lookup_join(
                valid_df,
                staging.prepare_city_lookup(self.cities),
                [CITY],
                spread_by=[ORDER],
            )
            .withColumns(country_columns)
            .select(*PUBLISHED_COLUMNS, *AUDIT_COLUMNS)
        )


class ChangeLog(StreamJob):
    """Appends each distinct order change once, deduplicating replays however late they arrive."""

    name = "order_change_log"

    def transform(self, stream: DataFrame) -> DataFrame:
        changes = mark_first_seen(
            filter_keyed_updates(stream), [CHANGED_AT, *ORDER_COLUMNS]
        )
        return changes.filter("is_new").drop("is_new")


class CurrentOrders(StreamJob):
    """Upserts the latest version of each changed order; a micro-batch writes only its orders."""

    name = "current_orders"
    key = bucket_by = (ORDER,)

    def transform(self, stream: DataFrame) -> DataFrame:
        aggregates = {"first_changed_at": F.min(CHANGED_AT), "deliveries": count("*")}
        orders = get_latest_versions(
            stream, *(agg.alias(name) for name, agg in aggregates.items())
        )
        return orders.select(*ORDER_COLUMNS, *VERSION_COLUMNS, *aggregates)


class QuickRefunds(StreamJob):
    """Joins each refund to its voucher's open events from the preceding two weeks.

    Both event types are buffered in the state of a stream-stream join, so a match is emitted by
    the micro-batch that delivers its second event, in either order, without rescanning history.
    """

    name = "quick_refunds"
    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        def get_status_events(status: str, timestamp_col: str) -> DataFrame:
            updates = filter_keyed_updates(stream).filter(col(STATUS) == status)
            return deduplicate_stream(updates, [ORDER, CHANGED_AT]).withColumnRenamed(
                CHANGED_AT, timestamp_col
            )

        # Add a time bucket and a salt to the join key so a hot order is not joined in one task.
        window_micros = QUICK_REFUND_DAYS * 24 * MICROS_PER_HOUR
        opened_micros = unix_micros("opened_at")
        refunded_micros = unix_micros("refunded_at")
        open_events = get_status_events(OPEN_STATUS, "opened_at").withColumns(
            {
                "fortnight": floor(opened_micros / window_micros),
                "salt": pmod(F.hash(opened_micros), PAIR_SALTS),
            }
        )
        candidate_buckets = (
            floor(refunded_micros / window_micros) - offset for offset in (0, 1)
        )
        refund_events = (
            get_status_events(REFUNDED, "refunded_at")
            .withColumn("fortnight", explode(array(*candidate_buckets)))
            .withColumn("salt", explode(lit(list(range(PAIR_SALTS)))))
        )
        elapsed_micros = refunded_micros - opened_micros
        return (
            open_events.join(refund_events, [ORDER, "fortnight", "salt"])
            .filter(elapsed_micros.between(0, window_micros))
            .withColumn("hours_to_refund", elapsed_micros / MICROS_PER_HOUR)
            .select(ORDER, "opened_at", "refunded_at", "hours_to_refund")
        )
