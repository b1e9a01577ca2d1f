"""Streaming jobs for customer activity and the lifecycle labels of new orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, struct, when

from ordermill.functions.lifecycle import order_type
from ordermill.operators.joins import lookup_join, find_missing_rows
from ordermill.operators.lifecycle import (
    customer_lines,
    get_first_daily_orders,
    with_previous_date,
)
from ordermill.operators.merges import (
    VERSION_COLUMNS,
    is_older_than_stored,
    filter_keyed_updates,
    with_stored_row,
)
from ordermill.schema import (
    CHANGED_AT,
    DATE,
    ORDER,
    PARENT_ORDER,
    PLATFORM,
    REFUNDED,
    STATUS,
    USER,
)
from ordermill.sources.tables import Warehouse
from ordermill.sources.workspace import checkpoint_rows
from ordermill.streaming.base import StreamJob, TableWrite, deduplicate_stream

# Maps each output column to the SQL expression whose distinct values it counts.
_DISTINCT_COUNT_EXPRS = {
    "orders": ORDER,
    "sessions": PARENT_ORDER,
    "refunded_orders": f"CASE WHEN {STATUS} = '{REFUNDED}' THEN {ORDER} END",
}


class CustomerActivity(StreamJob):
    """Tracks each customer's order dates, distinct counts and latest platform in the state store.

    Orders and sessions are not collected into per-customer sets, which would grow too large for a
    reseller. Each gets its own state row and increments the customer's count when first seen.
    """

    name = "customer_activity"
    key = bucket_by = (USER,)

    def transform(self, stream: DataFrame) -> DataFrame:
        updates_df = filter_keyed_updates(stream).filter(col(USER).isNotNull())
        stack_args = ", ".join(
            f"'{metric}', {expr}" for metric, expr in _DISTINCT_COUNT_EXPRS.items()
        )
        unpivoted_df = updates_df.selectExpr(
            "*", f"stack({len(_DISTINCT_COUNT_EXPRS)}, {stack_args}) AS (kind, value)"
        )
        distinct_values_df = deduplicate_stream(
            unpivoted_df.dropna(subset="value"), [USER, "kind", "value"]
        )
        versioned_platform = when(
            col(PLATFORM).isNotNull(), struct(*VERSION_COLUMNS, PLATFORM)
        )
        return (
            updates_df.unionByName(distinct_values_df, allowMissingColumns=True)
            .groupBy(USER)
            .agg(
                F.min(DATE).alias("first_order_date"),
                F.max(DATE).alias("last_order_date"),
                *(
                    count_if(col("kind") == metric).alias(metric)
                    for metric in _DISTINCT_COUNT_EXPRS
                ),
                F.max(CHANGED_AT).alias("last_changed_at"),
                F.max(versioned_platform)[PLATFORM].alias("last_platform"),
            )
        )


class OrderLabels(StreamJob):
    """Labels new orders against the customer's order history and corrects labels for late data.

    An order's user and date come from its earliest version. When an earlier order or version
    arrives, the affected customers' orders are resequenced and only changed labels are written.
    """

    name = "new_order_labels"
    key = bucket_by = (ORDER,)

    def __init__(self, warehouse: Warehouse, stored_orders_df: DataFrame):
        super().__init__(warehouse)
        # Bucket the required history once up front to avoid shuffling it in every micro-batch.
        ids_table = warehouse.table("stored_order_ids", bucket_by=[ORDER])
        days_table = warehouse.table("stored_order_days", bucket_by=[USER])
        self.stored_ids = ids_table.read_or_create(stored_orders_df.select(ORDER))
        self.stored_days = days_table.read_or_create(
            get_first_daily_orders(customer_lines(stored_orders_df))
        )

    def digest(self, batch: DataFrame) -> DataFrame:
        """Return new orders whose earliest version so far is in this batch.

        The ``stored`` column holds the order's existing label row, if any.
        """
        first_version = F.min(struct(*VERSION_COLUMNS, USER, DATE)).alias("first")
        incoming_df = filter_keyed_updates(batch).groupBy(ORDER).agg(first_version)
        first_versions_df = find_missing_rows(
            incoming_df, self.stored_ids, [ORDER]
        ).selectExpr(
            ORDER,
            "first.*",
            "date(NULL) AS prev_order_date",
            "string(NULL) AS order_type",
        )
        stored_df = self.table.read_or_empty(
            first_versions_df, matching=incoming_df.select(ORDER)
        )
        joined_df = with_stored_row(first_versions_df, stored_df)
        return checkpoint_rows(
            joined_df.filter(col("stored").isNull() | is_older_than_stored())
        )

    def writes(self) -> list[TableWrite]:
        return [(self.table, self._changed_labels)]

    def _changed_labels(self, first_versions_df: DataFrame) -> DataFrame:
        user_ids = explode(array(USER, f"stored.{USER}")).alias(USER)
        affected_users_df = first_versions_df.select(user_ids).dropna().distinct()
        incoming_df = first_versions_df.drop("stored")
        lines_df = (
            lookup_join(
                self.table.read_or_empty(incoming_df),
                affected_users_df,
                [USER],
                [ORDER],
                "left_semi",
            )
            .join(incoming_df.select(ORDER), ORDER, "left_anti")
            .unionByName(incoming_df)
            .withColumnsRenamed(
                {"prev_order_date": "old_date", "order_type": "old_type"}
            )
        )
        order_days_df = self.stored_days.join(
            affected_users_df, USER, "left_semi"
        ).unionByName(customer_lines(lines_df).select(USER, DATE, ORDER))
        prev_date_changed = ~col("prev_order_date").eqNullSafe(col("old_date"))
        return (
            with_previous_date(lines_df, get_first_daily_orders(order_days_df))
            .filter(col("old_type").isNull() | prev_date_changed)
            .withColumn("order_type", order_type(DATE, "prev_order_date"))
            .select(*incoming_df.columns)
        )

    def result(self) -> DataFrame:
        # Orders without a user or date are stored only so that later versions cannot replace them.
        labels_df = customer_lines(self.table.read())
        return labels_df.select(ORDER, USER, DATE, "prev_order_date", "order_type")
