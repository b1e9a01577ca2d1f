"""Statistical checks for issues that fixed rules miss: drift, outliers and trend anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from ordermill.functions.lifecycle import is_sale, order_month
from ordermill.functions.money import (
    line_money,
    coalesce_zero,
    rounded_usd,
    total_money,
    usd,
)
from ordermill.operators.calendar import ONE_DAY, ONE_MONTH, fill_gaps
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import compute_value_positions
from ordermill.schema import (
    CITY,
    COUNTRY,
    DATE,
    GROSS,
    HISTORICAL,
    ORDER,
    PLATFORM,
    FX_RATE,
    RECENT,
    SOURCE,
    STATUS,
    USER,
)
from ordermill.sources.workspace import checkpoint_rows

DRIFT_COLUMNS = (PLATFORM, STATUS, COUNTRY, CITY)
DRIFT_SMOOTHING = 0.5
OUTLIER_SPREAD_MULTIPLIER = 5
BASELINE_DAYS = 28
ANOMALY_SIGMAS = 3


def compute_feed_drift(orders: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each categorical column between the two feeds."""
    counts = (
        orders.filter(col(SOURCE).isin(HISTORICAL, RECENT))
        .unpivot(SOURCE, list(DRIFT_COLUMNS), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            count_if(col(SOURCE) == HISTORICAL).alias("old"),
            count_if(col(SOURCE) == RECENT).alias("new"),
        )
    )
    # Both distributions sum to 1, so the feed sizes cancel out of the logarithm. PSI is then the
    # difference of two weighted means, which avoids joining totals back to the categories.
    old = col("old") + DRIFT_SMOOTHING
    new = col("new") + DRIFT_SMOOTHING
    log_ratio = log(new / old)
    psi = F.sum(new * log_ratio) / F.sum(new) - F.sum(old * log_ratio) / F.sum(old)
    drift = counts.groupBy("column_name").agg(
        count("*").alias("categories"),
        count_if(col("old") == 0).alias("new_categories"),
        count_if(col("new") == 0).alias("lost_categories"),
        greatest(psi, lit(0.0)).alias("stability_index"),
    )
    column_names = explode(lit(list(DRIFT_COLUMNS))).alias("column_name")
    columns_df = orders.sparkSession.range(1, numPartitions=1).select(column_names)
    return columns_df.join(drift, "column_name", "left").fillna(0)


def order_value_outliers(
    orders: DataFrame, iqr_multiplier: int = OUTLIER_SPREAD_MULTIPLIER
) -> DataFrame:
    """Return the sales whose value exceeds ``Q3 + iqr_multiplier * IQR`` for their country."""
    value_column = "gross_bookings_usd"
    sales = (
        orders.filter(is_sale() & (col(GROSS) > 0) & (col(FX_RATE) > 0))
        .withColumn("gross", line_money(GROSS))
        .select(ORDER, COUNTRY, rounded_usd("gross").alias(value_column))
    )
    scaled_rank = 4 * (col("rows_before") + col("count"))

    def compute_upper_limit(numeric_type: str) -> Column:
        q1, q3 = (col(name).try_cast(numeric_type) for name in ("q1_usd", "q3_usd"))
        return (q3 + iqr_multiplier * (q3 - q1)).cast("double")

    limits = (
        compute_value_positions(sales, [COUNTRY], value_column)
        .groupBy(COUNTRY)
        .agg(
            F.min(when(scaled_rank >= col("group_rows"), col(value_column))).alias(
                "q1_usd"
            ),
            F.min(when(scaled_rank >= 3 * col("group_rows"), col(value_column))).alias(
                "q3_usd"
            ),
        )
        .withColumn(
            "limit_usd",
            coalesce(
                compute_upper_limit("decimal(20, 2)"), compute_upper_limit("double")
            ),
        )
    )
    return lookup_join(
        sales, checkpoint_rows(limits), [COUNTRY], [ORDER], "inner"
    ).filter(col(value_column) > col("limit_usd"))


def detect_daily_order_anomalies(orders: DataFrame) -> DataFrame:
    """Score each country's daily order count against its previous four weeks and flag anomalies."""
    counts = (
        orders.filter(col(COUNTRY).isNotNull() & col(DATE).isNotNull())
        .groupBy(COUNTRY, col(DATE).alias("order_date"))
        .agg(count("*").alias("orders"))
    )
    date_range = counts.agg(array(F.min("order_date"), F.max("order_date"))).scalar()
    daily_counts = fill_gaps(
        counts, [COUNTRY], "order_date", ONE_DAY, start=date_range[0], end=date_range[1]
    )

    # Integer moments keep the zero-variance case and the strict threshold comparison exact.
    n = BASELINE_DAYS
    order_count = col("orders").cast("decimal(15, 0)")
    by_day = Window.partitionBy(COUNTRY).orderBy("order_date")
    preceding_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = {
        "total": F.sum(order_count),
        "squares": F.sum(order_count * order_count),
    }
    total = col("total")
    sum_squares = col("squares")
    scaled_variance = n * sum_squares - total * total
    scaled_deviation = n * order_count - total
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    # Use differences of running sums, because Spark recomputes a sliding frame for every row.
    return (
        daily_counts.withColumns(
            {
                name: coalesce_zero(agg.over(preceding_days))
                for name, agg in running_sums.items()
            }
        )
        .withColumns(
            {name: col(name) - lag(name, n).over(by_day) for name in running_sums}
        )
        .filter(total.isNotNull())
        .select(
            COUNTRY,
            "order_date",
            "orders",
            (total.cast("double") / n).alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            try_divide(scaled_deviation.cast("double") / n, stddev).alias("z_score"),
            (
                (n - 1) * scaled_deviation * scaled_deviation
                > ANOMALY_SIGMAS**2 * n * scaled_variance
            ).alias("is_anomaly"),
        )
    )


def metric_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly orders, customers and bookings with their month-over-month change."""
    monthly = (
        orders.filter(col(DATE).isNotNull())
        .groupBy(order_month())
        .agg(
            count("*").alias("orders"),
            count_distinct(USER).alias("customers"),
            coalesce_zero(usd(total_money(GROSS))).alias("gross_bookings_usd"),
        )
    )
    metrics = {
        "orders": "orders",
        "customers": "customers",
        "gross": "gross_bookings_usd",
    }
    by_month = Window.orderBy("order_month")
    previous_values = {
        f"prev_{column}": lag(column).over(by_month) for column in metrics.values()
    }
    pct_changes = {
        f"{name}_change_pct": try_divide(
            100 * (col(column) - col(f"prev_{column}")), F.abs(f"prev_{column}")
        )
        for name, column in metrics.items()
    }
    months = fill_gaps(monthly, [], "order_month", ONE_MONTH)
    return months.withColumns(previous_values).withColumns(pct_changes)
