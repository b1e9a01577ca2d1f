"""Customer engagement metrics: purchase frequency, recency and platform usage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    when,
    year,
)

from ordermill.functions.lifecycle import LAPSE_DAYS, first_line
from ordermill.functions.money import (
    coalesce_zero,
    rounded_usd,
    sum_money_sql,
    total_money,
)
from ordermill.operators.calendar import ONE_DAY, fill_gaps
from ordermill.operators.lifecycle import customer_lines, user_period_window
from ordermill.operators.ranking import compute_value_positions
from ordermill.schema import DATE, GROSS, MARGIN, PLATFORM, USER
from ordermill.sources.workspace import checkpoint_rows

ACTIVITY_WINDOWS = (1, 30, 90, 365)
MAX_SCORE = 5
MIN_ORDER_DAYS_FOR_CADENCE = 3
OVERDUE_FACTOR = 2


def rolling_active_customers(
    orders: DataFrame, window_sizes: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute the exact distinct customer count in each trailing window for every day.

    Each order day starts an activity interval that ends when the window expires or at the user's
    next order day. A user's intervals never overlap, so a running sum of interval starts and ends
    counts distinct users without exploding each user into 365 daily rows.
    """
    max_window_size = max(window_sizes)
    days_to_next_order = datediff(lead(DATE).over(user_period_window()), DATE)
    activity_intervals = (
        customer_lines(orders)
        .select(USER, DATE)
        .distinct()
        .select(DATE, least(days_to_next_order, lit(max_window_size)).alias("days"))
        .groupBy(DATE, "days")
        .count()
        .withColumn("width", explode(lit(list(window_sizes))))
    )
    boundary_events_sql = (
        f"stack(2, {DATE}, count, date_add({DATE}, least(days, width)), -count)"
        " AS (report_date, change)"
    )
    active_cols = {width: f"active_{width}d" for width in window_sizes}
    daily_deltas = (
        activity_intervals.selectExpr("width", boundary_events_sql)
        .groupBy("report_date")
        .agg(
            count_if(col("change") > 0).alias("starts"),
            *(
                F.sum(when(col("width") == width, col("change")).otherwise(0)).alias(
                    name
                )
                for width, name in active_cols.items()
            ),
        )
    )
    cumulative_window = Window.orderBy("report_date")
    last_order_date = F.max(when(col("starts") > 0, col("report_date"))).over(
        Window.partitionBy()
    )
    return (
        fill_gaps(daily_deltas, [], "report_date", ONE_DAY)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in active_cols.values()}
        )
        .withColumn("last_day", last_order_date)
        .filter(col("report_date") <= col("last_day"))
        .select("report_date", *active_cols.values())
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    To avoid a global sort of customers, the lower bound of each score is derived from value counts,
    and the resulting thresholds (at most 15) are applied to every row.
    """
    customer_metrics = checkpoint_rows(
        customer_lines(orders, before=as_of)
        .groupBy(USER)
        .agg(
            datediff(lit(as_of), F.max(DATE)).cast("long").alias("recency_days"),
            count_distinct(DATE).alias("frequency"),
            total_money(GROSS).alias("monetary_usd"),
        )
        .withColumn("monetary_usd", coalesce_zero(rounded_usd("monetary_usd")))
    )
    ranking_exprs = {
        "r_score": (-col("recency_days")).cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary_usd"),
    }
    unpivoted = customer_metrics.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    thresholds = (
        compute_value_positions(unpivoted, ["measure"], "merit")
        .groupBy(
            "measure",
            expr(f"1 + {MAX_SCORE} * rows_before div group_rows").alias("score"),
        )
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(ranking_exprs, lit(1))
    for measure, score, threshold in sorted(thresholds):
        scores[measure] = when(ranking_exprs[measure] >= threshold, score).otherwise(
            scores[measure]
        )
    return customer_metrics.withColumns(scores)


def overdue_customers(orders: DataFrame, as_of: date) -> DataFrame:
    """Return customers not yet churned but inactive for over twice their median order gap."""
    days_inactive = col("days_since_last_order")
    return (
        customer_lines(orders, before=as_of)
        .groupBy(USER, DATE)
        .agg(total_money(MARGIN).alias("margin"))
        .withColumn("gap", datediff(DATE, lag(DATE).over(user_period_window())))
        .groupBy(USER)
        .agg(
            count("*").alias("order_days"),
            median("gap").alias("median_gap_days"),
            datediff(lit(as_of), F.max(DATE))
            .cast("long")
            .alias("days_since_last_order"),
            date_add(F.max(DATE), LAPSE_DAYS + 1).alias("churn_date"),
            coalesce_zero(rounded_usd(sum_money_sql("margin"))).alias("margin_1_usd"),
        )
        .filter(col("order_days") >= MIN_ORDER_DAYS_FOR_CADENCE)
        .filter(
            (days_inactive > OVERDUE_FACTOR * col("median_gap_days"))
            & (days_inactive <= LAPSE_DAYS)
        )
    )


def platform_switching(orders: DataFrame) -> DataFrame:
    """Count platform transitions between each customer's consecutive order days, by year."""
    from_platform_window = Window.partitionBy("order_year", "from_platform")
    return (
        customer_lines(orders)
        .filter(col(PLATFORM).isNotNull())
        .groupBy(USER, DATE)
        .agg(first_line(PLATFORM)[PLATFORM].alias("to_platform"))
        .withColumn("from_platform", lag("to_platform").over(user_period_window()))
        .filter(col("from_platform").isNotNull())
        .groupBy(year(DATE).alias("order_year"), "from_platform", "to_platform")
        .agg(count("*").alias("moves"), count_distinct(USER).alias("customers"))
        .withColumn("share", col("moves") / F.sum("moves").over(from_platform_window))
    )
