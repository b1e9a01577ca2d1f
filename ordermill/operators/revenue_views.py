"""The four reports that dashboards read.

They are written in Spark SQL rather than the DataFrame API because catalogs store views as SQL
text. ``{orders}`` is a placeholder for the order table; :func:`run_report` runs a report against
any DataFrame.

The two revenue mix reports accept ``paired``, which does not change their results. In paired mode
they use the same daily sales CTEs, so a query that reads both scans and shuffles the orders once.
A report that is read on its own shuffles less data when it is not paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from ordermill.functions.lifecycle import order_type_sql
from ordermill.functions.money import (
    subtract_money_sql,
    line_money_sql,
    rounded_percent_sql,
    rounded_usd_sql,
    sum_money_sql,
    usd_sql,
)
from ordermill.functions.money_rules import SALES
from ordermill.functions.text import pack_id_sql
from ordermill.schema import DATE, GROSS, MARGIN, ORDER, PLATFORM, USER

RECENT_MONTHS = 6
CHECKED_MONTHS = 10

_GROSS_TOTAL_SQL = sum_money_sql("gross")
_SALES_AMOUNTS_SQL = f"""(
    SELECT *, {line_money_sql(GROSS)} AS gross, {line_money_sql(MARGIN)} AS margin
    FROM {{orders}} WHERE {SALES})"""


def _sales_by_order_type_sql(
    span: str, is_reported: str = "TRUE", paired: bool = False
) -> str:
    """Build CTEs for sales per user, ``span`` and order type, without a line-level window.

    A span is a date range too short for a customer to lapse within it, so only its first line is
    classified from the order history; the rest are retained. Lines with a null date have no
    previous order date and are all activations. Spans that fail ``is_reported`` only provide
    history, so their order ids and amounts are null. If ``paired``, the non-sale lines of a span
    are aggregated into one row with ``lines`` = 0.
    """
    row_filter = SALES
    is_sale = "TRUE"
    user_keys = USER
    last_day = f"max({DATE})"
    if paired:
        row_filter = "TRUE"
        is_sale = f"({SALES}) IS TRUE"
        user_keys = f"is_sale, {USER}"
        # Spark cannot reuse a shuffle after a sort aggregate; collect_set forces a hash aggregate.
        last_day = f"array_max(collect_set({DATE}))"
    lines_sql = f"""
        SELECT is_sale, CASE WHEN is_sale THEN {pack_id_sql(USER)} END AS {USER}, {DATE}, span,
               CASE WHEN {is_reported} THEN {ORDER} END AS {ORDER},
               CASE WHEN {is_reported} THEN {line_money_sql(GROSS)} END AS gross
        FROM (SELECT *, {span} AS span, {is_sale} AS is_sale FROM {{orders}} WHERE {row_filter})"""
    return f"""
        spans AS (
            SELECT {user_keys}, span, min({DATE}) AS first_day, {last_day} AS last_day,
                   count_if(is_sale) AS lines, count(gross.rest) AS valued_lines,
                   {_GROSS_TOTAL_SQL} AS gross, min_by(gross, struct({DATE}, {ORDER})) AS first_gross
            FROM ({lines_sql})
            GROUP BY {user_keys}, span
        ),
        typed_spans AS (
            SELECT *, {order_type_sql("first_day", "previous_day")} AS first_type,
                   {order_type_sql("first_day", "first_day")} AS later_type,
                   CASE WHEN valued_lines > int(first_gross.rest IS NOT NULL)
                        THEN {subtract_money_sql("gross", "first_gross")} END AS later_gross
            FROM (SELECT *, lag(last_day) OVER (PARTITION BY {user_keys} ORDER BY span) AS previous_day
                  FROM spans)
        ),
        typed_sales AS (
            SELECT {user_keys}, span, inline(
                CASE WHEN lines <= 1 OR first_type = later_type
                     THEN array(struct(first_type AS order_type, lines, gross))
                     ELSE array(
                         struct(first_type AS order_type, 1L AS lines, first_gross AS gross),
                         struct(later_type AS order_type, lines - 1 AS lines, later_gross AS gross))
                END)
            FROM typed_spans
        )"""


def _daily_sales_by_order_type_sql() -> str:
    """Build the CTEs shared in paired mode. Days without sales are kept: one may be the latest."""
    return _sales_by_order_type_sql(DATE, is_reported="is_sale", paired=True)


def _daily_totals_sql(period: str) -> str:
    """Build SQL that aggregates :func:`_daily_sales_by_order_type_sql` by day and order type.

    A user is counted in ``customers`` only on their last day of each order type in a ``period``.
    Summing from any day to the end of the period therefore gives a distinct customer count.
    """
    last_span = f"max(span) OVER (PARTITION BY is_sale, {USER}, order_type, {period})"
    return f"""
        SELECT span, order_type, count({USER}) FILTER (WHERE span <=> last_span) AS customers,
               sum(lines) AS lines, {_GROSS_TOTAL_SQL} AS gross
        FROM (SELECT *, {last_span} AS last_span FROM typed_sales)
        GROUP BY span, order_type"""


def _revenue_shares_sql(columns: str, totals_sql: str, partition_clause: str) -> str:
    """Build the final SELECT, deriving USD bookings and shares from a small ``gross`` aggregate."""
    return f"""
        SELECT {columns}, {rounded_usd_sql("gross")} AS gross_bookings_usd,
               {rounded_percent_sql("gross", "whole")} AS share_pct
        FROM (SELECT *, {sum_money_sql("gross", f"OVER ({partition_clause})")} AS whole
              FROM ({totals_sql}))"""


def monthly_revenue_mix_sql(paired: bool = False) -> str:
    """Build SQL for customers, orders, bookings and share of bookings per month and order type."""
    if paired:
        sales_ctes = _daily_sales_by_order_type_sql()
        month = "trunc(span, 'month')"
        totals_sql = f"""
            SELECT {month} AS order_month, order_type, sum(customers) AS customers,
                   sum(lines) AS orders, {_GROSS_TOTAL_SQL} AS gross
            FROM ({_daily_totals_sql(month)}) WHERE lines > 0 GROUP BY {month}, order_type"""
    else:
        sales_ctes = _sales_by_order_type_sql(f"trunc({DATE}, 'month')")
        # A user has one row per month and type, so counting users needs no DISTINCT.
        totals_sql = f"""
            SELECT span AS order_month, order_type, count({USER}) AS customers,
                   sum(lines) AS orders, {_GROSS_TOTAL_SQL} AS gross
            FROM typed_sales GROUP BY span, order_type"""
    columns = "order_month, order_type, customers, orders"
    return f"""
        WITH {sales_ctes}
        {_revenue_shares_sql(columns, totals_sql, "PARTITION BY order_month")}"""


def recent_revenue_mix_sql(months: int = RECENT_MONTHS, paired: bool = False) -> str:
    """Build SQL for the revenue mix of the last ``months`` of data; order types use all history."""
    if paired:
        sales_ctes = _daily_sales_by_order_type_sql()
        daily_sql = _daily_totals_sql(period="span IS NOT NULL")
        totals_sql = f"""
            SELECT order_type, sum(customers) AS customers,
                   sum(lines) AS orders, {_GROSS_TOTAL_SQL} AS gross
            FROM (SELECT *, max(span) OVER () AS newest FROM ({daily_sql}))
            WHERE lines > 0 AND span >= add_months(newest, {-int(months)}) GROUP BY order_type"""
    else:
        start_date = f"(SELECT add_months(max({DATE}), {-int(months)}) FROM {{orders}})"
        # A user's earlier lines are grouped into the null span; only its last day is used.
        span = f"CASE WHEN {DATE} >= {start_date} THEN year({DATE}) END"
        sales_ctes = _sales_by_order_type_sql(span, is_reported="span IS NOT NULL")
        totals_sql = f"""
            SELECT order_type, count(DISTINCT {USER}) AS customers,
                   sum(lines) AS orders, {_GROSS_TOTAL_SQL} AS gross
            FROM typed_sales WHERE span IS NOT NULL GROUP BY order_type"""
    return f"""
        WITH {sales_ctes}
        {_revenue_shares_sql("order_type, customers, orders", totals_sql, "")}
        ORDER BY orders DESC, order_type"""


def platform_performance_sql() -> str:
    """Build SQL comparing app and web on order value, frequency and gross profit per customer."""
    return f"""
        SELECT {PLATFORM}, orders, customers,
               {usd_sql("gross")} / orders AS avg_order_value_usd,
               try_divide(orders, customers) AS purchase_frequency,
               try_divide({usd_sql("margin")}, customers) AS gross_profit_per_customer_usd
        FROM (SELECT {PLATFORM}, count(*) AS orders, count(DISTINCT {USER}) AS customers,
                     {_GROSS_TOTAL_SQL} AS gross, {sum_money_sql("margin")} AS margin
              FROM {_SALES_AMOUNTS_SQL} WHERE {PLATFORM} IN ('app', 'web')
              GROUP BY {PLATFORM})"""


def platform_share_monthly_sql() -> str:
    """Build SQL for each platform's share of monthly bookings; a null platform is its own group."""
    totals_sql = f"""
        SELECT trunc({DATE}, 'month') AS order_month, {PLATFORM}, count(*) AS orders,
               count(DISTINCT {USER}) AS customers, {_GROSS_TOTAL_SQL} AS gross
        FROM {_SALES_AMOUNTS_SQL} GROUP BY trunc({DATE}, 'month'), {PLATFORM}"""
    columns = f"order_month, {PLATFORM}, orders, customers"
    return _revenue_shares_sql(columns, totals_sql, "PARTITION BY order_month")


REPORTS = {
    "monthly_revenue_mix": monthly_revenue_mix_sql,
    "recent_revenue_mix": recent_revenue_mix_sql,
    "platform_performance": platform_performance_sql,
    "platform_share_monthly": platform_share_monthly_sql,
}


def run_report(report_sql: str, orders: DataFrame) -> DataFrame:
    return orders.sparkSession.sql(report_sql, orders=orders)


def compute_share_totals(
    monthly_mix: DataFrame, recent_mix: DataFrame, months: int = CHECKED_MONTHS
) -> DataFrame:
    """Sum the shares for each of the latest ``months`` in the monthly mix, plus the recent mix."""
    agg_exprs = (
        count("*").alias("order_types"),
        F.round(F.sum("share_pct"), 1).alias("total_share"),
    )
    monthly_totals = monthly_mix.groupBy("order_month").agg(*agg_exprs)
    latest_months = monthly_totals.orderBy(desc("order_month")).limit(months)
    return latest_months.select(lit("monthly").alias("report"), "*").unionByName(
        recent_mix.agg(*agg_exprs).withColumn("report", lit("recent")),
        allowMissingColumns=True,
    )
