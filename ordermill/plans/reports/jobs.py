"""Report jobs over the current order table.

The four dashboard reports are also published as views of the same name: as catalog views if
``database`` is given, otherwise as temporary views. Catalog views reflect the loads of every job
that is run with the same ``database``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.platform_gap import platform_gap
from ordermill.operators import bridges, exchange_rates, profitability, revenue_views
from ordermill.operators.validation import validate_share_totals
from ordermill.plans import AS_OF
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import read_order_lines
from ordermill.sources.tables import Warehouse


def _publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None,
    view_name: str,
    report_sql: str,
) -> DataFrame:
    if database is None:
        report = revenue_views.run_report(report_sql, read_order_lines(spark, data_dir))
        report.createOrReplaceTempView(view_name)
        return report
    catalog = Catalog(Warehouse(spark, data_dir), database)
    catalog.follow_orders()
    return catalog.publish_view(view_name, report_sql)


def monthly_revenue_mix(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Break down monthly bookings by activated, reactivated and retained customers.

    Only sales are included, also when looking up a customer's previous order, so a refund does not
    keep a customer active. Evaluating the result fails if a month's shares do not sum to 100.
    """
    report_sql = revenue_views.monthly_revenue_mix_sql()
    report = _publish(spark, data_dir, database, "monthly_revenue_mix", report_sql)
    return validate_share_totals(report, ["order_month"]).orderBy(
        "order_month", "order_type"
    )


def recent_revenue_mix(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    months: int = revenue_views.RECENT_MONTHS,
) -> DataFrame:
    """Break down the last six months of bookings by activation, reactivation and retention.

    The window ends at the table's latest date rather than today, and sales are still classified
    against the full history. Returns one row per order type, most frequent first.
    """
    report_sql = revenue_views.recent_revenue_mix_sql(months)
    report = _publish(spark, data_dir, database, "recent_revenue_mix", report_sql)
    return validate_share_totals(report)


def platform_performance(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Compare app and web on order value, purchase frequency and gross profit per customer.

    Only sales are included. A customer who buys on both platforms is counted in both.
    """
    report_sql = revenue_views.platform_performance_sql()
    return _publish(spark, data_dir, database, "platform_performance", report_sql)


def platform_share_monthly(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Compute each platform's share of monthly bookings.

    Only sales are included. Null platforms and null dates each form their own group.
    """
    report_sql = revenue_views.platform_share_monthly_sql()
    return _publish(spark, data_dir, database, "platform_share_monthly", report_sql)


def platform_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the differences between app and web are statistically significant.

    Returns one row per metric, with both values, the standard error of their difference and the
    test result at the 95% confidence level. The values match ``platform_performance``.
    """
    return platform_gap(read_order_lines(spark, data_dir))


def bookings_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute year-over-year bookings changes to new, reactivated, growing and churned customers.

    Years are twelve-month periods counted back from ``as_of``. Returns one row per period and
    movement type, with those customers' prior and current sales. ``is_comparable`` is false where
    either period had sales in fewer than twelve months, such as at the start of the history.
    """
    return bridges.bookings_bridge(read_order_lines(spark, data_dir), as_of)


def revenue_share_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the shares of both revenue mix reports; each total should be 100.

    Returns one row for each of the ten latest months, and one for the six-month report.
    """
    orders = read_order_lines(spark, data_dir)
    return revenue_views.compute_share_totals(
        revenue_views.run_report(revenue_views.monthly_revenue_mix_sql(), orders),
        revenue_views.run_report(revenue_views.recent_revenue_mix_sql(), orders),
    )


def profitability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, margin and customers by year, country and platform, with all subtotals.

    Sums are net of refunds, and customer counts are distinct at every level. A rolled-up dimension
    is null; the ``totalled`` grouping ID distinguishes that from a missing value, with bit values
    4 for year, 2 for country and 1 for platform.
    """
    return profitability.profitability_cube(read_order_lines(spark, data_dir))


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of margin from the top 1%, 2% and so on of customers.

    Customers are ranked by lifetime margin. The cumulative share can exceed 1 before loss-making
    customers reduce it again.
    """
    return profitability.profit_concentration(read_order_lines(spark, data_dir))


def top_customers_by_country(
    spark: SparkSession, data_dir: str, top: int = profitability.TOP_CUSTOMERS
) -> DataFrame:
    """Return the most profitable customers in each country.

    Customers are assigned to their last known country and ranked by the margin of all their order
    lines, in any country. Ties are broken by the lowest customer ID.
    """
    return profitability.top_customers_by_country(
        read_order_lines(spark, data_dir), top
    )


def promo_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cost, margin, and customer activations and reactivations per promo code.

    Returns one row per code, plus one with a null code for all other lines. All statuses are
    included.
    """
    return profitability.promo_effectiveness(read_order_lines(spark, data_dir))


def checkout_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per checkout, with its size, value and refund state.

    A line without a parent order is treated as its own checkout. ``refund_state`` is 'none',
    'partial' or 'full'.
    """
    return profitability.checkout_baskets(read_order_lines(spark, data_dir))


def voucher_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report voucher outcomes per month and country, including open and expired value.

    The redemption rate's denominator is redeemed, open and expired vouchers, so refunds do not
    lower it.
    """
    return profitability.voucher_outcomes(read_order_lines(spark, data_dir))


def constant_currency_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's year-over-year growth into constant-currency growth and FX impact.

    Each month's local-currency sales are revalued at the average rate of the same month in the
    prior year. Only paid sales with a plausible exchange rate are included.
    """
    return exchange_rates.constant_currency_growth(read_order_lines(spark, data_dir))
