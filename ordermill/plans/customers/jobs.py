"""Customer jobs: the customer table and related retention analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.operators import (
    cohorts,
    customers,
    engagement,
    history,
    identity,
    lifecycle,
    segment_flows,
)
from ordermill.plans import AS_OF
from ordermill.plans.staging.layers import FeedLayers
from ordermill.schema import CUSTOMER_TABLE, USER
from ordermill.sources.inputs import read_order_lines
from ordermill.sources.tables import Warehouse


def master_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write one row per customer with identity, cohort, activity, USD totals and segment.

    Refunds count as orders and reduce the totals; average order value and promo rate cover sales
    only. The segment on ``as_of`` is the first that applies: churned (after 365 days of
    inactivity), new (within 90 days of the first order), reactivated (ever returned after
    churning), or regular.
    """
    customers_df = customers.build_customer_table(
        read_order_lines(spark, data_dir), as_of
    )
    table = Warehouse(spark, output_dir).table(CUSTOMER_TABLE)
    return table.replace(customers_df, check=customers.validate_customers)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order line as an activation, a reactivation or retained, with its USD amounts.

    Each user's lines, of any status, are sorted by date and order id. A line is an activation if it
    is not immediately preceded by a dated line, and a reactivation after a gap of over 365 days.
    """
    return lifecycle.label_orders(read_order_lines(spark, data_dir))


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the customer count and share of each lifecycle segment.

    Segments match the customer table on ``as_of`` but are derived from order dates only.
    """
    order_lines = read_order_lines(spark, data_dir).filter(col(USER).isNotNull())
    segments = lifecycle.segment_users_from_spans(
        lifecycle.aggregate_yearly_spans(order_lines), as_of
    )
    return customers.segment_shares(segments)


def segment_transitions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recompute segments for every past month and count the transitions between them.

    On the first of each month up to ``as_of``, customers are segmented by their earlier order
    lines. Returns one row per snapshot date, previous segment and new segment. The previous segment
    of a new customer is 'none'.
    """
    return segment_flows.segment_transitions(read_order_lines(spark, data_dir), as_of)


def segment_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each segment's size twelve months ahead from the last year of transitions.

    Assumes that last year's monthly transition and acquisition rates stay constant. Returns one row
    per segment and month, where month 0 is ``as_of``.
    """
    return segment_flows.project_segments(
        segment_transitions(spark, data_dir, as_of), as_of
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that orders again in each later month.

    A customer's cohort is the month of their first order line, of any status. ``period`` is the
    number of months since then. Periods without orders are omitted.
    """
    return cohorts.cohort_retention(read_order_lines(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative bookings and margin per acquired customer by cohort age.

    Returns one row per cohort and month of age up to the end of the data, including months without
    orders. Totals are net of refunds.
    """
    return cohorts.cohort_lifetime_value(read_order_lines(spark, data_dir))


def repurchase_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the survival curve of time to second purchase for each acquisition platform.

    ``survival`` is the estimated share of customers without a second order day after
    ``duration_days``. Customers who have not repurchased are right-censored at the end of their
    observation period.
    """
    return cohorts.repurchase_survival(read_order_lines(spark, data_dir), as_of)


def acquisition_channel_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare first-year customer value by acquisition platform and promo code usage.

    Only includes customers whose first 365 days ended before ``as_of``, so all have the same
    observation window. Returns one row per acquisition year, first platform and promo code usage.
    """
    return cohorts.acquisition_channel_value(read_order_lines(spark, data_dir), as_of)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per day and over trailing 30-, 90- and 365-day windows.

    These are exact distinct counts over lines of any status. Days without orders are included.
    """
    return engagement.rolling_active_customers(read_order_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles of the customer base, with 5 the best. Frequency counts order days before
    ``as_of``, and monetary value is net of refunds.
    """
    return engagement.rfm_scores(read_order_lines(spark, data_dir), as_of)


def overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List customers who have not churned but have been inactive much longer than usual.

    Includes customers with at least three order days whose inactivity on ``as_of`` is over twice
    their median gap but at most 365 days. ``churn_date`` is when they churn unless they reorder.
    """
    return engagement.overdue_customers(read_order_lines(spark, data_dir), as_of)


def platform_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count platform transitions between each customer's consecutive purchase days.

    Each day takes the platform of its first order line. Returns one row per year and platform pair,
    including same-platform pairs, with its share of all transitions from the source platform.
    """
    return engagement.platform_switching(read_order_lines(spark, data_dir))


def customer_country_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's country history as validity periods (SCD Type 2).

    Each day takes the country of its last order line. ``valid_from`` is inclusive and ``valid_to``
    is exclusive; the current period is open-ended.
    """
    table = Warehouse(spark, output_dir).table("customer_country_history")
    return table.replace(history.country_periods(read_order_lines(spark, data_dir)))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feeds' user ids into customers, following links transitively.

    Ids are linked if they differ only in case or share a checkout. Returns each id with the
    smallest id in its cluster and the cluster size.
    """
    return identity.build_identity_clusters(FeedLayers(spark, data_dir).standardised)


def merged_identity_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how much duplicate identities inflate the customer count and distort the segments.

    Segments the published orders twice, by user id and by identity cluster. Returns one row per
    segment with both counts.
    """
    layers = FeedLayers(spark, data_dir)
    clusters = identity.build_identity_clusters(layers.standardised)
    return identity.compare_merged_identity_segments(layers.published, clusters, as_of)
