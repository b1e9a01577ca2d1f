"""Data quality jobs: per-layer checks, money rules, reconciliations and statistical monitors.

By default, per-layer checks compute their layer from the feeds. With ``stored``, ``data_dir`` is a
warehouse and they read its persisted tables instead; a missing or incomplete stage is an error.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from ordermill.functions.money_rules import MONEY_RULES, expected_gross
from ordermill.operators import (
    cities,
    cleaning_audit,
    documented_rules,
    exchange_rates,
    monitoring,
    quality,
    reconciliation,
    staging,
)
from ordermill.operators.customers import SEGMENT_INPUTS, build_customer_table
from ordermill.plans import AS_OF
from ordermill.plans.governance.builds import store_customers
from ordermill.plans.staging import chain
from ordermill.plans.staging.layers import FeedLayers, StoredLayers
from ordermill.schema import (
    COUNTRY,
    CUSTOMER_TABLE,
    GROSS,
    NUMERIC_COLUMNS,
    ORDER,
    FX_RATE,
    RECENT,
    SOURCE,
    STATUS,
    USER,
)
from ordermill.sources.inputs import read_cities, read_order_lines
from ordermill.sources.tables import Warehouse
from ordermill.sources.workspace import spill_to_parquet


def _get_layers(
    spark: SparkSession, data_dir: str, stored: bool
) -> FeedLayers | StoredLayers:
    return StoredLayers(spark, data_dir) if stored else FeedLayers(spark, data_dir)


def quality_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, stored: bool = False
) -> DataFrame:
    """Report pass or fail for every check from the raw feeds to the customer table.

    Returns one row per check: S1 to S7 on their respective layers, and money rules F01 to F11 on
    the published orders. Failed checks are reported but do not fail the job.
    """
    if stored:
        return quality.build_dashboard(StoredLayers(spark, data_dir))
    return quality.build_dashboard_from_clean_rows(
        FeedLayers(spark, data_dir).clean, as_of
    )


def audit_stored_stages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Inject faults to show that the checks detect corrupted tables even when the feeds are valid.

    Builds a scratch warehouse and runs the checks. Then nulls the recent feed's source column,
    undoes deduplication, makes refund amounts positive, duplicates customers and reruns the checks.
    """
    warehouse = Warehouse(spark)
    store_customers(warehouse, chain.StagingChain(data_dir, warehouse).run(), as_of)
    layers = StoredLayers(spark, warehouse.path)

    def build_checks(suffix: str) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in ("violations", "status")}
        return (
            quality.build_dashboard(layers)
            .drop("check_name")
            .withColumnsRenamed(renames)
        )

    # These checks are pinned to the current snapshots, so later writes do not affect them. With
    # both runs in one query plan, Spark scans any table they share only once.
    before = build_checks("before")
    corrupted_tables = {
        chain.RAW_UNION.table: layers.raw.withColumn(
            SOURCE, nullif(SOURCE, lit(RECENT))
        ),
        chain.DEDUPED.table: layers.clean,
        chain.PUBLISHED.table: layers.published.withColumn(GROSS, F.abs(GROSS)),
        CUSTOMER_TABLE: layers.customers.union(layers.customers),
    }
    for name, df in corrupted_tables.items():
        table = warehouse.table(name)
        table.replace(df, table.last_label())
    return before.join(build_checks("after"), "check_id")


def source_summary(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Report the row count and date range of each feed in the raw union.

    The range is given both as raw strings, which exposes malformed values at either end, and as
    parsed dates.
    """
    return quality.summarise_sources(_get_layers(spark, data_dir, stored).raw)


def cast_null_counts(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count null dates and numbers in the typed stage.

    The counts include both source nulls and malformed values that failed to cast.
    """
    return quality.count_nulls_after_cast(_get_layers(spark, data_dir, stored).typed)


def malformed_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the dates and numbers that fail to cast in each feed.

    Returns one row per feed, column and pattern, such as '9/9/9' or '$9.9', with a count and an
    example, to help prioritise upstream fixes.
    """
    return cleaning_audit.malformed_patterns(FeedLayers(spark, data_dir).raw)


def standardised_value_counts(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count the occurrences of each platform and status in the standardised stage.

    This exposes new spellings or statuses before they can distort a report.
    """
    return quality.count_category_values(
        _get_layers(spark, data_dir, stored).standardised
    )


def country_resolution(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count the rows whose country was already present, was backfilled or is still missing.

    Rows are counted before deduplication, so the three counts sum to the total across both feeds.
    """
    return quality.country_resolution(_get_layers(spark, data_dir, stored).clean)


def country_backfill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-based and city-based backfill rules on rows with a known country.

    Returns one row per rule with its coverage (the share of rows it can fill) and accuracy (the
    share of filled values that match the source country).
    """
    feeds = FeedLayers(spark, data_dir)
    return cleaning_audit.backfill_accuracy(feeds.standardised, feeds.cities)


def city_lookup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which city lookup entries backfill countries and which conflict with user data.

    Returns one row per lookup city that occurs on rows without a country. A city that is often
    overridden by its users' own country probably exists in two countries.
    """
    feeds = FeedLayers(spark, data_dir)
    return quality.count_city_lookup_hits(
        staging.find_country_candidates(feeds.standardised, feeds.cities)
    )


def dedup_summary(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Count rows, distinct orders and surplus rows before and after deduplication.

    Rows with a null order id are deduplicated as one order, so one surplus row remains if any
    exist.
    """
    if stored:
        layers = StoredLayers(spark, data_dir)
        return quality.summarise_deduplication(layers.clean, layers.deduped)
    # Skip the country backfill, since it does not change order ids.
    standardised = FeedLayers(spark, data_dir).standardised
    return quality.summarise_deduplication(
        standardised, staging.drop_duplicate_orders(standardised)
    )


def staging_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published row counts and bookings with the feeds by month.

    Returns one row per feed and month with the totals delivered, published and removed as
    duplicates. Finance can check these against the source system's own totals.
    """
    feeds = FeedLayers(spark, data_dir)
    return cleaning_audit.control_totals(feeds.typed, feeds.published)


def orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order table: size, distinct keys, date range, missing countries and platforms."""
    return quality.summarise_orders(read_order_lines(spark, data_dir))


def customer_table_sanity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, stored: bool = False
) -> DataFrame:
    """Profile the customer table: grain, missing key fields, ranges of orders and bookings."""
    if stored:
        return quality.profile_customers(StoredLayers(spark, data_dir).customers)
    return quality.profile_customers(
        build_customer_table(read_order_lines(spark, data_dir), as_of)
    )


def financial_rule_violations(
    spark: SparkSession, data_dir: str, rule: str | None = None, context: bool = False
) -> DataFrame:
    """List order lines that violate a money rule; ``rule`` selects one of F01 to F11.

    Returns one row per line and violated rule, with the failing column and its value. The rules and
    their tolerances are in ``ordermill.functions.money_rules``. ``context`` adds the line's
    country, status, six numeric columns and the gross expected from its price and discount.
    """
    orders = read_order_lines(spark, data_dir)
    violations = quality.find_rule_violations(orders, [rule] if rule else MONEY_RULES)
    context_columns = (
        (COUNTRY, STATUS, *NUMERIC_COLUMNS, expected_gross()) if context else ()
    )
    return violations.select(
        ORDER, "rule_id", "failing_column", "failing_value", *context_columns
    )


def documented_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines that violate the order table's documented constraints.

    Every line should have a date, user and checkout; a known status, platform and feed; a
    two-letter uppercase country code; and a date within its feed's period. In a single-line
    checkout, the order id should equal the checkout id.
    """
    return documented_rules.violations(read_order_lines(spark, data_dir))


def fx_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries and days whose orders have more than one exchange rate.

    Rates are compared to six decimal places. A country's lines with a null date form one group.
    """
    return exchange_rates.find_inconsistent_rates(read_order_lines(spark, data_dir))


def fx_rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for exchange rates that are missing, out of range or unusual for the day.

    The proposal is the country's most frequent plausible rate on that day, falling back to the
    latest earlier day that has one. The order table is not modified.
    """
    return exchange_rates.propose_rate_corrections(read_order_lines(spark, data_dir))


def customer_count_reconcile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile customer counts across layers to diagnose an inflated total.

    Returns one row with the distinct id counts (raw, trimmed, published and in the customer table),
    the remaining duplicate orders, and how many fewer customers there would be ignoring case.
    """
    feeds = FeedLayers(spark, data_dir)
    orders = spill_to_parquet(feeds.published, only=[ORDER, *SEGMENT_INPUTS])
    return reconciliation.reconcile_customer_counts(
        feeds.raw, orders, build_customer_table(orders, as_of)
    )


def trace_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, user: str | None = None
) -> DataFrame:
    """Trace every customer, or a single ``user``, from the feeds to the customer table.

    Reports row counts and bookings at each of the three layers. ``is_consistent`` indicates whether
    the customer table matches the published orders.
    """
    feeds = FeedLayers(spark, data_dir)
    orders = spill_to_parquet(feeds.published, only=[*SEGMENT_INPUTS, GROSS, FX_RATE])
    customers = build_customer_table(orders, as_of)
    traces = reconciliation.trace_customers(feeds.standardised, orders, customers)
    return traces if user is None else traces.filter(col(USER) == user)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicated orders are exact duplicates and which columns conflict in the rest.

    Rows are compared after standardisation, so padding and case are ignored. An order with one
    distinct version is an exact duplicate.
    """
    return reconciliation.duplicate_conflicts(FeedLayers(spark, data_dir).standardised)


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate purchases: same user, day and price but different ids.

    These are candidates for review, not confirmed duplicates; a reseller may legitimately make many
    such purchases.
    """
    return reconciliation.find_suspected_duplicate_orders(
        read_order_lines(spark, data_dir)
    )


def checkout_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List checkouts whose lines conflict on date, user, country, platform or exchange rate.

    A null and a non-null value count as a conflict.
    """
    return reconciliation.find_checkout_conflicts(read_order_lines(spark, data_dir))


def city_lookup_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify feed cities missing from the lookup, and write it extended with unambiguous ones.

    A city is labelled 'add' if seen with exactly one country, 'ambiguous' with several and
    'unknown' with none. Backfilled countries are ignored.
    """
    feeds = FeedLayers(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    candidates = warehouse.table("city_candidates").replace(
        cities.find_lookup_candidates(feeds.standardised, feeds.cities)
    )
    extended_lookup = cities.extend_city_list(feeds.cities, candidates)
    warehouse.table("city_countries_extended").replace(extended_lookup)
    return candidates


def city_spelling_matches(
    spark: SparkSession, data_dir: str, max_edits: int = cities.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match misspelt city names to entries in the city lookup.

    Finds every unmatched name within a case-insensitive Levenshtein distance of ``max_edits`` from
    a lookup entry. ``candidates`` greater than 1 indicates a tie for the best match.
    """
    orders = read_order_lines(spark, data_dir)
    city_lookup = read_cities(spark, data_dir)
    return cities.fuzzy_match_cities(orders, city_lookup, max_edits)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the feeds in the platform, status, country and city distributions.

    Returns one row per column with its population stability index (PSI). Values above about 0.25
    are commonly considered a large shift.
    """
    return monitoring.compute_feed_drift(read_order_lines(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly large sales, such as amounts sent in cents, that pass every fixed rule.

    The threshold is five interquartile ranges above the third quartile of the country's sales in
    USD. The quartiles are exact.
    """
    return monitoring.order_value_outliers(read_order_lines(spark, data_dir))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a country's order volume deviates from its previous four weeks.

    Returns one row per country and day, including days without orders. A day is an anomaly if it is
    more than three standard deviations from the mean of the preceding 28 days.
    """
    return monitoring.detect_daily_order_anomalies(read_order_lines(spark, data_dir))


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-over-month change in orders, customers and bookings.

    Includes lines of any status. Months without orders are zero-filled.
    """
    return monitoring.metric_trend(read_order_lines(spark, data_dir))
