"""Staging transformations that clean and deduplicate raw feed rows into one row per order."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, upper, when

from ordermill.functions.lifecycle import last_non_null
from ordermill.functions.parsing import finite_or_null, parse_date, parse_number
from ordermill.functions.text import title_case, trim_whitespace
from ordermill.operators.joins import lookup_join
from ordermill.operators.key_filter import KeyFilter
from ordermill.schema import (
    AUDIT_COLUMNS,
    CITY,
    COUNTRY,
    DATE,
    HISTORICAL,
    NUMERIC_COLUMNS,
    ORDER,
    ORDER_COLUMNS,
    PARENT_ORDER,
    PLATFORM,
    PROMO,
    PUBLISHED_COLUMNS,
    SOURCE,
    STATUS,
    USER,
)
from ordermill.sources.workspace import spill_to_parquet

# Maps each canonical platform name to its lower-case aliases in the feeds.
PLATFORM_ALIASES = {
    "app": ("app", "mobile", "mobile app"),
    "web": ("web", "desktop"),
    "touch": ("touch",),
}

_TEXT_COLUMNS = (USER, CITY, COUNTRY, ORDER, PARENT_ORDER, PLATFORM, PROMO, STATUS)


def stack_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds with their values unchanged, adding each feed's tag as ``source_file``."""
    tagged = (
        feed.select(*ORDER_COLUMNS, lit(tag).alias(SOURCE))
        for tag, feed in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def cast_types(raw: DataFrame) -> DataFrame:
    """Cast the date and numeric columns. Malformed values become null; no rows are dropped."""
    # Use separate projections so that Spark evaluates each trim and each cast once.
    return (
        raw.withColumns(
            {name: trim_whitespace(name) for name in (DATE, *NUMERIC_COLUMNS)}
        )
        .withColumns({name: parse_number(col(name)) for name in NUMERIC_COLUMNS})
        .withColumns({name: finite_or_null(col(name)) for name in NUMERIC_COLUMNS})
        .withColumn(DATE, parse_date(col(DATE)))
    )


def standardise(typed: DataFrame) -> DataFrame:
    """Trim text, normalise case and map platform aliases, keeping the raw platform for audits."""
    platform_lower = lower(PLATFORM)
    platform = coalesce(
        *(
            when(platform_lower.isin(*aliases), name)
            for name, aliases in PLATFORM_ALIASES.items()
        )
    )
    return typed.withColumns(
        {name: trim_whitespace(name) for name in _TEXT_COLUMNS}
    ).withColumns(
        {
            CITY: title_case(col(CITY)),
            COUNTRY: upper(COUNTRY),
            PLATFORM: platform,
            PROMO: when(col(PROMO) != "", col(PROMO)),
            STATUS: lower(STATUS),
            "platform_unknown": col(PLATFORM).isNotNull() & platform.isNull(),
            "platform_raw": col(PLATFORM),
        }
    )


def country_per_user(standardised: DataFrame) -> DataFrame:
    """Return the latest non-null country for each user who has one."""
    non_null_rows = standardised.filter(
        col(USER).isNotNull() & col(COUNTRY).isNotNull()
    )
    return non_null_rows.groupBy(USER).agg(
        last_non_null(COUNTRY)[COUNTRY].alias("user_country")
    )


def prepare_city_lookup(cities: DataFrame) -> DataFrame:
    """Rename the city lookup columns for joining to orders."""
    return cities.select(col("city").alias(CITY), col("country").alias("city_country"))


def find_country_candidates(standardised: DataFrame, cities: DataFrame) -> DataFrame:
    """Return rows with a null country, joined to ``user_country`` and ``city_country`` fallbacks.

    Only users with a null-country row are looked up, so other users' rows are not shuffled.
    """
    missing_country = standardised.filter(col(COUNTRY).isNull())
    affected_user_rows, _ = KeyFilter.of(missing_country, USER).split(standardised)
    user_countries = spill_to_parquet(country_per_user(affected_user_rows))
    with_user_country = lookup_join(
        missing_country, user_countries, [USER], spread_by=[ORDER]
    )
    return lookup_join(
        with_user_country, prepare_city_lookup(cities), [CITY], spread_by=[ORDER]
    )


def fill_countries(standardised: DataFrame, cities: DataFrame) -> DataFrame:
    """Fill and flag null countries, using the user's last known country, then the city lookup.

    Most rows already have a country and pass through without a shuffle.
    """
    columns = (*PUBLISHED_COLUMNS, *AUDIT_COLUMNS)
    with_country = standardised.filter(col(COUNTRY).isNotNull()).withColumn(
        "country_was_null", lit(False)
    )
    filled = find_country_candidates(standardised, cities).withColumns(
        {
            COUNTRY: coalesce("user_country", "city_country"),
            "country_was_null": lit(True),
        }
    )
    return with_country.select(*columns).unionByName(filled.select(*columns))


def drop_duplicate_orders(
    rows: DataFrame, source_rank: Column | None = None, **over_copies: Column
) -> DataFrame:
    """Deduplicate by order id, keeping one whole row; all null ids are treated as one order.

    Keeps the row with the lowest ``source_rank`` (by default the historical feed), then the
    earliest date. The remaining columns break ties, so the result never depends on row order.
    Map-side aggregation emits one row per order per task, avoiding skew from heavily replayed
    orders. ``over_copies`` are aggregates over all rows of an order, added as columns.
    """
    rank = col(SOURCE) != HISTORICAL if source_rank is None else source_rank
    sort_cols = (*ORDER_COLUMNS, *AUDIT_COLUMNS, SOURCE)
    value_cols = [name for name in sort_cols if name != ORDER and name in rows.columns]
    return (
        rows.groupBy(ORDER)
        .agg(
            F.min(struct(rank.alias("source_rank"), *value_cols)).alias("best"),
            *(aggregate.alias(name) for name, aggregate in over_copies.items()),
        )
        .select("*", "best.*")
        .select(*rows.columns, *over_copies)
    )


def deduplicate_stored_orders(stored: DataFrame) -> DataFrame:
    """Apply :func:`drop_duplicate_orders` to an input that is cheap to rescan.

    A first pass over the ids finds the duplicated orders, so unique orders are not shuffled.
    """
    duplicate_rows, unique_rows = KeyFilter.of_repeats(stored, ORDER).split(stored)
    return unique_rows.unionByName(drop_duplicate_orders(duplicate_rows))


def select_published_columns(deduped: DataFrame) -> DataFrame:
    """Select the published order table's columns, keeping lineage and dropping audit columns."""
    return deduped.select(*PUBLISHED_COLUMNS)


def select_audit_columns(deduped: DataFrame) -> DataFrame:
    """Select the quality log columns, which record the corrections made to each published order."""
    return deduped.select(ORDER, SOURCE, *AUDIT_COLUMNS)
