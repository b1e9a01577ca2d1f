"""Maintenance of the city-to-country lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from ordermill.functions.text import is_non_empty
from ordermill.schema import CITY, COUNTRY

MAX_EDIT_DISTANCE = 2


def find_lookup_candidates(
    standardised_orders: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return feed cities missing from the lookup, with a verdict on whether each can be added."""
    country = when(is_non_empty(COUNTRY), col(COUNTRY))
    city_stats = (
        standardised_orders.groupBy(col(CITY).alias("city"), COUNTRY)
        .count()
        .groupBy("city")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col(COUNTRY).isNull(), col("count")).otherwise(0)).alias(
                "missing_country_rows"
            ),
            count(country).alias("countries"),
            F.min(country).alias("country"),
        )
        .filter(is_non_empty("city"))
    )
    country_count = col("countries")
    verdict = (
        when(country_count == 1, "add")
        .when(country_count > 1, "ambiguous")
        .otherwise("unknown")
    )
    return (
        city_stats.join(cities, "city", "left_anti")
        .withColumn("verdict", verdict)
        .withColumn("proposed_country", when(country_count == 1, col("country")))
        .drop("country")
    )


def extend_city_list(cities: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append the candidates seen in exactly one country, leaving existing lookup rows unchanged."""
    additions = candidates.filter(col("verdict") == "add")
    return cities.unionByName(
        additions.select("city", col("proposed_country").alias("country"))
    )


def _segment_start(segment_index: Column, num_segments: int) -> Column:
    """Return a segment's zero-based offset when a lookup name of ``length`` is split evenly."""
    return floor(col("length") * segment_index / num_segments).cast("int")


def _with_segment_text(
    df: DataFrame, name_col: str, shift: Column, num_segments: int
) -> DataFrame:
    start = _segment_start(col("piece"), num_segments)
    end = _segment_start(col("piece") + 1, num_segments)
    return df.filter(
        (start + shift >= 0) & (end + shift <= length(name_col))
    ).withColumn("text", col(name_col).substr(start + shift + 1, end - start))


def fuzzy_match_cities(
    orders: DataFrame, cities: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return the closest lookup city within ``max_edits`` edits of each unmatched city name.

    Each lookup name is split into ``max_edits + 1`` segments. Up to ``max_edits`` edits leave at
    least one segment intact and shift it by a bounded offset, so an equi-join on segments finds
    every match, and the edit distance is computed only for those candidate pairs
    (Li et al., "Pass-Join", VLDB 2011).
    """
    num_segments = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))
    lookup_segments = cities.select(
        "city", "country", lower("city").alias("listed"), segment_indices.alias("piece")
    ).withColumn("length", length("listed"))
    # Edits before a segment shift it; edits after it account for the remaining length difference.
    shift = col("shift")
    length_diff = col("growth")
    unmatched_segments = (
        orders.filter(is_non_empty(CITY))
        .groupBy(CITY)
        .agg(count("*").alias("orders"))
        .join(cities, col(CITY) == col("city"), "left_anti")
        .select("*", lower(CITY).alias("spelt"), offsets.alias("growth"))
        .withColumn("shift", offsets)
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
        .select(
            "*",
            (length("spelt") - length_diff).alias("length"),
            segment_indices.alias("piece"),
        )
    )
    matches = (
        _with_segment_text(unmatched_segments, "spelt", shift, num_segments)
        .join(
            _with_segment_text(lookup_segments, "listed", lit(0), num_segments),
            ["length", "piece", "text"],
        )
        .withColumn("distance", levenshtein("spelt", "listed", max_edits))
        .filter(col("distance") >= 0)
        .select(CITY, "orders", "distance", "city", "country")
        .distinct()
    )
    return (
        matches.groupBy(CITY, "orders", "distance")
        .agg(
            F.min(struct("city", "country")).alias("match"),
            count("*").alias("candidates"),
        )
        .groupBy(CITY, "orders")
        .agg(F.min(struct("distance", "match", "candidates")).alias("nearest"))
        .select(
            CITY,
            col("nearest.match.city").alias("matched_city"),
            col("nearest.match.country").alias("matched_country"),
            "nearest.distance",
            "nearest.candidates",
            "orders",
        )
    )
