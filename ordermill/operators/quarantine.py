"""Quarantine order versions that violate the money rules, keeping them out of the order table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from ordermill.functions.money_rules import (
    MONEY_RULES,
    violates_any_rule,
    expected_gross,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.merges import (
    VALUE_COLUMNS,
    VERSION_COLUMNS,
    filter_keyed_updates,
)
from ordermill.schema import (
    COUNTRY,
    DELIVERY_ID,
    GROSS,
    INCREMENTAL,
    NUMERIC_COLUMNS,
    ORDER,
    PUBLISHED_COLUMNS,
    SOURCE,
    STATUS,
)
from ordermill.sources.workspace import checkpoint_rows


def union_order_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored lines with keyed updates. Stored lines have a null change time, so sort first."""
    return orders.unionByName(filter_keyed_updates(updates), allowMissingColumns=True)


def get_latest_valid_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version that passes all rules, with the order's lineage tag."""
    valid_version = when(~violates_any_rule(), struct(*VERSION_COLUMNS, *VALUE_COLUMNS))
    source = coalesce(F.max(SOURCE), lit(INCREMENTAL))
    return (
        versions.groupBy(ORDER)
        .agg(F.max(valid_version).alias("accepted"), source.alias(SOURCE))
        .filter(col("accepted").isNotNull())
        .select(ORDER, SOURCE, "accepted.*")
        .select(*PUBLISHED_COLUMNS, *VERSION_COLUMNS)
    )


def get_quarantined_versions(versions: DataFrame) -> DataFrame:
    """Return every version that violates a rule, with all columns and the ids in ``broken_rules``."""
    violated_rule_ids = (
        when(rule.is_broken(), rule_id) for rule_id, rule in MONEY_RULES.items()
    )
    return versions.filter(violates_any_rule()).withColumn(
        "broken_rules", concat_ws(",", *violated_rule_ids)
    )


def build_correction_report(quarantined: DataFrame, accepted: DataFrame) -> DataFrame:
    """Report each quarantined version with its expected gross, outcome and accepted gross, if any."""
    replacements = accepted.join(
        quarantined.select(ORDER).distinct(), ORDER, "left_semi"
    ).select(
        ORDER,
        struct(*VERSION_COLUMNS).alias("accepted"),
        col(GROSS).alias("accepted_gross"),
    )
    outcome = (
        when(col("accepted").isNull(), "missing")
        .when(col("accepted") > struct(*VERSION_COLUMNS), "superseded")
        .otherwise("fell_back")
    )
    return lookup_join(
        quarantined, checkpoint_rows(replacements), [ORDER], [DELIVERY_ID]
    ).select(
        *(ORDER, DELIVERY_ID, COUNTRY, STATUS, *NUMERIC_COLUMNS, "broken_rules"),
        expected_gross(),
        outcome.alias("outcome"),
        "accepted_gross",
    )
