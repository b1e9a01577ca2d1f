"""Refund risk model for order lines, using features available at purchase time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct

from ordermill.functions.lifecycle import is_refund
from ordermill.functions.money_rules import MAX_RATE
from ordermill.models import regression
from ordermill.operators.joins import with_group_aggregate
from ordermill.operators.staging import PLATFORM_ALIASES
from ordermill.schema import (
    DATE,
    DISCOUNT,
    LIST_PRICE,
    ORDER,
    PLATFORM,
    PROMO,
    FX_RATE,
    STATUS,
    USER,
)
from ordermill.sources.workspace import checkpoint_rows

# Prior weight, in order lines, for shrinking a customer's refund rate towards the overall rate.
PRIOR_LINES = 15
# Prices above this cap are mostly unit errors and carry no additional signal.
PRICE_CAP_USD = 1000

_HAS_PRICE = f"({LIST_PRICE} > 0 AND {FX_RATE} > 0 AND {FX_RATE} <= {MAX_RATE})"

# Gross, margin and merchant share are excluded because their signs leak the label.
FEATURES = {
    "log_price": f"if({_HAS_PRICE}, log1p(least({LIST_PRICE} * {FX_RATE}, {PRICE_CAP_USD})), 0)",
    "lacks_price": f"if({_HAS_PRICE}, 0, 1)",
    "discount_share": f"if({_HAS_PRICE}, least(greatest({DISCOUNT} / {LIST_PRICE}, 0), 1), 0)",
    "has_promo": f"int({PROMO} IS NOT NULL)",
    **{f"on_{name}": f"int({PLATFORM} <=> '{name}')" for name in PLATFORM_ALIASES},
    "log_user_rate": f"ln((refunds + {PRIOR_LINES} * base_rate) / (lines + {PRIOR_LINES}))",
}


def predict_refunds(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on order lines dated before ``cutoff`` and score those dated on or after it."""
    lines = (
        orders.filter(col(DATE).isNotNull() & col(STATUS).isNotNull())
        .withColumns({"refunded": is_refund(), "is_past": col(DATE) < lit(cutoff)})
        .withColumn("past_refund", col("is_past") & col("refunded"))
    )
    past_lines = count_if("is_past")
    past_refunds = count_if("past_refund")
    user_stats = struct(past_lines.alias("lines"), past_refunds.alias("refunds")).alias(
        "record"
    )
    # Leave-one-out: exclude each training line from its user's counts to avoid label leakage.
    features = checkpoint_rows(
        with_group_aggregate(lines, USER, user_stats, spread_by=[ORDER])
        .withColumns(
            {
                "lines": expr("coalesce(record.lines - int(is_past), 0)"),
                "refunds": expr("coalesce(record.refunds - int(past_refund), 0)"),
                "base_rate": lines.agg(
                    (past_refunds + 0.5) / (past_lines + 1)
                ).scalar(),
            }
        )
        .selectExpr(
            ORDER,
            "refunded",
            "is_past",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )
    log_odds = regression.fit(
        features.filter("is_past"), FEATURES, "refunded", "binomial"
    )
    probability = regression.sigmoid(log_odds).alias("refund_probability")
    return features.filter("NOT is_past").select(ORDER, "refunded", probability)
