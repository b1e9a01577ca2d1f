"""Exact model evaluation metrics, computed without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor

from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import compute_value_positions, with_cumulative_counts
from ordermill.sources.workspace import checkpoint_rows

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
PROBABILITY_BANDS = 4096

_MEAN_RANK = "(rows_before + (count + 1) / 2)"


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC and the Brier scores (MSE) of the model and the best constant baseline."""
    counts = predictions.groupBy(col(probability_col).alias("p")).agg(
        count("*").alias("count"), count_if(label_col).cast("double").alias("hits")
    )
    return (
        with_cumulative_counts(counts, [], ["p"], floor(col("p") * PROBABILITY_BANDS))
        .selectExpr(
            "coalesce(sum(count), 0) AS examples",
            "sum(hits) AS hits",
            f"sum(hits * {_MEAN_RANK}) AS hit_ranks",
            "sum(count * p) AS predicted",
            "sum(hits * (1 - p) * (1 - p) + (count - hits) * p * p) AS squared_error",
        )
        .selectExpr(
            "examples",
            "hits / examples AS outcome_share",
            "predicted / examples AS mean_probability",
            "try_divide(hit_ranks - hits * (hits + 1) / 2, hits * (examples - hits)) AS roc_area",
            "squared_error / examples AS mean_squared_error",
            "hits / examples * (1 - hits / examples) AS constant_squared_error",
        )
    )


def evaluate_regressor(
    predictions: DataFrame, key_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute Spearman's rank correlation (average ranks for ties) and the mean absolute error."""
    ranked = predictions
    for column in (label_col, prediction_col):
        ranks = compute_value_positions(predictions, [], column).selectExpr(
            column, f"{_MEAN_RANK} AS {column}_rank"
        )
        ranked = lookup_join(
            ranked, checkpoint_rows(ranks), [column], spread_by=[key_col]
        )
    x = f"{label_col}_rank"
    y = f"{prediction_col}_rank"
    return ranked.selectExpr(
        "count(*) AS examples",
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) AS rank_correlation",
        f"avg(abs({label_col} - {prediction_col})) AS mean_absolute_error",
    )
