"""Generalised linear models whose predictions are plain column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

log = logging.getLogger(__name__)

RIDGE = 1e-3
# Additional L2 penalty from a fixed prior; its effect decreases as the training set grows.
PRIOR_PRECISION = 2.0
TOLERANCE = 1e-5


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, family: str
) -> Column:
    """Fit a 'binomial' or 'poisson' model on all examples; return its log odds or log mean.

    Features must be finite and non-null. Two pseudo-observations at the feature means, labelled
    0 and 1 with weight 0.5 each, ensure a fit exists even for empty or single-class data.
    """
    train_df = examples.selectExpr(
        *(f"double({name}) AS {name}" for name in feature_cols),
        f"double({label_col}) AS label",
    ).persist()
    try:
        count, *means = train_df.agg(F.count("*"), *map(avg, feature_cols)).first()
        mean_cols = (lit(mean or 0.0) for mean in means)
        prior = train_df.sparkSession.range(2, numPartitions=1).select(
            *mean_cols, "id", lit(0.5)
        )
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = GeneralizedLinearRegression(
            family=family,
            regParam=RIDGE + PRIOR_PRECISION / (count + 1),
            tol=TOLERANCE,
            weightCol="weight",
        ).fit(assembler.transform(train_df.withColumn("weight", lit(1.0)).union(prior)))
    finally:
        train_df.unpersist()
    weights = dict(zip(feature_cols, map(float, model.coefficients), strict=True))
    log.info(
        "Fitted %s on %d examples: %s, intercept %s",
        label_col,
        count,
        weights,
        model.intercept,
    )
    if not count:
        log.warning(
            "There is no history to learn %s from; all estimates will be equal",
            label_col,
        )
    terms = (weight * col(name) for name, weight in weights.items())
    return sum(terms, lit(model.intercept))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
