"""K-means customer segmentation on recency, order count and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, floor, greatest, lit, log1p

from ordermill.functions.money import total_money, usd
from ordermill.operators.lifecycle import customer_lines
from ordermill.schema import DATE, GROSS, USER
from ordermill.sources.workspace import checkpoint_rows

CLUSTERS = 5
FEATURES = ("recency_z", "orders_z", "spend_z")
MAX_ITERATIONS = 100
# The fit converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02
# A single initialisation can converge to a poor local optimum, so keep the best of several.
NUM_STARTS = 3
# Grid cell width in standard deviations. Each cell is one weighted point during the fit.
CELL_WIDTH = 0.05


def behaviour_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Return z-scores of each customer's log-transformed recency, order count and spend."""
    features = checkpoint_rows(
        customer_lines(orders, before=as_of)
        .groupBy(USER)
        .agg(
            log1p(datediff(lit(as_of), F.max(DATE))),
            log1p(count("*")),
            log1p(greatest(usd(total_money(GROSS)), lit(0.0))),
        )
        .toDF(USER, *FEATURES)
    )
    # Detect constant features by min and max, since rounding error can give a nonzero stddev.
    moments = features.selectExpr(
        *(f"struct(avg({n}), stddev_pop({n}), min({n}) < max({n}))" for n in FEATURES)
    ).first()
    return features.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, moments)
        }
    )


def _aggregate_grid_cells(scores: DataFrame) -> DataFrame:
    """Return the mean scores and ``customers`` count for each non-empty grid cell."""
    return (
        scores.groupBy(*(floor(col(name) / CELL_WIDTH) for name in FEATURES))
        .agg(
            count("*").alias("customers"), *(avg(name).alias(name) for name in FEATURES)
        )
        .select("customers", *FEATURES)
    )


def cluster_customers(
    orders: DataFrame, as_of: date, seed: int, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Return each customer's :func:`behaviour_scores` and nearest cluster.

    Every customer contributes to the fit, but k-means iterates over weighted grid cells, whose
    count plateaus as the number of customers grows.
    """
    scores = behaviour_scores(orders, as_of)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    cells = checkpoint_rows(assembler.transform(_aggregate_grid_cells(scores)))
    if cells.count() < 2:
        return scores.withColumn("cluster_id", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="customers",
        predictionCol="cluster_id",
    )
    models = (kmeans.setSeed(seed + run).fit(cells) for run in range(NUM_STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(scores)).drop("features")
