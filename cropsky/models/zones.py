"""Climate zones: k-means on each cell's mean temperatures and rainfall."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from cropsky.models.training import ConvergenceError, feature_vector
from cropsky.operators.grids import observed_cell_days
from cropsky.schemas import CELL_KEY, VARIABLES
from cropsky.workspace import materialize

# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 3
ITERATIONS_PER_RESTART = 20
# Refine the best run until this fraction of cells keep their zone after a centroid update.
SETTLED_SHARE = 0.99
MAX_FURTHER_STEPS = 200

_MEAN_COLUMNS = [f"mean_{variable}" for variable in VARIABLES]


def assign_zones(readings: DataFrame, num_zones: int) -> DataFrame:
    """Return the means and zero-based ``zone`` of each cell that has all three variables."""
    means = (
        avg(when(col("variable") == variable, col("value"))).alias(name)
        for variable, name in zip(VARIABLES, _MEAN_COLUMNS)
    )
    cells = materialize(
        observed_cell_days(readings).groupBy(*CELL_KEY).agg(*means).dropna()
    )
    features = _standardised_features(cells)
    if not features:
        return cells.withColumn("zone", lit(0))
    features_df = cells.withColumn("features", feature_vector(features))
    centres = [
        centre.tolist()
        for centre in _fit_best_model(features_df, num_zones).clusterCenters()
    ]
    return cells.withColumn("zone", _converged_zone(cells, features, centres))


def zone_centres(cells: DataFrame) -> DataFrame:
    """Return each zone's cell count and mean climate, in the original grid units."""
    means = (avg(name).alias(name) for name in _MEAN_COLUMNS)
    return cells.groupBy("zone").agg(count("*").alias("cells"), *means)


def _standardised_features(cells: DataFrame) -> list[Column]:
    """Return z-scores of the mean columns, skipping those with zero variance."""
    moments = cells.agg(
        *(array(avg(name), stddev_pop(name)) for name in _MEAN_COLUMNS)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEAN_COLUMNS, moments)
        if stddev
    ]


def _fit_best_model(features_df: DataFrame, k: int) -> KMeansModel:
    # One initialisation step per cluster finds enough distinct centres even with very few cells.
    models = (
        KMeans(
            k=k, seed=seed, initSteps=k, maxIter=ITERATIONS_PER_RESTART, tol=0.01
        ).fit(features_df)
        for seed in range(NUM_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _converged_zone(
    cells: DataFrame, features: list[Column], centres: list[list[float]]
) -> Column:
    """Run further k-means iterations until assignments converge, and return the zone column."""

    def nearest_centre(centres: list[list[float]]) -> Column:
        sq_distances = array(
            *(sum((x - mu) ** 2 for x, mu in zip(features, c)) for c in centres)
        )
        return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")

    zone = nearest_centre(centres)
    for _ in range(MAX_FURTHER_STEPS):
        zone_means = cells.groupBy(zone.alias("zone")).agg(array(*map(avg, features)))
        next_zone = nearest_centre(
            [centre for _, centre in sorted(zone_means.collect())]
        )
        if cells.agg(avg((zone == next_zone).cast("int"))).first()[0] >= SETTLED_SHARE:
            return zone
        zone = next_zone
    raise ConvergenceError(
        f"the zones had not settled after {MAX_FURTHER_STEPS} further steps"
    )
