"""Regression of plot yields on growing-season weather.

Yield is modelled as the crop mean plus a linear function of the plot's weather deviations from
that crop's mean weather. Weather features are normalised by the number of days with data, so
partially covered seasons are comparable with complete ones. Rainfall is log-transformed to
capture diminishing returns.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    try_divide,
)

from cropsky.models.training import feature_vector, fit_and_predict, report_errors
from cropsky.sources.stored import publish
from cropsky.workspace import materialize

RIDGE_PENALTY = 0.01

_WEATHER_FEATURES = ["heat", "frost", "rain"]
_MEASURES = ["yield_t_ha", *_WEATHER_FEATURES]


def predict_yields(plots: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Predict yields for ``year`` with a model trained on earlier harvests.

    Args:
        plots: Harvest reports with their season weather.
        output_dir: Directory for the model, crop means and held-out error metrics.
    """
    features_df = materialize(_weather_per_day(plots))
    is_training = (col("harvest_year") < year) & isnotnull("yield_t_ha")
    dataset = _add_crop_means(features_df, is_training, output_dir).withColumns(
        {
            "features": feature_vector(
                [_deviation_from_crop_mean(name) for name in _WEATHER_FEATURES]
            ),
            "label": _deviation_from_crop_mean("yield_t_ha"),
        }
    )
    scored = fit_and_predict(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        dataset.filter(is_training),
        dataset.filter(col("harvest_year") == year),
        output_dir,
        estimate=col("prediction"),
        default=lit(0.0),
    )
    mean_yield = col("usual_yield_t_ha")
    predicted = greatest(mean_yield + col("estimate"), lit(0.0))
    report_errors(scored, col("yield_t_ha"), predicted, mean_yield, output_dir)
    return scored.select(
        "report_id", "crop", "yield_t_ha", predicted.alias("predicted")
    )


def _weather_per_day(plots: DataFrame) -> DataFrame:
    return plots.select(
        "report_id",
        "crop",
        "harvest_year",
        "yield_t_ha",
        try_divide("heat_days", "tmax_days").alias("heat"),
        try_divide("frost_days", "tmin_days").alias("frost"),
        log1p(try_divide("precip_total", "precip_days")).alias("rain"),
    ).dropna(subset=_WEATHER_FEATURES)


def _add_crop_means(
    features_df: DataFrame, is_training: Column, output_dir: str
) -> DataFrame:
    """Add per-crop training means, falling back to the global means for unseen crops."""
    aggs = {f"usual_{name}": avg(name) for name in _MEASURES}
    by_crop = (
        features_df.filter(is_training)
        .rollup("crop")
        .agg(*(aggs[n].alias(n) for n in aggs))
    )
    crop_means = publish(by_crop, f"{output_dir}/crop_means")
    global_means = crop_means.filter(isnull("crop")).first()
    fallback = {name: global_means[name] if global_means else 0.0 for name in aggs}
    return features_df.join(crop_means, "crop", "left").fillna(fallback)


def _deviation_from_crop_mean(measure: str) -> Column:
    return col(measure) - col(f"usual_{measure}")
