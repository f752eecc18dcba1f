"""Shared helpers for training, saving and evaluating supervised models."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, sqrt

from cropsky.sources.stored import publish

logger = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into an MLlib vector."""
    return array_to_vector(array(*features).cast("array<double>"))


def fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    estimate: Column,
    default: Column,
) -> DataFrame:
    """Fit a model, save it under ``output_dir``, and score ``test_df`` with the reloaded model.

    Args:
        train_df: Training rows with ``features`` and ``label`` columns.
        test_df: Rows to score, with a ``features`` column.
        estimate: Expression that derives the ``estimate`` column from the model's output.
        default: Fallback estimate used when ``train_df`` is empty.
    """
    if train_df.isEmpty():
        logger.warning("no training rows for %s", output_dir)
        return test_df.withColumn("estimate", default)
    model = estimator.fit(train_df)
    path = (
        f"{output_dir}/models/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    model.save(path)
    loaded_model = type(model).load(path)
    return loaded_model.transform(test_df).select(
        *test_df.columns, estimate.alias("estimate")
    )


def report_errors(
    scored: DataFrame,
    actual: Column,
    predicted: Column,
    baseline: Column,
    output_dir: str,
) -> None:
    """Write and log the held-out MSE and RMSE of a model and its baseline."""
    model_mse = avg((predicted - actual) ** 2)
    baseline_mse = avg((baseline - actual) ** 2)
    metrics = scored.agg(
        count(actual).alias("cases"),
        model_mse.alias("model_mse"),
        baseline_mse.alias("baseline_mse"),
        sqrt(model_mse).alias("model_rmse"),
        sqrt(baseline_mse).alias("baseline_rmse"),
    )
    logger.info(
        "held-out errors: %s", publish(metrics, f"{output_dir}/errors").first().asDict()
    )
