"""Shared storage for intermediate tables and job output, and code distribution to executors."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cropsky.folders import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_in_scope: ContextVar[list[TempFolder]] = ContextVar("scratch_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_temp_folder()


@cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cropsky-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_job_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the folder for a job's tables: ``work_dir``, or a new path in the shared folder.

    An interrupted job resumes when it is rerun with the same ``work_dir``.
    """
    if work_dir:
        return work_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder, cleaned up by the enclosing ``scratch_scope``."""
    folder = TempFolder(spark, get_shared_folder(spark))
    _scratch_in_scope.get([]).append(folder)
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size stats.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized, metrics["rows_written"]


def materialize_step(
    spark: SparkSession, step_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``step_fn`` and clean up its scratch tables and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(), eager_shuffle_cleanup(spark):
        rows = step_fn()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each query ends instead of on garbage collection."""
    return session_setting(spark, SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders and tables created within this scope.

    Results must be written or collected within the scope, since they may still read those tables.
    """
    scratch_folders: list[TempFolder] = []
    token = _scratch_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value() -> None:
    """Serialize this package's functions with each task, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
