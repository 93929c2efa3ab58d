"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rowferry.errors import UsageError
from rowferry.session import session_setting
from rowferry.storage import NO_SUCCESS_MARKER, Folder, literal_path, make_unique_name

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not configured_dir and not sc.getCheckpointDir():
        if sc.master.partition("[")[0] != "local":
            raise UsageError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry_"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, namespaced by the Spark application ID."""
    return get_shared_folder(spark).path(
        f"rowferry_{spark.sparkContext.applicationId}/{make_unique_name(prefix)}"
    )


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a staging folder under the shared folder and delete it on exit."""
    return get_shared_folder(spark).temporary("rowferry_stage")


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], None], **figures: Column
) -> dict[str, Any]:
    """Run `write` and return metrics collected in the same pass: the row count, as `rows`, and any `figures`."""
    observed_df, observation = _observe(rows, figures)
    write(observed_df)
    return observation.get


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read it back, truncating its lineage so it is computed only once."""
    return _materialize(_steps_folder.get(), rows)


def materialise_measured(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialise`, but also return the same metrics as `write_with_metrics`."""
    observed_df, observation = _observe(rows, figures)
    return materialise(observed_df), observation.get


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's `materialise` output on exit, and each step's shuffle files as soon as the step finishes.

    Yields a function that materialises a DataFrame in the enclosing scope, for results needed after the block exits.
    """
    materialise_in_outer_scope = partial(_materialize, _steps_folder.get())
    with staging_folder(spark) as folder, session_setting(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ):
        token = _steps_folder.set(folder)
        try:
            yield materialise_in_outer_scope
        finally:
            _steps_folder.reset(token)


def _materialize(folder: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{folder}/{make_unique_name('step')}"
        if folder
        else make_temp_path(spark, "step")
    )
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def _observe(
    rows: DataFrame, figures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in {"rows": count("*"), **figures}.items()
    ]
    return rows.observe(observation, *metric_exprs), observation
