"""Helpers for managing Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resource sizing come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("rowferry")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that copies the config of `spark` but keeps its temp views and config changes isolated."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value and session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def create_task_partitions(spark: SparkSession, num_partitions: int) -> DataFrame:
    """Create a DataFrame with one partition per `id` in `range(num_partitions)`, for tasks that fetch their own rows.

    Unlike `spark.range`, it has no size estimate, so the optimizer never auto-broadcasts the fetched data.
    """
    return spark.createDataFrame(
        spark.sparkContext.parallelize(
            [(task_id,) for task_id in range(num_partitions)], num_partitions
        ),
        "id bigint",
    )


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int = 8
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If any fails, the others still finish before the first failure is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
