"""Discovery of the built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowferry import plans

type Job = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("catalog", "run")


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in _SUPPORT_MODULES
    )
    jobs = {}
    for module in (
        importlib.import_module(f"{plans.__name__}.{module_name}")
        for module_name in module_names
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
