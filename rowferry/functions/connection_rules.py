"""Validation rules and default settings for connection records."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from rowferry.functions.collections import matching_names
from rowferry.functions.numbers import nan_to_null
from rowferry.functions.sql_text import GUARD_MODES

# Supported backends with their required settings and aliases.
REQUIRED_SETTINGS = {
    "sqlite": ("database",),
    "postgres": ("host", "database"),
    "mysql": ("host", "database"),
    "oracle": ("user",),
    "snowflake": ("user", "database"),
    "adls": ("database",),
}
BACKEND_ALIASES = {"postgresql": "postgres", "mariadb": "mysql", "azure_blob": "adls"}
# Supported secret reference schemes and retry jitter modes.
SECRET_SCHEMES = ("env", "file", "vault", "keyvault", "literal")
JITTER_MODES = ("full", "none")
# Default pool and retry settings. Durations are in seconds.
POOL_DEFAULTS = {
    "min_size": 0,
    "max_size": 5,
    "timeout": 30.0,
    "recycle": 0.0,
    "pre_ping": True,
}
RETRY_DEFAULTS = {
    "max_attempts": 3,
    "initial_backoff": 0.2,
    "max_backoff": 10.0,
    "multiplier": 2.0,
    "max_elapsed": 60.0,
    "jitter": "full",
}


def normalize_backend(name: Column) -> Column:
    """Lowercase a backend name and resolve aliases."""
    lowered = lower(name)
    return coalesce(
        *(
            when(lowered == alias, backend)
            for alias, backend in BACKEND_ALIASES.items()
        ),
        lowered
    )


def with_defaults(settings: Column, defaults: Mapping[str, Any]) -> dict[str, Column]:
    """Return the fields of a struct by name, replacing nulls with their defaults."""
    return {
        name: coalesce(settings[name], lit(default))
        for name, default in defaults.items()
    }


def find_invalid_settings(
    required: Mapping[str, tuple[str, ...]] = REQUIRED_SETTINGS,
) -> Column:
    """Return the distinct names of a connection record's invalid settings, including its `extra_keys`."""
    pool = with_defaults(col("pool"), POOL_DEFAULTS)
    retry = with_defaults(col("retry"), RETRY_DEFAULTS)
    backend = normalize_backend(col("backend"))
    secret = col("secret")

    def is_empty(text: Column) -> Column:
        return text.isNull() | (text == "")

    def is_missing(setting: str, col_name: str) -> Column:
        return backend.isin(
            [name for name, keys in required.items() if setting in keys]
        ) & is_empty(col(col_name))

    violations = {
        "name": is_empty(trim("connection_name")),
        "backend": backend.isNull() | ~backend.isin(*required),
        "port": ~col("port").between(1, 65535),
        "sql_guard": ~col("sql_guard").isin(*GUARD_MODES),
        "secret": secret.contains(":")
        & ~lower(substring_index(secret, ":", 1)).isin(*SECRET_SCHEMES),
        "host": is_missing("host", "host"),
        "database": is_missing("database", "database_name"),
        "user": is_missing("user", "user_name"),
        "pool.max_size": pool["max_size"] < 1,
        "pool.min_size": ~pool["min_size"].between(0, pool["max_size"]),
        "pool.timeout": pool["timeout"] <= 0,
        "pool.recycle": pool["recycle"] < 0,
        "retry.max_attempts": retry["max_attempts"] < 1,
        "retry.initial_backoff": retry["initial_backoff"] <= 0,
        # Spark orders NaN above every number, but a comparison with NaN should not count as a violation.
        "retry.max_backoff": retry["max_backoff"]
        < nan_to_null(retry["initial_backoff"]),
        "retry.multiplier": retry["multiplier"] < 1,
        "retry.max_elapsed": retry["max_elapsed"] < 0,
        "retry.jitter": ~retry["jitter"].isin(*JITTER_MODES),
    }
    return array_union(
        matching_names(violations), array_compact(coalesce("extra_keys", array()))
    )
