"""Open sources and targets by their connection names in a configuration file.

The file is resolved as a single-deployment fleet, so jobs and the fleet audit apply the same rules.
"""

import json
import os
import re
from collections.abc import Mapping
from contextlib import suppress
from pathlib import Path
from typing import Any, Self
from urllib.parse import urlsplit

import yaml
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from rowferry.errors import UsageError
from rowferry.functions.connection_rules import (
    BACKEND_ALIASES,
    POOL_DEFAULTS,
    REQUIRED_SETTINGS,
)
from rowferry.functions.masking import MASK, SENSITIVE_WORDS
from rowferry.functions.sql_text import DEFAULT_GUARD_MODE
from rowferry.operators.fleet import (
    DEPLOYMENT_COLUMNS,
    VARIABLE_PREFIX,
    list_connections,
)
from rowferry.operators.lake_connections import DEFAULT_ENDPOINT_SUFFIX, auth_method
from rowferry.operators.validation import validate_deployments, check_rollout_readiness
from rowferry.sources.database import Database, DatabaseTable
from rowferry.sources.dialects import get_dialect, list_dialects
from rowferry.sources.endpoint import Endpoint, look_up_secret
from rowferry.sources.table import Table, TableFolder

type Store = TableFolder | Database
type Target = Table | DatabaseTable

# SQLite options that are applied with PRAGMA statements after connecting.
_SQLITE_PRAGMAS = ("busy_timeout", "foreign_keys", "journal_mode", "synchronous")


class Connections:
    """Named connections from a configuration, resolved against a profile and environment variables.

    Besides databases, a connection may be a folder of Parquet tables: backend `parquet` with the folder as its
    `database`, or `adls` with the container as `database` and the account or its URL as `host` or `options.account`.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Mapping[str, Any],
        profile: str | None = None,
        environment: Mapping[str, str] = os.environ,
    ):
        self._spark = spark
        self._config = config
        self._environment = environment
        self._profile = profile or environment.get(f"{VARIABLE_PREFIX}PROFILE")
        self._required = (
            dict.fromkeys(["parquet", *list_dialects()], ("database",))
            | REQUIRED_SETTINGS
        )
        self._secrets: set[str] = set()

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, profile: str | None = None
    ) -> Self:
        """Load connections from a YAML or JSON file."""
        try:
            config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        except yaml.YAMLError:
            # Suppress the parser error: it quotes the offending line, which may contain a secret.
            raise UsageError(f"{path} is neither YAML nor JSON") from None
        if not isinstance(config, dict):
            raise UsageError(f"{path} must hold a mapping")
        return cls(spark, config, profile)

    def listing(self) -> DataFrame:
        """List each connection's endpoint, with inline secrets masked."""
        return (
            list_connections(self._deployment(self._config))
            .drop("deployment_id")
            .orderBy("connection_name")
        )

    def validate(self) -> Row:
        """Return the result of `check_rollout_readiness` for this configuration."""
        return check_rollout_readiness(
            self._deployment(self._config), required=self._required
        ).first()

    def open(self, name: str, **overrides: Any) -> Store:
        """Open the named connection's store. Precedence is `overrides`, then the environment, then the file."""
        connection = self._resolve(name, overrides)
        self._remember_secrets(connection)
        backend = BACKEND_ALIASES.get(
            connection.backend.lower(), connection.backend.lower()
        )
        guard_mode = connection.sql_guard or DEFAULT_GUARD_MODE
        if backend == "parquet":
            return TableFolder(self._spark, connection.database_name, guard_mode)
        if backend == "adls":
            root_uri, hadoop_conf = _resolve_lake_access(self._spark, connection)
            for key, value in hadoop_conf.items():
                self._spark._jsc.hadoopConfiguration().set(key, value)
            return TableFolder(self._spark, root_uri, guard_mode)
        return Database(self._spark, _build_endpoint(connection), sql_guard=guard_mode)

    def redact(self, text: str) -> str:
        """Redact `text` for display, masking the passwords and sensitive options of connections opened so far."""
        for secret in sorted(filter(None, self._secrets), key=len, reverse=True):
            text = text.replace(secret, MASK)
        return text

    def _remember_secrets(self, connection: Row) -> None:
        options = (
            entry
            for entry in connection.settings
            if entry.path.startswith("/options/") and entry.kind == "string"
        )
        self._secrets.update(
            option.value
            for option in options
            if any(word in option.path.lower() for word in SENSITIVE_WORDS)
        )
        self._secrets.update(connection.secrets.values())
        with suppress(UsageError):
            self._secrets.add(look_up_secret(connection.secret or "literal:"))

    def _resolve(self, name: str, overrides: Mapping[str, Any]) -> Row:
        # An empty entry lets the environment or the overrides define a connection that is missing from the file.
        base_entries = self._config.get("connections")
        config = {
            **self._config,
            "connections": {
                name: {},
                **(base_entries if isinstance(base_entries, dict) else {}),
            },
        }
        validated_df = validate_deployments(
            self._deployment(config, {name: overrides}), self._required
        )
        connection = validated_df.filter(
            (col("connection_name") == name) | col("problem").isNotNull()
        ).first()
        if connection.problem:
            raise UsageError(f"the profile {connection.profile!r} is not defined")
        if all(setting.layer.endswith("defaults") for setting in connection.settings):
            configured_names = (
                ", ".join(row.connection_name for row in self.listing().collect())
                or "none"
            )
            raise UsageError(
                f"there is no connection named {name!r}; configured are {configured_names}"
            )
        if connection.unresolvable:
            raise UsageError(
                f"the configuration has {connection.unresolvable} placeholder(s) that do not resolve"
            )
        if connection.broken:
            raise UsageError(
                f"the connection {name!r} has invalid settings: {', '.join(connection.broken)}"
            )
        return connection

    def _deployment(
        self, config: Mapping[str, Any], overrides: Mapping[str, Any] | None = None
    ) -> DataFrame:
        config_json = json.dumps(config, default=str, ensure_ascii=False)
        # Include only relevant variables in the query plan. For passwords the config does not reference,
        # record only that they are set.
        env_vars = [
            (
                name,
                "" if name.endswith("_PASSWORD") and name not in config_json else value,
            )
            for name, value in self._environment.items()
            if name.startswith(VARIABLE_PREFIX)
            or re.search(rf"\$\{{env:\s*{re.escape(name)}\b", config_json)
        ]
        secret_paths = [
            path
            for path in re.findall(r"\$\{file:([^}]*)\}", config_json)
            if Path(path).is_file()
        ]
        secrets = [
            (f"file:{path}", look_up_secret(f"file:{path}")) for path in secret_paths
        ]
        row = (
            1,
            self._profile,
            config_json,
            json.dumps(overrides, default=str),
            env_vars,
            secrets,
        )
        return self._spark.createDataFrame([row], DEPLOYMENT_COLUMNS).coalesce(1)


def _resolve_lake_access(
    spark: SparkSession, connection: Row
) -> tuple[str, dict[str, str]]:
    """Return the container URI and its Hadoop authentication config, which is empty when using the cluster identity."""
    options, secret = _options(connection.settings), (
        look_up_secret(connection.secret) if connection.secret else ""
    )
    account = str(options.get("account") or connection.host)
    host = f"{account}.dfs.{options.get('endpoint_suffix') or DEFAULT_ENDPOINT_SUFFIX}"
    if "://" in account:
        host = urlsplit(account).netloc.replace(".blob.", ".dfs.")
    # Keep the secret out of the query plan by passing only the markers that identify the credential type.
    markers = (
        " ".join(
            re.findall(r"(?i)^\?|accountkey=|defaultendpointsprotocol=|sig=", secret)
        )
        or secret
        and "opaque"
    )
    configured_auth = lit(options.get("auth") or "default")
    (method,) = (
        spark.sql("VALUES (1)")
        .select(auth_method(lit(markers), configured_auth))
        .first()
    )
    if method == "connection_string":
        parts = {
            name.lower(): value
            for name, _, value in (part.partition("=") for part in secret.split(";"))
        }
        method = "key" if "accountkey" in parts else "sas"
        secret = parts.get("accountkey") or parts.get("sharedaccesssignature", "")
    settings_by_method = {
        "default": {},
        "key": {"account.auth.type": "SharedKey", "account.key": secret},
        "sas": {
            "account.auth.type": "SAS",
            "sas.fixed.token": secret.removeprefix("?"),
        },
    }
    if method not in settings_by_method:
        raise UsageError(
            f"a lake signs in by default, key, sas or connection_string, not by {method!r}"
        )
    hadoop_conf = {
        f"fs.azure.{name}.{host}": value
        for name, value in settings_by_method[method].items()
    }
    return f"abfss://{connection.database_name}@{host}", hadoop_conf


def _build_endpoint(connection: Row) -> Endpoint:
    dialect = get_dialect(connection.backend)
    address = {
        "host": connection.host,
        "port": connection.port,
        "database": connection.database_name,
        "user": connection.user_name,
    }
    connect_args = {
        arg_name: address[key]
        for key, arg_name in dialect.argument_names.items()
        if address.get(key)
    }
    connect_args |= _options(connection.settings)
    setup_sql = []
    if dialect.name == "sqlite":
        setup_sql = [
            f"PRAGMA {name} = {connect_args.pop(name)}"
            for name in _SQLITE_PRAGMAS
            if name in connect_args
        ]
    retry_options = {
        name: value
        for name, value in connection.retry.asDict().items()
        if value is not None
    }
    max_connections = connection.pool.max_size or POOL_DEFAULTS["max_size"]
    endpoint = Endpoint(
        dialect,
        connect_args,
        connection.secret,
        setup_sql,
        max_connections,
        retry_options,
    )
    return (
        endpoint.in_schema(connection.schema_name) if dialect.use_schema else endpoint
    )


def _options(settings: list[Row]) -> dict[str, Any]:
    """Unflatten the settings under `/options` into a nested dictionary."""
    root: dict[str, Any] = {}
    for setting in settings:
        *parents, name = (
            part.replace("~1", "/").replace("~0", "~")
            for part in setting.path[1:-1].split("/")
        )
        if parents[:1] == ["options"] and setting.kind != "object":
            node = root
            for parent in parents[1:]:
                node = node.setdefault(parent, {})
            node[name] = (
                setting.value
                if setting.kind in ("string", "null")
                else json.loads(setting.value)
            )
    return root
