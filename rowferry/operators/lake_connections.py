"""Resolve endpoints and authentication methods for object store connections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    instr,
    lit,
    lower,
    nullif,
    substr,
    substring_index,
    when,
)

from rowferry.functions.collections import (
    first_matching_name,
    pairs_to_map,
    get_last_value,
)
from rowferry.functions.connection_rules import normalize_backend
from rowferry.operators.skew import skew_safe_join

DEFAULT_ENDPOINT_SUFFIX = "core.windows.net"


def auth_method(secret: Column, configured_method: Column) -> Column:
    """Return 'default' if there is no secret, else the configured method or one inferred from the secret's format."""
    value = lower(secret)
    inferred_method = (
        when(
            value.contains("accountkey=") | value.contains("defaultendpointsprotocol="),
            "connection_string",
        )
        .when(value.startswith("?") | value.contains("sig="), "sas")
        .otherwise("key")
    )
    return when(
        secret != "",
        coalesce(nullif(lower(configured_method), lit("default")), inferred_method),
    ).otherwise("default")


def resolve_lake_endpoints(connections: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return a `verdict` per lake connection, plus its `container`, `endpoint` and `auth` method when 'ok'.

    Secrets are resolved from the connection's deployment. Their values determine `auth` and are never returned or
    stored.
    """

    def empty_to_null(text: Column) -> Column:
        return nullif(text, lit(""))

    def get_option(name: str) -> Column:
        return empty_to_null(get_last_value(col("options"), name))

    raw_secret_ref = empty_to_null(col("secret"))
    secret_ref = when(raw_secret_ref.contains(":"), raw_secret_ref).otherwise(
        concat(lit("env:"), raw_secret_ref)
    )
    lake_connections = connections.filter(
        normalize_backend(col("backend")) == "adls"
    ).select(
        "connection_id",
        "deployment_id",
        empty_to_null(col("database_name")).alias("container"),
        coalesce(get_option("account"), empty_to_null(col("host"))).alias("account"),
        coalesce(get_option("endpoint_suffix"), lit(DEFAULT_ENDPOINT_SUFFIX)).alias(
            "suffix"
        ),
        get_option("auth").alias("chosen"),
        lower(substring_index(secret_ref, ":", 1)).alias("scheme"),
        substr(secret_ref, instr(secret_ref, ":") + 1).alias("name"),
    )
    scheme = col("scheme")
    name = col("name")
    account = col("account")
    secret = (
        when(scheme == "literal", name)
        .when(scheme == "env", pairs_to_map(col("env_vars"))[name])
        .otherwise(pairs_to_map(col("secrets"))[concat(scheme, lit(":"), name)])
    )
    validation_error = first_matching_name(
        {
            "no_container": col("container").isNull(),
            "no_account": account.isNull(),
            "unresolved_secret": scheme.isNotNull() & col("value").isNull(),
        }
    )
    endpoint = when(account.startswith("http"), account).otherwise(
        format_string("https://%s.blob.%s", account, "suffix")
    )
    output_columns = {
        "container": col("container"),
        "endpoint": endpoint,
        "auth": auth_method(col("value"), col("chosen")),
    }
    joined = skew_safe_join(
        lake_connections,
        deployments.select("deployment_id", "env_vars", "secrets"),
        ["deployment_id"],
        "connection_id",
    )
    return joined.withColumn("value", secret).select(
        "connection_id",
        coalesce(validation_error, lit("ok")).alias("verdict"),
        *(
            when(validation_error.isNull(), value).alias(column)
            for column, value in output_columns.items()
        ),
    )
