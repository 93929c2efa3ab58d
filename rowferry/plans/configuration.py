"""Jobs that resolve and validate connection settings across all deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count_if, explode

from rowferry.operators.fleet import (
    effective_settings,
    expand_config_placeholders,
    list_connections,
    find_unloadable_deployments,
)
from rowferry.operators.sizing import repartition_if_small
from rowferry.operators.lake_connections import resolve_lake_endpoints
from rowferry.operators.validation import validate_records, check_rollout_readiness
from rowferry.plans.run import JobRun, read_input
from rowferry.reporting import log
from rowferry.workspace import materialise_measured


def config_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each connection's layered settings and report the source layer of each value."""
    return effective_settings(_read_deployments(spark, data_dir))


def config_list_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each connection's target, and write the deployments that cannot be loaded to a table."""
    deployments = _read_deployments(spark, data_dir)
    JobRun(spark, data_dir).table("unloadable_deployments").replace(
        find_unloadable_deployments(deployments)
    )
    return list_connections(deployments)


def expand_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the placeholders in every configuration file, and report those that would fail in strict mode."""
    return expand_config_placeholders(_read_deployments(spark, data_dir))


def config_validate_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate every connection before a rollout, and return an exit code per deployment."""
    return check_rollout_readiness(_read_deployments(spark, data_dir))


def validate_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid settings of each registered connection, and log the number of valid records."""
    validated, metrics = materialise_measured(
        validate_records(read_input(spark, data_dir, "connection_records")),
        valid=count_if(array_size("broken") == 0),
    )
    log.info(
        "%d of %d connection record(s) are valid", metrics["valid"], metrics["rows"]
    )
    return validated.select("connection_id", explode("broken").alias("setting"))


VALIDATE_CONNECTIONS_SQL = """
WITH findings AS (
    SELECT connection_id, lower(backend) IN ('postgres', 'postgresql', 'mysql', 'mariadb') AS networked,
        networked OR lower(backend) IN ('sqlite', 'oracle', 'snowflake', 'adls', 'azure_blob') AS known,
        unnest(coalesce(extra_keys, []) || [
            CASE WHEN coalesce(trim(connection_name, ' '), '') = '' THEN 'name' END,
            CASE WHEN known IS NOT TRUE THEN 'backend' END,
            CASE WHEN port NOT BETWEEN 1 AND 65535 THEN 'port' END,
            CASE WHEN sql_guard NOT IN ('warn', 'error', 'off') THEN 'sql_guard' END,
            CASE WHEN contains(secret, ':')
                AND lower(split_part(secret, ':', 1)) NOT IN ('env', 'file', 'vault', 'keyvault', 'literal')
                THEN 'secret' END,
            CASE WHEN networked AND coalesce(host, '') = '' THEN 'host' END,
            CASE WHEN known AND lower(backend) <> 'oracle' AND coalesce(database_name, '') = '' THEN 'database' END,
            CASE WHEN lower(backend) IN ('oracle', 'snowflake') AND coalesce(user_name, '') = '' THEN 'user' END,
            CASE WHEN pool.max_size < 1 THEN 'pool.max_size' END,
            CASE WHEN coalesce(pool.min_size, 0) NOT BETWEEN 0 AND coalesce(pool.max_size, 5) THEN 'pool.min_size' END,
            CASE WHEN pool.timeout <= 0 THEN 'pool.timeout' END,
            CASE WHEN pool.recycle < 0 THEN 'pool.recycle' END,
            CASE WHEN retry.max_attempts < 1 THEN 'retry.max_attempts' END,
            CASE WHEN retry.initial_backoff <= 0 THEN 'retry.initial_backoff' END,
            CASE WHEN coalesce(retry.max_backoff, 10) < coalesce(retry.initial_backoff, 0.2)
                AND isnan(retry.initial_backoff) IS NOT TRUE THEN 'retry.max_backoff' END,
            CASE WHEN retry.multiplier < 1 THEN 'retry.multiplier' END,
            CASE WHEN retry.max_elapsed < 0 THEN 'retry.max_elapsed' END,
            CASE WHEN retry.jitter NOT IN ('full', 'none') THEN 'retry.jitter' END]) AS setting
    FROM connection_records)
SELECT DISTINCT connection_id, setting FROM findings WHERE setting IS NOT NULL"""


def _read_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_input(spark, data_dir, "deployments"), "deployment_id"
    )


def lake_connection_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake connection's endpoint and auth method, or its failure reason, without exposing secrets."""
    return resolve_lake_endpoints(
        *(
            read_input(spark, data_dir, name)
            for name in ("connection_records", "deployments")
        )
    )


LAKE_CONNECTION_ENDPOINTS_SQL = """
WITH lakes AS (
    SELECT connection_id, nullif(database_name, '') AS container,
        coalesce(nullif([o.value FOR o IN options IF o.name = 'account'][-1], ''), nullif(host, '')) AS account,
        coalesce(nullif([o.value FOR o IN options IF o.name = 'endpoint_suffix'][-1], ''),
            'core.windows.net') AS suffix,
        nullif(nullif(lower([o.value FOR o IN options IF o.name = 'auth'][-1]), ''), 'default') AS chosen,
        CASE WHEN contains(secret, ':') THEN lower(split_part(secret, ':', 1))
            WHEN secret <> '' THEN 'env' END AS scheme,
        secret[instr(secret, ':') + 1:] AS rest, env_vars, secrets
    FROM connection_records LEFT JOIN deployments USING (deployment_id) WHERE lower(backend) IN ('adls', 'azure_blob')),
resolved AS (
    SELECT *, lower(CASE scheme WHEN 'literal' THEN rest
            WHEN 'env' THEN [v.value FOR v IN env_vars IF v.name = rest AND v.value IS NOT NULL][-1]
            ELSE [v.value FOR v IN secrets IF v.name = scheme || ':' || rest AND v.value IS NOT NULL][-1] END) AS found
    FROM lakes),
judged AS (
    SELECT *, CASE WHEN container IS NULL THEN 'no_container' WHEN account IS NULL THEN 'no_account'
        WHEN scheme IS NOT NULL AND found IS NULL THEN 'unresolved_secret' ELSE 'ok' END AS verdict
    FROM resolved)
SELECT connection_id, verdict, if(verdict = 'ok', container, NULL) AS container,
    CASE WHEN verdict <> 'ok' THEN NULL WHEN account LIKE 'http%' THEN account
        ELSE 'https://' || account || '.blob.' || suffix END AS endpoint,
    CASE WHEN verdict <> 'ok' THEN NULL WHEN coalesce(found, '') = '' THEN 'default' WHEN chosen IS NOT NULL THEN chosen
        WHEN regexp_matches(found, 'accountkey=|defaultendpointsprotocol=') THEN 'connection_string'
        WHEN regexp_matches(found, '^[?]|sig=') THEN 'sas' ELSE 'key' END AS auth
FROM judged"""
