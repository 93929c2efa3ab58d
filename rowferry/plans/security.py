"""Statement and error log audits, and secret redaction for shared output."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.audit import audit_statements, parse_bound_parameters
from rowferry.operators.secrets import (
    redact_settings,
    redact_log,
    find_secret_consumers,
    statement_snippets,
)
from rowferry.plans.run import read_input, read_inputs

_KNOWN_SECRETS = """
listed AS (SELECT deployment_id, unnest(secrets) AS pair, generate_subscripts(secrets, 1) AS place FROM deployments),
latest AS (
    SELECT DISTINCT deployment_id, arg_max(pair.value, place) AS secret
    FROM listed WHERE pair.name IS NOT NULL AND pair.value IS NOT NULL GROUP BY deployment_id, pair.name),
known AS (
    SELECT connection_id, list(latest.secret ORDER BY length(latest.secret) DESC, latest.secret) AS secrets
    FROM latest JOIN connection_records USING (deployment_id) WHERE latest.secret <> '' GROUP BY 1)"""
_MASKED = "list_reduce(list_prepend({}, coalesce(secrets, [])), lambda text, hidden: replace(text, hidden, '***'))"
_SPACE = r"[\t-\r\x85\pZ]"


def sql_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logged SQL that was built by string formatting, and what each connection's guard does about it."""
    return audit_statements(
        *read_inputs(spark, data_dir, "statement_log", "connection_records")
    )


SQL_GUARD_AUDIT_SQL = rf"""
SELECT DISTINCT statement_id, coalesce(sql_guard, 'warn') AS guard_mode,
    CASE WHEN guard_mode = 'off' OR len(params) > 0 THEN NULL
        WHEN lower(regexp_split_to_array(regexp_replace(sql_text, '^{_SPACE}+', ''), '{_SPACE}')[1]) IN ('create',
            'alter', 'drop', 'truncate', 'pragma', 'begin', 'commit', 'rollback', 'grant', 'revoke', 'attach', 'detach',
            'vacuum', 'analyze', 'set') THEN NULL
        WHEN regexp_matches(sql_text, '[{{][\pL\pN_]*[}}]') THEN 'placeholder'
        WHEN regexp_matches(sql_text, '(?i)([=<>]|(^|[^\pL\pN_])(i?like|in)){_SPACE}*\(?{_SPACE}*''[^'']*''')
        THEN 'literal' END AS reason,
    CASE WHEN reason IS NULL THEN 'run' WHEN guard_mode = 'error' THEN 'block' ELSE 'warn' END AS action
FROM statement_log LEFT JOIN connection_records USING (connection_id)"""


def parse_typed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged parameter literals into typed values and flag invalid ones."""
    return parse_bound_parameters(read_input(spark, data_dir, "statement_log"))


PARSE_TYPED_PARAMS_SQL = r"""
WITH literals AS (
    SELECT DISTINCT statement_id, generate_subscripts(params, 1)::INTEGER AS position, unnest(params) AS text
    FROM statement_log)
SELECT statement_id, position,
    CASE WHEN text IS NULL OR text = 'null' THEN 'null'
        WHEN regexp_full_match(text, 'int: *[+-]?[0-9]+ *') AND try_cast(text[5:] AS BIGINT) IS NOT NULL THEN 'int'
        WHEN regexp_full_match(text, 'float: *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'float'
        WHEN regexp_matches(text, '^(int|float):') THEN 'invalid'
        WHEN starts_with(text, 'bool:') THEN 'bool' ELSE 'str' END AS value_type,
    CASE WHEN value_type = 'int' THEN try_cast(text[5:] AS BIGINT) END AS int_value,
    CASE WHEN value_type = 'float' THEN try_cast(text[7:] AS DOUBLE) END AS float_value,
    CASE WHEN value_type = 'bool' THEN lower(trim(text[6:], ' ')) IN ('1', 'true', 'yes', 'on') END AS bool_value,
    CASE WHEN value_type = 'str' THEN regexp_replace(text, '^str:', '') END AS str_value
FROM literals"""


def sql_log_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate logged SQL to redacted single-line snippets and flag statements that contained a secret."""
    return statement_snippets(
        *read_inputs(
            spark, data_dir, "statement_log", "connection_records", "deployments"
        )
    )


SQL_LOG_SNIPPETS_SQL = f"""
WITH {_KNOWN_SECRETS},
flattened AS (SELECT DISTINCT *, trim(regexp_replace(sql_text, '{_SPACE}+', ' ', 'g'), ' ') AS flat FROM statement_log)
SELECT statement_id, {_MASKED.format("if(length(flat) > 160, flat[:157] || '...', flat)")} AS snippet,
    coalesce(len([hidden FOR hidden IN secrets IF contains(sql_text, hidden)]) > 0, false) AS had_secret
FROM flattened LEFT JOIN known USING (connection_id)"""


def redact_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each deployment's secret values from its error messages before the log is shared."""
    errors, connections, deployments = read_inputs(
        spark, data_dir, "driver_errors", "connection_records", "deployments"
    )
    return redact_log(errors, "error_id", "message", connections, deployments)


REDACT_ERROR_MESSAGES_SQL = f"""
WITH {_KNOWN_SECRETS}
SELECT DISTINCT error_id, masked AS message, masked IS DISTINCT FROM message AS redacted
FROM (SELECT *, {_MASKED.format("message")} AS masked FROM driver_errors LEFT JOIN known USING (connection_id))"""


def redact_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render connection records for display, redacting inline secrets, sensitive options and known secret values."""
    return redact_settings(
        *read_inputs(spark, data_dir, "connection_records", "deployments")
    )


REDACT_CONNECTIONS_SQL = f"""
WITH {_KNOWN_SECRETS},
entries AS (
    SELECT connection_id, 0 AS position, {{name: 'secret', value: secret}} AS pair FROM connection_records
    UNION ALL SELECT connection_id, generate_subscripts(options, 1)::INTEGER, unnest(options) FROM connection_records)
SELECT connection_id, position, pair.name AS name,
    CASE WHEN position = 0 AND starts_with(lower(pair.value), 'literal:') THEN 'literal:***'
        WHEN position > 0 AND regexp_matches(lower(pair.name), 'password|secret|token|key') THEN '***'
        ELSE {_MASKED.format("pair.value")} END AS shown
FROM entries LEFT JOIN known USING (connection_id)"""


def secret_rotation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumers of each secret reference so that none are missed during rotation."""
    return find_secret_consumers(
        *read_inputs(spark, data_dir, "connection_records", "statement_log")
    )


SECRET_ROTATION_IMPACT_SQL = """
SELECT if(starts_with(lower(secret), 'literal:'), 'literal:***', secret) AS reference,
    count(DISTINCT connection_id) AS connections, count(DISTINCT deployment_id) AS deployments,
    count(DISTINCT statement_id) AS statements, max(started_at) AS last_used_at,
    count(*) FILTER (statement_id IS NULL) AS idle_connections
FROM connection_records LEFT JOIN statement_log USING (connection_id) WHERE secret <> '' GROUP BY 1"""
