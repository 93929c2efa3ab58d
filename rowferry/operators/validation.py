"""Validation of connections registered as records or resolved from configuration files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
)

from rowferry.errors import EXIT_MISCONFIGURED, EXIT_OK
from rowferry.functions.collections import first_matching_name, matching_names
from rowferry.functions.connection_rules import (
    POOL_DEFAULTS,
    REQUIRED_SETTINGS,
    RETRY_DEFAULTS,
    find_invalid_settings,
    normalize_backend,
)
from rowferry.operators.fleet import (
    PLAIN_PATHS,
    TARGET_COLUMNS,
    expand_file_values,
    resolve_connections,
    with_templates,
)

# Accepted boolean strings in configuration values.
_TRUE_VALUES = ("1", "true", "yes", "on", "y", "t")
_FALSE_VALUES = ("0", "false", "no", "off", "n", "f")

_SECTION_DEFAULTS = {"pool": POOL_DEFAULTS, "retry": RETRY_DEFAULTS}
_SETTING_TYPES = {
    f"/{section}/{name}/": type(default)
    for section, fields in _SECTION_DEFAULTS.items()
    for name, default in fields.items()
}
_SETTING_TYPES["/port/"] = int
# Descriptive keys that are allowed on a connection but do not configure it.
_LABEL_PATHS = ("/name/", "/profile/")


def validate_records(records: DataFrame) -> DataFrame:
    """Return each record's `connection_id` and `broken`, an array of its invalid settings (empty if valid)."""
    return records.select("connection_id", find_invalid_settings().alias("broken"))


def validate_deployments(
    deployments: DataFrame, required: Mapping[str, tuple[str, ...]] = REQUIRED_SETTINGS
) -> DataFrame:
    """Resolve each connection's layers and placeholders into a typed record, listing invalid settings in `broken`.

    Returns the same rows as `resolve_connections`. Unknown keys, values of the wrong type, an OPTIONS variable that
    is not a JSON object and a lake connection without an account are also reported as invalid.
    """
    resolved = resolve_connections(
        with_templates(deployments).drop("variables", "templates")
    )
    expanded = resolved.withColumn(
        "settings",
        expand_file_values(col("settings"), col("variables"), col("secrets")),
    )
    values = col("_values")

    def cast_setting(path: str) -> Column:
        return _convert(values[path], _SETTING_TYPES.get(path, str))

    record = {
        name: cast_setting(f"/{setting}/") for setting, name in TARGET_COLUMNS.items()
    }
    record |= {name: cast_setting(f"/{name}/") for name in ("port", "sql_guard")}
    for section, fields in _SECTION_DEFAULTS.items():
        record[section] = struct(
            *(cast_setting(f"/{section}/{name}/").alias(name) for name in fields)
        )
    has_no_account = concat_ws("", values["/host/"], values["/options/account/"]) == ""
    is_lake = normalize_backend(values["/backend/"]) == "adls"
    error_conditions = {
        "options": col("has_malformed_options"),
        "account": is_lake & has_no_account,
    }
    malformed = transform(
        F.filter("settings", lambda setting: ~_is_well_formed(setting)), _dotted_name
    )
    record["extra_keys"] = concat(malformed, matching_names(error_conditions))
    return (
        expanded.withColumn(
            "_values", map_from_arrays("settings.path", "settings.value")
        )
        .withColumns(record)
        .withColumn(
            "broken",
            when(col("connection_name").isNotNull(), find_invalid_settings(required)),
        )
        .drop("_values")
    )


def check_rollout_readiness(
    deployments: DataFrame,
    strict: bool = True,
    required: Mapping[str, tuple[str, ...]] = REQUIRED_SETTINGS,
) -> DataFrame:
    """Return a `verdict` and an `exit_code` per deployment: 0 if it is ready to roll out, 2 if it is misconfigured.

    `problems` lists the invalid settings by connection. In `strict` mode, a file with any unresolvable placeholder
    is rejected; otherwise the placeholder is left unexpanded and validated as literal text.
    """
    name = col("connection_name")
    invalid_settings = col("broken")
    error_message = when(
        array_size(invalid_settings) > 0,
        concat(name, lit(": "), array_join(sort_array(invalid_settings), ", ")),
    )
    # Each group holds one file's connections, so the collected error messages are bounded by that file's size.
    summary = (
        validate_deployments(deployments, required)
        .groupBy("deployment_id", "profile", "problem", "unresolvable")
        .agg(
            count(name).alias("connections"),
            count_if(array_size(invalid_settings) == 0).alias("valid_connections"),
            array_join(sort_array(collect_list(error_message)), "; ").alias("problems"),
        )
    )
    failure_reason = first_matching_name(
        {
            "unresolved_placeholders": lit(strict) & (col("unresolvable") > 0),
            "no_connections": col("connections") == 0,
            "invalid_connections": col("valid_connections") < col("connections"),
        }
    )
    status = coalesce("problem", failure_reason, lit("ok"))
    return summary.select(
        "deployment_id",
        "profile",
        "connections",
        "valid_connections",
        coalesce("unresolvable", lit(0)).alias("unresolved_placeholders"),
        "problems",
        status.alias("verdict"),
        when(status == "ok", EXIT_OK).otherwise(EXIT_MISCONFIGURED).alias("exit_code"),
    )


def _convert(text: Column, target_type: type) -> Column:
    """Cast a string column to `target_type`, returning null for invalid values."""
    if target_type is bool:
        normalized = lower(trim(text))
        return when(normalized.isin(*_TRUE_VALUES), True).when(
            normalized.isin(*_FALSE_VALUES), False
        )
    if target_type is int:
        return regexp_replace(text, r"\.0*\z", "").try_cast("int")
    return text.try_cast("double") if target_type is float else text


def _is_well_formed(setting: Column) -> Column:
    path = setting["path"]
    kind = setting["kind"]
    value = setting["value"]
    is_valid = (
        when(
            path.isin("/options/", *(f"/{section}/" for section in _SECTION_DEFAULTS)),
            kind.isin("object", "null"),
        )
        .when(path.startswith("/options/") | path.isin(*_LABEL_PATHS), True)
        .when(~path.isin(*PLAIN_PATHS) | kind.isin("object", "array"), False)
        .when((path == "/port/") & (coalesce(value, lit("")) == ""), True)
        .when(kind == "null", path.isin([f"/{name}/" for name in TARGET_COLUMNS]))
    )
    for target_type in (int, float, bool):
        paths = [
            setting_path
            for setting_path, declared_type in _SETTING_TYPES.items()
            if declared_type is target_type
        ]
        is_valid = is_valid.when(
            path.isin(paths), _convert(value, target_type).isNotNull()
        )
    return is_valid.otherwise(True)


def _dotted_name(setting: Column) -> Column:
    key = regexp_extract(
        setting["path"], rf"\A/((?:{'|'.join(_SECTION_DEFAULTS)})/[^/]*(?=/)|[^/]*)", 1
    )
    return translate(key, "/", ".")
