"""Resolve the layered configuration of a fleet of deployments.

A deployment has a `deployment_id`, a selected `profile`, a `config_json` file, `overrides_json` supplied in code,
and `env_vars` and `secrets` as lists of pairs. A connection depends only on its deployment's row, so resolution
needs no joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    expr,
    inline_outer,
    length,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    nullif,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    transform_keys,
    upper,
    when,
)

from rowferry.functions.collections import (
    PAIRS_SCHEMA,
    first_matching_name,
    pairs_to_map,
)
from rowferry.functions.connection_rules import POOL_DEFAULTS, RETRY_DEFAULTS
from rowferry.functions.masking import mask_inline_secret
from rowferry.functions.placeholders import (
    count_unresolved,
    expand_placeholders,
    extract_references,
)
from rowferry.functions.settings import (
    json_pointer,
    merge_settings,
    parse_config_file,
    parse_named_settings,
    parse_settings,
    strings_containing,
    text_setting,
)

DEPLOYMENT_COLUMNS = f"""deployment_id bigint, profile string, config_json string, overrides_json string,
    env_vars {PAIRS_SCHEMA}, secrets {PAIRS_SCHEMA}"""
VARIABLE_PREFIX = "DB_"
TOP_LEVEL_SETTINGS = (
    "backend",
    "host",
    "port",
    "database",
    "schema",
    "user",
    "secret",
    "sql_guard",
)
PLAIN_PATHS = (
    *(f"/{name}/" for name in TOP_LEVEL_SETTINGS),
    *(f"/pool/{name}/" for name in POOL_DEFAULTS),
    *(f"/retry/{name}/" for name in RETRY_DEFAULTS),
)
# Maps the settings that identify a connection's target to their output column names.
TARGET_COLUMNS = {
    "backend": "backend",
    "host": "host",
    "database": "database_name",
    "schema": "schema_name",
    "user": "user_name",
    "secret": "secret",
}


def parse_config_files(deployments: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add the parsed config as `file` and any load error as `problem`, and set `profile` to the active profile.

    `extra_columns` are evaluated in the same Python UDF round trip as the config file.
    """
    profile = col("profile")
    profiles = col("file.profiles")
    active_profile = coalesce(
        nullif(profile, lit("")), nullif(col("file.default_profile"), lit(""))
    )
    load_error = first_matching_name(
        {
            "not_a_json_object": col("file").isNull(),
            "undefined_profile": (size(profiles) > 0)
            & ~array_contains(map_keys(profiles), profile),
        }
    )
    parsed = deployments.withColumns(
        {"file": parse_config_file(col("config_json")), **extra_columns}
    )
    return parsed.withColumn("profile", active_profile).withColumn(
        "problem", load_error
    )


def find_unloadable_deployments(deployments: DataFrame) -> DataFrame:
    """Return the deployments whose config file cannot be loaded, with the reason in `problem`."""
    return (
        parse_config_files(deployments)
        .filter(col("problem").isNotNull())
        .select("deployment_id", "profile", "problem")
    )


def resolve_connections(deployments: DataFrame, with_code: bool = True) -> DataFrame:
    """Return one row per connection with its merged `settings`, each tagged with its source `layer`.

    Layers merge as ((defaults + profile defaults) + (shared entry + profile entry)) + environment + code. The
    grouping matters: a null in the shared entry does not mask defaults if the profile entry overrides it. A
    deployment with no connections, or with a `problem`, yields one row with a null `connection_name`.
    """
    config = col("file")
    active_profile = col("file.profiles")[col("profile")]
    entries = map_zip_with(
        config["connections"],
        coalesce(active_profile["connections"], create_map()),
        lambda _, shared_entry, profile_entry: merge_settings(
            shared_entry, profile_entry
        ),
    )
    option_vars = map_filter("variables", lambda name, _: name.endswith("_OPTIONS"))
    extra_columns = {
        "_options": parse_settings(
            map_values(option_vars), "environment", under="/options/"
        )
    }
    if with_code:
        extra_columns["_overrides"] = parse_named_settings(
            col("overrides_json"), "code"
        )
    parsed = parse_config_files(
        deployments.withColumn("variables", pairs_to_map(col("env_vars"))),
        **extra_columns,
    ).withColumns(
        {
            "_defaults": merge_settings(config["defaults"], active_profile["defaults"]),
            "_entries": when(col("problem").isNull(), entries),
            "_options": map_from_arrays(map_keys(option_vars), "_options"),
        }
    )
    settings = merge_settings(
        merge_settings(col("_defaults"), col("_entry")), _environment_layer()
    )
    loadable_entries = explode_outer("_entries").alias("connection_name", "_entry")
    if with_code:
        connections = parsed.select("*", loadable_entries).withColumn(
            "_code", _code_layer()
        )
        settings = merge_settings(settings, col("_code"))
    else:
        connections = parsed.select("*", loadable_entries)
    return _with_connection_env_vars(connections).select(
        *deployments.columns,
        "problem",
        "variables",
        "connection_name",
        when(col("connection_name").isNotNull(), settings).alias("settings"),
        (col("_fields")["OPTIONS"].isNotNull() & col("_options").isNull()).alias(
            "has_malformed_options"
        ),
    )


def effective_settings(deployments: DataFrame) -> DataFrame:
    """Return one row per connection and resolved `setting` (a JSON Pointer), with its `value` and source `layer`."""
    settings = resolve_connections(deployments).select(
        "deployment_id", "connection_name", inline_outer("settings")
    )
    return settings.filter(col("kind") != "object").select(
        "deployment_id",
        "connection_name",
        json_pointer(col("path")).alias("setting"),
        "value",
        "layer",
    )


def expand_file_values(
    settings: Column, variables: Column, secrets: Column | None = None
) -> Column:
    """Expand placeholders in the settings that came from the config file."""

    def expand_setting(setting: Column) -> Column:
        is_file_string = (setting["kind"] == "string") & ~setting["layer"].isin(
            "environment", "code"
        )
        value = setting["value"]
        return setting.withField(
            "value",
            when(
                is_file_string, expand_placeholders(value, variables, secrets)
            ).otherwise(value),
        )

    return transform(settings, expand_setting)


def list_connections(deployments: DataFrame) -> DataFrame:
    """List connection targets from the file and environment. Secrets stay unresolved; inline secrets are masked."""
    path_to_column = {f"/{setting}/": name for setting, name in TARGET_COLUMNS.items()}
    target_settings = F.filter(
        "settings",
        lambda setting: (setting["kind"] == "string")
        & setting["path"].isin(*path_to_column),
    )
    resolved = resolve_connections(deployments, with_code=False).filter(
        col("connection_name").isNotNull()
    )
    expanded = resolved.withColumn(
        "settings", expand_file_values(target_settings, col("variables"))
    )
    values = map_from_arrays("settings.path", "settings.value")
    output_columns = [
        coalesce(values[path], lit("")).alias(name)
        for path, name in path_to_column.items()
    ]
    targets = expanded.select("deployment_id", "connection_name", *output_columns)
    return targets.withColumn("secret", mask_inline_secret(col("secret")))


def with_templates(deployments: DataFrame) -> DataFrame:
    """Add `templates` (config strings that may contain placeholders) and the `unresolvable` placeholder count.

    Also sets `variables` and `secrets` to the lookup maps used to resolve placeholders.
    """
    variables = col("variables")
    secrets = col("secrets")
    prepared = deployments.withColumn(
        "templates", strings_containing(col("config_json"), "${")
    ).withColumns(
        {"variables": pairs_to_map(col("env_vars")), "secrets": pairs_to_map(secrets)}
    )
    unresolved_count = aggregate(
        "templates",
        lit(0),
        lambda acc, template: acc
        + count_unresolved(template["value"], variables, secrets),
    )
    return prepared.withColumn("unresolvable", unresolved_count)


def expand_config_placeholders(deployments: DataFrame) -> DataFrame:
    """Return one row per config string containing placeholders, across all profiles, with its expanded value.

    `strict_ok` is true if the entire deployment has no `unresolved` placeholders.
    """
    template = col("value")
    variables = col("variables")
    secrets = col("secrets")
    templates = with_templates(deployments).select("*", inline_outer("templates"))
    return templates.select(
        "deployment_id",
        json_pointer(col("path")).alias("location"),
        expand_placeholders(template, variables, secrets).alias("expanded"),
        array_size(extract_references(template)).alias("placeholders"),
        count_unresolved(template, variables, secrets).alias("unresolved"),
        (col("unresolvable") == 0).alias("strict_ok"),
    ).filter(col("placeholders") > 0)


def _with_connection_env_vars(connections: DataFrame) -> DataFrame:
    """Add `_fields` (`DB_<connection>_<field>` variables keyed by field) and the connection's parsed `_options`."""
    normalized_name = upper(
        btrim(regexp_replace("connection_name", "[^A-Za-z0-9]+", "_"), lit("_"))
    )
    prefix = col("_prefix")
    connection_vars = map_filter("variables", lambda name, _: name.startswith(prefix))
    return (
        connections.withColumn(
            "_prefix", concat(lit(VARIABLE_PREFIX), normalized_name, lit("_"))
        )
        .withColumn(
            "_fields",
            transform_keys(
                connection_vars, lambda name, _: substr(name, length(prefix) + 1)
            ),
        )
        .withColumn("_options", col("_options")[concat(prefix, lit("OPTIONS"))])
    )


def _code_layer() -> Column:
    """Return the connection's code overrides, dropping top-level nulls because they mean "do not override"."""
    overrides = col("_overrides")[col("connection_name")]
    return F.filter(
        overrides,
        lambda setting: (setting["kind"] != "null") | setting["path"].like("/%/%/"),
    )


def _environment_layer() -> Column:
    fields = col("_fields")
    sql_map_entries = (
        f"'{path.strip('/').replace('/', '_').upper()}', '{path}'"
        for path in PLAIN_PATHS
    )
    field_to_path = expr(f"map({', '.join(sql_map_entries)})")

    def to_path_value_pair(entry: Column) -> Column:
        field = entry["key"]
        option = lower(substr(field, lit(len("OPTION_") + 1)))
        escaped = replace(replace(option, lit("~"), lit("~0")), lit("/"), lit("~1"))
        path = (
            when(
                field.rlike("(?s)^OPTION_."),
                concat(lit("/options/"), escaped, lit("/")),
            )
            .when((field == "PASSWORD") & fields["SECRET"].isNull(), "/secret/")
            .otherwise(field_to_path[field])
        )
        # Store a reference to the environment variable rather than the password itself.
        value = when(
            field == "PASSWORD", concat(lit("env:"), "_prefix", field)
        ).otherwise(entry["value"])
        return struct(path.alias("name"), value.alias("value"))

    entries = map_entries(
        pairs_to_map(transform(map_entries(fields), to_path_value_pair))
    )
    scalar_settings = transform(
        entries, lambda entry: text_setting(entry["key"], entry["value"], "environment")
    )
    return merge_settings(col("_options"), scalar_settings)
