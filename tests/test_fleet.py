"""Test layered configuration against a reference implementation that merges nested dictionaries per deployment.

All hosts and credentials are made up for the tests.
"""

import json
import re
from dataclasses import dataclass
from functools import reduce

import pytest

from rowferry.errors import UsageError
from rowferry.operators.fleet import (
    DEPLOYMENT_COLUMNS,
    PLAIN_PATHS,
    effective_settings,
    expand_config_placeholders,
    find_unloadable_deployments,
)
from rowferry.operators.validation import check_rollout_readiness
from rowferry.plans import configuration
from rowferry.plans.run import read_input
from rowferry.sources.connections import Connections
from tests.support import assert_same_rows, table_rows

PLACEHOLDER_PATTERN = re.compile(r"\$\{(env|file|vault|keyvault):([^}]*)\}")


@dataclass
class NumberLiteral:
    spelling: str


def parse(text):
    try:
        return json.loads(
            text or "",
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=int,
        )
    except ValueError:
        return None


def block(value, *path):
    value = value if isinstance(value, dict) else {}
    return block(value.get(path[0]), *path[1:]) if path else value


def as_dict(pairs):
    result = {}
    for pair in pairs or []:
        if pair and None not in pair.values():
            result.pop(pair["name"], None)
            result[pair["name"]] = pair["value"]
    return result


def tag_with_layer(value, layer):
    if isinstance(value, dict):
        return {key: tag_with_layer(child, layer) for key, child in value.items()}
    return value, layer


def merged(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left | {
            key: merged(left.get(key), child) for key, child in right.items()
        }
    return right


def flatten_leaves(value, pointer=""):
    if not isinstance(value, dict | list):
        return [(pointer, value)]
    children = value.items() if isinstance(value, dict) else enumerate(value)
    escaped_items = (
        (str(key).replace("~", "~0").replace("/", "~1"), child)
        for key, child in children
    )
    return [
        leaf
        for segment, child in escaped_items
        for leaf in flatten_leaves(child, f"{pointer}/{segment}")
    ]


def shown(value):
    if isinstance(value, str | None):
        return value
    text = json.dumps(
        value,
        separators=(",", ":"),
        ensure_ascii=False,
        default=lambda number: f"<{number.spelling}>",
    )
    return re.sub('"<(.*?)>"', r"\1", text)


def build_environment_layer(connection_name, env_vars):
    prefix = f"DB_{'_'.join(re.findall('[A-Za-z0-9]+', connection_name)).upper()}_"
    overrides = {
        name.removeprefix(prefix): value
        for name, value in env_vars.items()
        if name.startswith(prefix)
    }
    parts = [{"secret": f"env:{prefix}PASSWORD"}] if "PASSWORD" in overrides else []
    if isinstance(options := parse(overrides.get("OPTIONS")), dict):
        parts.append({"options": options})
    parts += [
        {"options": {key[7:].lower(): value}}
        for key, value in overrides.items()
        if re.match("OPTION_.", key)
    ]
    for segments in (path.strip("/").split("/") for path in PLAIN_PATHS):
        if (key := "_".join(segments).upper()) in overrides:
            parts.append(
                reduce(
                    lambda acc, segment: {segment: acc},
                    reversed(segments),
                    overrides[key],
                )
            )
    return reduce(merged, parts, {})


def get_active_profile(deployment):
    """Return the active profile's config section, or None if the deployment cannot be loaded."""
    config = parse(deployment["config_json"])
    if not isinstance(config, dict):
        return None
    name = deployment["profile"] or config.get("default_profile")
    profiles = block(config, "profiles")
    if not name or not isinstance(name, str):
        return {}
    return None if profiles and name not in profiles else block(profiles, name)


def connections(data_dir, with_code):
    for deployment in table_rows(data_dir, "deployments"):
        if (profile := get_active_profile(deployment)) is None:
            continue
        config, overrides = parse(deployment["config_json"]), (
            parse(deployment["overrides_json"]) if with_code else {}
        )
        defaults = merged(
            tag_with_layer(block(config, "defaults"), "defaults"),
            tag_with_layer(block(profile, "defaults"), "profile_defaults"),
        )
        for name in block(config, "connections") | block(profile, "connections"):
            connection_layer = merged(
                tag_with_layer(block(config, "connections", name), "shared"),
                tag_with_layer(block(profile, "connections", name), "profile"),
            )
            env_layer = tag_with_layer(
                build_environment_layer(name, as_dict(deployment["env_vars"])),
                "environment",
            )
            code_layer = tag_with_layer(
                {
                    key: value
                    for key, value in block(overrides, name).items()
                    if value is not None
                },
                "code",
            )
            yield deployment, name, reduce(
                merged, [defaults, connection_layer, env_layer, code_layer]
            )


def expanded(text, env_vars, secrets):
    """Return the expanded text and a flag for each placeholder indicating whether it resolved."""
    resolved = []

    def resolve_placeholder(match):
        name, has_fallback, fallback = match[2].partition(":-")
        env_value = env_vars.get(name.strip(), fallback if has_fallback else None)
        replacement = env_value if match[1] == "env" else secrets.get(match[0][2:-1])
        resolved.append(replacement is not None)
        return match[0] if replacement is None else replacement

    return PLACEHOLDER_PATTERN.sub(resolve_placeholder, text), resolved


def test_config_layers_merge_in_precedence_order(spark, data_dir):
    expected = [
        (deployment["deployment_id"], name, pointer, shown(value), layer)
        for deployment, name, settings in connections(data_dir, with_code=True)
        for pointer, (value, layer) in flatten_leaves(settings)
    ]
    assert_same_rows(configuration.config_overlay(spark, data_dir), expected)


def test_listing_expands_env_vars_and_redacts_inline_secrets(spark, data_dir):
    def format_setting(deployment, setting):
        if not isinstance(setting, tuple) or not isinstance(setting[0], str):
            return ""
        return (
            setting[0]
            if setting[1] == "environment"
            else expanded(setting[0], as_dict(deployment["env_vars"]), {})[0]
        )

    expected = []
    for deployment, name, settings in connections(data_dir, with_code=False):
        *connection_fields, secret = (
            format_setting(deployment, settings.get(key))
            for key in ("backend", "host", "database", "schema", "user", "secret")
        )
        expected.append(
            (
                deployment["deployment_id"],
                name,
                *connection_fields,
                "literal:***" if secret.lower().startswith("literal:") else secret,
            )
        )
    assert_same_rows(configuration.config_list_connections(spark, data_dir), expected)


def test_unloadable_deployments_are_listed(spark, data_dir):
    expected = [
        (row["deployment_id"],)
        for row in table_rows(data_dir, "deployments")
        if get_active_profile(row) is None
    ]
    assert_same_rows(
        find_unloadable_deployments(read_input(spark, data_dir, "deployments")).select(
            "deployment_id"
        ),
        expected,
    )


def test_placeholders_expand_once_at_any_depth(spark, data_dir):
    expected = []
    for deployment in table_rows(data_dir, "deployments"):
        env_vars, secrets = as_dict(deployment["env_vars"]), as_dict(
            deployment["secrets"]
        )
        strings = [
            leaf
            for leaf in flatten_leaves(block(parse(deployment["config_json"])))
            if isinstance(leaf[1], str)
        ]
        results = [
            (pointer, *expanded(text, env_vars, secrets)) for pointer, text in strings
        ]
        strict_ok = all(all(resolved) for _, _, resolved in results)
        expected += [
            (
                deployment["deployment_id"],
                pointer,
                text,
                len(resolved),
                resolved.count(False),
                strict_ok,
            )
            for pointer, text, resolved in results
            if resolved
        ]
    assert_same_rows(configuration.expand_placeholders(spark, data_dir), expected)


def test_validation_covers_every_deployment_and_connection(spark, data_dir):
    results = {
        row.deployment_id: row
        for row in configuration.config_validate_deployments(spark, data_dir).collect()
    }
    deployments = table_rows(data_dir, "deployments")
    assert sorted(results) == sorted(row["deployment_id"] for row in deployments)
    assert sum(result.connections for result in results.values()) == len(
        list(connections(data_dir, with_code=True))
    )
    assert all(
        results[row["deployment_id"]].exit_code == 2
        for row in deployments
        if get_active_profile(row) is None
    )


VALID_CONNECTION = {
    "backend": "postgresql",
    "host": "${env:HOST}",
    "database": "shop",
    "port": "${env:PORT:-5432}",
}
VALIDATION_CASES = [
    ({}, "ok", ""),
    (
        {
            "pool": None,
            "options": {"a": [1]},
            "schema": None,
            "retry": {"multiplier": "1.5"},
        },
        "ok",
        "",
    ),
    ({"pool": {"pre_ping": "No", "max_size": 7.0}, "port": ""}, "ok", ""),
    (
        {"password": "made-up", "server": {"a": 1}},
        "invalid_connections",
        "main: password, server",
    ),
    ({"port": "eighty", "host": ["a"]}, "invalid_connections", "main: host, port"),
    (
        {"port": 70000, "sql_guard": None},
        "invalid_connections",
        "main: port, sql_guard",
    ),
    ({"pool": 5, "options": "x"}, "invalid_connections", "main: options, pool"),
    (
        {"pool": {"size": 1, "timeout": None}},
        "invalid_connections",
        "main: pool.size, pool.timeout",
    ),
    (
        {"pool": {"min_size": 9, "pre_ping": "maybe"}},
        "invalid_connections",
        "main: pool.min_size, pool.pre_ping",
    ),
    (
        {"backend": "db2", "secret": "ssm:x"},
        "invalid_connections",
        "main: backend, secret",
    ),
    ({"backend": "adls", "host": None}, "invalid_connections", "main: account"),
    ({"host": None}, "invalid_connections", "main: host"),
    ({"user": "${vault:absent}"}, "unresolved_placeholders", ""),
]


@pytest.fixture
def gate_cases(spark):
    configs = [
        json.dumps({"connections": {"main": VALID_CONNECTION | overrides}})
        for overrides, _, _ in VALIDATION_CASES
    ]
    configs += ["{}", "[]", '{"default_profile": "gone", "profiles": {"dev": {}}}']
    rows = [
        (index, None, config, None, [("HOST", "db.invalid")], None)
        for index, config in enumerate(configs)
    ]
    return spark.createDataFrame(rows, DEPLOYMENT_COLUMNS)


def test_validation_reports_every_invalid_setting(gate_cases):
    expected = [case[1:] for case in VALIDATION_CASES] + [
        ("no_connections", ""),
        ("not_a_json_object", ""),
        ("undefined_profile", ""),
    ]
    results = sorted(check_rollout_readiness(gate_cases).collect())
    assert [(result.verdict, result.problems) for result in results] == expected
    assert [result.exit_code for result in results] == [
        0 if verdict == "ok" else 2 for verdict, _ in expected
    ]


def test_non_strict_validation_allows_unresolved_placeholders(gate_cases):
    result = sorted(check_rollout_readiness(gate_cases, strict=False).collect())[
        len(VALIDATION_CASES) - 1
    ]
    assert (result.verdict, result.unresolved_placeholders) == ("ok", 1)


def test_malformed_options_env_var_fails_validation(spark):
    config = {"connections": {"main": {"backend": "sqlite", "database": "d"}}}
    result = Connections(
        spark, config, environment={"DB_MAIN_OPTIONS": "{sslmode: require"}
    ).validate()
    assert (result.exit_code, result.problems) == (2, "main: options")


def test_parses_config_nested_1200_levels_deep(spark):
    objects = '{"a":' * 1200 + '"${env:A}"' + "}" * 1200
    arrays = "[" * 1200 + "1.0" + "]" * 1200
    config_json = (
        f'{{"connections": {{"main": {{"options": {objects}, "list": {arrays}}}}}}}'
    )
    deployments_df = spark.createDataFrame(
        [(1, None, config_json, None, [("A", "x")], None)], DEPLOYMENT_COLUMNS
    )
    expected = [("/options" + "/a" * 1200, "${env:A}"), ("/list", arrays)]
    assert_same_rows(
        effective_settings(deployments_df).select("setting", "value"), expected
    )
    assert_same_rows(
        expand_config_placeholders(deployments_df).select("expanded"), [("x",)]
    )


def test_lake_connection_requires_account_and_infers_auth_from_secret_format(spark):
    connections = Connections(
        spark,
        {"connections": {"lake": {"backend": "adls", "database": "raw"}}},
        environment={},
    )
    with pytest.raises(UsageError, match="account"):
        connections.open("lake")
    options = {"account": "https://acct.blob.example.invalid"}
    lake = connections.open(
        "lake", options=options, secret="literal:AccountName=acct;AccountKey=made-up=="
    )
    assert lake.root == "abfss://raw@acct.dfs.example.invalid"
    assert (
        spark._jsc.hadoopConfiguration().get(
            "fs.azure.account.key.acct.dfs.example.invalid"
        )
        == "made-up=="
    )
