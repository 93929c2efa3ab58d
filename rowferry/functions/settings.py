"""Flatten nested JSON settings into arrays that Spark can merge and search.

A settings array has one entry per non-object value and one per empty object. `path` is the value's JSON Pointer
with a trailing slash, so matching a path or its descendants is a prefix check. `value` is the raw string for
strings, null for null, and compact JSON otherwise. `layer` is the configuration layer that set the value.

Only the flattening runs in Python, because Spark's JSON functions cannot traverse arbitrary nesting and they
reformat numbers. Traversal is iterative, but input that exceeds the JSON parser's own depth limit (thousands of
levels) fails the job.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    exists,
    left,
    length,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from rowferry.functions.collections import bind

_SETTINGS_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in ("path", "kind", "value", "layer")])
)
_NAMED_SETTINGS_TYPE = pa.map_(pa.string(), _SETTINGS_TYPE)
_SECTION_FIELDS = [("defaults", _SETTINGS_TYPE), ("connections", _NAMED_SETTINGS_TYPE)]
_CONFIG_FILE_TYPE = pa.struct(
    [
        *_SECTION_FIELDS,
        ("default_profile", pa.string()),
        ("profiles", pa.map_(pa.string(), pa.struct(_SECTION_FIELDS))),
    ]
)
# Numbers are parsed as the bytes of their source text, which distinguishes `1.0` from both `1` and `"1.0"`.
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}
# JSON allows unpaired surrogate escapes, which UTF-8 cannot encode. The capture group matches the valid escapes.
_ESCAPE = re.compile(
    r"(\\\\|\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w)|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
# Parsed JSON takes far more memory as Python objects than in Arrow, so limit how much is converted at a time.
_CHUNK_CHARACTERS = 1 << 17


def parse_settings(json_strings: Column, layer: str, under: str) -> Column:
    """Parse each JSON object in an array into settings rooted at the path `under`. Other elements become null."""
    return _parse_json_object(
        json_strings,
        pa.list_(_SETTINGS_TYPE),
        lambda root: _flatten_settings(root, under, layer),
    )


def parse_named_settings(text: Column, layer: str) -> Column:
    """Parse a JSON object into a map of member name to settings array. Return null for any other input."""
    return _parse_json_object(
        text,
        _NAMED_SETTINGS_TYPE,
        lambda root: _convert_entries(root, partial(_block, layer=layer)),
    )


def parse_config_file(text: Column) -> Column:
    """Parse a config file's defaults, connections and profiles. Return null if it is not a JSON object."""

    def parse_section(
        block: Any,
        defaults_layer: str = "profile_defaults",
        connection_layer: str = "profile",
    ) -> dict:
        block = block if isinstance(block, dict) else {}
        return {
            "defaults": _block(block.get("defaults"), defaults_layer),
            "connections": _convert_entries(
                block.get("connections"), partial(_block, layer=connection_layer)
            ),
        }

    def parse_root(root: dict) -> dict:
        default_profile = root.get("default_profile")
        return parse_section(root, "defaults", "shared") | {
            "default_profile": (
                default_profile if isinstance(default_profile, str) else None
            ),
            "profiles": _convert_entries(root.get("profiles"), parse_section),
        }

    return _parse_json_object(text, _CONFIG_FILE_TYPE, parse_root)


def strings_containing(text: Column, substring: str) -> Column:
    """Find a JSON object's string values that contain `substring`, including in arrays. Return null for other input."""

    def find_matches(root: dict) -> list[tuple]:
        leaves = _walk(root, "/", dict | list)
        return [
            (path, "string", value, None)
            for path, value in leaves
            if isinstance(value, str) and substring in value
        ]

    return _parse_json_object(text, _SETTINGS_TYPE, find_matches)


def merge_settings(base: Column, overrides: Column) -> Column:
    """Deep-merge `overrides` into `base`: objects merge by key, and any other value replaces the whole subtree.

    A null array is treated as an empty layer.
    """

    def replaces(override: Column, base_path: Column) -> Column:
        return override["path"].startswith(base_path) | (
            base_path.startswith(override["path"]) & (override["kind"] != "object")
        )

    def apply_overrides(entries: Column) -> Column:
        retained = F.filter(
            coalesce(base, array()),
            lambda setting: ~exists(
                entries, lambda override: replaces(override, setting["path"])
            ),
        )
        return concat(retained, entries)

    return bind(coalesce(overrides, array()), apply_overrides)


def text_setting(path: Column, value: Column, layer: str) -> Column:
    return struct(
        path.alias("path"),
        lit("string").alias("kind"),
        value.alias("value"),
        lit(layer).alias("layer"),
    )


def json_pointer(path: Column) -> Column:
    return left(path, length(path) - 1)


def _parse_json_object(
    text: Column, return_type: pa.DataType, convert: Callable[[dict], Any]
) -> Column:
    def parse_json(documents: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_json_constant,
        )

        def parse_document(document: str | list[str] | None) -> Any:
            if isinstance(document, list):
                return list(map(parse_document, document))
            try:
                root = decoder.decode(
                    _ESCAPE.sub(lambda match: match[1] or "?", document or "")
                )
            except ValueError:
                return None
            return convert(root) if isinstance(root, dict) else None

        return pa.concat_arrays(
            [
                pa.array(map(parse_document, chunk), return_type)
                for chunk in _iter_chunks(documents)
            ]
        )

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF in downstream filters.
    return arrow_udf(parse_json, from_arrow_type(return_type)).asNondeterministic()(
        text
    )


def _iter_chunks(documents: pa.Array) -> Iterator[list]:
    """Yield strings or string lists in order, in size-bounded chunks. Always yields at least one, possibly empty."""
    chunk, char_count = [], 0
    for scalar in documents:
        document = scalar.as_py()
        chunk.append(document)
        char_count += sum(
            len(text or "")
            for text in (document if isinstance(document, list) else [document])
        )
        if char_count >= _CHUNK_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
    yield chunk


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _convert_entries(block: Any, convert: Callable[[Any], Any]) -> list:
    return (
        [(name, convert(entry)) for name, entry in block.items()]
        if isinstance(block, dict)
        else []
    )


def _block(block: Any, layer: str) -> list:
    return (
        _flatten_settings(block, "/", layer)
        if isinstance(block, dict) and block
        else []
    )


def _walk(root: Any, path: str, container_types: type) -> Iterator[tuple[str, Any]]:
    """Yield (path, value) for each leaf in document order, descending only into non-empty `container_types`."""
    stack = [(path, root)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, container_types) and value:
            children = value.items() if isinstance(value, dict) else enumerate(value)
            stack += reversed(
                [(_child_path(path, str(name)), child) for name, child in children]
            )
        else:
            yield path, value


def _flatten_settings(root: Any, path: str, layer: str) -> list[tuple]:
    leaves = (
        (path, _JSON_TYPE_NAMES[type(value)], value)
        for path, value in _walk(root, path, dict)
    )
    return [
        (
            path,
            kind,
            value if kind in ("string", "null") else _to_compact_json(value),
            layer,
        )
        for path, kind, value in leaves
    ]


def _child_path(path: str, name: str) -> str:
    return f"{path}{name.replace('~', '~0').replace('/', '~1')}/"


def _to_compact_json(root: Any) -> str:
    """Serialise to compact JSON. Punctuation is pushed as bytes so that, like numbers, it is emitted verbatim."""
    parts, stack = [], [root]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            tokens = [
                token
                for name, child in value.items()
                for token in (b",", name, b":", child)
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        elif isinstance(value, list):
            stack += reversed(
                [b"[", *[token for child in value for token in (b",", child)][1:], b"]"]
            )
        else:
            parts.append(
                value.decode()
                if isinstance(value, bytes)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(parts)
