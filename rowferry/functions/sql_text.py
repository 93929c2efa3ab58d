"""Column expressions for checking SQL text and parsing the typed literals used as bind parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    trim,
    when,
)

GUARD_MODES = ("warn", "error", "off")
DEFAULT_GUARD_MODE = "warn"
# Leading keywords of statements that take no bind parameters and are therefore exempt from the guard.
UNGUARDED_KEYWORDS = "create alter drop truncate pragma begin commit rollback grant revoke attach detach vacuum analyze set".split()
# Values that parse as true in a `bool:` literal.
TRUTHY_VALUES = ("1", "true", "yes", "on")

# Guard patterns: an exempt leading keyword, a format field, and a quoted literal right after a comparison operator.
_SPACE = r"\p{IsWhite_Space}"
_WORD = r"[\p{L}\p{N}_]"
_UNGUARDED = rf"(?i)\A{_SPACE}*+(?:{'|'.join(UNGUARDED_KEYWORDS)})(?:{_SPACE}|\z)"
_FORMAT_FIELD = rf"\{{{_WORD}*+\}}"
_COMPARED_LITERAL = (
    rf"(?i)(?:[=<>]|(?<!{_WORD})(?:like|ilike|in)){_SPACE}*+\(?{_SPACE}*+'[^']*+'"
)
# Typed numeric literals; group 1 captures the number.
_INT_LITERAL = r"\Aint: *+([+-]?[0-9]++) *+\z"
_FLOAT_LITERAL = (
    r"\Afloat: *+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)


def guard_reason(sql: Column, has_params: Column) -> Column:
    """Why a statement looks built by string formatting, or null.

    'placeholder' is a format field left unfilled; 'literal' is a quoted value where a parameter belongs. The test
    is narrow on purpose: statements that bind anything are trusted.
    """
    return (
        when(has_params | sql.rlike(_UNGUARDED), None)
        .when(sql.contains("{") & sql.rlike(_FORMAT_FIELD), "placeholder")
        .when(sql.contains("'") & sql.rlike(_COMPARED_LITERAL), "literal")
    )


def guard_action(reason: Column, mode: Column) -> Column:
    return (
        when(reason.isNull() | (mode == "off"), "run")
        .when(mode == "error", "block")
        .otherwise("warn")
    )


def abbreviate_sql(sql: Column, max_length: int) -> Column:
    """Collapse a statement to one line of at most `max_length` characters, ending in an ellipsis if truncated."""
    line = trim(regexp_replace(sql, f"{_SPACE}++", " "))
    return when(
        length(line) > max_length,
        concat(substring(line, 1, max_length - 3), lit("...")),
    ).otherwise(line)


def parse_typed_literal(text: Column) -> dict[str, Column]:
    """Parse `null`, `int:7`, `float:1.5`, `bool:yes`, `str:null` or plain text, without type inference.

    Returns `value_type` and one value column per type; only the column for the literal's type is populated. An
    unparseable number has the type 'invalid'.
    """
    is_null = text.isNull() | (text == "null")
    is_number = text.startswith("int:") | text.startswith("float:")
    is_bool = text.startswith("bool:")
    int_value = when(
        text.rlike(_INT_LITERAL),
        regexp_extract(text, _INT_LITERAL, 1).try_cast("bigint"),
    )
    float_value = when(
        text.rlike(_FLOAT_LITERAL),
        regexp_extract(text, _FLOAT_LITERAL, 1).try_cast("double"),
    )
    raw_value = substr(text, instr(text, ":") + 1)
    return {
        "value_type": when(is_null, "null")
        .when(is_bool, "bool")
        .when(~is_number, "str")
        .when(int_value.isNotNull(), "int")
        .when(float_value.isNotNull(), "float")
        .otherwise("invalid"),
        "int_value": int_value,
        "float_value": float_value,
        "bool_value": when(is_bool, lower(trim(raw_value)).isin(*TRUTHY_VALUES)),
        "str_value": when(text.startswith("str:"), raw_value).when(
            ~(is_null | is_number | is_bool), text
        ),
    }
