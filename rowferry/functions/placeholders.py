"""Interpolation of `${scheme:body}` placeholders in configuration text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
    zip_with,
)

# Matches a placeholder with one of the four supported schemes and captures its `scheme:body`.
_PLACEHOLDER = r"\$\{((?:env|file|vault|keyvault):[^}]*+)\}"


def extract_references(text: Column) -> Column:
    """Extract the `scheme:body` of every placeholder in the text, from left to right."""
    return regexp_extract_all(text, lit(_PLACEHOLDER), 1)


def resolve_reference(
    reference: Column, variables: Column, secrets: Column | None
) -> Column:
    """Return the value of a reference, or null if it cannot be resolved.

    `env:NAME` and `env:NAME:-fallback` are looked up in the `variables` map; an empty value takes precedence over the
    fallback. Other schemes are looked up in the `secrets` map, if provided.
    """
    body = substr(reference, lit(len("env:") + 1))
    name = regexp_replace(substring_index(body, ":-", 1), r"(?U)\A\s+|\s+\z", "")
    fallback = when(body.contains(":-"), substr(body, instr(body, ":-") + 2))
    value = when(reference.startswith("env:"), coalesce(variables[name], fallback))
    return value if secrets is None else value.otherwise(secrets[reference])


def expand_placeholders(
    text: Column, variables: Column, secrets: Column | None = None
) -> Column:
    """Replace placeholders with their values, leaving unresolved ones unchanged. Expansion is not recursive."""

    def expand_segment(literal: Column, reference: Column) -> Column:
        placeholder = concat(lit("${"), reference, lit("}"))
        return concat_ws(
            "",
            literal,
            coalesce(resolve_reference(reference, variables, secrets), placeholder),
        )

    expanded = array_join(
        zip_with(split(text, _PLACEHOLDER), extract_references(text), expand_segment),
        "",
    )
    return when(text.contains("${"), expanded).otherwise(text)


def count_unresolved(text: Column, variables: Column, secrets: Column) -> Column:
    unresolved = F.filter(
        extract_references(text),
        lambda ref: resolve_reference(ref, variables, secrets).isNull(),
    )
    return array_size(unresolved)
