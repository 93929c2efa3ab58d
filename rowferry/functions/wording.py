"""Separate an error message's template from its variable values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
)

WILDCARD = "*"

# Any token other than an alphabetic word with optional sentence punctuation is a value: a name, number or secret.
_VALUE_TOKEN = r"(?U)(?<!\S)(?![(\[]?\p{L}++(?:'\p{L}++)?[)\],.:;!?]*+(?!\S))\S++"


def tokenize_message(message: Column) -> Column:
    """Split the full message into lowercase tokens, masking each value with a wildcard."""
    masked = regexp_replace(lower(coalesce(message, lit(""))), _VALUE_TOKEN, WILDCARD)
    return array_remove(split(masked, r"(?U)\s+"), "")


def longest_literal_phrase(template: Column) -> Column:
    """Return the longest wildcard-free phrase in a message template."""
    phrases = transform(split(template, rf"\{WILDCARD}"), lambda phrase: trim(phrase))
    candidates = transform(
        phrases,
        lambda phrase: struct(length(phrase).alias("length"), phrase.alias("text")),
    )
    return array_max(candidates)["text"]
