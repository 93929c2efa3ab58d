"""Column expressions for masking credentials in user-facing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    exists,
    length,
    lit,
    lower,
    map_values,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from rowferry.functions.collections import pairs_to_map

MASK = "***"
# Scheme for secret references that contain the secret value inline.
INLINE_SCHEME = "literal:"
# An option is sensitive if its lowercased name contains one of these words.
SENSITIVE_WORDS = ("password", "secret", "token", "key")


def sort_secrets_longest_first(pairs: Column) -> Column:
    """Return the distinct, non-empty secret values, longest first so a secret containing another is fully masked."""
    values = array_remove(array_distinct(map_values(pairs_to_map(pairs))), "")
    ranked = transform(
        values,
        lambda value: struct((-length(value)).alias("rank"), value.alias("value")),
    )
    return sort_array(ranked)["value"]


def mask_secrets(text: Column, secrets: Column) -> Column:
    """Mask literal occurrences of each secret, in order. If `secrets` is null, return the text unchanged."""
    return coalesce(
        aggregate(
            secrets, text, lambda masked, secret: replace(masked, secret, lit(MASK))
        ),
        text,
    )


def contains_secret(text: Column, secrets: Column) -> Column:
    return coalesce(exists(secrets, lambda secret: text.contains(secret)), lit(False))


def is_inline_secret(reference: Column) -> Column:
    return lower(reference).startswith(INLINE_SCHEME)


def mask_inline_secret(reference: Column) -> Column:
    """Mask an inline secret for display. References to externally stored secrets are left unchanged."""
    return when(is_inline_secret(reference), INLINE_SCHEME + MASK).otherwise(reference)


def is_sensitive_name(name: Column) -> Column:
    return lower(name).rlike("|".join(SENSITIVE_WORDS))
