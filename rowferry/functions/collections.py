"""Column expressions for arrays and lists of (name, value) pairs. For duplicate names, the last pair is used."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    coalesce,
    explode,
    get,
    lit,
    map_from_entries,
    nullif,
    reverse,
    transform,
    when,
)

PAIRS_SCHEMA = "array<struct<name: string, value: string>>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use as a new column, so the optimiser cannot inline the expression into downstream filters."""
    return explode(array(value))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    flagged = array(
        lit(""),
        *(when(condition, name).otherwise("") for name, condition in conditions.items())
    )
    return array_remove(flagged, "")


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(None).cast("string")
    )


def last_index_of(items: Column, item: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of `item`, or null if it is absent."""
    return array_size(items) - nullif(
        array_position(reverse(items), item).cast("int"), lit(0)
    )


def has_name(pairs: Column, name: str) -> Column:
    return array_position(pairs["name"], name) > 0


def get_last_value(pairs: Column, name: str) -> Column:
    """Return the last value for `name`, or null if it is absent."""
    return get(pairs, last_index_of(pairs["name"], name))["value"]


def pairs_to_map(pairs: Column) -> Column:
    """Convert the pairs to a non-null map. Pairs with a null name or value are ignored."""

    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["name"]
        size = array_size(entries)

        def keep_last(reversed_names: Column) -> Column:
            return F.filter(
                entries,
                lambda pair, index: array_position(reversed_names, pair["name"]) + index
                == size,
            )

        return when(array_size(array_distinct(names)) == size, entries).otherwise(
            bind(reverse(names), keep_last)
        )

    valid_pairs = F.filter(
        pairs, lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
    )
    return map_from_entries(bind(coalesce(valid_pairs, array()), deduplicate_by_name))
