"""Upserts that give the same result as a database applying the changes sequentially.

DataFrames are unordered, so `order_by` names the columns that order the changes, or is `ONE_PER_KEY` for a feed
known to have unique keys. Keys match by SQL equality: a change with a null in any key column never matches and is
always inserted. Keys without nulls must be unique in the target.

The feed is deduplicated to one row per key with partial aggregation before the shuffle, so a hot key reaches the
join as a single row. The target is always the streamed side, and is not shuffled if the deduplicated feed is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from rowferry.errors import UsageError
from rowferry.operators.columns import (
    all_not_null,
    default_value,
    primary_key,
    require_known_columns,
    require_keys,
)

ONE_PER_KEY = None

type Order = Sequence[str] | None


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, with any additional per-key aggregates."""
    return net_changes(rows, keys, order_by, rows.columns, **aggregates)


def net_changes(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    updated: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key, taking the `updated` columns from its latest row and the rest from its earliest."""
    if order_by is ONE_PER_KEY and not aggregates:
        return rows
    if not order_by:
        raise UsageError(
            "order_by must name the columns that tell which change of a key comes last"
        )
    value_columns = [name for name in rows.columns if name not in keys]
    update_columns = [name for name in value_columns if name in updated]
    insert_only_columns = [name for name in value_columns if name not in updated]
    sort_key = struct(*order_by)
    aggregated = rows.groupBy(*keys).agg(
        max_by(struct(*update_columns), sort_key).alias("_last"),
        min_by(struct(*insert_only_columns), sort_key).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, "_last.*", "_first.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def resolve_upsert_columns(
    table: Sequence[str],
    source_columns: Sequence[str],
    keys: Sequence[str],
    order_by: Order,
    update_columns: Sequence[str] | None,
) -> tuple[list[str], list[str]]:
    """Validate an upsert's arguments and return the columns written on insert and on update."""
    order_by = order_by or ()
    require_known_columns("order columns", order_by, source_columns)
    require_known_columns(
        "written columns",
        [name for name in source_columns if name not in order_by],
        table,
    )
    insert_columns = [name for name in table if name in source_columns]
    require_keys(keys, insert_columns)
    columns_to_update = insert_columns if update_columns is None else update_columns
    require_known_columns("update columns", columns_to_update, insert_columns)
    return insert_columns, [name for name in columns_to_update if name not in keys]


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    update_columns: Sequence[str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return the target with matching rows updated and unmatched changes inserted.

    An update writes `update_columns`, which defaults to every column in the changes; an empty list updates nothing.
    Columns missing from the changes keep their value on update and take their default on insert. If `version` names
    an updated column, an existing row is only updated by a change with a higher version.
    """
    keys, target_columns = list(keys), target.columns
    insert_columns, columns_to_update = resolve_upsert_columns(
        target_columns, changes.columns, keys, order_by, update_columns
    )
    has_key = all_not_null(keys)
    deduplicated = net_changes(
        changes.filter(has_key), keys, order_by, columns_to_update
    ).select(*insert_columns)
    existing = target.filter(has_key)

    if len(keys) + len(columns_to_update) == len(target_columns) and not version:
        retained_rows = existing.join(deduplicated, keys, "left_anti")
        new_rows = deduplicated
    else:
        matched = existing.join(
            deduplicated.select(*keys, struct(*columns_to_update).alias("_new")),
            keys,
            "left",
        )
        if version:
            is_newer = col(version).isNull() | (col(version) < col("_new")[version])
            matched = matched.withColumn("_new", when(is_newer, col("_new")))
        retained_rows = overwrite_columns(matched, "_new", columns_to_update)
        new_rows = deduplicated.join(existing, keys, "left_anti")

    inserted = new_rows.unionByName(changes.filter(~has_key).select(*insert_columns))
    defaults = {
        field.name: default_value(field)
        for field in target.schema
        if field.name not in insert_columns
    }
    merged = retained_rows.select(*target_columns).unionByName(
        inserted.withColumns(defaults)
    )
    return (
        merged
        if set(keys) <= set(primary_key(target.schema))
        else merged.unionByName(target.filter(~has_key))
    )


def find_rows_to_insert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the changes that an insert-if-not-exists would append to the target."""
    require_keys(keys, changes.columns)
    has_key = all_not_null(keys)
    first_per_key = net_changes(changes.filter(has_key), keys, order_by, updated=())
    new_rows = first_per_key.join(target.filter(has_key), list(keys), "left_anti")
    return new_rows.select(*changes.columns).unionByName(changes.filter(~has_key))


def with_merge_action(
    target: DataFrame, deduplicated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the merge `action` ('inserted', 'updated' or 'unchanged') to changes already deduplicated by key."""
    values = struct(
        *(
            name
            for name in target.columns
            if name in deduplicated.columns and name not in keys
        )
    )
    joined = deduplicated.join(
        target.select(*keys, values.alias("_old")), list(keys), "left"
    )
    old_values = col("_old")
    action = (
        when(old_values.isNull(), "inserted")
        .when(old_values.eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("action", action).drop("_old")


def overwrite_columns(
    rows: DataFrame, struct_column: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with the fields of `struct_column`, including null fields, where the struct is not null."""
    new_values = col(struct_column)
    return rows.withColumns(
        {
            name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
            for name in columns
        }
    )
