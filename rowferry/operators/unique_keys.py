"""Operators for tables with two unique keys, where a change can match an unintended row.

`key` is the primary key and `alternate` the second unique key. Nulls never match on either key.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from rowferry.arrow import to_tuples
from rowferry.operators.batches import batch_number
from rowferry.operators.columns import all_not_null, default_value
from rowferry.operators.components import EDGES_PER_TASK, connected_components
from rowferry.operators.ordering import number_rows
from rowferry.operators.parameter_sets import update_many
from rowferry.operators.skew import skew_safe_join
from rowferry.storage import NO_SUCCESS_MARKER, Folder, literal_path
from rowferry.workspace import (
    materialise,
    materialise_measured,
    staging_folder,
    temporary_steps,
)

CLAIMS_PER_TASK = 100_000

_CONTENTION_COLUMNS = ("key_opens", "alternate_opens", "contested")


def find_key_conflicts(
    target: DataFrame, changes: DataFrame, key: str, alternate: str, change_id: str
) -> DataFrame:
    """Return the changes whose alternate key matches a target row with a different primary key.

    `id_match` and `ref_match` identify the rows matched by the primary and alternate key. `conflict` is 'two_rows'
    if both keys match a row, and 'wrong_row' if only the alternate key does.
    """
    alternate_lookup = target.select(alternate, col(key).alias("ref_match"))
    distinct_changes = changes.select(change_id, key, alternate).distinct()
    alternate_matches = skew_safe_join(
        distinct_changes,
        alternate_lookup,
        [alternate],
        change_id,
        "inner",
        census=changes,
    )
    conflicting = alternate_matches.filter(~col("ref_match").eqNullSafe(col(key)))
    matched = skew_safe_join(
        conflicting,
        target.select(key, col(key).alias("id_match")),
        [key],
        change_id,
        census=changes,
    )
    conflict_type = when(col("id_match").isNull(), "wrong_row").otherwise("two_rows")
    return matched.select(
        change_id,
        key,
        alternate,
        "id_match",
        "ref_match",
        conflict_type.alias("conflict"),
    )


def find_conflict_groups(
    pairs: DataFrame, key: str, alternate: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group integer keys that are transitively connected by shared alternate keys.

    Returns one row per key in a group of two or more, with `group_id` (the group's minimum key) and the counts
    `group_keys` and `group_alternates`.
    """
    pairs = pairs.select(key, alternate).filter(all_not_null([key, alternate]))
    key_ranges = materialise(
        pairs.groupBy(alternate).agg(
            F.min(key).alias("node"), F.max(key).alias("highest")
        )
    )
    shared_alternates = materialise(key_ranges.filter(col("node") != col("highest")))
    # An edge from each key to the minimum key of its alternate connects them all without enumerating every pair.
    edges = (
        skew_safe_join(pairs, shared_alternates, [alternate], key, "inner")
        .select(key, "node")
        .toDF("left", "right")
    )
    alternate_counts = key_ranges.groupBy("node").agg(count("*").alias("alternates"))
    with temporary_steps(pairs.sparkSession) as materialise_result:
        members = materialise_result(
            connected_components(edges, edges_per_task).join(
                alternate_counts, "node", "left"
            )
        )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_keys"),
        F.sum("alternates").alias("group_alternates"),
    )
    grouped = skew_safe_join(members, groups, ["component"], "node")
    return grouped.select(
        col("node").alias(key), "group_id", "group_keys", "group_alternates"
    )


def upsert_on_any_key(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    alternate: str,
    change_id: str,
    update_columns: Sequence[str],
    claims_per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the target after an upsert that matches on the primary key, falling back to the alternate key.

    Changes are deduplicated and applied in order of the integer `change_id`. Each must have a primary key. A match
    overwrites `update_columns` and is counted in `hits`; an unmatched change is inserted, and later changes can
    match it. Keys are immutable, so only the inserts need resolving: the updates follow from when each row was
    inserted.
    """
    defaults = {
        field.name: default_value(field)
        for field in target.schema
        if field.name not in changes.columns
    }
    claims = changes.groupBy(key, alternate).agg(F.min(change_id).alias(change_id))
    for key_column in (key, alternate):
        claims = skew_safe_join(
            claims,
            target.select(key_column),
            [key_column],
            change_id,
            "left_anti",
            census=changes,
        )
    claims = materialise(
        claims.select(change_id, key, alternate).toDF("turn", "key", "alternate")
    )
    insert_ids = materialise(
        _select_winning_claims(claims, claims_per_task).toDF(change_id)
    )
    inserted = materialise(
        changes.distinct()
        .join(insert_ids, change_id, "left_semi")
        .withColumns(defaults)
    )
    rows = target.unionByName(
        inserted.withColumnRenamed(change_id, "_born"), allowMissingColumns=True
    )

    by_key = rows.select(key, col(key).alias("_by_key"), "_born")
    by_alternate = rows.filter(col(alternate).isNotNull()).select(
        alternate, col(key).alias("_by_alternate")
    )
    matched = changes.distinct()
    for key_column, lookup in ((key, by_key), (alternate, by_alternate)):
        matched = skew_safe_join(
            matched, lookup, [key_column], change_id, census=changes
        )
    insert_id = col("_born")
    current_id = col(change_id)
    matched_key = coalesce(
        when(insert_id.isNull() | (insert_id < current_id), col("_by_key")),
        col("_by_alternate"),
    )
    updates = matched.filter(~insert_id.eqNullSafe(current_id)).select(
        matched_key.alias(key), change_id, *update_columns
    )
    return update_many(rows.drop("_born"), updates, [key], [change_id], count_as="hits")


def _select_winning_claims(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the `turn` (change ID) of each winning claim.

    A claim is a candidate insert. It wins, and takes both of its keys, if no earlier winner has taken either.

    Uncontested claims win immediately. While more than `claims_per_task` contested claims remain, each pass finds
    winners and drops all claims on their keys. The first pass accepts claims that are earliest on both keys, which
    eliminates hot keys; later passes resolve dependency chains with `_resolve_claims_by_range`. Once such a pass
    fails to halve the count, only long chains remain and `_resolve_claims_in_rounds` resolves them. This keeps the
    total work linear in the number of claims.
    """
    winners = []
    is_first_pass = True
    previous_count = math.inf
    while True:
        claims, metrics = materialise_measured(
            _with_contention(claims), contested=count_if("contested")
        )
        winners.append(claims.filter(~col("contested")))
        contested = claims.filter("contested")
        if metrics["contested"] <= claims_per_task:
            winners.append(
                _resolve_claims_per_partition(
                    contested.coalesce(1).sortWithinPartitions("turn")
                ).filter("won")
            )
            break
        if metrics["contested"] > previous_count / 2:
            winners.append(_resolve_claims_in_rounds(contested, claims_per_task))
            break

        if is_first_pass:
            is_first_on_both = least("key_opens", "alternate_opens") == col("turn")
            resolved = contested.withColumn("won", when(is_first_on_both, True)).drop(
                *_CONTENTION_COLUMNS
            )
            is_first_pass = False
        else:
            previous_count = metrics["contested"]
            resolved = _resolve_claims_by_range(
                contested, math.ceil(previous_count / claims_per_task)
            )
        pass_winners, claims = resolved.filter("won"), resolved.filter(
            col("won").isNull()
        ).drop("won")
        winners.append(pass_winners)
        for key_column in ("key", "alternate"):
            claims = skew_safe_join(
                claims,
                pass_winners.select(key_column),
                [key_column],
                "turn",
                "left_anti",
                census=resolved,
            )
        claims = materialise(claims)
    return reduce(
        DataFrame.union, (pass_winners.select("turn") for pass_winners in winners)
    )


def _resolve_claims_in_rounds(contested: DataFrame, claims_per_task: int) -> DataFrame:
    """Resolve claims in sequential rounds and return the `turn` of each winner.

    Claims are sorted and staged once; round n (`wave`) then resolves the n-th range of every connected component
    (`tangle`). A taken key is forwarded only to the next round that claims it, so each round reads only its own claims.
    """
    spark = contested.sparkSession
    key_columns = ("key", "alternate")
    numbered = number_rows(
        contested.select("tangle", "turn", *key_columns), ["turn"], within=["tangle"]
    )
    claims = linked = materialise(
        numbered.withColumn("wave", batch_number(col("position"), claims_per_task))
    )
    for key_column in key_columns:
        next_round = (
            lead("wave")
            .over(Window.partitionBy(key_column).orderBy("wave"))
            .alias(f"{key_column}_next")
        )
        linked = linked.join(
            claims.select(key_column, "wave").distinct().select("*", next_round),
            [key_column, "wave"],
            "left",
        )

    with staging_folder(spark) as path:
        folder = Folder(spark, path)

        def append_by_round(rows: DataFrame, dataset: str) -> None:
            writer = (
                rows.hint("rebalance", "wave")
                .write.options(**NO_SUCCESS_MARKER)
                .mode("append")
            )
            writer.partitionBy("wave").parquet(folder.path(dataset))

        def read_round(template: DataFrame, dataset: str, round_no: int) -> DataFrame:
            folder.make(f"{dataset}/wave={round_no}")
            return spark.read.schema(template.drop("wave").schema).parquet(
                literal_path(folder.path(f"{dataset}/wave={round_no}"))
            )

        append_by_round(linked, "claims")
        for round_no, claim_count in sorted(claims.groupBy("wave").count().collect()):
            round_claims = read_round(linked, "claims", round_no)
            for key_column in key_columns:
                taken_keys = (
                    read_round(claims.select(key_column), key_column, round_no)
                    .distinct()
                    .withColumn(f"{key_column}_taken", lit(True))
                )
                round_claims = round_claims.join(taken_keys, key_column, "left")
            ordered = round_claims.repartition(
                math.ceil(claim_count / claims_per_task), "tangle"
            ).sortWithinPartitions("turn")
            resolved = ordered.mapInArrow(
                _resolve_claim_batches,
                StructType([*ordered.schema, StructField("won", BooleanType())]),
            )
            resolved.write.parquet(folder.path(f"decided/wave={round_no}"))
            for key_column in key_columns:
                taken_keys = read_round(resolved, "decided", round_no).filter(
                    col("won") | col(f"{key_column}_taken")
                )
                append_by_round(
                    taken_keys.select(
                        key_column, col(f"{key_column}_next").alias("wave")
                    ).dropna(),
                    key_column,
                )
        reader = spark.read.schema(resolved.schema).option("recursiveFileLookup", True)
        return materialise(
            reader.parquet(literal_path(folder.path("decided")))
            .filter("won")
            .select("turn")
        )


def _resolve_claim_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a `won` column to ordered claims whose flags mark the keys taken in earlier rounds."""
    taken_keys, taken_alternates = set(), set()
    for batch in batches:
        outcomes = []
        for key, alternate, *taken_flags in to_tuples(
            [batch.select(["key", "alternate", "key_taken", "alternate_taken"])]
        ):
            outcomes.append(
                not (
                    any(taken_flags)
                    or key in taken_keys
                    or (alternate is not None and alternate in taken_alternates)
                )
            )
            if outcomes[-1]:
                taken_keys.add(key)
                taken_alternates.add(alternate)
        yield batch.append_column("won", pa.array(outcomes, pa.bool_()))


def _resolve_claims_by_range(contested: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition claims by connected component (`tangle`) and `turn`, and resolve each partition.

    Only the part of a dependency chain that extends past a partition boundary stays unresolved.
    """
    if "tangle" not in contested.columns:
        edges = contested.select(
            "turn", explode(array("key_opens", "alternate_opens"))
        ).toDF("left", "right")
        contested = materialise(
            contested.join(connected_components(edges).toDF("turn", "tangle"), "turn")
        )
    partitioned = contested.repartitionByRange(num_partitions, "tangle", "turn")
    return materialise(
        _resolve_claims_per_partition(
            partitioned.sortWithinPartitions("tangle", "turn")
        )
    )


def _with_contention(claims: DataFrame) -> DataFrame:
    """Add the earliest `turn` for each of a claim's keys, and a `contested` flag if another claim shares either."""
    flagged = claims
    for key_column in ("key", "alternate"):
        key_stats = claims.groupBy(key_column).agg(
            F.min("turn").alias(f"{key_column}_opens"),
            count("*").alias(f"{key_column}_n"),
        )
        flagged = skew_safe_join(
            flagged, key_stats, [key_column], "turn", census=claims
        )
    return flagged.withColumn("contested", greatest("key_n", "alternate_n") > 1).drop(
        "key_n", "alternate_n"
    )


def _resolve_claims_per_partition(ordered: DataFrame) -> DataFrame:
    """Resolve each partition's claims in order. `won` is null if it depends on a claim in another partition."""
    output_columns = ordered.drop(*_CONTENTION_COLUMNS).columns

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Whether each primary and alternate key is taken; None or absent if unknown within this partition.
        key_taken: dict[object, bool | None] = {}
        alternate_taken: dict[object, bool | None] = {}
        for batch in batches:
            outcomes = []
            fields = batch.select(
                ["turn", "key", "key_opens", "alternate", "alternate_opens"]
            )
            for (
                change_id,
                key,
                key_first_id,
                alternate,
                alternate_first_id,
            ) in to_tuples([fields]):
                if change_id == key_first_id:
                    key_taken[key] = False
                if change_id == alternate_first_id or alternate is None:
                    alternate_taken[alternate] = False
                taken_flags = key_taken.get(key), alternate_taken.get(alternate)
                if True in taken_flags:
                    outcomes.append(False)
                else:
                    outcomes.append(None if None in taken_flags else True)
                    key_taken[key] = alternate_taken[alternate] = outcomes[-1]
            yield batch.select(output_columns).append_column(
                "won", pa.array(outcomes, pa.bool_())
            )

    return ordered.mapInArrow(
        resolve_partition,
        StructType(
            [*ordered.select(*output_columns).schema, StructField("won", BooleanType())]
        ),
    )
