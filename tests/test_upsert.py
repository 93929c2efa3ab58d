"""Test upserts against SQLite and Python reference implementations that apply changes sequentially."""

import random
import sqlite3
from contextlib import closing

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowferry.errors import UsageError
from rowferry.operators.columns import define_schema
from rowferry.operators.components import connected_components
from rowferry.operators.unique_keys import upsert_on_any_key
from rowferry.operators.upsert import upsert
from rowferry.plans import upserts
from rowferry.sources.dialects import SQLITE
from tests.support import assert_same_rows, table_rows

COLUMNS = "a int, b string, x string, y string"
ROWS = st.tuples(
    st.none() | st.integers(0, 4),
    st.sampled_from([None, "", "k"]),
    *[st.none() | st.text("pq", max_size=3)] * 2,
)


@pytest.mark.parametrize("updated", [None, ["x"], []])
@given(
    stored=st.lists(ROWS, unique_by=lambda row: row[:2]),
    changes=st.lists(ROWS, min_size=30),
)
def test_upsert_matches_sequential_sqlite_upserts(spark, updated, stored, changes):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE t (a, b, x, y, UNIQUE (a, b))")
        conn.executemany(
            SQLITE.upsert("t", "abxy", "ab", "xy" if updated is None else updated),
            stored + changes,
        )
        expected = conn.execute("SELECT * FROM t").fetchall()
    source_df = spark.createDataFrame(
        [(*row, seq) for seq, row in enumerate(changes)], f"{COLUMNS}, turn int"
    )
    assert_same_rows(
        upsert(
            spark.createDataFrame(stored, COLUMNS),
            source_df,
            ["a", "b"],
            ["turn"],
            updated,
        ),
        expected,
    )


def test_missing_columns_are_preserved_on_update_and_defaulted_on_insert(spark, store):
    table = store.table("t").create(
        define_schema("id int, name string, status string", ["id"], {"status": "new"})
    )
    table.append(spark.sql("SELECT 1 AS id, 'old' AS name, 'open' AS status"))
    table.upsert(spark.sql("VALUES (1, 'a'), (2, 'b') AS t(id, name)"), ["id"], ["id"])
    assert_same_rows(table.read(), [(1, "a", "open"), (2, "b", "new")])


@pytest.mark.parametrize(
    "keys, order_by, updated",
    [
        ([], ["turn"], None),
        (["z"], ["turn"], None),
        (["a"], ["turn"], ["z"]),
        (["a"], [], None),
        (["a"], ["z"], None),
    ],
)
def test_upsert_rejects_invalid_arguments(spark, keys, order_by, updated):
    target_df = spark.createDataFrame([], COLUMNS)
    source_df = spark.createDataFrame([], f"{COLUMNS}, turn int")
    with pytest.raises(UsageError):
        upsert(target_df, source_df, keys, order_by, updated)


def apply_on_any_key(target_rows, changes):
    rows_by_key = {
        key: [key, alt_key, *values, 0] for key, alt_key, *values in target_rows
    }
    rows_by_alt_key = {row[1]: row for row in rows_by_key.values()}
    for key, alt_key, *values in changes:
        if row := rows_by_key.get(key) or (
            alt_key is not None and rows_by_alt_key.get(alt_key)
        ):
            row[2:] = [*values, row[-1] + 1]
        else:
            rows_by_key[key] = rows_by_alt_key[alt_key] = [key, alt_key, *values, 0]
    return rows_by_key.values()


def test_upsert_on_any_key_matches_sequential_reference(spark, data_dir):
    def select_order_columns(rows):
        return [
            [row[name] for name in ("order_id", "order_ref", "amount", "status")]
            for row in rows
        ]

    changes = {
        row["change_id"]: row
        for row in table_rows(data_dir, "order_changes")
        if row["order_id"] is not None
    }
    expected = apply_on_any_key(
        select_order_columns(table_rows(data_dir, "warehouse_orders")),
        select_order_columns(map(changes.get, sorted(changes))),
    )
    assert_same_rows(upserts.upsert_any_unique_key(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolves_key_conflict_chains_exceeding_per_task_limit(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(broadcast_limit)
    chained_keys = [(100 + (step + 1) // 2, f"chain {step // 2}") for step in range(90)]
    skewed_keys = [
        (
            rng.choice([1, rng.randrange(40)]),
            rng.choice([None, "hot", f"r{rng.randrange(40)}"]),
        )
        for _ in range(90)
    ]
    changes = [
        (*keys, seq)
        for seq, keys in enumerate(
            item for pair in zip(chained_keys, skewed_keys) for item in pair
        )
    ]
    schema = "id bigint, ref string, turn bigint"
    source_df = spark.createDataFrame(changes, schema).selectExpr(
        "*", "turn AS change_id"
    )
    target_rows = [(0, "r0", -1)]
    merged_df = upsert_on_any_key(
        spark.createDataFrame(target_rows, schema),
        source_df,
        "id",
        "ref",
        "change_id",
        ["turn"],
        claims_per_task=50,
    )
    assert_same_rows(merged_df, apply_on_any_key(target_rows, changes))


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_per_task):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, leaf) for leaf in range(-100, -1)]
    cycle = [(1000, 1001), (1001, 1002), (1002, 1000), (1001, 1000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (5000, 5000)], "left bigint, right bigint"
    )
    components = {}
    for node, component_id in connected_components(edges_df, edges_per_task).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(-100, 0)),
        list(range(301)),
        [1000, 1001, 1002],
    ]
