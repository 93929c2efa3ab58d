import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from rowferry.errors import UsageError
from rowferry.llm.queries import rendezvous_shards
from rowferry.llm.sharding import (
    assign_shards,
    compute_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import make_corpus, collect_retained_rows, make_text
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "é"),
    (4, make_text(50_000, 4)),
    *[(7, "hot")] * 200,
]


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 5: 2, 9: 5}
    counts = dict(
        spark.range(80_000)
        .groupBy(shard_for_key(col("id"), weights).alias("shard"))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard: 10_000 * weight for shard, weight in weights.items()}, rel=0.04
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moves = (
        compute_shard_moves(spark.range(41_000), "id", 40, 41)
        .groupBy("to_shard")
        .count()
    )
    assert dict(moves.collect()) == pytest.approx({40: 1000}, rel=0.1)


def test_removing_shard_reassigns_only_its_keys(spark):
    moves = compute_shard_moves(spark.range(3000), "id", 4, {0: 1, 2: 1, 3: 1})
    assert_same_rows(
        moves.select("from_shard", "to_shard").distinct(), [(1, 0), (1, 2), (1, 3)]
    )


def test_shard_assignment_is_stable_under_key_type_widening(spark):
    assert (
        spark.range(500)
        .filter(shard_for_key(col("id"), 7) != shard_for_key(col("id").cast("int"), 7))
        .isEmpty()
    )


def test_writes_edge_case_rows_intact_with_contiguous_slots_in_key_order(
    spark, nothing_is_small, tmp_path
):
    rows = EDGE_CASE_ROWS + [(doc_id, "text") for doc_id in range(10, 300)]
    write_shards(
        assign_shards(make_corpus(spark, rows), "doc_id", 3), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_retained_rows(written_df.select("record.*")) == sorted(
        rows, key=repr
    )
    keys_by_shard = defaultdict(list)
    for row in written_df.orderBy("slot").collect():
        assert row.slot == len(keys_by_shard[row.shard])
        keys_by_shard[row.shard].append(row.record.doc_id or 0)
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())
    assert sum(7 in keys for keys in keys_by_shard.values()) == 1


def test_rendezvous_shards_reports_byte_sizes_and_moves_keys_to_new_shard_only(
    spark, tmp_path
):
    make_corpus(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rendezvous_shards(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [row[:4] for row in actual],
        [(doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded],
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in actual
    )


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(make_corpus(spark, []), "doc_id", 3).count() == 0


@pytest.mark.parametrize("shards", [0, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_shard_count_or_weights(spark, shards):
    with pytest.raises(UsageError):
        shard_for_key(lit(1), shards)
