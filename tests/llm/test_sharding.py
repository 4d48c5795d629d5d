"""Test jump consistent hashing against the published algorithm and its resharding guarantee."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from wheelsdown.llm.sharding import (
    jump_hash,
    count_shard_moves,
    with_shard,
    with_slot,
    write_shards,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [*range(-50, 200), 2**63 - 1, -(2**63)]
    expected = [reference_jump_hash(key, shards) for key in keys]
    assert jump_hash(np.array(keys), shards).tolist() == expected


def test_resharding_moves_rows_evenly_and_only_to_new_shard(spark):
    moves = count_shard_moves(
        spark.range(34_000).selectExpr("string(id) AS name"), "name", 16, 17
    ).collect()
    assert sorted(row[:2] for row in moves) == [(shard, 16) for shard in range(16)]
    assert all(80 < row.n_rows < 170 for row in moves)


@pytest.mark.parametrize("count", [0, 600])
def test_slots_are_contiguous_and_follow_sort_order(spark, count):
    rows = [(None if i % 3 == 0 else i // 2, "x" * (i % 4)) for i in range(count)]
    sharded_df = with_shard(
        with_conflicting_columns(documents(spark, rows)), "doc_id", 4
    )
    actual = with_slot(sharded_df, ["doc_id", "text"]).collect()
    assert Counter(row[:-2] for row in actual) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    assert all(row.shard == reference_jump_hash(row.doc_id or 0, 4) for row in actual)
    for shard in range(4):
        shard_rows = sorted(
            (r.doc_id is not None, r[:2], r.slot) for r in actual if r.shard == shard
        )
        assert [slot for *_, slot in shard_rows] == list(range(len(shard_rows)))


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(100), "id", 3, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards" / "shard=2")).collect()
    expected = [key for key in range(100) if reference_jump_hash(key, 3) == 2]
    assert sorted(row.id for row in actual) == expected
