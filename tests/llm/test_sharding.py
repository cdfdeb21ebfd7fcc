from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from perkmill.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert sorted(build_lookup_table(range(7), 7)) == list(range(7))
    assert build_lookup_table([3, 1, 2, 1], 101) == build_lookup_table([1, 2, 3], 101)


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize("n_shards, n_slots", [(0, 7), (3, 9), (8, 7), (1, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(n_shards, n_slots):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(range(n_shards), n_slots)


def test_rows_are_sharded_by_lookup_table_and_preserved_on_write(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "*", "'' shard", "'' slot"
    )
    stored_df = write_shards(
        assign_shards(docs_df, range(5), n_slots=101), str(tmp_path / "shards")
    )
    assert values(stored_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    for doc_id, slot, shard in values(
        stored_df.dropna(subset="doc_id"), "doc_id", "slot", "shard"
    ):
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        assert slot == int.from_bytes(digest, signed=True) % 101
        assert shard == build_lookup_table(range(5), 101)[slot]
        assert (tmp_path / "shards" / f"shard={shard}").is_dir()
    assert_columns_preserved(stored_df)


def test_shard_assignment_avoids_shuffles_and_python_execution(spark, as_on_a_cluster):
    plan = get_executed_plan(assign_shards(documents(spark, EDGE_CASE_ROWS), range(5)))
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("ShuffleQueryStage", "Python", "ExistingRDD")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), range(5))
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
