"""Tests for shard assignment and for the balance and stability of the shard lookup table."""

from collections import Counter

import pytest

from daybook.llm.sharding import ShardLookupTable, assign_shards, write_shards
from tests.llm.builders import make_documents, preserves_conflicting_columns


@pytest.mark.parametrize("n_shards", [1, 7, 100])
def test_slot_counts_differ_by_at_most_one(n_shards):
    counts = Counter(ShardLookupTable.even(n_shards, 10_007).owners)
    assert len(counts) == n_shards and max(counts.values()) - min(counts.values()) <= 1


def test_slot_counts_are_proportional_to_weights():
    counts = Counter(ShardLookupTable.weighted({3: 1, 8: 3}, 1_009).owners)
    assert counts == pytest.approx({3: 252, 8: 757}, abs=1)


def test_adding_shard_moves_few_slots_between_existing_shards():
    owner_pairs = zip(
        ShardLookupTable.even(50).owners, ShardLookupTable.even(51).owners, strict=True
    )
    assert sum(before != after != 50 for before, after in owner_pairs) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("n_shards", "n_slots"), [(4, 1_000), (0, 11), (12, 11), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(n_shards, n_slots):
    with pytest.raises(ValueError):
        ShardLookupTable.even(n_shards, n_slots)


def test_writes_each_row_to_shard_that_owns_its_slot(spark, tmp_path):
    lookup_table = ShardLookupTable.even(5, 101)
    rows = [(n, "same text") for n in range(1_000)]
    rows += [rows[0], (None, None), (None, ""), (-1, "long " * 300_000)]
    written = write_shards(
        make_documents(spark, rows), lookup_table, str(tmp_path / "shards")
    ).collect()
    assert Counter(row[:2] for row in written) == Counter(
        rows
    ) and preserves_conflicting_columns(written)
    assert all(row.shard == lookup_table.owners[row.slot] for row in written)
    assert len({(row.doc_id, row.slot) for row in written}) == 1_002
    assert min(Counter(row.shard for row in written).values()) > 150


def test_reassignment_overwrites_shard_column_without_shuffle(spark):
    assigned_df = assign_shards(
        spark.range(50).toDF("doc_id"), ShardLookupTable.even(9, 101)
    )
    reassigned_df = assign_shards(assigned_df, ShardLookupTable.even(1, 101))
    assert reassigned_df.columns == ["doc_id", "slot", "shard"]
    assert {row.shard for row in reassigned_df.collect()} == {0}
    assert (
        "ShuffleQueryStage"
        not in reassigned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    written_df = write_shards(
        make_documents(spark, []),
        ShardLookupTable.even(2, 11),
        str(tmp_path / "shards"),
    )
    assert written_df.collect() == []
