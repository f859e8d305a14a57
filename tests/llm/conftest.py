"""Fixtures for the corpus tests."""

import pytest

from daybook.llm import blocks, jaccard_join


@pytest.fixture
def block_sizes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of every block that ``blocks.deal`` produces during the test."""
    sizes, original_deal = [], blocks.deal

    def deal_spy(*args):
        grouped_by_block = original_deal(*args)
        sizes.extend(row["count"] for row in grouped_by_block.count().collect())
        return grouped_by_block

    monkeypatch.setattr(blocks, "deal", deal_spy)
    return sizes


@pytest.fixture
def compared_pairs(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of candidate pairs in each verification step, which compares full shingle sets."""
    counts = []
    original_verified = jaccard_join._verified

    def verified_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    return counts
