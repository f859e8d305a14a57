"""Tests for temperature-based source weights and the resulting data mixture."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from daybook.llm.mixing import MixPolicy, mix_sources, compute_source_budgets
from daybook.sources.datasets import create_small_df
from tests.llm.builders import (
    preserves_conflicting_columns,
    uses_python_execution,
    with_conflicting_columns,
)

SOURCE_SIZES = {"web": 900_000, "books": 60_000, "code": 20_000, "law": 20_000}


def compute_budgets(spark, sizes, **policy_kwargs):
    sizes_df = create_small_df(
        spark, sizes.items(), "source STRING, source_tokens BIGINT"
    )
    return {
        row.source: row
        for row in compute_source_budgets(
            sizes_df, MixPolicy(**policy_kwargs)
        ).collect()
    }


def make_corpus_df(spark, rows):
    schema = "doc_id BIGINT, text STRING, source STRING"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def test_exponent_achieves_target_entropy(spark):
    budgets = compute_budgets(
        spark, {**SOURCE_SIZES, "void": 0}, target_entropy=0.8, max_epochs=100
    )
    normalizer = sum(size ** budgets["web"].exponent for size in SOURCE_SIZES.values())
    assert {name: row.weight for name, row in budgets.items()} == pytest.approx(
        {
            name: size ** budgets["web"].exponent / normalizer
            for name, size in SOURCE_SIZES.items()
        }
    )
    entropy = -sum(row.weight * math.log(row.weight) for row in budgets.values())
    assert entropy == pytest.approx(0.8 * math.log(4))


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    budgets = compute_budgets(
        spark, SOURCE_SIZES, target_entropy=1.0, max_epochs=3, budget_ratio=1.0
    )
    assert budgets["law"].budget == 60_000
    assert sum(row.budget for row in budgets.values()) == pytest.approx(
        1_000_000, abs=2
    )


def test_single_source_gets_entire_budget(spark):
    assert compute_budgets(spark, {"only": 10})["only"].budget == 8


def test_samples_each_source_epoch_by_epoch_up_to_its_budget(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["small"] * 30 + [None] * 60
    rows = [
        (n, "word " * rng.randint(1, 30), source) for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "no id", "small"),
        (900, None, "void"),
        (901, " ", "small"),
    ]
    rows += [(902, "long " * 3_000, "hot")]
    source_docs = defaultdict(Counter)
    for doc_id, text, source in rows:
        if text and text.strip():
            source_docs[source][doc_id, len(text.split())] += 1
    sizes = {
        source: sum(n for _, n in docs.elements())
        for source, docs in source_docs.items()
    }
    policy_kwargs = {"target_entropy": 0.9, "max_epochs": 2.5, "block_tokens": 200}

    mixed_df = mix_sources(make_corpus_df(spark, rows), MixPolicy(**policy_kwargs))
    sampled = sorted(mixed_df.collect(), key=lambda row: row.token_offset)
    assert preserves_conflicting_columns(sampled) and not uses_python_execution(
        mixed_df
    )
    assert {row.source for row in sampled} == set(sizes) and max(
        row.epoch for row in sampled
    ) == 2
    for source, allocation in compute_budgets(spark, sizes, **policy_kwargs).items():
        stream = [row for row in sampled if row.source == source]
        end_offsets = list(accumulate(row.n_tokens for row in stream))
        assert [row.token_offset for row in stream] == [0, *end_offsets[:-1]]
        assert stream[-1].token_offset < allocation.budget <= end_offsets[-1]
        for epoch in range(stream[-1].epoch + 1):
            seen = Counter(
                (row.doc_id, row.n_tokens) for row in stream if row.epoch == epoch
            )
            assert seen == source_docs[source] or (
                epoch == stream[-1].epoch and seen <= source_docs[source]
            )

    rerun_df = mix_sources(
        make_corpus_df(spark, rows[::-1]).repartition(7), MixPolicy(**policy_kwargs)
    )
    assert Counter(rerun_df.collect()) == Counter(sampled)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(make_corpus_df(spark, rows)).collect() == []


def test_rejects_budget_ratio_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixPolicy(max_epochs=2, budget_ratio=3)
