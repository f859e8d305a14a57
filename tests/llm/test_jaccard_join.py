"""Tests for PartEnum signatures and the Jaccard similarity join, checked against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from daybook.llm.arrays import sizes_to_offsets
from daybook.llm.jaccard_join import (
    JoinOptions,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from daybook.llm.partenum import Signatures
from daybook.llm.shingles import PackedSets
from tests.llm.builders import (
    make_documents,
    make_cluster_with_near_misses,
    preserves_conflicting_columns,
    random_words,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links_among(sets, threshold):
    pairs = combinations(sorted(sets.items()), 2)
    return {
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    }


def brute_force_groups(rows, options):
    sets = {doc_id: get_shingles(text, options.shingle_words) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in links_among(sets, options.threshold):
        low, high = sorted([group_ids[left], group_ids[right]])
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    return sorted((doc_id, len(sets[doc_id]), group_ids[doc_id]) for doc_id in sets)


def make_chained_near_duplicates():
    """Derive each text by editing a recent one, so many similar pairs do not include the cluster center."""
    rng, texts = random.Random(4), []
    boilerplate = random_words(rng, 30)
    for size in (2, 6, 12, 20, 40, 66, 130, 400):
        cluster = [random_words(rng, size) + boilerplate * (size % 20 == 0)]
        for _ in range(24):
            words = list(rng.choice(cluster[-3:]))
            for _ in range(rng.randrange(2 + size // 25)):
                position = rng.randrange(len(words) + 1)
                inserted = random_words(rng, rng.randrange(2))
                words[position : position + rng.randrange(2)] = inserted
            cluster.append(words)
        texts += map(" ".join, cluster)
    long_text = " ".join(random_words(rng, 80_000))
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "É",
        "é",
        "a " * 500,
        "a " * 5,
    ]
    texts += [long_text, long_text[:400_000]]
    rng.shuffle(texts)
    return list(enumerate(texts, -7))


@pytest.mark.parametrize("threshold", list(map(Fraction, ["3/4", "9/10", "1/3", "1"])))
@pytest.mark.parametrize("spread_bits", [64, 59])
def test_similar_sets_always_share_a_signature(threshold, spread_bits):
    """Fewer bits skew the elements into a few PartEnum partitions, exhausting the usable signatures."""
    rng, sets = random.Random(spread_bits), []
    for size in (2, 4, 8, 17, 20, 36, 40, 75, 150, 300):
        pool = [rng.getrandbits(spread_bits) for _ in range(size)]
        sets += [
            frozenset(rng.sample(pool, rng.randint(size // 2, size))) for _ in range(30)
        ]
    elements = np.array([element for s in sets for element in sorted(s)], np.uint64)
    signatures = Signatures.of(
        PackedSets(elements, sizes_to_offsets([len(s) for s in sets])), threshold
    )
    counts = Counter(signatures.usable().tolist())
    selected = signatures.listed(
        np.array([counts[value] for value in signatures.usable().tolist()])
    )
    signatures_by_set = [
        set(selected.signature[selected.owner == index]) for index in range(len(sets))
    ]
    similar_pairs = links_among(dict(enumerate(sets)), threshold)
    assert similar_pairs and all(
        signatures_by_set[a] & signatures_by_set[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize(
    "options", [JoinOptions(), JoinOptions(Fraction(4, 5), 2, tile_rows=3)]
)
def test_groups_match_brute_force(spark, options):
    rows = make_chained_near_duplicates()
    groups_df = find_similarity_groups(
        make_documents(spark, [*rows, rows[0], (None, "no id")]), options
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(rows, options)


def test_near_misses_are_not_compared_with_every_cluster_member(spark, compared_pairs):
    rows = make_cluster_with_near_misses(150, 50)
    groups_df = find_similarity_groups(make_documents(spark, rows))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(
        rows, JoinOptions()
    )
    assert sum(compared_pairs) <= 2 * len(rows)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5)])
def test_forced_shingle_ranking_finds_all_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr("daybook.llm.jaccard_join._FEW_OUTSIDE", 0)
    rows = [
        *make_chained_near_duplicates(),
        (1_000, "a b c d e f g h"),
        (1_001, "a b c d e f g"),
    ]
    pairs_df, _ = find_similar_pairs(
        make_documents(spark, rows), JoinOptions(threshold, tile_rows=2)
    )
    first_ids = {get_shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = links_among(
        {doc_id: shingles for shingles, doc_id in first_ids.items()}, threshold
    )
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected)


def test_skewed_id_collapses_to_one_row_in_its_block(spark, block_sizes):
    rows = [
        (1, "copy 0"),
        (3, "copy 1"),
        *((2, f"copy {n % 50}") for n in range(3_000)),
    ]
    groups_df = find_similarity_groups(
        make_documents(spark, rows), JoinOptions(block_bytes=20_000)
    )
    assert sorted(map(tuple, groups_df.collect())) == [(1, 1, 1), (2, 1, 1), (3, 1, 3)]
    assert sum(block_sizes) == 3


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_chained_near_duplicates()
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, rows), JoinOptions(tile_rows=5)
    )
    first_ids = {get_shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    expected = links_among(
        {doc_id: shingles for shingles, doc_id in first_ids.items()}, Fraction(3, 4)
    )
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected)
    assert {row.doc_id: row.representative for row in members_df.collect()} == {
        doc_id: first_ids[shingles] if (shingles := get_shingles(text, 5)) else doc_id
        for doc_id, text in rows
    }


def test_keeps_one_row_per_group(spark):
    at_threshold = [(5, "a b c d e f g h"), (6, "a b c d e f g")]
    below_threshold = [(7, "k l m n o p q"), (8, "k l m n o p")]
    edge_cases = [
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, None),
        (None, "twice"),
        (9, "b"),
        (9, "a"),
    ]
    docs_df = make_documents(spark, at_threshold + below_threshold + edge_cases)
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and preserves_conflicting_columns(rows)
    assert Counter(row[:2] for row in rows) == Counter(
        [at_threshold[0], *below_threshold, *edge_cases[1:5], (9, "a")]
    )


def test_avoids_extra_shuffle_when_ids_are_unique(spark, capsys):
    deduped_df = drop_near_duplicates(
        make_documents(spark, [(1, "a b"), (2, "A  b"), (3, "c"), (None, "c")])
    )
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter([1, 3, None])


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(make_documents(spark, [])).collect() == []
