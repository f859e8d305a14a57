"""Tests for Burrows-Wheeler transform (BWT) merging and substring deduplication, checked against brute force."""

import math
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import bwt
from daybook.llm.substring_dedup import remove_duplicate_substrings
from daybook.sources.datasets import read_dataset
from tests.llm.builders import make_documents, random_words

SYMBOL_SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=5
)


def as_text(strings):
    return np.array(
        [symbol for string in strings for symbol in (*string, bwt.END_SYMBOL)],
        np.uint16,
    )


def brute_force_dedup(rows, length):
    rows = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, _, text in sorted(rows, key=lambda row: row[0]):
        for start in range(len(text) - length + 1):
            first_rank.setdefault(text[start : start + length], rank)
    results = []
    for rank, doc_id, text in rows:
        spans = []
        for start in range(len(text) - length + 1):
            if first_rank[text[start : start + length]] < rank:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        deduped_text = b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        results.append(
            (doc_id, len(text), len(text) - len(deduped_text), spans, deduped_text)
        )
    return sorted(results, key=repr)


def run_substring_dedup(docs_df, *args, **kwargs):
    rows = remove_duplicate_substrings(docs_df, *args, **kwargs).collect()
    return sorted(
        ((*r[:3], [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows), key=repr
    )


@settings(deadline=None, database=None)
@given(st.lists(SYMBOL_SEQUENCES, min_size=1, max_size=4), st.integers(1, 14))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for text in map(as_text, shards):
        suffix_array = bwt.build_suffix_array(text)
        transforms.append(text[suffix_array - 1])
        suffixes += [
            bytes(text[start:].tolist()).split(b"\0")[0][:depth]
            for start in suffix_array
        ]
    merged = bwt.merge_bwts(transforms, depth)
    merged_suffixes = [suffixes[index] for index in merged.interleave]
    assert sorted(merged.interleave) == list(range(len(suffixes)))
    assert merged_suffixes == sorted(suffixes)
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *merged_suffixes], merged_suffixes, strict=False)
    ]
    assert merged.common_prefix.tolist() == expected_lcp


def test_removes_only_substrings_that_reach_min_length(spark):
    shared = "".join(map(chr, range(48, 98)))
    rows = [
        (1, f"-{shared}-"),
        (2, f"+{shared}+"),
        (3, f"*{shared[:49]}"),
        (4, f"{shared[49:]}!"),
    ]
    assert [row[3:] for row in run_substring_dedup(make_documents(spark, rows))] == [
        ([], rows[0][1].encode()),
        ([(1, 51)], b"++"),
        ([], rows[2][1].encode()),
        ([], rows[3][1].encode()),
    ]


@pytest.mark.parametrize(
    ("length", "crowded"), [(50, 10**6), (50, 2), (7, 5), (1, 9), (130, 99)]
)
def test_edge_cases_match_brute_force(spark, length, crowded):
    rng = random.Random(length)
    passages = [" ".join(random_words(rng, rng.randrange(3, 40))) for _ in range(25)]
    rows = [(n - 20, "é".join(rng.sample(passages, 4))) for n in range(60)]
    long_text = " ".join(random_words(rng, 60_000))
    rows += [
        (70, None),
        (71, ""),
        (72, "a" * 9_000),
        (73, "a" * 300),
        (74, "\0\0é" * 90),
    ]
    rows += [
        (75, "\0é\0" * 90),
        (76, long_text),
        (77, long_text[999:]),
        (78, "x y z " * 40),
    ]
    rows += [
        (78, "x y z " * 40),
        (None, passages[0] * 9),
        (None, "q" * 200),
        (None, "q" * 200),
    ]
    actual = run_substring_dedup(
        make_documents(spark, rows), length, crowded_anchor=crowded
    )
    assert actual == brute_force_dedup(rows, length)


def test_distributes_rows_of_skewed_id_across_blocks(spark, block_sizes):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 20)) for _ in range(200)]
    rows = [*enumerate(texts[:100]), *((None, text) for text in texts)]
    rows += [(50, texts[0])] * 20_000 + [(None, None)] * 500
    assert run_substring_dedup(
        make_documents(spark, rows), block_bytes=200_000
    ) == brute_force_dedup(rows, 50)
    assert max(block_sizes) < 100


def test_sample_corpus_matches_brute_force(spark, larger_sample_dir):
    docs_df = read_dataset(spark, larger_sample_dir, "documents")
    assert run_substring_dedup(docs_df) == brute_force_dedup(
        docs_df.select("doc_id", "text").collect(), 50
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(make_documents(spark, [])) == []
