"""Tests for detecting benchmark n-grams with a suffix automaton and removing them from the corpus."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.decontamination import decontaminate, find_contamination
from daybook.llm.suffix_automaton import SuffixAutomaton
from daybook.sources.datasets import create_small_df
from tests.llm.builders import (
    make_documents,
    preserves_conflicting_columns,
    random_words,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(words, items, window):
    matched_positions, item_ids = set(), set()
    for item_id, item in items:
        width = min(window, len(item))
        ngrams = {
            tuple(item[n : n + width]) for n in range(len(item) - width + 1) if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return matched_positions, item_ids


def make_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id BIGINT, text STRING")


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(WORD_LISTS, max_size=6), WORD_LISTS, st.integers(1, 6))
def test_automaton_matches_brute_force(items, words, window):
    items = [(str(index), item) for index, item in enumerate(items)]
    spans, item_ids, _ = SuffixAutomaton(items, window).overlap(words)
    matched_positions = {position for span in spans for position in range(*span)}
    assert (matched_positions, item_ids) == brute_force_contamination(
        words, items, window
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 250])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, automaton_bytes
):
    rng = random.Random(0)
    passages = [" ".join(random_words(rng, 25)) for _ in range(4)]
    items = [
        *enumerate(passages, 8),
        (9, passages[0]),
        (2, "Élan, VITAL!"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "no id here")]
    filler = " ".join(random_words(rng, 50_000))
    texts = [
        None,
        "",
        "Élan vital",
        "élan vital",
        "no_id-here",
        "\n".join(passages).upper(),
    ]
    texts += [" ".join(passages[1].split()[:n]) for n in (9, 10)] + [
        f"{filler} {passages[2]}"
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), (2, texts[2]), (None, texts[2])]
    )
    result = find_contamination(
        docs_df, make_items_df(spark, items), automaton_bytes=automaton_bytes
    )
    result = result.collect()
    assert len(result) == len(texts) + 2 and preserves_conflicting_columns(result)
    items = [(str(item_id or ""), tokenize(text)) for item_id, text in items]
    for row in result:
        words = tokenize(row.text)
        matched_positions, item_ids = brute_force_contamination(words, items, 10)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(item_ids),
        )
        matched_words = [
            word
            for start, end in row.char_spans
            for word in tokenize(row.text[start:end])
        ]
        assert matched_words == [
            words[position] for position in sorted(matched_positions)
        ]


def test_removes_short_matches_and_drops_documents_with_long_or_dominant_matches(spark):
    items_df = make_items_df(spark, [(1, "a b c d e f g")])
    filler = "😀 " * 30
    texts = [
        f"{filler}a b (B, c d) c.",
        f"{filler}a b c d e",
        "a b c é",
        "a b x",
        None,
        "",
    ]
    docs_df = make_documents(spark, enumerate(texts))
    clean_df = decontaminate(docs_df, items_df, window=3, max_match_words=4)
    assert clean_df.columns == docs_df.columns
    assert dict(clean_df.select("doc_id", "text").collect()) == {
        0: f"{filler}a b (…) c.",
        3: "a b x",
        4: None,
        5: "",
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            make_documents(spark, [(1, "a")]), make_items_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            make_documents(spark, []), make_items_df(spark, [(1, "a")])
        ).count()
        == 0
    )
