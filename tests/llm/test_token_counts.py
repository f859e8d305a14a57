"""Tests that the linear-time WordPiece automaton gives the same token counts as greedy longest-match-first."""

import os

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from daybook.llm.queries import VOCABULARY_FILE, token_counts
from daybook.llm.token_counts import WORD_PATTERN, WordPieceAutomaton, count_tokens
from daybook.sources.datasets import read_dataset
from tests.llm.builders import make_documents, preserves_conflicting_columns

PIECE_SETS = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)
AUTOMATON = WordPieceAutomaton.from_word_pieces(
    ["un", "a", "##aff", "##able", "##a", "##é", ","]
)


def greedy_token_count(word, start_pieces, suffix_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (suffix_pieces if count else start_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word.removeprefix(max(matches, key=len)), count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    PIECE_SETS,
    PIECE_SETS,
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=5),
)
def test_counts_match_greedy_tokenization(start_pieces, suffix_pieces, words):
    start_pieces = start_pieces | {"a"}
    suffix_pieces = suffix_pieces | {"a", "b"}
    automaton = WordPieceAutomaton(start_pieces, suffix_pieces)
    for word in words:
        assert automaton.count_pieces(word) == greedy_token_count(
            word, start_pieces, suffix_pieces
        )


def test_counts_tokens_in_edge_case_texts(spark):
    expected = {
        "unaffable, unknown aé": (4, 7, 1),
        None: (0, 0, 0),
        "": (0, 0, 0),
        " \n\t": (0, 0, 0),
        "a" * 300_000: (1, 300_000, 0),
        "a ! " * 1_100_000: (2_200_000, 2_200_000, 1_100_000),
    }
    docs_df = make_documents(
        spark, [*((None, text) for text in expected), (1, ""), (1, "")]
    )
    rows = count_tokens(
        docs_df.withColumn("n_tokens", docs_df.row), AUTOMATON
    ).collect()
    assert len(rows) == 8 and preserves_conflicting_columns(rows)
    assert all(
        (row.n_words, row.n_tokens, row.n_unknown) == expected[row.text] for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents(spark, []), AUTOMATON).collect() == []


def test_sample_corpus_counts_match_wordpiece_tokenizer(spark, sample_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(token_id) for token_id in range(model.vocab_size())]
    pieces = [piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces]
    vocab = {piece: token_id for token_id, piece in enumerate([*pieces, "[UNK]"])}
    tokenizer = WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = {
        row.doc_id: sum(
            len(tokenizer.tokenize(word)) for word in WORD_PATTERN.findall(row.text)
        )
        for row in read_dataset(spark, sample_dir, "documents").collect()
    }
    assert (
        dict(token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect())
        == expected
    )
