"""Count greedy WordPiece tokens in linear time, without materializing them.

See Song et al., "Fast WordPiece Tokenization", EMNLP 2021. The vocabulary is stored in a trie. When
the next character has no transition, a failure link gives the node where matching resumes after
the longest pieces are popped, along with the number of pieces popped. No character is read twice.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import sizes_to_offsets, chunk_texts
from daybook.llm.columns import text_or_empty, with_struct_fields
from daybook.llm.shipping import ship_library

MAX_VOCABULARY_CHARACTERS = 4_000_000

# A word is a run of letters and digits, or any other single non-whitespace character.
WORD_PATTERN = re.compile(r"[^\W_]+|\S")

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_CHUNK_BYTES = 4 << 20


class WordPieceAutomaton:
    """A vocabulary trie of word-initial and continuation pieces."""

    def __init__(self, starting: Iterable[str], continuing: Iterable[str]) -> None:
        pieces = [(_WORD_START, piece) for piece in starting if piece]
        pieces += [(_WORD_REST, piece) for piece in continuing if piece]
        if sum(len(piece) for _, piece in pieces) > MAX_VOCABULARY_CHARACTERS:
            raise ValueError("The vocabulary is too large to be broadcast")
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(root, piece) for root, piece in pieces}
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], marker: str = "##"
    ) -> WordPieceAutomaton:
        """Build from a vocabulary whose continuation pieces are prefixed with ``marker``."""
        marked, unmarked = _split_by_marker(pieces, marker)
        return cls(starting=unmarked, continuing=marked)

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> WordPieceAutomaton:
        """Build from the text pieces of a SentencePiece model, ignoring its merge order."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (
            model.id_to_piece(idx)
            for idx in range(model.vocab_size())
            if not (
                model.is_control(idx) or model.is_unknown(idx) or model.is_byte(idx)
            )
        )
        marked, unmarked = _split_by_marker(pieces, "\N{LOWER ONE EIGHTH BLOCK}")
        return cls(starting=marked, continuing=unmarked)

    def count_pieces(self, word: str) -> int:
        """Count the longest-match-first pieces in ``word``; return 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for character in word:
            while (child := edges[node].get(character)) is None:
                count += pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node != _WORD_REST:
            count += pop_counts[node]
            node = failure_links[node]
            if node == _NOWHERE:
                return 0
        return count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links breadth-first, since each depends only on shallower nodes."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                    continue
                fallback = self._failure[parent]
                n_popped = self._popped[parent]
                while fallback != _NOWHERE and character not in self._edges[fallback]:
                    n_popped += self._popped[fallback]
                    fallback = self._failure[fallback]
                if fallback != _NOWHERE:
                    self._failure[node] = self._edges[fallback][character]
                    self._popped[node] = n_popped


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts may have any
    length. Null, empty and blank texts get zero counts, and invalid UTF-8 bytes are read as the
    replacement character. Duplicate rows are each counted, and empty input gives an empty result.
    """
    ship_library(docs.sparkSession)
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS))
    def count_batch(texts: pa.Array) -> pa.Array:
        counts = [
            _count_texts(chunk, automaton_bc.value)
            for chunk in chunk_texts(texts, _CHUNK_BYTES)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(counts, axis=1)), _COUNT_COLUMNS
        )

    return with_struct_fields(
        docs, count_batch(F.make_valid_utf8(text_or_empty(text_col)))
    )


def _count_texts(texts: pa.Array, automaton: WordPieceAutomaton) -> np.ndarray:
    """Return the word, token and unknown-token counts of each text.

    Each distinct whitespace-delimited segment is tokenized only once.
    """
    split_texts = pc.ascii_split_whitespace(texts)
    segments = split_texts.flatten().dictionary_encode()
    n_pieces, word_offsets = [], [0]
    for segment in segments.dictionary.to_numpy(zero_copy_only=False):
        n_pieces.extend(map(automaton.count_pieces, WORD_PATTERN.findall(segment)))
        word_offsets.append(len(n_pieces))
    n_pieces = np.array(n_pieces, np.int64)
    word_offsets = np.array(word_offsets)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        segment_totals = np.diff(sizes_to_offsets(word_values)[word_offsets])
        prefix_sums = sizes_to_offsets(segment_totals[segments.indices.to_numpy()])
        return np.diff(prefix_sums[split_texts.offsets.to_numpy()])

    return np.stack(
        [
            sum_by_text(n_pieces >= 0),
            sum_by_text(np.maximum(n_pieces, 1)),
            sum_by_text(n_pieces == 0),
        ]
    )


def _split_by_marker(pieces: Iterable[str], marker: str) -> tuple[list[str], list[str]]:
    marked, unmarked = [], []
    for piece in pieces:
        (marked if piece.startswith(marker) else unmarked).append(
            piece.removeprefix(marker)
        )
    return marked, unmarked
