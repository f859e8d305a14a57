"""Input features for the network: words, their character n-grams, and sliding word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import arrays

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
PADDING = -1

_NGRAM_BYTES = (5, 7)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as word ids: text i is ``tokens[offsets[i]:offsets[i + 1]]``.

    ``spellings`` concatenates the distinct words, each padded with a space on both sides.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    spellings: np.ndarray
    spelling_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase and tokenize into runs of ASCII letters, digits and non-ASCII characters."""
        data, offsets = arrays.flatten_to_bytes(pc.utf8_lower(texts))
        is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        starts, stops = arrays.find_word_bounds(is_word_byte, offsets)
        tokens, hashes = pd.factorize(arrays.hash_spans(data, starts, stops))
        token_idx = np.empty(len(hashes), np.int64)
        token_idx[tokens] = np.arange(len(tokens))
        lengths = (stops - starts)[token_idx]
        word_ids, positions = arrays.expand_segment_indices(lengths)
        spellings = np.full(len(word_ids) + 2 * len(hashes), ord(" "), np.uint8)
        spellings[np.arange(len(word_ids)) + 2 * word_ids + 1] = data[
            starts[token_idx][word_ids] + positions
        ]
        token_offsets = np.searchsorted(starts, offsets)
        return cls(
            tokens.astype(np.int32), token_offsets, hashes, spellings, lengths + 2
        )

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of every character n-gram in the distinct words."""
        word_ids = np.repeat(
            np.arange(len(self.hashes), dtype=np.int32), self.spelling_sizes
        )
        ngram_word_ids, ngram_hashes = [], []
        for width in _NGRAM_BYTES:
            is_within_word = word_ids[: 1 - width] == word_ids[width - 1 :]
            ngram_word_ids.append(word_ids[: 1 - width][is_within_word])
            ngram_hashes.append(
                arrays.rolling_hashes(self.spellings, width)[is_within_word]
            )
        return np.concatenate(ngram_word_ids), np.concatenate(ngram_hashes)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping token windows covering every word, and each text's window offset.

        A text's last window ends with its last word. A short or empty text has one padded window.
        """
        n_words = np.diff(self.offsets)
        last_start = np.maximum(n_words - WINDOW_WORDS, 0)
        n_windows = 1 - (-last_start // WINDOW_STRIDE)
        text_idx, window_idx = arrays.expand_segment_indices(n_windows)
        starts = self.offsets[text_idx] + np.minimum(
            window_idx * WINDOW_STRIDE, last_start[text_idx]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= self.offsets[text_idx + 1, None]] = len(self.tokens)
        return np.append(self.tokens, np.int32(PADDING))[
            positions
        ], arrays.sizes_to_offsets(n_windows)


class Vocabulary:
    """Maps words and n-grams to embedding ids in a single id space, with words first."""

    def __init__(self, word_hashes: np.ndarray, ngram_hashes: np.ndarray) -> None:
        self._words = pd.Index(word_hashes)
        self._grams = pd.Index(ngram_hashes)

    def __len__(self) -> int:
        return len(self._words) + len(self._grams)

    def inputs(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and their embedding ids, sorted by word id."""
        word_idx = self._words.get_indexer(tokenized.hashes)
        ngram_word_ids, ngram_hashes = tokenized.grams()
        ngram_idx = self._grams.get_indexer(ngram_hashes)
        word_ids = np.append(
            np.flatnonzero(word_idx >= 0), ngram_word_ids[ngram_idx >= 0]
        )
        embedding_ids = np.append(
            word_idx[word_idx >= 0], len(self._words) + ngram_idx[ngram_idx >= 0]
        )
        order = np.argsort(word_ids, kind="stable")
        return word_ids[order], embedding_ids[order]
