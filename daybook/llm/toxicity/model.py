"""A trained toxicity model that scores each text by its maximum window score."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm import arrays
from daybook.llm.toxicity.features import PADDING, Vocabulary, TokenizedTexts
from daybook.llm.toxicity.network import ForwardPass, Parameters, sigmoid

CHUNK_BYTES = 4 << 20

_BATCH_WINDOWS = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary and the network parameters, including the vocabulary's ``embeddings``."""

    vocabulary: Vocabulary
    parameters: Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each of one or more texts; 0 if it has no words."""
        scores = []
        for chunk in arrays.chunk_texts(texts, CHUNK_BYTES):
            tokenized = TokenizedTexts.of(chunk)
            windows, window_offsets = tokenized.windows()
            vectors = self.word_vectors(
                *self.vocabulary.inputs(tokenized), len(tokenized.hashes)
            )
            max_logits = np.maximum.reduceat(
                self.window_logits(windows, vectors), window_offsets[:-1]
            )
            scores.append(
                sigmoid(max_logits.astype(np.float64))
                * (np.diff(tokenized.offsets) > 0)
            )
        return np.concatenate(scores)

    def word_vectors(
        self, word_ids: np.ndarray, embedding_ids: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Sum each word's own and n-gram embeddings, adding a final zero row for padding."""
        return segment_sum(
            self.parameters["embeddings"][embedding_ids], word_ids, n_words + 1
        )

    def window_logits(self, windows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = windows[start : start + _BATCH_WINDOWS].T
            inputs = vectors.take(batch, axis=0)
            forward = ForwardPass(
                self.parameters, inputs, batch != PADDING, learning=False
            )
            logits[start : start + _BATCH_WINDOWS] = forward.logits
        return logits


def segment_sum(
    rows: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum ``rows`` by segment id, returning one row per id from 0 to ``n_segments - 1``."""
    sums = [np.bincount(segment_ids, column, n_segments) for column in rows.T]
    return np.stack(sums, axis=1, dtype=rows.dtype)
