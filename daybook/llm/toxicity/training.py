"""Fit the network to document-level labels with multiple-instance learning.

A toxic document has at least one toxic window, and a clean one has none. The first epoch samples
windows at random. In each later epoch the current model selects every document's highest-scoring
window: these are the positive examples in toxic documents and the hard negatives in clean ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from daybook.llm import arrays
from daybook.llm.toxicity.features import PADDING, Vocabulary, TokenizedTexts
from daybook.llm.toxicity.model import ToxicityModel, segment_sum
from daybook.llm.toxicity.network import (
    ForwardPass,
    Parameters,
    initialize_parameters,
    sigmoid,
)


@dataclass(frozen=True)
class TrainingOptions:
    """Sample limits, model size and training hyperparameters.

    Each class is limited to ``sample_documents`` documents and ``sample_bytes`` of text in total.
    The vocabulary holds the ``frequent_words`` most frequent words, plus up to ``telling_inputs``
    words and as many n-grams whose association with a label exceeds ``min_association`` (G-test).
    """

    sample_documents: int = 4_000
    sample_bytes: int = 6 << 20
    frequent_words: int = 200
    telling_inputs: int = 4_000
    min_association: float = 14.0
    embedding_size: int = 8
    hidden_size: int = 12
    epochs: int = 4
    steps_per_epoch: int = 100
    batch_windows: int = 128
    learning_rate: float = 0.01
    input_dropout: float = 0.2
    embedding_decay: float = 1e-4
    seed: int = 0


def fit(
    texts: pa.Array, labels: np.ndarray, toxic_odds: float, options: TrainingOptions
) -> ToxicityModel:
    """Train on a sample, then adjust the bias to the ``toxic_odds`` of all labelled documents.

    If either class has no text with words, every text gets the same score.
    """
    rng = np.random.default_rng(options.seed)
    parameters = initialize_parameters(options.embedding_size, options.hidden_size, rng)
    unique_idx = _deduplicate_by_minhash(TokenizedTexts.of(texts), labels)
    tokenized = TokenizedTexts.of(texts.take(unique_idx))
    labels = labels[unique_idx]
    vocabulary = _build_vocabulary(tokenized, labels, options)
    parameters["embeddings"] = np.zeros(
        (len(vocabulary), options.embedding_size), np.float32
    )
    model = ToxicityModel(vocabulary, parameters)
    if labels.all() or not labels.any():
        parameters["output_bias"] += math.log(
            (labels.sum() + 1) / ((~labels).sum() + 1.5)
        )
        return model

    trainer = _Trainer(model, tokenized, options, rng)
    windows, window_offsets = tokenized.windows()
    n_windows = np.diff(window_offsets)
    toxic_idx = np.flatnonzero(labels)
    clean_idx = np.flatnonzero(~labels)
    n_positives = options.batch_windows // 4
    targets = np.repeat(np.float32([1, 0]), [n_positives, 3 * n_positives])
    for epoch in range(options.epochs):
        if epoch:
            score_order = np.lexsort(
                (-trainer.logits(windows), arrays.expand_segment_indices(n_windows)[0])
            )
            top_window_idx = score_order[window_offsets[:-1]]
        for _ in range(options.steps_per_epoch):
            doc_idx = np.append(
                rng.choice(toxic_idx, n_positives),
                rng.choice(clean_idx, 3 * n_positives),
            )
            window_idx = window_offsets[doc_idx] + rng.integers(n_windows[doc_idx])
            if epoch:
                window_idx[: 3 * n_positives] = top_window_idx[
                    doc_idx[: 3 * n_positives]
                ]
            trainer.learn(windows[window_idx], targets)
    # Correct for sampling: each batch's top-scoring windows had a 2:1 clean-to-toxic ratio.
    parameters["output_bias"] += math.log(2 * toxic_odds)
    return model


class _Trainer:
    """Updates the model in place with Adam (Kingma and Ba, ICLR 2015) on the logistic loss."""

    def __init__(
        self,
        model: ToxicityModel,
        tokenized: TokenizedTexts,
        options: TrainingOptions,
        rng: np.random.Generator,
    ) -> None:
        self._model = model
        self._options = options
        self._random = rng
        self._word, self._embedding = model.vocabulary.inputs(tokenized)
        self._n_inputs = np.bincount(self._word, minlength=len(tokenized.hashes) + 1)
        self._first_input = arrays.sizes_to_offsets(self._n_inputs)
        self._means = {
            name: np.zeros_like(value) for name, value in model.parameters.items()
        }
        self._squares = {
            name: np.zeros_like(value) for name, value in model.parameters.items()
        }
        self._n_steps = 0

    def logits(self, windows: np.ndarray) -> np.ndarray:
        vectors = self._model.word_vectors(
            self._word, self._embedding, len(self._n_inputs)
        )
        return self._model.window_logits(windows, vectors)

    def learn(self, windows: np.ndarray, targets: np.ndarray) -> None:
        parameters = self._model.parameters
        tokens = windows.T.ravel()
        token_idx, feature_idx = arrays.expand_segment_indices(self._n_inputs[tokens])
        embedding_ids = self._embedding[
            self._first_input[tokens[token_idx]] + feature_idx
        ]
        keep_prob = 1 - self._options.input_dropout
        keep_mask = self._random.random(len(token_idx)) < keep_prob
        token_idx = token_idx[keep_mask]
        embedding_ids = embedding_ids[keep_mask]
        inputs = (
            segment_sum(parameters["embeddings"][embedding_ids], token_idx, len(tokens))
            / keep_prob
        )
        inputs = inputs.reshape(*windows.T.shape, -1)

        forward = ForwardPass(parameters, inputs, windows.T != PADDING, learning=True)
        gradients, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - targets) / len(targets)
        )
        d_features = d_inputs.reshape(len(tokens), -1)[token_idx] / keep_prob
        gradients["embeddings"] = segment_sum(
            d_features, embedding_ids, len(parameters["embeddings"])
        )
        gradients["embeddings"] += (
            self._options.embedding_decay * parameters["embeddings"]
        )
        self._descend(gradients)

    def _descend(self, gradients: Parameters) -> None:
        """Apply one Adam update. Embeddings share a step size so rare features change slowly."""
        self._n_steps += 1
        correction = math.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            second_moment = self._squares[name]
            scale = np.sqrt(
                second_moment.mean()
                if name == "embeddings" and second_moment.size
                else second_moment
            )
            step = (
                self._options.learning_rate
                * correction
                * self._means[name]
                / (scale + 1e-8)
            )
            self._model.parameters[name] -= step


def _deduplicate_by_minhash(
    tokenized: TokenizedTexts, labels: np.ndarray
) -> np.ndarray:
    """Return the indices of texts that contain words, excluding near-duplicates.

    A near-duplicate shares a trigram MinHash with an earlier text of the same label. Without
    deduplication, every rare word in a cluster of duplicates would appear to predict its label.
    """
    nonempty_idx = np.flatnonzero(np.diff(tokenized.offsets))
    trigrams = arrays.rolling_hashes(
        np.append(tokenized.hashes[tokenized.tokens], np.zeros(2, "u8")), 3
    )
    is_first = np.ones(len(nonempty_idx), bool)
    for _ in range(3):
        trigrams = arrays.mix64(trigrams)
        minhashes = np.minimum.reduceat(trigrams, tokenized.offsets[nonempty_idx])
        is_first &= ~pd.Index(minhashes ^ labels[nonempty_idx]).duplicated()
    return nonempty_idx[is_first]


def _compute_document_frequencies(
    tokenized: TokenizedTexts, doc_mask: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(tokenized.hashes))
    for i in np.flatnonzero(doc_mask):
        counts[
            np.unique(tokenized.tokens[tokenized.offsets[i] : tokenized.offsets[i + 1]])
        ] += 1
    return counts


def _build_vocabulary(
    tokenized: TokenizedTexts, labels: np.ndarray, options: TrainingOptions
) -> Vocabulary:
    toxic_freq = _compute_document_frequencies(tokenized, labels)
    total_freq = toxic_freq + _compute_document_frequencies(tokenized, ~labels)
    toxic_fraction = (toxic_freq.sum() + 1) / (total_freq.sum() + 2)

    def select_features(n_toxic: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        observed = np.stack([n_toxic, n_total - n_toxic])
        expected = np.outer([toxic_fraction, 1 - toxic_fraction], n_total)
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        top_idx = np.argsort(-g_statistic, kind="stable")[: options.telling_inputs]
        return top_idx[g_statistic[top_idx] > options.min_association]

    frequent_words = np.argsort(-total_freq, kind="stable")[: options.frequent_words]
    word_ids, hashes = tokenized.grams()
    ngram_ids, ngram_hashes = pd.factorize(hashes)
    selected_ngrams = select_features(
        np.bincount(ngram_ids, toxic_freq[word_ids]),
        np.bincount(ngram_ids, total_freq[word_ids]),
    )
    selected_words = np.union1d(frequent_words, select_features(toxic_freq, total_freq))
    return Vocabulary(tokenized.hashes[selected_words], ngram_hashes[selected_ngrams])
