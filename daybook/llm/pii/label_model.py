"""Train a PII span classifier from labeler votes by weak supervision, without ground truth labels.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm",
1979, and Ratner et al., "Data Programming", NeurIPS 2016. Spark counts the candidates for each
combination of kind, length bucket and votes. These counts are sufficient statistics for both the
label model and the classifier. The number of combinations depends on the labelers, not the corpus
size, and is at most 8 * 4 * 3 * 2**9.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.pii.candidates import PII_KINDS

_LENGTH_THRESHOLDS = (8, 16, 32)
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20.0
_RELIABILITY_RANGE = (0.55, 0.99)
_L2_PENALTY = 0.1
_MAX_EM_STEPS = 500
_NEWTON_STEPS = 25
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy when it does not abstain, and the span classifier weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, votes_df: DataFrame) -> SpanModel:
        """Fit on all of ``votes_df``, which needs ``kind``, ``start``, ``end`` and a ``votes`` struct."""
        labelers = votes_df.schema["votes"].dataType.names
        features = _build_features(labelers)
        count_rows = sorted(
            votes_df.groupBy(F.array(*features).alias("features")).count().collect()
        )
        inputs = np.array([row.features for row in count_rows], float).reshape(
            -1, len(features)
        )
        counts = np.array([row["count"] for row in count_rows], float)
        votes = inputs[:, : len(labelers)]
        reliabilities = estimate_reliabilities(votes, counts)
        # Treat spans with no positive vote as non-PII.
        targets = _posterior(votes, reliabilities) * (votes > 0).any(axis=1)
        weights = _fit_logistic(inputs, targets, counts)
        return cls(
            dict(zip(labelers, reliabilities.tolist(), strict=True)),
            (*weights.tolist(),),
        )

    def probability(self) -> Column:
        """Return the predicted probability that a span is PII, given its kind, length and votes."""
        terms = zip(
            self.weights, _build_features(list(self.reliabilities)), strict=True
        )
        return 1 / (1 + F.exp(-sum(weight * feature for weight, feature in terms)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation, weighting ``votes`` rows by ``counts``.

    Assumes that labelers are better than chance and make independent errors. Accuracy can only be
    inferred from agreement between labelers, so spans with a single vote are excluded.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_EM_STEPS):
        pii_counts = counts * _posterior(votes, reliabilities)
        n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        updated = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / n_votes
        reliabilities, previous = updated.clip(*_RELIABILITY_RANGE), reliabilities
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _build_features(labelers: list[str]) -> list[Column]:
    length = F.col("end") - F.col("start")
    return [
        *(F.col("votes")[name] for name in labelers),
        *((F.col("kind") == kind).cast("int") for kind in PII_KINDS),
        *((length >= threshold).cast("int") for threshold in _LENGTH_THRESHOLDS),
    ]


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft targets, using Newton steps of bounded size."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - targets)) + _L2_PENALTY * weights
        hessian = (inputs.T * (counts * predicted * (1 - predicted))) @ inputs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
