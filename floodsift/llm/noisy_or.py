"""Noisy-OR model for multiple-instance learning, trained on a bounded sample of bags.

A document is a bag of sentences, and is positive if any sentence or a small leak term activates.
A sentence's probability is logistic in its cue weights, rescaled to 0 when it has no cues, so length
alone never makes a document positive. Probabilities are represented as additive hazards, -log(1 - p).
"""

from typing import NamedTuple

import numpy as np

_BIAS = -4.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.25
_MAX_LEAK = 0.3


class Bags(NamedTuple):
    """Labelled documents, with index arrays mapping cue occurrences to sentences and sentences to documents."""

    labels: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_use: np.ndarray
    cue_of_use: np.ndarray


def hazard(evidence: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard from ``evidence``, the sum of its cue weights."""
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities."""
    return -np.expm1(-hazards)


def _gradient(
    bags: Bags, weights: np.ndarray, leak: float, label_noise: float
) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to each weight, followed by log(leak)."""
    evidence = np.bincount(
        bags.sentence_of_use, weights[bags.cue_of_use], len(bags.document_of_sentence)
    )
    doc_hazard = leak + np.bincount(
        bags.document_of_sentence, hazard(evidence), len(bags.labels)
    )
    neg_prob = (1 - label_noise) * np.exp(-doc_hazard)
    grad_hazard = np.where(
        bags.labels,
        -np.exp(-doc_hazard) / hazard_to_probability(doc_hazard),
        neg_prob / (neg_prob + label_noise),
    )
    grad_evidence = grad_hazard[bags.document_of_sentence] / (
        1 + np.exp(-_BIAS - evidence)
    )
    grad_weights = np.bincount(
        bags.cue_of_use, grad_evidence[bags.sentence_of_use], len(weights)
    )
    return np.append(grad_weights, leak * grad_hazard.sum())


def fit(
    bags: Bags, initial_weights: np.ndarray, penalty: float, label_noise: float = 0.01
) -> tuple[np.ndarray, float]:
    """Fit the cue weights and leak hazard with Adam, starting from ``initial_weights``.

    Weights are non-negative and L1-regularized by ``penalty``, so a word that only co-occurs with a real
    cue is explained away. ``label_noise`` is the fraction of positive documents that labellers miss.
    """
    params = np.append(initial_weights, np.log(0.01))
    penalties = np.append(np.full(len(initial_weights), penalty), 0)
    moment1 = moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            _gradient(bags, params[:-1], np.exp(params[-1]), label_noise) + penalties
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 0.5)
        )
        params -= _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
        params[-1] = np.clip(
            params[-1], np.log(0.5 / (len(bags.labels) + 2)), np.log(_MAX_LEAK)
        )
    return params[:-1], float(np.exp(params[-1]))
