"""A linear-chain conditional random field with two labels: a token is clean (0) or toxic (1)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pledgebook.llm.words import Words

L2_PENALTY = 0.05
TRAINING_STEPS = 60


@dataclass(frozen=True)
class Crf:
    """A fitted CRF: feature weights for the toxic label, and label transition scores.

    The first token of a sequence is scored as if it followed a clean token.
    """

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words, start_mask: np.ndarray) -> np.ndarray:
        """Return the probability that each word is toxic, given its whole sequence.

        `start_mask` marks the first word of each sequence.
        """
        token_indices, feature_ids = _find_active_features(self.features, words.forms())
        scores = np.bincount(token_indices, self.weights[feature_ids], len(words))
        return pair_marginals(scores, self.transitions, start_mask)[:, 1].sum(axis=0)


def fit_crf(words: Words, start_mask: np.ndarray, labels: np.ndarray) -> Crf:
    """Maximise the L2-regularised log likelihood of the labels with resilient propagation (Rprop).

    The features are the words and stems seen on toxic tokens. Transitions to a clean token score
    0, so a span costs the same at the end of a sequence as in the middle.
    """
    hashes = words.forms()
    features = pd.Index(np.unique(hashes[:, labels]))
    token_indices, feature_ids = _find_active_features(features, hashes)
    prev_labels = np.roll(labels, 1) & ~start_mask
    observed_transitions = np.bincount(prev_labels[labels], minlength=2)
    observed = np.append(
        observed_transitions,
        np.bincount(feature_ids, labels[token_indices], len(features)),
    )

    # The prior probability that a token is toxic is about 1 in 3,000.
    prior = np.append([-8.0, -8.0], np.zeros(len(features)))
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_signs = np.zeros(len(prior))
    for _ in range(TRAINING_STEPS):
        scores = np.bincount(token_indices, params[2:][feature_ids], len(words))
        toxic_pair_probs = pair_marginals(
            scores, np.outer(params[:2], [0, 1]), start_mask
        )[:, 1]
        expected_features = np.bincount(
            feature_ids, toxic_pair_probs.sum(axis=0)[token_indices], len(features)
        )
        expected = np.append(toxic_pair_probs.sum(axis=1), expected_features)
        gradient_signs = np.sign(observed - expected - L2_PENALTY * (params - prior))
        sign_flipped = gradient_signs * prev_signs < 0
        step_sizes = np.where(
            sign_flipped, step_sizes / 2, np.minimum(step_sizes * 1.2, 0.5)
        )
        prev_signs = np.where(sign_flipped, 0, gradient_signs)
        params += prev_signs * step_sizes
    return Crf(features, params[2:], np.outer(params[:2], [0, 1]))


def pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise marginals with the forward-backward algorithm.

    Entry [i, j, t] is the joint probability of label i at token t - 1 and label j at token t.
    """
    factors = np.exp(transitions)[:, :, None] * np.stack(
        [np.ones(len(scores)), np.exp(scores)]
    )
    starts = np.flatnonzero(start_mask)
    factors[1][:, starts] = factors[0][:, starts]
    forward, backward = _forward_backward_messages(factors)
    forward[:, starts] = [[1.0], [0.0]]
    factors *= forward[:, None]
    factors *= backward
    return factors / factors.sum(axis=(0, 1))


def _forward_backward_messages(factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message into each token and the backward message out of it.

    Adjacent factors are multiplied in pairs and the half-length chain is solved recursively,
    so a text of n tokens takes O(log n) array operations.
    """
    n = factors.shape[2]
    forward = np.ones((2, n))
    backward = np.ones((2, n))
    if n < 2:
        return forward, backward
    half = n // 2
    left = factors[:, :, : 2 * half : 2]
    right = factors[:, :, 1::2]
    merged = left[:, :1] * right[0] + left[:, 1:] * right[1]
    merged /= merged.sum(axis=(0, 1))
    pair_fwd, pair_bwd = _forward_backward_messages(
        np.concatenate([merged, factors[:, :, 2 * half :]], axis=2)
    )
    forward[:, ::2], backward[:, -1] = pair_fwd, pair_bwd[:, -1]
    pair_fwd = pair_fwd[:, :half]
    pair_bwd = pair_bwd[:, :half]
    forward[:, 1::2] = _normalize_messages(
        pair_fwd[0] * left[0] + pair_fwd[1] * left[1]
    )
    backward[:, 1::2] = pair_bwd
    backward[:, : 2 * half : 2] = _normalize_messages(
        right[:, 0] * pair_bwd[0] + right[:, 1] * pair_bwd[1]
    )
    return forward, backward


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    return messages / (messages[0] + messages[1])


def _find_active_features(
    features: pd.Index, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and feature id of each occurrence of a known feature."""
    feature_ids = features.get_indexer(hashes.ravel())
    match_indices = np.flatnonzero(feature_ids >= 0)
    return match_indices % hashes.shape[1], feature_ids[match_indices]
