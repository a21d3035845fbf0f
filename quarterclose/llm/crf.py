"""A linear-chain conditional random field over a batch of sequences (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one feature matrix, with a separate ``lengths`` array. Each pass is vectorized
across all sequences and advances one timestep at a time.
"""

from typing import NamedTuple

import numpy as np

from quarterclose.llm.words import run_offsets

_N_STEPS = 150
_STEP_SIZE = 0.2
_PRIOR_VARIANCE = 4.0


class ChainCrf(NamedTuple):
    """A linear-chain CRF with weights ``emissions[feature, label]`` and ``transitions[prev_label, next_label]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's highest-scoring label path using Viterbi decoding. Ties go to the smaller label."""
        # Unlike a matrix product, this sums in the same order for every row, so labels do not depend on batching.
        best_scores = (features[:, :, None] * self.emissions).sum(axis=1)
        backpointers = np.zeros(best_scores.shape, np.int8)
        timesteps = _indices_by_timestep(lengths)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "ChainCrf":
        """Compute the log-likelihood gradient: observed counts minus the expected counts from forward-backward."""
        scores = features @ self.emissions
        timesteps = _indices_by_timestep(lengths)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in timesteps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, axis=1
            )
        observed = np.eye(len(self.transitions))[labels]
        transition_grad = np.zeros_like(self.transitions)
        for indices in reversed(timesteps):
            suffix_scores = (
                self.transitions + (scores[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            pair_marginals = _softmax(
                (forward[indices - 1, :, None] + suffix_scores).reshape(
                    len(indices), -1
                )
            )
            transition_grad += observed[indices - 1].T @ observed[
                indices
            ] - pair_marginals.sum(axis=0).reshape(transition_grad.shape)
        return ChainCrf(
            features.T @ (observed - _softmax(forward + backward)), transition_grad
        )

    def fit(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "ChainCrf":
        """Return a model with MAP weights fitted by Rprop, using a Gaussian prior centered on the current weights."""
        prior = np.vstack(self)
        weights = prior.copy()
        step_sizes = np.full(prior.shape, _STEP_SIZE)
        prev_signs = np.zeros(prior.shape)
        model = ChainCrf(weights[: len(self.emissions)], weights[len(self.emissions) :])
        for _ in range(_N_STEPS):
            grad = (
                np.vstack(model.gradient(features, lengths, labels))
                - (weights - prior) / _PRIOR_VARIANCE
            )
            sign_agreement = np.sign(grad) * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
                1,
            )
            prev_signs = np.where(sign_agreement < 0, 0, np.sign(grad))
            weights += step_sizes * prev_signs
        return model


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices at each timestep across all sequences, starting from the second timestep."""
    sorted_offsets = run_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        sorted_offsets[: batch_sizes[timestep]] + timestep
        for timestep in range(1, len(batch_sizes) - 1)
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
