"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001)."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from studytide.llm.kernels.arrays import sizes_to_offsets, ragged_indices


class LabelledSequences(NamedTuple):
    """Concatenated training sequences: their lengths, plus each element's features, link type and label."""

    lengths: np.ndarray
    n_features: np.ndarray
    feature_ids: np.ndarray
    feature_names: list[str]
    links: np.ndarray
    labels: np.ndarray


class Crf(NamedTuple):
    """Feature weights for label 1 and ``transitions[link][prev_label][label]`` scores for the two link types."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        scores, backpointers = [0.0, 0.0], []
        for feature_names, link in zip(features, links, strict=True):
            transition = self.transitions[link] if backpointers else ((0, 0), (0, 0))
            prev_labels = [
                int(scores[1] + transition[1][label] > scores[0] + transition[0][label])
                for label in (0, 1)
            ]
            scores = [
                scores[prev_label] + transition[prev_label][label]
                for label, prev_label in enumerate(prev_labels)
            ]
            scores[1] += math.fsum(
                [self.weights.get(name, 0.0) for name in feature_names]
            )
            backpointers.append(prev_labels)
        labels = [int(scores[1] > scores[0])]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1]


def fit(sequences: LabelledSequences, l2: float, max_iterations: int) -> Crf:
    """Fit a CRF by maximum likelihood with an L2 penalty."""
    loss = negative_log_likelihood(sequences)

    def penalised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(parameters)
        return value + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

    solution = _minimise(
        penalised_loss, np.zeros(len(sequences.feature_names) + 8), max_iterations
    )
    return Crf(
        dict(zip(sequences.feature_names, solution[:-8].tolist(), strict=True)),
        solution[-8:].reshape(2, 2, 2).tolist(),
    )


def negative_log_likelihood(
    sequences: LabelledSequences,
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Return a function that maps parameters (feature weights, then eight transition scores) to loss and gradient.

    The forward-backward passes work in log odds, and each time step is vectorized across all sequences.
    """
    element_indices, _ = ragged_indices(sequences.n_features)
    offsets = sizes_to_offsets(sequences.lengths)
    n_elements = len(sequences.labels)
    indices_by_step = [
        offsets[:-1][sequences.lengths > step] + step
        for step in range(1, sequences.lengths.max())
    ]
    non_initial = np.setdiff1d(np.arange(n_elements), offsets)
    observed_pairs = np.eye(4)[
        2 * sequences.labels[non_initial - 1] + sequences.labels[non_initial]
    ]

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        unary_scores = np.bincount(
            element_indices, parameters[sequences.feature_ids], n_elements
        )
        pair_scores = parameters[-8:].reshape(2, 2, 2)[sequences.links]
        pair_scores[:, :, 1] += unary_scores[:, None]
        forward = unary_scores.copy()
        backward = np.zeros(n_elements)
        log_partition = 0.0
        for indices in indices_by_step:
            log_alpha = np.logaddexp(
                pair_scores[indices, 0],
                pair_scores[indices, 1] + forward[indices - 1, None],
            )
            forward[indices] = log_alpha[:, 1] - log_alpha[:, 0]
            log_partition += log_alpha[:, 0].sum()
        for indices in reversed(indices_by_step):
            log_beta = np.logaddexp(
                pair_scores[indices, :, 0],
                pair_scores[indices, :, 1] + backward[indices, None],
            )
            backward[indices - 1] = log_beta[:, 1] - log_beta[:, 0]
        log_partition += np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        observed_score = (
            pair_scores[non_initial].reshape(-1, 4) * observed_pairs
        ).sum() + (unary_scores * sequences.labels)[offsets[:-1]].sum()

        joint = pair_scores[non_initial].reshape(-1, 4) + np.outer(
            forward[non_initial - 1], [0, 0, 1, 1]
        )
        joint += np.outer(backward[non_initial], [0, 1, 0, 1])
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        pair_residuals = joint / joint.sum(axis=1, keepdims=True) - observed_pairs
        unary_residuals = (1 + np.tanh((forward + backward) / 2)) / 2 - sequences.labels
        weight_gradient = np.bincount(
            sequences.feature_ids,
            unary_residuals[element_indices],
            len(sequences.feature_names),
        )
        return log_partition - observed_score, np.append(
            weight_gradient, np.eye(2)[sequences.links[non_initial]].T @ pair_residuals
        )

    return loss


def _minimise(
    objective: Callable,
    parameters: np.ndarray,
    max_iterations: int,
    history_size: int = 10,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    (value, gradient), history = objective(parameters), []
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction = (
                direction * np.dot(*history[-1]) / np.square(history[-1][1]).sum()
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )

        while (trial := objective(parameters + direction))[
            0
        ] > value + 1e-4 * gradient @ direction + 1e-12:
            direction = direction / 2
        if value - trial[0] <= 1e-5 * abs(value):
            break
        history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        parameters, (value, gradient) = parameters + direction, trial
    return parameters
