"""Exact Shapley values of a tree ensemble.

An excluded feature follows both branches, weighted by their fraction of training rows, as in Lundberg
et al., "Consistent Individualized Feature Attribution for Tree Ensembles" (2018). Each leaf is then a
product game over the features on its path. Its Shapley values are polynomial integrals (Owen, 1972),
which Gauss-Legendre quadrature evaluates exactly with a few nodes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Rows fall into at most 2 ** MAX_BRANCH_SPLITS equivalence classes per branch.
MAX_BRANCH_SPLITS = 14


class Leaf(NamedTuple):
    """A leaf's value, with the split interval and training row fraction for each feature on its path."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


class Branch(NamedTuple):
    """A group of adjacent leaves and the (feature, threshold) splits that define their path conditions."""

    leaves: list[Leaf]
    cuts: list[tuple[int, float]]


def group_into_branches(leaves: Iterable[Leaf]) -> Iterator[Branch]:
    """Group consecutive leaves, starting a new branch when the distinct splits would exceed ``MAX_BRANCH_SPLITS``."""
    branch_leaves, splits = [], set()
    for leaf in leaves:
        bounds = zip(
            2 * leaf.features.tolist(),
            [*leaf.above.tolist(), *leaf.up_to.tolist()],
            strict=True,
        )
        leaf_splits = {
            (feature, threshold)
            for feature, threshold in bounds
            if np.isfinite(threshold)
        }
        if branch_leaves and len(splits | leaf_splits) > MAX_BRANCH_SPLITS:
            yield Branch(branch_leaves, sorted(splits))
            branch_leaves, splits = [], set()
        branch_leaves.append(leaf)
        splits |= leaf_splits
    yield Branch(branch_leaves, sorted(splits))


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the SHAP base value: the mean score over the training rows."""
    return float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))


def build_pattern_table(
    leaf: Leaf, nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the leaf's contributions (feature x pattern) for every combination of satisfied path conditions.

    ``nodes`` and ``weights`` must be a Gauss-Legendre rule with more nodes than half the leaf's feature count.
    """
    depth = len(leaf.features)
    satisfied = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    deltas = satisfied - leaf.shares[:, None]
    factors = leaf.shares[:, None, None] + deltas[..., None] * (nodes + 1) / 2
    return leaf.value * deltas * ((factors.prod(axis=0) / factors) @ weights / 2)


def contributions(
    rows: np.ndarray, leaves: Sequence[Leaf], rule: Callable | None = None
) -> np.ndarray:
    """Return Shapley values per row and feature. Each row's values sum to its score minus the base value."""
    columns = np.ascontiguousarray(rows.T)
    shap_values = np.zeros_like(columns)
    # Cache quadrature rules and comparisons: thousands of leaves share a few rules and a few thresholds per feature.
    rule = rule or cache(np.polynomial.legendre.leggauss)
    exceeds = cache(lambda feature, threshold: columns[feature] > threshold)
    for leaf in leaves:
        depth = len(leaf.features)
        bits = np.zeros(len(rows), np.min_scalar_type(2**depth - 1))
        for feature, lower, upper in zip(
            leaf.features[::-1], leaf.above[::-1], leaf.up_to[::-1], strict=True
        ):
            bits += bits
            bits += (exceeds(feature, lower) & ~exceeds(feature, upper)).view(np.uint8)
        patterns = bits.astype(np.intp)
        for feature, lookup in zip(
            leaf.features, build_pattern_table(leaf, *rule(depth // 2 + 1)), strict=True
        ):
            shap_values[feature] += lookup.take(patterns)
    return shap_values.T


def branch_contributions(rows: np.ndarray, branches: Iterable[Branch]) -> np.ndarray:
    """Compute ``contributions`` per branch, evaluating only one row from each class with identical split outcomes."""
    columns = np.ascontiguousarray(rows.T)
    row_indices = np.arange(len(rows))
    shap_values = np.zeros_like(columns)
    rule = cache(np.polynomial.legendre.leggauss)
    exceeds = cache(
        lambda feature, threshold: (columns[feature] > threshold).view(np.uint8)
    )
    # NaN and -inf fall outside every interval, which the splits cannot detect, so each such row gets its own class.
    [out_of_range] = (~(columns > -np.inf).all(axis=0)).nonzero()
    for leaves, splits in branches:
        bits = np.zeros(len(rows), np.min_scalar_type(2 ** len(splits) - 1))
        for feature, threshold in splits:
            bits += bits
            bits += exceeds(feature, threshold)
        classes = bits.astype(np.intp)
        representatives = np.full(2 ** len(splits) + len(out_of_range), -1)
        classes[out_of_range] = np.arange(2 ** len(splits), len(representatives))
        representatives[classes] = row_indices
        [seen_classes], lookup = (representatives >= 0).nonzero(), np.empty(
            len(representatives)
        )
        values = contributions(rows[representatives[seen_classes]], leaves, rule).T
        for feature in {
            feature for leaf in leaves for feature in leaf.features.tolist()
        }:
            lookup[seen_classes] = values[feature]
            shap_values[feature] += lookup.take(classes)
    return shap_values.T
