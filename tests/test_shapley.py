"""Test per-leaf Shapley values against their mathematical definition."""

import itertools
import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from studytide.kernels import geometry, shapley

N_FEATURES = 10


def make_random_leaf(rng, depth):
    lower_bounds = rng.choice([-np.inf, 0], depth)
    upper_bounds = rng.choice([2, np.inf], depth)
    features = rng.permutation(N_FEATURES)[:depth]
    cover_fractions = rng.uniform(0.1, 0.9, depth)
    return shapley.Leaf(
        rng.normal(), features, lower_bounds, upper_bounds, cover_fractions
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 8, 9])
def test_leaf_contributions_match_brute_force_over_all_coalitions(depth):
    rng = np.random.default_rng(depth)
    leaf = make_random_leaf(rng, depth)
    rows = rng.integers(0, 4, (5, N_FEATURES)).astype(float)
    in_bounds = (rows[:, leaf.features] > leaf.above) & (
        rows[:, leaf.features] <= leaf.up_to
    )
    expected = np.zeros_like(rows)
    for coalition in itertools.product([False, True], repeat=depth):
        payoff = leaf.value * np.where(coalition, in_bounds, leaf.shares).prod(axis=1)
        for feature, is_member in zip(leaf.features, coalition, strict=True):
            expected[:, feature] += (
                (payoff if is_member else -payoff)
                / depth
                / math.comb(depth - 1, sum(coalition) - is_member)
            )
    assert shapley.contributions(rows, [leaf]) == pytest.approx(expected)


def test_quadrature_rule_is_reused_across_leaves(monkeypatch):
    rng = np.random.default_rng(0)
    leggauss_spy = Mock(wraps=np.polynomial.legendre.leggauss)
    rows = rng.normal(size=(20, N_FEATURES))
    leaves = [make_random_leaf(rng, 4) for _ in range(50)]
    expected = sum(shapley.contributions(rows, [leaf]) for leaf in leaves)
    monkeypatch.setattr(np.polynomial.legendre, "leggauss", leggauss_spy)
    assert (
        np.array_equal(shapley.contributions(rows, leaves), expected)
        and leggauss_spy.call_count == 1
    )


def test_equivalent_rows_are_deduplicated_per_branch(monkeypatch):
    rng = np.random.default_rng(1)
    contributions_spy = Mock(wraps=shapley.contributions)
    leaves = [make_random_leaf(rng, depth) for depth in [0, 1, 4, 8, 9] * 8]
    rows = np.tile(rng.integers(-1, 4, (50, N_FEATURES)).astype(float), (20, 1))
    rows[:3, 0] = np.nan, -np.inf, np.inf
    expected = shapley.contributions(rows, leaves)
    monkeypatch.setattr(shapley, "contributions", contributions_spy)
    assert shapley.branch_contributions(
        rows, shapley.group_into_branches(leaves)
    ) == pytest.approx(expected, abs=1e-12)
    assert max(len(call.args[0]) for call in contributions_spy.call_args_list) <= 53


def test_small_batches_are_concatenated_in_order():
    batches = [pa.array([[n, 0.0], [n, 1.0]]) for n in range(5)]
    matrices = list(geometry.as_matrices([batches[0][:0], *batches], 3))
    assert list(map(len, matrices)) == [4, 4, 2]
    assert np.vstack(matrices).tolist() == pa.concat_arrays(batches).to_pylist()
