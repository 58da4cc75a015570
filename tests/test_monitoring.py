"""Tests for drift and fairness job behaviour not covered by the reference SQL."""

from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from studytide.kernels.kolmogorov import exact_p_value
from studytide.operators.drift import KS_CRITICAL_VALUE, kolmogorov_p_value
from tests.comparing import to_pandas

MISSING_WEEK = date(1999, 1, 4)


def test_p_values_match_kolmogorov_distribution(spark):
    # Tabulated upper tail probabilities of the distribution.
    expected = {
        0.0: 1.0,
        0.3: 0.99999,
        0.5: 0.96395,
        1.0: 0.27,
        KS_CRITICAL_VALUE: 0.05,
        1.6276: 0.01,
        40.0: 0.0,
    }
    actual = (
        spark.range(1)
        .select(*(kolmogorov_p_value(F.lit(statistic)) for statistic in expected))
        .first()
    )
    assert list(actual) == pytest.approx(list(expected.values()), abs=1e-4)


@pytest.mark.parametrize(("n", "m"), [(5, 5), (8, 5), (6, 9)])
def test_exact_p_values_match_brute_force_enumeration(n, m):
    rank_sets = combinations(range(n + m), n)
    ks_stats = [
        max(map(abs, accumulate(m if rank in ranks else -n for rank in range(n + m))))
        for ranks in rank_sets
    ]
    for ks_stat in {0, *ks_stats}:
        assert exact_p_value(n, m, ks_stat) == pytest.approx(
            sum(x >= ks_stat for x in ks_stats) / len(ks_stats)
        )
