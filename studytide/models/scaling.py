"""Null imputation and feature standardisation, with statistics that can be saved alongside a model."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.operators.histograms import build_histograms, percentile, running_totals


class FeatureStats(NamedTuple):
    """Statistics for one feature. The defaults impute nulls with 0 and leave other values unchanged."""

    median: float = 0.0
    mean: float = 0.0
    deviation: float = 1.0


class Subset(NamedTuple):
    """A filter ``condition`` and the number of rows that match it (``size``)."""

    condition: Column
    size: int


def moments_sql(name: str) -> str:
    """Build the SQL aggregate ``array(mean, population stddev)``; a constant column gets stddev 1 and scales to 0."""
    column = f"`{name}`"
    has_variance = f"min({column}) < max({column})"
    return f"IF({has_variance}, array(avg({column}), stddev_pop({column})), array(nvl(min({column}), 0), 1))"


@dataclass(frozen=True)
class Scaling:
    """Imputes each feature's nulls with ``median``, then subtracts ``mean`` and divides by ``deviation``."""

    features: dict[str, FeatureStats]

    @classmethod
    def fit_complete(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit features that contain no nulls in a single aggregation, skipping the medians."""
        moments = df.selectExpr(*map(moments_sql, features)).first()
        return cls(
            {
                name: FeatureStats(0.0, *mean_std)
                for name, mean_std in zip(features, moments, strict=True)
            }
        )

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], subsets: Sequence[Subset]
    ) -> list["Scaling"]:
        """Compute exact medians and post-imputation moments for each subset of ``df`` in a single pass."""
        feature_cols = {name: F.expr(f"double(`{name}`)") for name in features}
        conditions = {f"n{i}": subset.condition for i, subset in enumerate(subsets)}
        weighted_values = {
            f"{count_col}_mass": F.expr(f"{count_col} * value")
            for count_col in conditions
        }
        filtered_df = df.filter(reduce(operator.or_, conditions.values()))
        histogram_df = build_histograms(
            filtered_df, [], feature_cols, "feature", conditions
        ).withColumns(weighted_values)

        def summarise_subset(count_col: str) -> Column:
            mean_sql = f"try_divide({count_col}_mass_total, {count_col}_total)"
            observed_sql = f"IF({count_col} > 0, value, NULL)"
            sum_sq_dev_sql = f"sum({count_col} * pow(value - {mean_sql}, 2))"
            moments = map(
                F.expr,
                (
                    f"max({mean_sql})",
                    sum_sq_dev_sql,
                    f"min({observed_sql})",
                    f"max({observed_sql})",
                ),
            )
            return F.struct(F.sum(count_col), percentile(count_col, 50), *moments)

        totals_df = running_totals(
            histogram_df, ["feature"], [*conditions, *weighted_values], band_width=1
        )
        stats_by_feature = dict(
            totals_df.groupBy("feature")
            .agg(F.array(*map(summarise_subset, conditions)))
            .collect()
        )
        if not stats_by_feature:
            return [cls(dict.fromkeys(features, FeatureStats())) for _ in subsets]
        return [
            cls(
                {
                    name: _stats_after_imputation(
                        subset.size, *stats_by_feature[name][i]
                    )
                    for name in features
                }
            )
            for i, subset in enumerate(subsets)
        ]

    @classmethod
    def from_document(cls, document: dict) -> "Scaling":
        return cls({name: FeatureStats(**stats) for name, stats in document.items()})

    def to_document(self) -> dict:
        return {name: stats._asdict() for name, stats in self.features.items()}

    def columns(self, suffix: str = "") -> list[Column]:
        return [
            F.expr(f"{self._sql(name)} AS `{name}{suffix}`") for name in self.features
        ]

    def vector(self) -> Column:
        """Return the scaled features as an array column, in feature order."""
        return F.expr(f"array({', '.join(map(self._sql, self.features))})")

    def _sql(self, name: str) -> str:
        median, mean, stddev = self.features[name]
        return f"(coalesce(double(`{name}`), {median!r}D) - {mean!r}D) / {stddev!r}D"


def _stats_after_imputation(
    n_rows: int,
    n_observed: int,
    median: float,
    mean: float,
    sum_sq_dev: float,
    min_value: float,
    max_value: float,
) -> FeatureStats:
    """Combine the moments of the observed values with those of the median-imputed nulls."""
    if min_value == max_value:
        return FeatureStats(min_value or 0.0, min_value or 0.0)
    n_missing = n_rows - n_observed
    variance = (
        sum_sq_dev + (mean - median) ** 2 * n_observed * n_missing / n_rows
    ) / n_rows
    return FeatureStats(
        median, (mean * n_observed + median * n_missing) / n_rows, math.sqrt(variance)
    )
