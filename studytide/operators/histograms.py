"""Exact order statistics from value counts.

Percentiles, distribution functions and ROC curves all need rows sorted by value. Pre-aggregating
counts reduces each group to its distinct values before any shuffle, regardless of skew.
A histogram here has key columns, a numeric ``value`` and one or more count columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.numeric import zero_if_null
from studytide.session import checkpoint

# One task sorts this many distinct values in about a second; larger histograms are bucketed by value range.
MAX_UNBANDED_VALUES = 1_000_000


def aggregate_columns(
    rows: DataFrame,
    keys: Sequence[Column | str],
    values: Mapping[str, Column],
    name: str,
    *aggregates: Column,
) -> DataFrame:
    """Unpivot ``values`` into ``value`` and a label column ``name``, then apply ``aggregates`` per key and label.

    All entries are aggregated in one pass and grouped by index, which is much cheaper than by label.
    """
    unpivoted = rows.select(
        "*", F.posexplode(F.array(*values.values())).alias(name, "value")
    )
    label = F.expr(f"array({', '.join(map(repr, values))})[`{name}`]")
    return unpivoted.groupBy(*keys, name).agg(*aggregates).withColumn(name, label)


def build_histograms(
    rows: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    name: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Build a histogram per key and entry of ``values``, with a count column for each condition in ``counts``.

    Nulls are grouped under 0 but not counted, so an all-null entry still produces a row.
    """
    count_exprs = (
        F.count(F.when(condition, F.col("value"))).alias(count)
        for count, condition in counts.items()
    )
    return aggregate_columns(
        rows, [*keys, zero_if_null("value").alias("value")], values, name, *count_exprs
    )


def running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str],
    band_width: float | None = None,
) -> DataFrame:
    """Add ``<count>_below`` (the sum over smaller values) and ``<count>_total`` per key for each count column.

    Without ``band_width``, one task sorts each key's distinct values, which suits low-cardinality values
    such as four-decimal probabilities. With it, the histogram's size is checked first. If it is large,
    each bucket of that width is summed separately and only the bucket totals are shuffled to one task.
    """

    def sum_below(count: str, partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(count).over(window) - F.col(count)

    def build_totals(order_col: str) -> dict[str, Column]:
        unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
        window = (
            Window.partitionBy(*keys).orderBy(order_col).rowsBetween(*unbounded_frame)
        )
        return {f"{count}_total": F.sum(count).over(window) for count in counts}

    if band_width is not None:
        histogram = checkpoint(histogram)
    if band_width is None or histogram.count() <= MAX_UNBANDED_VALUES:
        below_cols = {
            f"{count}_below": sum_below(count, keys, "value") for count in counts
        }
        return histogram.withColumns(below_cols | build_totals("value"))

    bucket_keys = [*keys, "_band"]
    bucketed = histogram.withColumn("_band", F.floor(F.col("value") / band_width))
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.sum(count).alias(count) for count in counts))
        .withColumns(
            {f"{count}_below": sum_below(count, keys, "_band") for count in counts}
            | build_totals("_band")
        )
        .drop(*counts)
    )
    below_cols = {
        f"{count}_below": F.col(f"{count}_below")
        + sum_below(count, bucket_keys, "value")
        for count in counts
    }
    return (
        bucketed.join(bucket_offsets, bucket_keys).withColumns(below_cols).drop("_band")
    )


def percentile(count: str, percent: Column | int) -> Column:
    """Aggregate ``running_totals`` output into a linearly interpolated percentile; null if there are no values."""
    target_rank = (F.col(f"{count}_total") - 1) * percent
    first_rank = F.col(f"{count}_below") * 100
    last_rank = first_rank + (F.col(count) - 1) * 100
    # Ranks are scaled by 100. Weight is full if a value's ranks span the target, partial if under one rank away.
    weight = 100 - F.greatest(
        first_rank - target_rank, target_rank - last_rank, F.lit(0)
    )
    return (
        F.sum(F.when((F.col(count) > 0) & (weight > 0), F.col("value") * weight)) / 100
    )
