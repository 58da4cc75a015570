"""Deterministic arithmetic that does not depend on row order.

Measures have at most four decimal places, so their fixed-point values (scaled by 10,000) are integers,
which doubles sum exactly. Dividing once at the end gives the same mean regardless of
partitioning, and represents rounding ties exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10_000
_GUARD_DIGITS = 7


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_fixed_point(value: Column | str) -> Column:
    """Scale ``value`` by ``FIXED_POINT_SCALE`` and round it to an integer-valued double."""
    return F.rint(as_column(value).cast("double") * FIXED_POINT_SCALE)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null on division by zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def round_ratio(
    numerator: Column | str,
    denominator: Column | str | int,
    decimals: int,
    *,
    half_away: bool = False,
) -> Column:
    """Return the rounded quotient of two integers, or null on division by zero.

    Ties round to even, or away from zero if ``half_away`` is set.
    """
    divisor = F.lit(denominator) if isinstance(denominator, int) else denominator
    scaled = F.try_divide(as_column(numerator).cast("double") * 10**decimals, divisor)
    return _round_and_unscale(scaled, decimals, half_away)


def round_double(
    value: Column | str, decimals: int, *, half_away: bool = False
) -> Column:
    """Round a double like ``round_ratio``, treating values within floating-point error of a tie as ties."""
    scaled = (
        F.rint(as_column(value) * 10 ** (decimals + _GUARD_DIGITS)) / 10**_GUARD_DIGITS
    )
    return _round_and_unscale(scaled, decimals, half_away)


def _round_and_unscale(scaled: Column, decimals: int, half_away: bool) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return (F.round(scaled) if half_away else F.rint(scaled)) / 10**decimals + 0.0


def exact_mean(value: Column | str) -> Column:
    """Return an aggregate expression for the unrounded mean of a measure, ignoring nulls."""
    return F.avg(to_fixed_point(value)) / FIXED_POINT_SCALE
