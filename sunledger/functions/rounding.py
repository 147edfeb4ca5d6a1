"""Averaging and rounding helpers that give deterministic results regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures have at most three decimal places. In a sum of their means, digits beyond this many places
# are floating-point error, which must not affect tie-breaking or threshold checks.
_SIGNIFICANT_PLACES = 7


def mean(value: Column) -> Column:
    """Return the unrounded mean as a double. Spark's decimal `avg` keeps only four extra decimal places."""
    return F.avg(value.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of a decimal column as a decimal with enough scale for exact rounding."""
    return F.try_divide(F.sum(value), F.count(value))


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error in a sum of means, so that 1/3 + 1/6 is exactly 0.5."""
    scale = 10.0**_SIGNIFICANT_PLACES
    return F.rint(value * scale) / scale


def whole(value: Column) -> Column:
    """Round a double half away from zero to a long."""
    return (round_float_noise(value) + F.signum(value) / 2).cast("long")


def one_place(value: Column) -> Column:
    """Round a double half away from zero to a decimal with scale 1."""
    return (whole(value * 10).cast("decimal(10,0)") * F.expr("0.1")).cast(
        "decimal(9,1)"
    )


def to_hundredths(measure: Column) -> Column:
    """Scale a measure with up to two decimal places to a long. Long sums are exact and cheaper than decimal sums."""
    return F.rint(measure.cast("double") * 100).cast("long")


def from_hundredths(col_name: str) -> Column:
    """Convert a sum of `to_hundredths` values back to a decimal."""
    return F.col(col_name).cast("decimal(19,0)") * F.expr("0.01")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
