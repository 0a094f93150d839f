"""Decimal rounding with ties to even, as the feature definitions require.

``rint(x * 10^k) / 10^k`` scales first and then rounds half to even, which is how the
ratios and means are defined. Spark's ``round`` rounds half up and ``bround`` works on
the exact decimal value, so neither matches on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def no_negative_zero(x: Column) -> Column:
    """Map -0.0 to 0.0 (other values unchanged)."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def half_even(x: Column, digits: int) -> Column:
    """Round ``x`` to ``digits`` decimals, ties to even, with -0.0 given as 0.0."""
    scale = float(10 ** digits)
    return no_negative_zero(F.rint(x * F.lit(scale)) / F.lit(scale))
