"""Numeric guards and aggregates that return null instead of raising on degenerate input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# Lower bound applied to daily totals before taking the logarithm.
LOG_FLOOR = 0.001


def is_finite(value: str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"{value} > DOUBLE('-Infinity') AND {value} < DOUBLE('Infinity')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), expr(value))


def mae(error: str) -> Column:
    """Compute the mean absolute error."""
    return expr(f"avg(abs({error}))")


def rmse(error: str) -> Column:
    """Compute the root mean squared error."""
    return expr(f"sqrt(avg(({error}) * ({error})))")


def _has_multiple_values(value: str, other: str) -> Column:
    """Check whether ``value`` varies across the rows where ``other`` is not null.

    Checking the variance is unreliable, because merging partitions introduces rounding error.
    """
    paired = f"IF(({other}) IS NULL, NULL, {value})"
    return expr(f"min({paired}) < max({paired})")


def r_squared(error: str, actual: str) -> Column:
    """Compute the coefficient of determination, or null if the actual values are constant."""
    r2 = expr(f"1 - try_divide(avg(({error}) * ({error})), var_pop({actual}))")
    return when(_has_multiple_values(actual, error), r2)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant."""
    coefficient = expr(
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x})))"
    )
    return when(_has_multiple_values(x, y) & _has_multiple_values(y, x), coefficient)


def log_total(total: str) -> Column:
    """Return the natural logarithm of a total clamped to at least :data:`LOG_FLOOR`."""
    return expr(f"ln(greatest({total}, {LOG_FLOOR}D))")


def previous_year_value(value: str, keys: Sequence[str]) -> Column:
    """Return the previous calendar year's value. Assumes one row per ``keys`` and ``year``."""
    return F.sum(value).over(
        Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    )
