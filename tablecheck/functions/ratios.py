"""Column expressions for ratios, percentiles and threshold-based pass/fail status."""

from numbers import Rational

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.model import FAIL, PASS


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning 0 if ``denominator`` is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def drop_fraction(baseline: Column, actual: Column) -> Column:
    """Return the relative decrease from ``baseline`` to ``actual``: negative for growth, 0 without a baseline."""
    return safe_divide(baseline - actual, baseline)


def verdict(failed_count: Column, total_count: Column, threshold: Column) -> Column:
    """Return ``FAIL`` if the failure rate is strictly above the threshold, otherwise ``PASS``."""
    return F.when(safe_divide(failed_count, total_count) > threshold, FAIL).otherwise(
        PASS
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since the product can overflow a long or lose precision as a double."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def nearest_rank(count: Column, percentile: Rational) -> Column:
    """Compute ``ceil(count * percentile / 100)`` using integer arithmetic."""
    divisor = 100 * percentile.denominator
    return F.call_function(
        "div", count * percentile.numerator + (divisor - 1), F.lit(divisor)
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array without nulls, or null if empty. Even sizes average the middle two."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )
