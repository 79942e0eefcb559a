"""Arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide

# Magnitudes below this are treated as rounding error in floating-point sums.
EPSILON = 1e-9


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return 100 * try_divide(part, total)


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate function: return the mean of the non-null values, weighted by ``weight``."""
    return expr(
        f"try_divide(sum({value} * {weight}), sum(if({value} IS NULL, 0, {weight})))"
    )


def histogram_median(
    value: str, count: str, cumulative_count: str, total: str
) -> Column:
    """Aggregate function: return the exact median of a histogram.

    ``cumulative_count`` is the count of all values up to and including the current row's.
    If the total is even, the two middle values are averaged.
    """

    def value_at_rank(rank: str) -> str:
        return f"max(if({cumulative_count} - {count} < {rank} AND {rank} <= {cumulative_count}, {value}, NULL))"

    lower = value_at_rank(f"({total} + 1) DIV 2")
    upper = value_at_rank(f"{total} DIV 2 + 1")
    return expr(f"({lower} + {upper}) / 2")
