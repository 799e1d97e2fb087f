"""Pearson correlation from mergeable moments that can be aggregated over any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMS = ("sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
MINIMA = ("min_x", "min_y")
MAXIMA = ("max_x", "max_y")
MEASURES = SUMS + MINIMA + MAXIMA
SCORE_DIGITS = 9


def of_point(x: Column, y: Column, times: Column | int = 1) -> list[Column]:
    """Return the count ``n`` and the ``MEASURES`` for one observation with frequency ``times``."""
    sums = [term * times for term in (x, y, x * x, y * y, x * y)]
    measures = [value.alias(name) for name, value in zip(MEASURES, [*sums, x, y, x, y])]
    return [F.lit(times).cast("bigint").alias("n"), *measures]


def merged() -> list[Column]:
    """Return aggregate expressions that merge rows of partial moments."""
    aggregations = ((F.sum, ("n", *SUMS)), (F.min, MINIMA), (F.max, MAXIMA))
    return [
        agg_func(name).alias(name) for agg_func, names in aggregations for name in names
    ]


def pearson() -> Column:
    """Compute the Pearson correlation from a row of moments; null if either variable is constant.

    Constants are detected by comparing min and max, because floating-point error can give them a
    tiny nonzero variance. The score is rounded so that summation order cannot break ties.
    """

    def scaled_covariance(a: str, b: str) -> Column:
        return F.col("n") * F.col(f"sum_{a}{b}") - F.col(f"sum_{a}") * F.col(f"sum_{b}")

    variance_product = scaled_covariance("x", "x") * scaled_covariance("y", "y")
    has_variance = (
        (F.col("min_x") < F.col("max_x"))
        & (F.col("min_y") < F.col("max_y"))
        & (variance_product > 0)
    )
    score = F.greatest(
        F.lit(-1.0),
        F.least(F.lit(1.0), scaled_covariance("x", "y") / F.sqrt(variance_product)),
    )
    return F.when(has_variance, F.round(score, SCORE_DIGITS))
