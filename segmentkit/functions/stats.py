"""Aggregate expressions for bias-corrected sample moments, and global statistics as scalars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_skewness(c: Column | str) -> Column:
    """Adjusted Fisher-Pearson skewness G1 (as in common statistics packages); 0 if constant.

    Spark's ``skewness`` is the population g1; G1 = g1 sqrt(n(n-1)) / (n-2).
    """
    x = F.col(c) if isinstance(c, str) else c
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return F.when(F.stddev_pop(x) == 0, F.lit(0.0)).otherwise(adj)


def sample_kurtosis(c: Column | str) -> Column:
    """Bias-corrected excess kurtosis G2; 0 if constant.

    Spark's ``kurtosis`` is the population excess g2;
    G2 = ((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3)).
    """
    x = F.col(c) if isinstance(c, str) else c
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    adj = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return F.when(F.stddev_pop(x) == 0, F.lit(0.0)).otherwise(adj)


def severity(skew: Column, gap: Column | None = None) -> Column:
    """EXTREME, HIGH or LOW from skew (and the max / P99 gap when given)."""
    extreme = skew > 3
    high = skew > 1
    if gap is not None:
        extreme = extreme | (gap > 2)
        high = high | (gap > 1.2)
    return F.when(extreme, F.lit("EXTREME")).when(high, F.lit("HIGH")).otherwise(F.lit("LOW"))


def scalar_fields(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a one-row aggregate as scalar-subquery expressions, by name.

    The aggregate runs once as an uncorrelated scalar subquery (identical subqueries are
    reused) and its values enter the outer plan as constants, so global statistics
    such as anchors, means and bounds need neither a join nor a trip through the driver.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return {c: packed.getField(c) for c in one_row.columns}


def fitted_values(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a one-row aggregate as literals, by name (fit, then transform).

    Use this where the statistics feed further statistics: the aggregate runs once as
    its own job and only its handful of values reach the driver, which keeps the plans
    that use them small.
    """
    row = one_row.first()
    return {c: F.lit(row[c] if row is not None else None) for c in one_row.columns}
