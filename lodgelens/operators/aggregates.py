"""Small aggregate building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Scale of the exact decimal sums behind the means of fractional columns.
EXACT_SUM_TYPE = "decimal(28,12)"


def mean_of(c: str | Column, *, exact: bool = False) -> Column:
    """Mean over non-NULL values; NULL when there are none.

    With ``exact`` the values are summed as decimals (twelve places), so the mean
    does not depend on the order in which partitions are combined: 9.6 repeated
    averages to exactly 9.6, in batch and streaming alike. Integer columns are
    summed exactly as longs either way.
    """
    col = F.col(c) if isinstance(c, str) else c
    if exact:
        value = col.try_cast(EXACT_SUM_TYPE)
        return F.try_divide(F.sum(value).cast("double"), F.count(value))
    return F.try_divide(F.sum(col), F.count(col))


def count_where(condition: Column) -> Column:
    """Number of rows where the condition is true, as bigint."""
    return F.count_if(condition).cast("long")


def smallest(*cols: str | Column) -> Column:
    """Row-wise argmin packed as a struct: fields compare left to right, NULL first.

    Used as ``min(struct(...))`` so picking one row per group is an ordinary
    aggregate with map-side partial aggregation, never a whole group in one task.
    """
    return F.min(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def explode_elements(df: DataFrame, array: Column, name: str, keep: tuple = ()) -> DataFrame:
    """One row per element of a computed array (elements are never NULL).

    ``explode`` lets the optimizer infer a non-empty-array filter and push it to
    the scan, which computes the array twice (once in that filter, once for the
    rows). ``explode_outer`` followed by a NULL filter on the generated column
    gives the same rows and computes the array once.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())
