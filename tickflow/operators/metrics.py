"""Single-number metrics over a table: count, exact total, average, median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import as_double, exact_sum, finite_or_null, ratio
from tickflow.operators.quantile import approx_median, exact_median


def count_rows() -> Column:
    """Row count aggregate."""
    return F.count(F.lit(1))


def total(field: str) -> Column:
    """Exact sum of the finite values of ``field`` as a double; 0 when none."""
    return as_double(exact_sum(F.col(field)))


def average(field: str) -> Column:
    """Mean of the finite values of ``field`` (exact sum over count); null when none."""
    return ratio(as_double(exact_sum(F.col(field))), F.count(finite_or_null(F.col(field))))


def median(df: DataFrame, field: str, exact: bool = True) -> DataFrame:
    """One-row median of ``field`` (null and NaN ignored; null when empty).

    Exact by default, computed without gathering the values in one task;
    ``exact=False`` uses a mergeable sketch with rank error below 1/10000.
    """
    if exact:
        return exact_median(df, field, max_groups=1).agg(F.max("median").alias("median"))
    return df.agg(approx_median(F.col(field)).alias("median"))
