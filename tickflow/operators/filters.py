"""Dashboard filters: exact-match filters and optional filter slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match(df: DataFrame, field: str, value, negate: bool = False) -> DataFrame:
    """Rows whose ``field`` equals ``value`` exactly (null never matches).

    Negated, the filter keeps every other row, nulls included, so a filter and
    its negation partition the table. The predicate is a plain comparison that
    Parquet scans push down.
    """
    hit = F.col(field).eqNullSafe(F.lit(value))
    return df.where(~hit if negate else hit)


def apply_where(df: DataFrame, *conditions: Column | None) -> DataFrame:
    """Apply the given filter slots; empty slots match every row."""
    conds = [c for c in conditions if c is not None]
    if not conds:
        return df
    return df.where(reduce(lambda a, b: a & b, conds))
