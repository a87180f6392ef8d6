"""Numeric column expressions: text to double, finiteness and exact sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums run over this decimal type so that they are exact and do not depend on
# row order or partitioning; they are turned back into doubles at the end.
SUM_DECIMAL = "decimal(38,10)"
# Larger values are summed as doubles: 10^13 smaller ones cannot overflow the decimal.
_DECIMAL_BELOW = 1e15
#: Type of a partial sum, for tables that store one.
SUM_TYPE = f"struct<exact: {SUM_DECIMAL}, rest: double>"

# A plain decimal or scientific number, optionally signed.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Special values accepted in any letter case.
_SPECIAL_VALUES = ("nan", "infinity", "-infinity")


def number_from_text(text: Column) -> Column:
    """Parse decimal text into a double.

    The text is trimmed of spaces. A decimal or scientific number gives the
    nearest double; ``NaN``, ``Infinity`` and ``-Infinity`` in any case give
    those values; anything else, the empty string included, gives null.
    """
    t = F.trim(text)
    ok = t.rlike(_NUMBER_PATTERN) | F.lower(t).isin(*_SPECIAL_VALUES)
    return F.when(ok, t.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False)
    )


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def exact_sum(x: Column) -> Column:
    """Partial sum of the finite values of ``x``, to be merged with ``add_up``.

    Two sums make it up: the values as decimals, which add exactly in any order,
    and as a double whatever the decimals leave out (very large values, digits
    after the tenth decimal place).
    """
    finite = finite_or_null(x)
    exact = F.when(F.abs(finite) < _DECIMAL_BELOW, finite).cast(SUM_DECIMAL)
    rest = finite - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.struct(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))


def add_up(df: DataFrame, part: str) -> Column:
    """The aggregate that merges the additive column ``part``: counts or partial sums."""
    if isinstance(df.schema[part].dataType, T.StructType):
        both = [F.sum(F.col(part)[f]).alias(f) for f in ("exact", "rest")]
        return F.struct(*both).alias(part)
    return F.sum(part).alias(part)


def as_double(part: Column) -> Column:
    """The value of a partial sum as a double; 0 for an empty sum."""
    return F.coalesce(part["exact"].cast("double"), F.lit(0.0)) + F.coalesce(part["rest"], F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
