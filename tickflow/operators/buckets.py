"""Numeric bucketing: equal-width histograms, automatic widths, explicit ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import add_up, as_double, exact_sum, is_finite

# Mantissas of the "nice" widths: a width is d * 10^k for one of these d.
NICE_STEPS = (1, 2, 5)


def _pow10(k: Column) -> Column:
    # Exact powers of ten for k >= 0; correctly rounded reciprocals below.
    return F.when(k >= 0, F.pow(F.lit(10.0), k)).otherwise(F.lit(1.0) / F.pow(F.lit(10.0), -k))


def nice_width(lo: Column, hi: Column, max_bars: int = 100) -> Column:
    """Smallest d * 10^k (d in 1, 2, 5) that is at least (hi - lo) / max_bars.

    1 when hi equals lo; null when either is null. Candidates around
    ``floor(log10(step))`` are all tried, so rounding in the logarithm cannot
    pick the wrong decade.
    """
    step = (hi - lo) / F.lit(float(max_bars))
    k = F.floor(F.log10(step))
    candidates = []
    for shift in (-1, 0, 1):
        p = _pow10(k + shift)
        for d in NICE_STEPS:
            c = p * F.lit(float(d))
            candidates.append(F.when(c >= step, c))
    best = F.least(*candidates)
    return F.when(hi == lo, F.lit(1.0)).when(step > 0, best)


def value_range(df: DataFrame, value: str) -> DataFrame:
    """One row: min and max of the finite values of ``value``."""
    v = F.when(is_finite(F.col(value)), F.col(value))
    return df.agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def auto_width(df: DataFrame, value: str, max_bars: int = 100) -> Column:
    """The automatic histogram width of ``value`` as a scalar subquery column."""
    r = value_range(df, value)
    return r.select(nice_width(F.col("min_value"), F.col("max_value"), max_bars)).scalar()


def bucket_index(value: Column, width: Column | float) -> Column:
    """floor(value / width): buckets are [i * width, (i + 1) * width), aligned to zero."""
    w = width if isinstance(width, Column) else F.lit(float(width))
    return F.floor(value / w)


def histogram_parts(
    df: DataFrame, value: str, width: Column | float, group: Sequence[str] = ()
) -> DataFrame:
    """Per group and bucket of the finite values: ``_bucket``, ``trade_count``, ``_sum``.

    ``_sum`` is a partial sum, so buckets can be merged (for example
    into an Other series) before averages are taken.
    """
    v = F.col(value)
    finite = df.where(is_finite(v))
    return finite.groupBy(*group, bucket_index(v, width).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("trade_count"), exact_sum(v).alias("_sum")
    )


def bucket_start(index: Column, width: Column | float) -> Column:
    w = width if isinstance(width, Column) else F.lit(float(width))
    return (index * w).cast("double")


def range_buckets(
    df: DataFrame, value: str, ranges: Sequence[tuple[float, float]] = ((0.0, 1000.0),)
) -> DataFrame:
    """Count and mean of the finite values in each half-open range [from, to).

    One row per range, even when it holds nothing (mean null then). A value in
    several overlapping ranges counts in each. All ranges are filled in one
    pass with conditional aggregates, so there is one scan and no shuffle
    beyond the final single-row merge.
    """
    v = F.col(value)
    finite = df.where(is_finite(v))
    aggs = []
    for i, (lo, hi) in enumerate(ranges):
        inside = (v >= F.lit(float(lo))) & (v < F.lit(float(hi)))
        aggs.append(F.count(F.when(inside, F.lit(1))).alias(f"_n{i}"))
        aggs.append(exact_sum(F.when(inside, v)).alias(f"_s{i}"))
    totals = finite.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(lo)).alias("range_from"),
                F.lit(float(hi)).alias("range_to"),
                F.col(f"_n{i}").alias("trade_count"),
                F.try_divide(as_double(F.col(f"_s{i}")), F.col(f"_n{i}").cast("double")).alias("avg_value"),
            )
            for i, (lo, hi) in enumerate(ranges)
        ]
    )
    return totals.select(F.inline(rows))


def histogram(
    df: DataFrame,
    value: str,
    width: float | None = None,
    max_bars: int = 100,
    group: Sequence[str] = (),
) -> DataFrame:
    """Equal-width histogram of the finite values of ``value``.

    With no ``width`` the automatic nice width is used. One row per group and
    non-empty bucket: ``bucket_start``, ``trade_count`` and ``avg_value``.
    """
    w = auto_width(df, value, max_bars) if width is None else F.lit(float(width))
    parts = histogram_parts(df, value, w, group)
    return parts.select(
        *group,
        bucket_start(F.col("_bucket"), w).alias("bucket_start"),
        "trade_count",
        F.try_divide(as_double(F.col("_sum")), F.col("trade_count").cast("double")).alias("avg_value"),
    )


# ---------------------------------------------------------------------------
# Histograms of growing data
#
# The automatic width is known only once all values are. So each batch counts its
# values at every width that can still be chosen: from its own automatic width up
# to the first width above all its values, beyond which the buckets (0 and -1) stay
# the same. That is a few hundred rows, however many values the batch holds.


def _width_ladder(lo: Column, hi: Column) -> Column:
    """Ascending nice widths from that of [lo, hi] to the first above |lo| and |hi|; null if lo = hi."""
    top = F.greatest(F.abs(lo), F.abs(hi))
    own = nice_width(lo, hi)
    decades = F.sequence(F.floor(F.log10(own)) - 1, F.floor(F.log10(top)) + 2)
    widths = F.flatten(F.transform(decades, lambda k: F.array(*[_pow10(k) * F.lit(float(d)) for d in NICE_STEPS])))
    first_above = F.array_min(F.filter(widths, lambda w: w > top))
    return F.when(hi > lo, F.filter(widths, lambda w: (w >= own) & (w <= first_above)))


def ladder_parts(df: DataFrame, value: str, group: str) -> DataFrame:
    """Counts and sums per ``group``, width and bucket, for every width still possible.

    A batch with one distinct value keeps that value (``lo``) and no width.
    """
    v = F.col(value)
    finite = df.where(is_finite(v))
    lo, hi = F.col("lo"), F.col("hi")
    found = finite.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    found = found.select(F.struct(lo, hi, _width_ladder(lo, hi).alias("widths"))).scalar()
    rows = finite.select(group, value, found.alias("found")).select(
        group, value, "found.lo", "found.hi", F.element_at("found.widths", -1).alias("top"), F.explode_outer("found.widths").alias("width")
    )
    return rows.groupBy(group, "lo", "hi", "top", "width", bucket_index(v, F.col("width")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("trade_count"), exact_sum(v).alias("value_sum")
    )


def merge_ladders(parts: DataFrame, group: str, final: bool = False) -> DataFrame:
    """Merges ``ladder_parts`` of several batches into those of all their values.

    With ``final`` only the automatic width of all values is kept.
    """
    lo, hi = F.col("lo"), F.col("hi")
    found = parts.agg(F.min(lo).alias("lo"), F.max(hi).alias("hi"))
    widths = F.array(nice_width(lo, hi)) if final else _width_ladder(lo, hi)
    found = found.select(F.struct(lo, hi, widths.alias("widths"))).scalar()
    rows = parts.withColumn("found", found).withColumn("wanted", F.explode_outer("found.widths"))
    # widths are powers of ten times 1, 2 or 5: a small tolerance tells them apart safely
    same = F.abs(F.col("width") / F.least("wanted", "top") - 1) < 1e-9
    bucket = F.when(F.col("width").isNull(), bucket_index(lo, F.col("wanted"))).otherwise(F.col("bucket"))
    rows = rows.where(F.col("width").isNull() | same).select(
        group, "found.lo", "found.hi", F.element_at("found.widths", -1).alias("top"), F.col("wanted").alias("width"),
        bucket.alias("bucket"), "trade_count", "value_sum",
    )
    keys = (group, "lo", "hi", "top", "width", "bucket")
    return rows.groupBy(*keys).agg(add_up(rows, "trade_count"), add_up(rows, "value_sum"))
