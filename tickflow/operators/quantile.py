"""Exact and approximate medians that never hold a whole group in one task.

Spark's ``median``/``percentile`` keep every distinct value of a group in one
aggregation buffer, and a global median merges them all in a single task.
``exact_median`` narrows the search instead, in three passes over the values:

1. count the values per cell of a fixed logarithmic scale and find the one or two
   cells that hold the middle ranks;
2. cut these cells into equal parts and find the parts that hold them;
3. rank the distinct values of these parts.

Only counts are shuffled in the first two passes, and few values in the last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the logarithmic scale while values grow by a factor of e.
CELLS = 256
#: Equal parts of a cell.
PARTS = 65536


def _valid(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def _holding_middle(counts: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Rows whose ranks include a middle one of ``_total`` (two rows at most).

    ``_count`` values stand behind a row, ``_before`` values come before all rows of
    ``within``; the result's ``_before`` counts those before the row itself.
    """
    running = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_upto", F.col("_before") + F.sum("_count").over(running))
    ranked = ranked.withColumn("_before", F.col("_upto") - F.col("_count"))
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    return ranked.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto", "_count")


def exact_median(
    df: DataFrame,
    value: str,
    group: Sequence[str] = (),
    weight: str | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group (null and NaN values ignored).

    The middle value for an odd count, the mean of the two middle values for an even
    one. ``weight`` names a column of row multiplicities, so pre-aggregated counts
    (such as per-price partials of a stream) give the same median as the rows
    they stand for. ``max_groups`` is a proven bound on the number of groups; the
    search then broadcasts two rows per group. Returns ``group`` columns and ``median``.
    """
    group = list(group)
    v = F.col(value).cast("double")
    # infinite values get the last cell of their sign
    cell = F.signum("_v") * F.floor(F.least(F.log1p(F.abs("_v")), F.lit(1000.0)) * CELLS)
    rows = df.where(_valid(v)).select(*group, v.alias("_v"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    rows = rows.where("_w > 0").withColumn("_cell", cell)
    part = F.when(F.col("_hi") > F.col("_lo"), F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * PARTS)).otherwise(0)

    def inside(found: DataFrame) -> DataFrame:
        keys = [*group, "_cell"]
        found = found.withColumnsRenamed({k: f"_in{i}" for i, k in enumerate(keys)})
        on = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(found[f"_in{i}"]) for i, k in enumerate(keys)])
        return rows.join(F.broadcast(found) if max_groups else found, on).drop(*[f"_in{i}" for i in range(len(keys))])

    count = F.sum("_w").alias("_count")
    cells = rows.groupBy(*group, "_cell").agg(count, F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    cells = cells.withColumn("_total", F.sum("_count").over(Window.partitionBy(*group))).withColumn("_before", F.lit(0).cast("long"))
    cells = _holding_middle(cells, group, "_cell")

    known = [*group, "_cell", "_lo", "_hi", "_total", "_before"]
    parts = inside(cells).groupBy(*known, part.alias("_part")).agg(count)
    parts = _holding_middle(parts, [*group, "_cell"], "_part")

    values = inside(parts).where(part == F.col("_part")).groupBy(*known, "_part", "_v").agg(count)
    values = _holding_middle(values, [*group, "_cell", "_part"], "_v")
    return values.groupBy(*group).agg(((F.min("_v") + F.max("_v")) / 2).alias("median"))


def median_value(df: DataFrame, value: str, weight: str | None = None) -> Column:
    """The exact median of a whole DataFrame as a scalar subquery column.

    Null when there is no value. The scalar is one row, so using it in a
    projection costs a broadcast of a single value.
    """
    return exact_median(df, value, weight=weight, max_groups=1).select("median").scalar()


def approx_median(value: Column, accuracy: int = 10000) -> Column:
    """Approximate median aggregate with a rank error of at most n / accuracy.

    Built on ``percentile_approx``: a mergeable sketch per task, so memory is
    bounded by ``accuracy`` whatever the row count. The result is one of the
    input values.
    """
    return F.percentile_approx(F.when(_valid(value), value), F.lit(0.5), F.lit(accuracy))
