"""Top-N buckets with an "Other" bucket, flat or nested inside parent buckets.

All functions take pre-aggregated input: one row per bucket key holding
additive parts (counts, partial sums). Ranking uses a metric computed
from those parts, so Other is always derived from sums and counts, never from
averages of averages.

Plan shape: the key aggregation is a two-phase hash aggregate (partial sums
before the shuffle, so a hot key costs one row per map task); the flat top N is
a ``TakeOrderedAndProject`` that keeps N rows per task; the at most N winning
keys are broadcast to flag the remaining rows, which are summed into Other.
Nothing ranks all keys in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import add_up, as_double, exact_sum, finite_or_null

OTHER = "Other"

Metric = Callable[[], Column]


def _ranking(metric: Column, key: str) -> list[Column]:
    return [metric.desc_nulls_last(), F.col(key).asc_nulls_first()]


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def top_with_other(
    agg: DataFrame,
    key: str,
    parts: Sequence[str],
    metric: Metric,
    n: int,
    group: Sequence[str] = (),
    flag: str = "is_other",
    other_label: str = OTHER,
    max_groups: int | None = 1,
) -> DataFrame:
    """The top ``n`` keys by ``metric`` (descending, ties by key ascending with
    nulls first), plus one Other row summing ``parts`` over the remaining keys.

    ``agg`` has one row per ``group`` + ``key`` with the additive ``parts``.
    With ``group``, the ranking is done inside each group, and Other is per
    group. Other appears only where keys remain. The output has the columns
    ``group``, ``key``, ``flag`` and ``parts``; a real key spelled like the
    Other label stays separate because ``flag`` tells them apart.

    ``max_groups`` is a proven bound on the number of groups; the winning keys
    (at most ``n`` per group) are broadcast only when it is given.
    """
    group = list(group)
    m = metric()
    if group:
        w = Window.partitionBy(*group).orderBy(*_ranking(m, key))
        # row_number() <= n is planned with a partial WindowGroupLimit before
        # the shuffle, so each group receives at most n rows per map task.
        top = (
            agg.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n)
            .drop("_rank")
        )
    else:
        top = agg.orderBy(*_ranking(m, key)).limit(n)

    names = [*group, key]
    marks = top.select(*[F.col(c).alias(f"_top{i}") for i, c in enumerate(names)], F.lit(True).alias("_is_top"))
    if max_groups is not None:
        marks = F.broadcast(marks)
    flagged = agg.join(
        marks, _null_safe_on(agg, marks, [(c, f"_top{i}") for i, c in enumerate(names)]), "left"
    )
    rest = flagged.where(F.col("_is_top").isNull())
    other = (
        rest.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_keys"), *[add_up(agg, p) for p in parts])
        .where(F.col("_keys") > 0)
        .select(*group, F.lit(other_label).alias(key), F.lit(True).alias(flag), *parts)
    )
    winners = top.select(*group, key, F.lit(False).alias(flag), *parts)
    return winners.unionByName(other)


def top_keys(agg: DataFrame, key: str, metric: Metric, n: int) -> DataFrame:
    """The ``n`` best keys of a flat aggregate, as a small DataFrame of keys."""
    return agg.orderBy(*_ranking(metric(), key)).limit(n).select(key)


def fold_outer(
    rows: DataFrame,
    outer: str,
    winners: DataFrame,
    flag: str = "is_other",
    other_label: str = OTHER,
) -> DataFrame:
    """Relabel ``outer`` to Other (``flag`` true) for keys not in ``winners``.

    ``winners`` is a top-N result, so it is small and safe to broadcast.
    """
    marks = F.broadcast(winners.select(F.col(outer).alias("_win"), F.lit(True).alias("_won")))
    joined = rows.join(marks, rows[outer].eqNullSafe(marks["_win"]), "left")
    won = F.col("_won").isNotNull()
    return joined.select(
        F.when(won, F.col(outer)).otherwise(F.lit(other_label)).alias(outer),
        (~won).alias(flag),
        *[c for c in rows.columns if c != outer],
    )


def nested_top(
    agg: DataFrame,
    outer: str,
    inner: str,
    parts: Sequence[str],
    metric: Metric,
    outer_n: int,
    inner_n: int | None,
    outer_flag: str = "is_other",
    inner_flag: str = "is_other_inner",
    inner_where: Column | None = None,
    other_label: str = OTHER,
) -> DataFrame:
    """Two-level buckets: top ``outer_n`` outer keys plus Other, each split by
    ``inner`` into its top ``inner_n`` keys plus Other (all keys when
    ``inner_n`` is None).

    ``agg`` has one row per (outer, inner) with additive ``parts``. Outer keys
    are ranked on all their rows before the inner split; ``inner_where``
    then restricts the rows that are split. Outer Other is folded and
    re-aggregated before the inner keys are ranked.
    """
    outer_tot = agg.groupBy(outer).agg(*[add_up(agg, p) for p in parts])
    winners = top_keys(outer_tot, outer, metric, outer_n)
    folded = fold_outer(agg, outer, winners, flag=outer_flag, other_label=other_label)
    if inner_where is not None:
        folded = folded.where(inner_where)
    merged = folded.groupBy(outer, outer_flag, inner).agg(*[add_up(agg, p) for p in parts])
    if inner_n is None:
        return merged
    return top_with_other(
        merged,
        inner,
        parts,
        metric,
        inner_n,
        group=[outer, outer_flag],
        flag=inner_flag,
        other_label=other_label,
        max_groups=outer_n + 1,
    )


def with_share(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Each row's share of the column total; null when the total is 0.

    Meant for bucket results (at most N+1 rows), so the total is a window over
    a handful of rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(share, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def top_terms(
    df: DataFrame,
    key: str,
    n: int,
    metric: str = "count",
    field: str | None = None,
    other: bool = True,
    missing: bool = False,
) -> DataFrame:
    """Terms buckets of ``key``: the ``n`` best by ``metric`` with an Other bucket.

    ``metric`` is ``count``, ``sum`` or ``avg`` (of the finite values of
    ``field``). Rows with a null key are left out unless ``missing``, in which
    case null is a key like any other. Without ``other`` only the top rows are
    returned. Output: ``key``, ``is_other`` and ``value``.
    """
    rows = df if missing else df.where(F.col(key).isNotNull())
    values = F.col(field) if field else F.lit(None).cast("double")
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum(values).alias("_s"),
        F.count(finite_or_null(values)).alias("_c"),
    )
    value = {
        "count": lambda: F.col("_n"),
        "sum": lambda: as_double(F.col("_s")),
        "avg": lambda: F.try_divide(as_double(F.col("_s")), F.col("_c").cast("double")),
    }[metric]
    out = top_with_other(agg, key, ["_n", "_s", "_c"], value, n)
    if not other:
        out = out.where(~F.col("is_other"))
    return out.select(key, "is_other", value().cast("double").alias("value"))


def breakdown(
    agg: DataFrame,
    outer: str,
    inner: str,
    parts: Sequence[str],
    metric: Metric,
    outer_n: int,
    inner_n: int | None = 3,
) -> DataFrame:
    """Two-level buckets (see ``nested_top``): outer top N plus Other, each
    split by ``inner`` into its top ``inner_n`` plus Other."""
    return nested_top(agg, outer, inner, parts, metric, outer_n, inner_n)
