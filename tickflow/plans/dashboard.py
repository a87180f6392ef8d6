"""The seven dashboard panels, and the bucket queries built from the same parts.

Five panels (total value, value share, top seconds by quantity, busiest
seconds, activity by direction) are computed from one small table of
mergeable partials: counts and exact sums per (trade_time, trade_direction).
The batch panels build it from the serving table; the live panels merge it
from per-batch stream output. Either way the panel code is the same.

The live median reads per-price counts and the live histogram merged buckets,
for the same reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import add_up, as_double, exact_sum, ratio
from tickflow.operators.buckets import auto_width, bucket_start, histogram_parts
from tickflow.operators.filters import apply_where, match
from tickflow.operators.quantile import exact_median
from tickflow.operators.topn import fold_outer, nested_top, top_keys, top_with_other, with_share

# ---------------------------------------------------------------------------
# Partials


def partials(trades: DataFrame, keys: tuple[str, ...] = ("trade_time", "trade_direction")) -> DataFrame:
    """Counts and exact sums per key (by default per trade_time and trade_direction).

    A null key is a key of its own. Sums skip null, NaN and infinite values
    and are partial sums, so partials from different batches, or at a finer
    key, merge by ``add_up``. Panels take partials at any key that holds
    the columns they group by; Spark drops the sums a panel does not use.
    """
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trade_count"),
        exact_sum(F.col("quantity")).alias("quantity_sum"),
        exact_sum(F.col("trade_value")).alias("value_sum"),
    )


def time_direction_partials(trades: DataFrame) -> DataFrame:
    """The shared partials of the snapshot and live panels: per second and direction."""
    return partials(trades, ("trade_time", "trade_direction"))


def sell_price_counts(trades: DataFrame) -> DataFrame:
    """Rows per exact price among sells with a price that is neither null nor NaN."""
    sells = match(trades, "market_status", True)
    p = F.col("price")
    return sells.where(p.isNotNull() & ~F.isnan(p)).groupBy("price").agg(F.count(F.lit(1)).alias("trade_count"))


# ---------------------------------------------------------------------------
# Panels over partials


def total_from_partials(partials: DataFrame) -> DataFrame:
    return partials.agg(add_up(partials, "value_sum")).select(as_double(F.col("value_sum")).alias("total_value"))


def share_from_partials(partials: DataFrame, n: int = 5) -> DataFrame:
    by_dir = (
        partials.where(F.col("trade_direction").isNotNull())
        .groupBy("trade_direction")
        .agg(add_up(partials, "value_sum"))
    )
    top = top_with_other(by_dir, "trade_direction", ["value_sum"], lambda: as_double(F.col("value_sum")), n)
    out = top.select("trade_direction", "is_other", as_double(F.col("value_sum")).alias("total_value"))
    return with_share(out, "total_value")


def quantity_from_partials(partials: DataFrame, n: int = 5) -> DataFrame:
    by_time = (
        partials.where(F.col("trade_time").isNotNull())
        .groupBy("trade_time")
        .agg(add_up(partials, "quantity_sum"))
    )
    top = top_with_other(by_time, "trade_time", ["quantity_sum"], lambda: as_double(F.col("quantity_sum")), n)
    return top.select("trade_time", "is_other", as_double(F.col("quantity_sum")).alias("total_quantity"))


def busiest_from_partials(partials: DataFrame, n: int = 3) -> DataFrame:
    by_time = (
        partials.where(F.col("trade_time").isNotNull())
        .groupBy("trade_time")
        .agg(F.sum("trade_count").alias("trade_count"))
    )
    top = top_with_other(by_time, "trade_time", ["trade_count"], lambda: F.col("trade_count"), n)
    return top.select("trade_time", "is_other", F.col("trade_count").cast("long").alias("trade_count"))


def activity_from_partials(partials: DataFrame, outer_n: int = 100, inner_n: int = 3) -> DataFrame:
    counts = partials.where(F.col("trade_time").isNotNull()).select("trade_time", "trade_direction", "trade_count")
    nested = nested_top(
        counts,
        "trade_time",
        "trade_direction",
        ["trade_count"],
        lambda: F.col("trade_count"),
        outer_n,
        inner_n,
        inner_flag="is_other_direction",
    )
    return nested.select(
        "trade_time",
        "is_other",
        "trade_direction",
        "is_other_direction",
        F.col("trade_count").cast("long").alias("trade_count"),
    )


def median_from_price_counts(price_counts: DataFrame) -> DataFrame:
    """Exact median of the prices that ``price_counts`` (price, trade_count) stands for."""
    med = exact_median(price_counts, "price", weight="trade_count", max_groups=1)
    return med.select(F.col("median").alias("median_price"))


def value_buckets(trades: DataFrame, max_bars: int = 100) -> DataFrame:
    """Counts and sums of the finite values per direction and bucket of the automatic ``width``."""
    width = auto_width(trades, "trade_value", max_bars)
    parts = histogram_parts(trades, "trade_value", width, ["trade_direction"])
    return parts.select(
        "trade_direction", width.alias("width"), F.col("_bucket").alias("bucket"), "trade_count", F.col("_sum").alias("value_sum")
    )


def histogram_from_buckets(buckets: DataFrame, n: int = 3) -> DataFrame:
    """Average value per bucket for the top ``n`` directions plus Other.

    ``buckets`` holds ``value_buckets``, all of one width. Directions are ranked by
    their average value.
    """
    parts = ("trade_count", "value_sum")
    average = lambda: ratio(as_double(F.col("value_sum")), F.col("trade_count"))
    per_dir = buckets.groupBy("trade_direction").agg(*[add_up(buckets, p) for p in parts])
    winners = top_keys(per_dir, "trade_direction", average, n)
    folded = fold_outer(buckets, "trade_direction", winners)
    merged = folded.groupBy("trade_direction", "is_other", "width", "bucket").agg(*[add_up(buckets, p) for p in parts])
    return merged.select(
        "trade_direction", "is_other", bucket_start(F.col("bucket"), F.col("width")).alias("bucket_start"), average().alias("avg_value")
    )


# ---------------------------------------------------------------------------
# Panels over the serving table


def median_sell_price(trades: DataFrame, where: Column | None = None) -> DataFrame:
    """Exact median price of sell trades (``market_status`` true); one row."""
    sells = match(apply_where(trades, where), "market_status", True)
    return exact_median(sells, "price", max_groups=1).select(F.col("median").alias("median_price"))


def total_trade_value(trades: DataFrame, where: Column | None = None) -> DataFrame:
    """Exact sum of the finite ``trade_value`` over all rows; 0 when none."""
    t = apply_where(trades, where)
    return t.agg(as_double(exact_sum(F.col("trade_value"))).alias("total_value"))


def value_share_by_direction(trades: DataFrame, where: Column | None = None, n: int = 5) -> DataFrame:
    """Value per direction, top ``n`` plus Other, with each bucket's share."""
    return share_from_partials(partials(apply_where(trades, where), ("trade_direction",)), n)


def top_seconds_by_quantity(trades: DataFrame, where: Column | None = None, n: int = 5) -> DataFrame:
    """The ``n`` seconds with the most traded quantity plus Other (null times left out)."""
    return quantity_from_partials(partials(apply_where(trades, where), ("trade_time",)), n)


def busiest_seconds(trades: DataFrame, where: Column | None = None, n: int = 3) -> DataFrame:
    """The ``n`` seconds with the most trades plus Other (null times left out)."""
    return busiest_from_partials(partials(apply_where(trades, where), ("trade_time",)), n)


def avg_value_histogram(
    trades: DataFrame, where: Column | None = None, n: int = 3, max_bars: int = 100
) -> DataFrame:
    """Top ``n`` directions by average value plus Other, each split into
    automatic equal-width value buckets with the average value per bucket."""
    return histogram_from_buckets(value_buckets(apply_where(trades, where), max_bars), n)


def activity_by_direction(
    trades: DataFrame, where: Column | None = None, outer_n: int = 100, inner_n: int = 3
) -> DataFrame:
    """The ``outer_n`` busiest seconds plus Other, each split into its top
    ``inner_n`` directions by count plus Other."""
    return activity_from_partials(time_direction_partials(apply_where(trades, where)), outer_n, inner_n)


SNAPSHOT_COLUMNS = (
    "panel",
    "trade_direction",
    "trade_time",
    "is_other",
    "is_other_direction",
    "bucket_start",
    "measure",
    "share",
)


def _tagged(df: DataFrame, panel: str, measure: str) -> DataFrame:
    cols = set(df.columns)
    typed = {
        "trade_direction": "string",
        "trade_time": "string",
        "is_other": "boolean",
        "is_other_direction": "boolean",
        "bucket_start": "double",
        "share": "double",
    }
    return df.select(
        F.lit(panel).alias("panel"),
        *[
            (F.col(c) if c in cols else F.lit(None)).cast(t).alias(c)
            for c, t in typed.items()
            if c != "share"
        ],
        F.col(measure).cast("double").alias("measure"),
        (F.col("share") if "share" in cols else F.lit(None)).cast("double").alias("share"),
    ).select(*SNAPSHOT_COLUMNS)


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the checkpoint folder and read it back.

    Panels prune different columns from the shared partials, which would stop
    Spark from reusing one computation; a reliable checkpoint computes them
    once from a single scan and cuts the lineage. Without a checkpoint folder
    the partials stay lazy.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


#: Each panel: the parts it reads, the function over them, and its columns.
PANELS = {
    "median_sell_price": ("sell_prices", median_from_price_counts, ("median_price",)),
    "total_trade_value": ("time_direction", total_from_partials, ("total_value",)),
    "value_share_by_direction": ("time_direction", share_from_partials, ("trade_direction", "is_other", "total_value", "share")),
    "top_seconds_by_quantity": ("time_direction", quantity_from_partials, ("trade_time", "is_other", "total_quantity")),
    "busiest_seconds": ("time_direction", busiest_from_partials, ("trade_time", "is_other", "trade_count")),
    "avg_value_histogram": ("values", histogram_from_buckets, ("trade_direction", "is_other", "bucket_start", "avg_value")),
    "activity_by_direction": (
        "time_direction",
        activity_from_partials,
        ("trade_time", "is_other", "trade_direction", "is_other_direction", "trade_count"),
    ),
}


def panels_from_parts(parts: Mapping[str, DataFrame], names: Iterable[str] = tuple(PANELS)) -> DataFrame:
    """The named panels, tagged with their name, as one long result."""
    tagged = []
    for name in names:
        kind, build, columns = PANELS[name]
        (measure,) = [c for c in columns if c not in SNAPSHOT_COLUMNS]
        tagged.append(_tagged(build(parts[kind]), name, measure))
    return reduce(DataFrame.unionByName, tagged)


def panel_of(snapshot: DataFrame, name: str) -> DataFrame:
    """One panel of a snapshot, with the panel's own columns."""
    columns = [
        F.col(c) if c in SNAPSHOT_COLUMNS else F.col("measure").cast("long" if c == "trade_count" else "double").alias(c)
        for c in PANELS[name][2]
    ]
    return snapshot.where(F.col("panel") == name).select(*columns)


def dashboard_snapshot(trades: DataFrame, where: Column | None = None) -> DataFrame:
    """Refresh all seven panels over one snapshot of the serving table.

    The file listing of ``trades`` is fixed when the DataFrame is created, so every
    panel sees the same files. The five count-and-sum panels share one partial
    aggregate, computed once; so are the price counts of the median.
    """
    t = apply_where(trades, where)
    parts = {
        "time_direction": materialize(time_direction_partials(t)),
        "sell_prices": materialize(sell_price_counts(t)),
        "values": value_buckets(t),
    }
    return panels_from_parts(parts)
