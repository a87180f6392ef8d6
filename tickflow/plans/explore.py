"""Bucket queries over the serving table beyond the seven dashboard panels.

Each one reuses the panel operators: two-phase aggregates, top N through a
small broadcast of winning keys, exact decimal sums and the distributed exact
median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import as_double, exact_sum, finite_or_null, is_finite, ratio
from tickflow.operators.buckets import bucket_index, bucket_start, histogram_parts, nice_width, range_buckets, value_range
from tickflow.operators.filters import match
from tickflow.operators.quantile import approx_median, exact_median, median_value
from tickflow.operators.topn import fold_outer, nested_top, top_keys, top_with_other, with_share


def sell_trades(trades: DataFrame, negate: bool = False) -> DataFrame:
    """Stored rows whose side flag is exactly true (sells), or all others when negated."""
    return match(trades, "market_status", True, negate=negate)


def symbol_median_sell_price(trades: DataFrame, symbol: str = "ZORUSDQ") -> DataFrame:
    """Median sell price of one symbol, matched exactly (case and spaces count)."""
    sells = match(match(trades, "symbol", symbol), "market_status", True)
    med = exact_median(sells, "price", max_groups=1)
    return med.agg(F.lit(symbol).alias("symbol"), F.max("median").alias("median_price"))


def median_sell_price_approx(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median sell price; rank error at most n / accuracy."""
    sells = match(trades, "market_status", True)
    return sells.agg(approx_median(F.col("price"), accuracy).alias("median_price"))


def top_symbols_with_missing(trades: DataFrame, n: int = 5) -> DataFrame:
    """Top symbols by row count plus Other; null symbols form a bucket of their own."""
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    return top_with_other(counts, "symbol", ["trade_count"], lambda: F.col("trade_count"), n)


def value_histogram(trades: DataFrame, width: float = 100.0) -> DataFrame:
    """Fixed-width histogram of finite trade values per direction: count and mean."""
    parts = histogram_parts(trades, "trade_value", width, group=["trade_direction"])
    return parts.select(
        "trade_direction",
        bucket_start(F.col("_bucket"), width).alias("bucket_start"),
        "trade_count",
        ratio(as_double(F.col("_sum")), F.col("trade_count")).alias("avg_value"),
    )


def histogram_width(trades: DataFrame, max_bars: int = 100) -> DataFrame:
    """The automatic width for trade values, with the range and bucket count it gives."""
    v = F.col("trade_value")
    stats = value_range(trades, "trade_value")
    width = stats.select(nice_width(F.col("min_value"), F.col("max_value"), max_bars)).scalar()
    buckets = (
        trades.where(is_finite(v))
        .select(bucket_index(v, width).alias("_bucket"))
        .agg(F.count_distinct("_bucket").alias("bucket_count"))
        .select("bucket_count")
        .scalar()
    )
    return stats.select(
        "min_value",
        "max_value",
        nice_width(F.col("min_value"), F.col("max_value"), max_bars).alias("width"),
        F.coalesce(buckets, F.lit(0)).cast("long").alias("bucket_count"),
    )


def value_ranges(trades: DataFrame, ranges: Sequence[tuple[float, float]] = ((0.0, 1000.0),)) -> DataFrame:
    """Count and mean of finite trade values per explicit range [from, to)."""
    return range_buckets(trades, "trade_value", ranges)


def _symbol_parts(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("symbol").isNotNull())


def symbol_direction_breakdown(trades: DataFrame, n: int = 10) -> DataFrame:
    """Top symbols by traded value plus Other, each split by trade direction."""
    agg = _symbol_parts(trades).groupBy("symbol", "trade_direction").agg(
        F.count(F.lit(1)).alias("trade_count"), exact_sum(F.col("trade_value")).alias("value_sum")
    )
    nested = nested_top(
        agg,
        "symbol",
        "trade_direction",
        ["trade_count", "value_sum"],
        lambda: as_double(F.col("value_sum")),
        n,
        None,
    )
    return nested.select(
        "symbol",
        "is_other",
        "trade_direction",
        F.col("trade_count").cast("long").alias("trade_count"),
        as_double(F.col("value_sum")).alias("total_value"),
    )


def symbol_value_share(trades: DataFrame, n: int = 10) -> DataFrame:
    """Top symbols' share of total traded value, plus Other."""
    agg = _symbol_parts(trades).groupBy("symbol").agg(exact_sum(F.col("trade_value")).alias("value_sum"))
    top = top_with_other(agg, "symbol", ["value_sum"], lambda: as_double(F.col("value_sum")), n)
    out = top.select("symbol", "is_other", as_double(F.col("value_sum")).alias("total_value"))
    return with_share(out, "total_value")


def top_seconds_per_symbol(trades: DataFrame, outer_n: int = 5, inner_n: int = 3) -> DataFrame:
    """Top symbols by count plus Other, each split into its busiest seconds plus Other.

    Symbols are ranked on all their rows; only rows with a trade time are then
    split into seconds.
    """
    agg = _symbol_parts(trades).groupBy("symbol", "trade_time").agg(F.count(F.lit(1)).alias("trade_count"))
    nested = nested_top(
        agg,
        "symbol",
        "trade_time",
        ["trade_count"],
        lambda: F.col("trade_count"),
        outer_n,
        inner_n,
        inner_flag="is_other_time",
        inner_where=F.col("trade_time").isNotNull(),
    )
    return nested.select(
        "symbol", "is_other", "trade_time", "is_other_time", F.col("trade_count").cast("long").alias("trade_count")
    )


def top_seconds_by_avg_value(trades: DataFrame, n: int = 2) -> DataFrame:
    """Seconds with the highest average trade value plus Other (sum / count of the rest)."""
    rows = trades.where(F.col("trade_time").isNotNull() & is_finite(F.col("trade_value")))
    agg = rows.groupBy("trade_time").agg(
        F.count(F.lit(1)).alias("trade_count"), exact_sum(F.col("trade_value")).alias("value_sum")
    )
    top = top_with_other(
        agg, "trade_time", ["trade_count", "value_sum"], lambda: ratio(as_double(F.col("value_sum")), F.col("trade_count")), n
    )
    return top.select(
        "trade_time",
        "is_other",
        F.col("trade_count").cast("long").alias("trade_count"),
        ratio(as_double(F.col("value_sum")), F.col("trade_count")).alias("avg_value"),
    )


def median_price_by_top_symbols(trades: DataFrame, n: int = 5) -> DataFrame:
    """Exact median price of the top symbols by count, plus Other over all the rest."""
    # rows fold into counts per price first, so relabelling and ranking see those only
    prices = _symbol_parts(trades).groupBy("symbol", "price").agg(F.count(F.lit(1)).alias("trade_count"))
    counts = prices.groupBy("symbol").agg(F.sum("trade_count").alias("trade_count"))
    winners = top_keys(counts, "symbol", lambda: F.col("trade_count"), n)
    folded = fold_outer(prices, "symbol", winners)
    bucket_counts = folded.groupBy("symbol", "is_other").agg(F.sum("trade_count").alias("trade_count"))
    medians = exact_median(folded, "price", group=["symbol", "is_other"], weight="trade_count", max_groups=n + 1)
    return bucket_counts.join(medians, ["symbol", "is_other"], "left").select(
        "symbol", "is_other", "trade_count", F.col("median").alias("median_price")
    )


def trade_metrics(trades: DataFrame) -> DataFrame:
    """Row count, finite-value count, exact sum, mean and exact median of trade value."""
    v = F.col("trade_value")
    finite = trades.where(is_finite(v))
    return trades.agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count(finite_or_null(v)).alias("value_count"),
        exact_sum(v).alias("_sum"),
    ).select(
        "trade_count",
        "value_count",
        as_double(F.col("_sum")).alias("total_value"),
        ratio(as_double(F.col("_sum")), F.col("value_count")).alias("avg_value"),
        median_value(finite, "trade_value").alias("median_value"),
    )


def preview(trades: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stored rows by symbol, trade id and document id (nulls
    first), with the total row count of the table.

    Planned as a per-task top-N (``TakeOrderedAndProject``) plus one count.
    """
    total = trades.agg(F.count(F.lit(1))).scalar()
    first = trades.orderBy(
        F.col("symbol").asc_nulls_first(),
        F.col("trade_timestamp").asc_nulls_first(),
        F.col("doc_id").asc_nulls_first(),
    ).limit(n)
    return first.withColumn("total_count", total)


def anomalies_by_symbol(trades: DataFrame) -> DataFrame:
    """Per symbol (null as its own row): rows, anomaly rows and their share."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomaly_count"),
    ).withColumn("anomaly_share", ratio(F.col("anomaly_count"), F.col("trade_count")))


def trade_count_by_date(trades: DataFrame) -> DataFrame:
    """Daily rows, exact value sums and anomalies by the UTC date of the trade time."""
    return (
        trades.groupBy(F.substring("trade_time", 1, 10).alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("trade_count"),
            exact_sum(F.col("trade_value")).alias("_sum"),
            F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomaly_count"),
        )
        .select("trade_date", "trade_count", as_double(F.col("_sum")).alias("total_value"), "anomaly_count")
    )


def symbol_spelling_audit(trades: DataFrame) -> DataFrame:
    """Symbols stored under more than one spelling of the same instrument.

    Spellings are grouped by ``upper(trim(symbol))`` (trim removes spaces).
    One row per spelling of each such instrument: its row count and its
    share of the instrument's rows. Both sides are aggregated per symbol
    before they are joined, so only one row per distinct spelling moves.
    """
    per_spelling = (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trade_count"))
        .withColumn("canonical", F.upper(F.trim(F.col("symbol"))))
    )
    per_canonical = (
        per_spelling.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("trade_count").alias("_total"))
        .where(F.col("spellings") > 1)
    )
    return per_spelling.join(per_canonical, "canonical").select(
        "canonical",
        F.col("symbol").alias("spelling"),
        "trade_count",
        ratio(F.col("trade_count"), F.col("_total")).alias("share"),
    )


def vwap_by_symbol(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol (null symbols as one row).

    Over rows whose price and quantity are both finite: total quantity, total
    value (price x quantity) and vwap = total value / total quantity, from
    exact decimal sums; null when the total quantity is 0.
    """
    p, q = F.col("price"), F.col("quantity")
    ok = is_finite(p) & is_finite(q)
    return (
        trades.where(ok)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trade_count"), exact_sum(q).alias("_q"), exact_sum(p * q).alias("_v"))
        .select(
            "symbol",
            "trade_count",
            as_double(F.col("_q")).alias("total_quantity"),
            as_double(F.col("_v")).alias("total_value"),
            ratio(as_double(F.col("_v")), as_double(F.col("_q"))).alias("vwap"),
        )
    )
