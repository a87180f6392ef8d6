"""Queries on trades in the order of their ids, and one-minute price candles.

Trade ids of a symbol are consecutive. A hot symbol may hold a third of all trades,
so its ids are ordered in blocks, not in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import as_double, exact_sum, is_finite

#: Consecutive ids that one block holds, as a power of two.
BLOCK_BITS = 16


def with_previous(rows: DataFrame, group: str, order: str, carried: Column) -> DataFrame:
    """Adds ``previous``: ``carried`` of the row before, by the unique ``order`` inside ``group``.

    Each block looks up its own rows; its first row takes the last one of the nearest
    earlier block.
    """
    rows = rows.withColumn("_carried", carried).withColumn("_block", F.shiftright(order, BLOCK_BITS))
    inside = rows.withColumn("_before", F.lag("_carried").over(Window.partitionBy(group, "_block").orderBy(order)))
    ends = rows.groupBy(group, "_block").agg(F.max_by("_carried", order).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(group).orderBy("_block"))
    joined = inside.join(ends.select(group, "_block", earlier.alias("_earlier")), [group, "_block"])
    return joined.withColumn("previous", F.coalesce("_before", "_earlier")).drop("_carried", "_block", "_before", "_earlier")


def trade_id_gaps(*sources: DataFrame) -> DataFrame:
    """Ranges of trade ids per symbol that no source holds, between ids that one does.

    Spellings of a symbol that differ in case or surrounding spaces count as one.
    """
    symbol = F.upper(F.trim(F.col("symbol"))).alias("symbol")
    found = [s.where("symbol is not null and trade_timestamp is not null").select(symbol, "trade_timestamp") for s in sources]
    pooled = found[0]
    for other in found[1:]:
        pooled = pooled.unionByName(other)
    ids = with_previous(pooled.distinct(), "symbol", "trade_timestamp", F.col("trade_timestamp"))
    gaps = ids.where(F.col("trade_timestamp") > F.col("previous") + 1)
    return gaps.select("symbol", (F.col("previous") + 1).alias("first_missing"), (F.col("trade_timestamp") - 1).alias("last_missing"))


def priced_trades(stored: DataFrame) -> DataFrame:
    """``symbol``, ``trade_timestamp`` and ``price`` of each trade with a finite price above 0.

    Of several stored prices of a trade, that with the smallest document id counts.
    """
    price = F.col("price")
    rows = stored.where(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull() & is_finite(price) & (price > 0))
    return rows.groupBy("symbol", "trade_timestamp").agg(F.min_by("price", "doc_id").alias("price"))


def price_jumps(stored: DataFrame, limit: float = 0.02) -> DataFrame:
    """Trades whose price differs from the same symbol's previous trade by more than ``limit`` of it.

    Only the trades of ``priced_trades`` count.
    """
    price = F.col("price")
    trades = with_previous(priced_trades(stored), "symbol", "trade_timestamp", price)
    jumps = trades.where(F.abs(price - F.col("previous")) > F.lit(float(limit)) * F.col("previous"))
    return jumps.select("symbol", "trade_timestamp", F.col("previous").alias("previous_price"), "price")


def candle_trades(trades: DataFrame) -> DataFrame:
    """The trades that count for candles, once each, with their ``minute_start``.

    Takes enriched trades that still carry ``trade_time_ms``.
    """
    price = F.col("price")
    known = F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull() & F.col("trade_time").isNotNull()
    minute = F.concat(F.substring("trade_time", 1, 17), F.lit("00")).alias("minute_start")
    rows = trades.where(known & is_finite(price) & (price > 0))
    return rows.select("symbol", minute, "trade_timestamp", "trade_time_ms", "price", "quantity").dropDuplicates(["symbol", "trade_timestamp"])


def minute_candles(trades: DataFrame) -> DataFrame:
    """Open, high, low and close price, volume and count per symbol and minute of ``candle_trades``."""
    order = F.struct("trade_time_ms", "trade_timestamp")
    return trades.groupBy("symbol", "minute_start").agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        as_double(exact_sum(F.col("quantity"))).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
