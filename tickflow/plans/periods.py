"""Trading over time: bursts, activity by minute, hour and day, and prices after a trade.

Bursts and activity first fold the trades of a second or minute into one row with mergeable
sums. What follows then grows with the time covered, not with the number of trades, so a
symbol that holds a large part of all trades is no burden. Later prices are found within
spans of a few hours instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import add_up, as_double, exact_sum, is_finite, wall_seconds

_PERIODS = {"minute": (16, ":00"), "hour": (13, ":00:00"), "day": (10, " 00:00:00")}
# horizons in a span of time, which also gets the prices of one more
_SPAN = 4


def trading_bursts(trades: DataFrame, pause: int = 60) -> DataFrame:
    """Each symbol's runs of trades in which every trade comes less than ``pause`` seconds after the one before."""
    timed = trades.where(F.col("symbol").isNotNull() & wall_seconds("trade_time").isNotNull())
    seconds = timed.groupBy("symbol", "trade_time").agg(F.count("*").alias("trade_count"), exact_sum(F.col("trade_value")).alias("value_sum"))
    # times are whole seconds, so half a second less keeps a full pause apart
    run = F.session_window(F.col("trade_time").cast("timestamp_ntz"), f"{pause * 1000 - 500} milliseconds")
    runs = seconds.groupBy("symbol", run).agg(
        F.min("trade_time").alias("start_time"), F.max("trade_time").alias("end_time"), add_up(seconds, "trade_count"), add_up(seconds, "value_sum")
    )
    return runs.select("symbol", "start_time", "end_time", "trade_count", as_double(F.col("value_sum")).alias("total_value"))


def activity_by_period(trades: DataFrame) -> DataFrame:
    """Trades, quantity and value per minute, hour and day and direction.

    The trades are read once, for the minutes; hours and days add up minutes.
    """
    start = lambda level: F.concat(F.substring("trade_time", 1, _PERIODS[level][0]), F.lit(_PERIODS[level][1]))
    timed = trades.where(wall_seconds("trade_time").isNotNull())
    minutes = timed.groupBy(start("minute").alias("trade_time"), "trade_direction").agg(
        F.count("*").alias("trade_count"), exact_sum(F.col("quantity")).alias("quantity_sum"), exact_sum(F.col("trade_value")).alias("value_sum")
    )
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), start(level).alias("period_start")) for level in _PERIODS]))
    leveled = minutes.withColumn("period", levels).select("period.*", *minutes.columns[1:])
    sums = leveled.groupBy("level", "period_start", "trade_direction").agg(*[add_up(leveled, c) for c in minutes.columns[2:]])
    totals = [as_double(F.col(f"{c}_sum")).alias(f"total_{c}") for c in ("quantity", "value")]
    return sums.select("level", "period_start", "trade_direction", "trade_count", *totals)


def price_after_trade(stored: DataFrame, horizon: int = 3600) -> DataFrame:
    """Per symbol and direction, the mean of a trade's later price divided by its own.

    The later price is that of the symbol's last trade at most ``horizon`` seconds after. A
    symbol's time is cut into spans, each of which also gets the prices of the horizon after
    it. So every span is a task's work of its own, however large a part of all trades one symbol has.
    """
    price, second = F.col("price"), wall_seconds("trade_time")
    usable = F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull() & is_finite(price) & (price > 0) & second.isNotNull()
    first = F.min_by(F.struct(second.alias("second"), "price", "trade_direction"), "doc_id").alias("trade")
    trades = stored.where(usable).groupBy("symbol", "trade_timestamp").agg(first).select("symbol", "trade_timestamp", "trade.*")
    length = max(_SPAN * horizon, 3600)
    own = F.floor(F.col("second") / length)
    spans = F.sequence(F.floor((F.col("second") - horizon) / length), own)
    # trades move before the window adds its columns
    spread = trades.withColumn("span", F.explode(spans)).repartition("symbol", "span")
    # a frame that only grows is one running pass; trades of one second follow each other by trade id
    until = Window.partitionBy("symbol", "span").orderBy("second").rangeBetween(Window.unboundedPreceding, horizon)
    later = F.max_by("price", F.struct("second", "trade_timestamp")).over(until)
    ratios = spread.withColumn("ratio", later / price).where(F.col("span") == own)
    return ratios.groupBy("symbol", "trade_direction").agg(F.count("*").alias("trade_count"), F.avg("ratio").alias("avg_price_ratio"))
