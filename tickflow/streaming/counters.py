"""Counts over the trade stream in limited memory: distinct trades and frequent seconds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import render_epoch_ms
from tickflow.plans.enrichment import parse_trades
from tickflow.streaming.summary import keep_summary, read_summary

#: Base-2 logarithm of the hashes that a sketch of distinct trades keeps: a standard error of 0.4%.
SKETCH_BITS = 16
_DATES = "trade_date string, seen binary"

#: Seconds whose counts are kept. A count is too low by at most one in so many records.
SECONDS = 40000
# the row without a time has the number of all records
_SECONDS = "trade_time string, trade_count long"


def _sketches(trades: DataFrame) -> DataFrame:
    """A sketch of the distinct trades of each trade date, null dates included."""
    keyed = trades.where("symbol is not null and trade_timestamp is not null")
    sketch = F.theta_sketch_agg(F.xxhash64("symbol", "trade_timestamp"), F.lit(SKETCH_BITS))
    return keyed.groupBy(F.substring("trade_time", 1, 10).alias("trade_date")).agg(sketch.alias("seen"))


def count_distinct_trades(
    source: DataFrame, root: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start the stream that sketches the distinct trades of every trade date."""

    def fold(known: DataFrame, records: DataFrame) -> DataFrame:
        parsed = parse_trades(records, fields=["symbol", "trade_timestamp", "trade_time_ms"])
        found = _sketches(parsed.withColumn("trade_time", render_epoch_ms(F.col("trade_time_ms"))))
        return known.unionByName(found).groupBy("trade_date").agg(F.theta_union_agg("seen", F.lit(SKETCH_BITS)).alias("seen"))

    return keep_summary(source, root, checkpoint, _DATES, fold, trigger)


def distinct_trades(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Per trade date, the distinct trades streamed so far and those that ``stored`` lacks."""
    seen = read_summary(spark, root, _DATES)
    held = _sketches(stored).select(F.col("trade_date").alias("date"), F.col("seen").alias("held"))
    both = seen.join(held, F.col("trade_date").eqNullSafe(F.col("date")), "left")
    total = F.theta_sketch_estimate("seen")
    missing = F.when(F.col("held").isNull(), total).otherwise(F.theta_sketch_estimate(F.theta_difference("seen", "held")))
    return both.select("trade_date", total.alias("distinct_trades"), missing.alias("not_stored"))


def count_frequent_seconds(
    source: DataFrame, root: str, checkpoint: str, trigger: Mapping[str, object] | None = None, size: int = SECONDS
) -> StreamingQuery:
    """Start the stream that keeps the counts of the ``size`` most frequent trade seconds.

    Once there are more, every count is lowered by that of the first second too many, and what
    reaches 0 goes. Each such step takes as much from more than ``size`` seconds, so no count
    ever loses more than the number of records divided by ``size``.
    """

    def fold(known: DataFrame, records: DataFrame) -> DataFrame:
        parsed = parse_trades(records, fields=["trade_time_ms"])
        times = parsed.select(render_epoch_ms(F.col("trade_time_ms")).alias("trade_time")).where("trade_time is not null")
        found = times.groupBy("trade_time").agg(F.count("*").alias("trade_count"))
        every = found.agg(F.lit(None).cast("string").alias("trade_time"), F.coalesce(F.sum("trade_count"), F.lit(0)).alias("trade_count"))
        merged = known.unionByName(found).unionByName(every).groupBy("trade_time").agg(F.sum("trade_count").alias("trade_count")).checkpoint()
        top = merged.where("trade_time is not null").orderBy(F.desc("trade_count")).limit(size + 1)
        cut = top.agg(F.when(F.count("*") > size, F.min("trade_count")).otherwise(0)).scalar()
        left = F.when(F.col("trade_time").isNull(), F.col("trade_count")).otherwise(F.col("trade_count") - cut)
        return merged.select("trade_time", left.alias("trade_count")).where("trade_time is null or trade_count > 0")

    return keep_summary(source, root, checkpoint, _SECONDS, fold, trigger)


def frequent_seconds(spark: SparkSession, root: str, share: float = 0.00045) -> DataFrame:
    """Seconds that hold more than ``share`` of all records so far, with their counts."""
    counts = read_summary(spark, root, _SECONDS)
    every = counts.where("trade_time is null").agg(F.max("trade_count")).scalar()
    return counts.where(F.col("trade_time").isNotNull() & (F.col("trade_count") > every * F.lit(share)))
