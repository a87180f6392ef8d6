"""Watching the trade stream for lost trades.

An exchange numbers the trades of a symbol without gaps, so an id that stays missing is a
trade lost on the way. The watch keeps the runs of consecutive ids that it has seen, each
with the earliest arrival among them. Runs merge in any order, so a late trade closes, shortens or
splits its gap however late it comes. Runs end at block borders, which spreads a busy symbol
over tasks; the summary grows with the number of gaps and blocks, not of trades.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import render_epoch_ms
from tickflow.plans.enrichment import parse_trades
from tickflow.plans.sequences import BLOCK_BITS
from tickflow.streaming.summary import keep_summary, read_summary

# A run of ids; ``since`` is its first arrival, ``watched`` its lowest id in the watched time.
# A row without a symbol stands for all other records. ``latest`` is the last arrival of all.
_RUNS = "symbol string, first long, last long, since timestamp, watched long, latest timestamp"


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs that overlap or touch become one, inside their block."""
    block = F.shiftright("first", BLOCK_BITS)
    earlier = Window.partitionBy("symbol", "block").orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # two steps, as the id before the smallest one does not exist
    apart = F.when(F.col("first") > F.col("reached"), F.col("first") - 1 > F.col("reached")).otherwise(F.lit(False))
    marked = runs.withColumn("block", block).withColumn("reached", reached).withColumn("apart", apart.cast("int"))
    numbered = marked.withColumn("run", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("symbol", "block", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("since").alias("since"),
        F.min("watched").alias("watched"),
        F.max("latest").alias("latest"),
    )
    return merged.drop("block", "run")


def seen_runs(records: DataFrame, start: str) -> DataFrame:
    """Every trade id of some topic records as a run of its own."""
    parsed = parse_trades(records, keep=["timestamp"], fields=["symbol", "trade_timestamp", "trade_time_ms"])
    full = F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull()
    rows = parsed.select(
        F.when(full, F.upper(F.trim("symbol"))).alias("symbol"),
        F.when(full, F.col("trade_timestamp")).alias("first"),
        (render_epoch_ms(F.col("trade_time_ms")) >= start).alias("in_time"),
        "timestamp",
    )
    ids = rows.groupBy("symbol", "first").agg(F.min("timestamp").alias("since"), F.max("timestamp").alias("latest"), F.max("in_time").alias("in_time"))
    watched = F.when(F.col("in_time"), F.col("first"))
    return ids.select("symbol", "first", F.col("first").alias("last"), "since", watched.alias("watched"), "latest")


def watch_lost_trades(
    source: DataFrame, root: str, checkpoint: str, start: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start the watch over a topic stream.

    A symbol is watched from its lowest id with a trade time at or after ``start``
    (``yyyy-MM-dd HH:mm:ss``). Spellings that differ in case or surrounding spaces are one symbol.
    """
    fold = lambda known, records: merge_runs(known.unionByName(seen_runs(records, start)))
    return keep_summary(source, root, checkpoint, _RUNS, fold, trigger)


def lost_trades(spark: SparkSession, root: str, delay: str = "6 hours") -> DataFrame:
    """The gaps that were open for at least ``delay`` when the last record arrived.

    A gap opens with the first arrival of a higher id. The report follows the stream: a
    gap is in it until its trades arrive.
    """
    runs = read_summary(spark, root, _RUNS)
    latest = runs.agg(F.max("latest")).scalar()
    higher = Window.partitionBy("symbol").orderBy(F.desc("first"))
    gaps = runs.where("symbol is not null").select(
        "symbol",
        "last",
        F.lag("first").over(higher).alias("next"),
        F.min("since").over(higher.rowsBetween(Window.unboundedPreceding, -1)).alias("open_since"),
        F.min("watched").over(Window.partitionBy("symbol")).alias("watched"),
    )
    gaps = gaps.where((F.col("last") >= F.col("watched")) & (F.col("next") - 1 > F.col("last")))
    gaps = gaps.where(F.col("open_since") <= latest - F.expr(f"INTERVAL {delay}"))
    return gaps.select("symbol", (F.col("last") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"), "open_since")
