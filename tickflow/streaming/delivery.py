"""Comparing the captured feed with the topic while both run: trades that never arrived.

One query reads both streams and stores which side has shown which trade. A captured
trade is missing as long as no topic record holds it, whichever side comes first and however far
one lags behind the other. A join with watermarks would have to give up on late records and
keep back the newest trades; here the report is right at any time and a trade is in it once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import render_epoch_ms
from tickflow.plans.enrichment import parse_trades
from tickflow.streaming.pipeline import write_trades

_SEEN = "symbol string, trade_timestamp long, event_timestamp long, trade_time string, captured boolean, trade_date string"


def _trades(messages: DataFrame, captured: bool) -> DataFrame:
    fields = ["event_timestamp", "symbol", "trade_timestamp", "trade_time_ms"]
    parsed = parse_trades(messages, fields=fields).where("symbol is not null and trade_timestamp is not null")
    time = render_epoch_ms(F.col("trade_time_ms")).alias("trade_time")
    return parsed.select("symbol", "trade_timestamp", "event_timestamp", time, F.lit(captured).alias("captured"))


def watch_delivery(
    feed: DataFrame, topic: DataFrame, seen: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start the stream that stores the trades of both sides at ``seen``.

    ``feed`` and ``topic`` are streams with the messages in ``value``.
    """
    both = _trades(feed, True).unionByName(_trades(topic, False))
    return write_trades(both, seen, checkpoint, trigger=trigger, partition_by=("captured", "trade_date"))


def undelivered_trades(spark: SparkSession, seen: str, since: str | None = None) -> DataFrame:
    """Captured trades that no topic record holds so far, each once.

    With ``since``, a trade date, only later trades are looked at; copies of a trade share its date.
    """
    trades = spark.read.schema(_SEEN).parquet(seen)
    if since is not None:
        trades = trades.where(F.col("trade_date") >= since)
    # copies are folded before they are shuffled, so a trade sent very often is no burden
    first = F.min(F.when(F.col("captured"), F.struct("event_timestamp", "trade_time"))).alias("first")
    sides = trades.groupBy("symbol", "trade_timestamp").agg(first, F.bool_and("captured").alias("missing"))
    return sides.where("missing").select("symbol", "trade_timestamp", "first.*")
