"""One-minute candles kept current from the trade stream.

Each micro-batch stores its trades, then computes anew the minutes that it touched, from
the stored trades of its own dates. Late trades so revise their minute however late
they are, and copies count once. A batch has folders of its own, which a retry writes anew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.enrichment import enrich_parsed, fence, parse_trades
from tickflow.plans.sequences import candle_trades, minute_candles
from tickflow.sources.storage import checkpoint_is_new, path_exists
from tickflow.streaming.pipeline import TargetNotEmpty, of_same_dates

_TRADES = "symbol string, minute_start string, trade_timestamp long, trade_time_ms long, price double, quantity double, batch_id long, trade_date string"
_CANDLES = (
    "symbol string, minute_start string, open_price double, high_price double, low_price double, close_price double, "
    "volume double, trade_count long, batch_id long"
)


def write_candle_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """foreachBatch body: store the batch's trades and revise the minutes they fall into."""
    spark = records.sparkSession
    trades = candle_trades(fence(enrich_parsed(parse_trades(records), keep=["trade_time_ms"])))
    dated = trades.withColumn("trade_date", F.substring("minute_start", 1, 10))
    dated.write.mode("overwrite").partitionBy("trade_date").parquet(f"{root}/trades/batch_id={batch_id}")

    stored = spark.read.schema(_TRADES).parquet(f"{root}/trades").where(F.col("batch_id") <= batch_id)
    own = stored.where(F.col("batch_id") == batch_id)
    touched = own.select("symbol", "minute_start").distinct()
    rows = of_same_dates(stored, own).join(touched, ["symbol", "minute_start"], "left_semi")
    candles = minute_candles(rows.dropDuplicates(["symbol", "trade_timestamp"]))
    candles.write.mode("overwrite").parquet(f"{root}/candles/batch_id={batch_id}")


def maintain_candles(
    source: DataFrame, root: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Start the stream that keeps candles under ``root``; a new checkpoint needs a new root."""
    if path_exists(source.sparkSession, root) and checkpoint_is_new(source.sparkSession, checkpoint):
        raise TargetNotEmpty(f"new checkpoint {checkpoint} but {root} already holds candles")
    writer = source.writeStream.foreachBatch(lambda df, batch_id: write_candle_batch(df, batch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_candles(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every candle."""
    versions = spark.read.schema(_CANDLES).parquet(f"{root}/candles")
    values = [c for c in versions.columns if c not in ("symbol", "minute_start", "batch_id")]
    latest = versions.groupBy("symbol", "minute_start").agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select("symbol", "minute_start", "latest.*")
