"""Publishing captured feed files to the topic as they land."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.schema import DEFAULT_TOPIC
from tickflow.sources.feed import read_feed
from tickflow.sources.topic import as_records


def publish_feed_stream(
    spark: SparkSession,
    capture_root: str,
    log: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Stream new capture files under ``capture_root`` and publish each line once.

    The file source records finished files in the checkpoint, so a restart
    never publishes a file again. With the Parquet log the sink is Spark's
    exactly-once file sink; with ``fmt="kafka"`` records go to the broker.
    """
    records = as_records(read_feed(spark, capture_root, streaming=True), topic)
    writer = records.writeStream.option("checkpointLocation", checkpoint).options(**dict(options or {}))
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt == "kafka":
        return writer.format("kafka").start()
    return writer.format(fmt).start(log)
