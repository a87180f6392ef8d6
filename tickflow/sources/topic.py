"""The trade topic: a message log read as a table or a stream, and written to.

With a broker, the log is Kafka (``fmt="kafka"``); every option is passed
through, so ``kafka.bootstrap.servers``, ``maxOffsetsPerTrigger`` or
``minPartitions`` work as in any Spark job. Without one, the log is a folder
of Parquet files holding the Kafka record layout (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestamp_type``);
new files are new records, and ``maxFilesPerTrigger`` caps a micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import payload_text
from tickflow.schema import DEFAULT_TOPIC, PUBLISH_SCHEMA, TOPIC_SCHEMA
from tickflow.sources.feed import ANY_AGE
from tickflow.sources.storage import stream_source


def scan_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bounded read of every retained record of the topic."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(TOPIC_SCHEMA).options(**opts).format(fmt).load(path)


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    start: str = "earliest",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream.

    ``start`` applies only when the query's checkpoint is new; a restarted
    query resumes after its last committed batch. The file log always starts
    at its first file; ``path`` is its folder, or its only file.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", start)
        return spark.readStream.format("kafka").options(**opts).load()
    opts.setdefault("maxFileAge", ANY_AGE)
    folder, only = stream_source(spark, path)
    return spark.readStream.schema(TOPIC_SCHEMA).options(**{**only, **opts}).format(fmt).load(folder)


def replay_text(records: DataFrame) -> DataFrame:
    """Topic records as text payloads keyed by position; key and metadata dropped."""
    return records.select("partition", "offset", payload_text(F.col("value")).alias("value_text"))


def since(records: DataFrame, start: str) -> DataFrame:
    """Records appended at or after ``start`` (an ISO time with a zone offset).

    A plain timestamp filter, which Parquet scans push down and Kafka sources
    can map to ``startingTimestamp``.
    """
    return records.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition: record count, offset range and append-time range."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def as_records(lines: DataFrame, topic: str = DEFAULT_TOPIC, text: str = "value") -> DataFrame:
    """Lines of text as keyless topic records: UTF-8 bytes, unchanged."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(text).cast("binary").alias("value"),
    )


def publish(
    records: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write records (``topic``, ``key``, ``value``) to the log.

    With Kafka the broker assigns partitions and offsets. The file log keeps
    the producer columns; its readers add positions if they need them.
    """
    out = records.select(*PUBLISH_SCHEMA.fieldNames())
    if fmt == "kafka":
        out.write.format("kafka").options(**dict(options or {})).save()
        return
    out.write.mode(mode).options(**dict(options or {})).format(fmt).save(path)
