"""Validation with a quarantine: bad records are set aside with a reason, and
every record, good or bad, still reaches the enriched output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.audits import validated
from tickflow.schema import ANOMALY_THRESHOLD, TRADE_COLUMNS
from tickflow.streaming.pipeline import with_trade_date

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def enriched_part(checked: DataFrame) -> DataFrame:
    return with_trade_date(checked.select(*TRADE_COLUMNS))


def quarantine_part(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


def write_with_quarantine(checked: DataFrame, enriched_target: str, quarantine_target: str) -> None:
    """Write all validated records to a new table and the failing ones to another.

    The enriched table also keeps each record's position and reason, and the payload
    of failing records, so the quarantine is read from there and nothing is parsed twice.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    rows = with_trade_date(checked.select(*TRADE_COLUMNS, "partition", "offset", "reason", payload))
    rows.write.mode("errorifexists").partitionBy("trade_date").parquet(enriched_target)
    written = checked.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(enriched_target)
    quarantine_part(written).write.mode("errorifexists").parquet(quarantine_target)


def start_quarantine_streams(
    source: DataFrame,
    enriched_target: str,
    quarantine_target: str,
    checkpoint_root: str,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    trigger: Mapping[str, object] | None = None,
) -> list[StreamingQuery]:
    """The streaming form: two exactly-once file-sink queries over the same
    source, one for the enriched output and one for the quarantine, each with
    its own checkpoint under ``checkpoint_root``."""
    checked = validated(source, threshold=threshold, tz=tz)
    queries = []
    for name, frame, target, parts in (
        ("enriched", enriched_part(checked), enriched_target, ["trade_date"]),
        ("quarantine", quarantine_part(checked), quarantine_target, []),
    ):
        writer = frame.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/{name}")
        if parts:
            writer = writer.partitionBy(*parts)
        if trigger:
            writer = writer.trigger(**trigger)
        queries.append(writer.start(target))
    return queries
