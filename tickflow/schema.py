"""Schemas of the trade data as it moves from feed line to serving table.

A trade message on the wire is a flat JSON object with nine single-letter
keys. Three pairs differ only by case (``e``/``E``, ``t``/``T``, ``m``/``M``),
so the parser never selects wire keys by name; it casts the parsed struct by
position onto the output names below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Parsed (untyped-text) wire columns, in wire order.
PARSED_COLUMNS = (
    "event_type",
    "event_timestamp",
    "symbol",
    "trade_timestamp",
    "price_text",
    "quantity_text",
    "trade_time_ms",
    "market_status",
    "market_condition",
)

# The twelve columns of an enriched trade, which is also the serving-table schema.
TRADE_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_timestamp", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("market_status", T.BooleanType()),
        T.StructField("market_condition", T.BooleanType()),
        T.StructField("trade_direction", T.StringType()),
        T.StructField("trade_value", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)
TRADE_COLUMNS = tuple(f.name for f in TRADE_SCHEMA.fields)

# A stored serving-table row: a document id, the twelve trade columns and the
# micro-batch that wrote it.
STORED_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + list(TRADE_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType())]
)
STORED_COLUMNS = tuple(f.name for f in STORED_SCHEMA.fields)

# Message-log record layout (the same columns a Kafka source produces).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Records as a producer publishes them: no position, the log assigns that.
PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Defaults of the enrichment.
DEFAULT_TOPIC = "trades-raw"
ANOMALY_THRESHOLD = 100000.0
