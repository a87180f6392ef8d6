"""Audits of delivery, storage and enrichment, and the topic's arrival profile.

All of them aggregate on narrow keys (symbol and trade id, partition, band)
with partial aggregation before the shuffle, so a trade copied many times or a
hot symbol costs one row per map task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions import is_finite, trade_direction, trade_value
from tickflow.plans.enrichment import enrich_parsed, fence, parse_trades, trade_keys
from tickflow.schema import ANOMALY_THRESHOLD, TRADE_COLUMNS

KEY = ("symbol", "trade_timestamp")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Trades the topic delivered more than once, with how and when.

    ``distinct_payloads`` counts different payload byte strings per trade; the
    first aggregation groups by a 64-bit hash of the payload, so the shuffle
    carries fixed-size rows rather than whole messages.
    """
    keyed = _keyed(trade_keys(records, keep=["value", "timestamp"]))
    per_payload = keyed.groupBy(*KEY, F.xxhash64("value").alias("_payload")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return (
        per_payload.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("record_count"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("record_count") > 1)
    )


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """Trades stored in more than one row, with the batches that hold them."""
    per_batch = _keyed(stored).groupBy(*KEY, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("doc_count"),
            F.count(F.lit(1)).alias("batch_count"),
            (F.max("_n") > 1).alias("twice_in_batch"),
        )
        .where(F.col("doc_count") > 1)
    )


def reconcile(topic_trades: DataFrame, stored: DataFrame) -> DataFrame:
    """How many trade keys are in both the topic and the serving table, or only one.

    Both sides are aggregated to one row per key first, so the full outer join
    is between two key-partitioned aggregates and needs no further shuffle.
    """
    t = _keyed(topic_trades).groupBy(*KEY).agg(F.count(F.lit(1)).alias("topic_records"))
    s = _keyed(stored).groupBy(*KEY).agg(F.count(F.lit(1)).alias("index_rows"))
    joined = t.join(s, list(KEY), "full_outer")
    status = (
        F.when(F.col("topic_records").isNotNull() & F.col("index_rows").isNotNull(), F.lit("both"))
        .when(F.col("topic_records").isNotNull(), F.lit("topic_only"))
        .otherwise(F.lit("index_only"))
    )
    return joined.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("key_count"),
        F.coalesce(F.sum("topic_records"), F.lit(0)).cast("long").alias("topic_records"),
        F.coalesce(F.sum("index_rows"), F.lit(0)).cast("long").alias("index_rows"),
    )


def _differs(stored: Column, expected: Column) -> Column:
    # eqNullSafe treats NaN as equal to NaN, as Spark orders NaN as one value
    return ~stored.eqNullSafe(expected)


def enrichment_mismatches(stored: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Stored rows whose derived columns disagree with the enrichment rules.

    ``check`` names the first failing column: direction, value, then anomaly.
    Doubles compare exactly, nulls and NaNs compare equal to themselves.
    """
    price, qty = F.col("price"), F.col("quantity")
    direction = trade_direction(F.col("market_status"))
    value = trade_value(price, qty)
    anomaly = F.coalesce(price > F.lit(threshold), F.lit(False))
    check = (
        F.when(_differs(F.col("trade_direction"), direction), F.lit("direction"))
        .when(_differs(F.col("trade_value"), value), F.lit("value"))
        .when(_differs(F.col("is_anomaly"), anomaly), F.lit("anomaly"))
    )
    return stored.select("doc_id", check.alias("check")).where(F.col("check").isNotNull())


# Lateness bands in milliseconds: label and lower bound, in order.
LATENESS_BANDS = (
    ("under_1s", 0),
    ("1s_to_10s", 1_000),
    ("10s_to_1m", 10_000),
    ("1m_to_10m", 60_000),
    ("10m_to_1h", 600_000),
    ("1h_to_6h", 3_600_000),
    ("over_6h", 21_600_000),
)


def lateness_profile(records: DataFrame) -> DataFrame:
    """Records per lateness band (append time minus trade time) with the worst case."""
    parsed = parse_trades(records, keep=["timestamp"], fields=["trade_time_ms"])
    t = F.col("trade_time_ms")
    lateness = F.when(t.isNotNull(), F.try_subtract(F.unix_millis(F.col("timestamp")), t))
    band = F.when(t.isNull(), F.lit("unknown")).when(lateness.isNull(), F.lit("over_6h")).when(
        lateness < 0, F.lit("negative")
    )
    for label, lower in reversed(LATENESS_BANDS):
        band = band.when(lateness >= lower, F.lit(label))
    return parsed.select(band.alias("band"), lateness.alias("lateness_ms")).groupBy("band").agg(
        F.count(F.lit(1)).alias("record_count"), F.max("lateness_ms").alias("max_lateness_ms")
    )


def quarantine_reason(payload: str = "value") -> Column:
    """The first failing validation check of an enriched record, or null.

    Needs the payload, the ``keys_present`` flag of the parse and the
    enriched columns of the same record.
    """
    unparseable = F.col(payload).isNull() | ~F.col("keys_present")
    return (
        F.when(unparseable, F.lit("unparseable"))
        .when(F.col("symbol").isNull() | F.col("trade_timestamp").isNull(), F.lit("missing_trade_id"))
        .when(~is_finite(F.col("price")), F.lit("bad_price"))
        .when(~is_finite(F.col("quantity")), F.lit("bad_quantity"))
        .when(F.col("trade_time").isNull(), F.lit("bad_time"))
        .when(F.col("market_status").isNull(), F.lit("missing_side"))
    )


def validated(records: DataFrame, threshold: float = ANOMALY_THRESHOLD, tz: str = "UTC") -> DataFrame:
    """Enriched records with the raw payload and a ``reason`` column (null when valid)."""
    keep = ["partition", "offset", "value"]
    parsed = parse_trades(records, keep=keep, keys_present=True)
    enriched = enrich_parsed(parsed, threshold=threshold, tz=tz, keep=[*keep, "keys_present"])
    return fence(enriched.withColumn("reason", quarantine_reason()).drop("keys_present"))


def first_stored(keyed: DataFrame) -> DataFrame:
    """Of stored rows with a whole key, each trade's first: least batch id, then least document id."""
    first = F.min_by(F.struct(*keyed.columns), F.struct("batch_id", "doc_id"))
    return keyed.groupBy(*KEY).agg(first.alias("_first")).select("_first.*")


def once_per_trade(stored: DataFrame) -> DataFrame:
    """The stored table with each trade's first row only: least batch id, then least document id.

    Rows whose key has a null part cannot be told apart and all stay.
    """
    has_key = F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull()
    return first_stored(stored.where(has_key)).unionByName(stored.where(~has_key))


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trade and column where two serving tables hold different sets of values.

    Only trades that both tables hold are compared. Tables are first reduced to distinct rows;
    trades whose rows all stand in both then need no look at their columns.
    """
    columns = [c for c in TRADE_COLUMNS if c not in KEY]
    sides = [_keyed(t).select(*KEY, *columns, F.lit(bit).alias("_side")) for bit, t in ((1, old), (2, new))]
    rows = sides[0].unionByName(sides[1]).groupBy(*KEY, *columns).agg(F.bit_or("_side").alias("_side"))
    trade = Window.partitionBy(*KEY)
    marked = rows.select("*", F.bit_or("_side").over(trade).alias("_any"), F.bit_and("_side").over(trade).alias("_all"))
    unlike = marked.where("_any = 3 and _all != 3")
    # 0.0 and -0.0 are one number
    text = [F.col(c) + F.lit(0.0) if unlike.schema[c].dataType == T.DoubleType() else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), x.cast("string").alias("_value")) for c, x in zip(columns, text)])
    values = unlike.select(*KEY, "_side", F.inline(pairs)).groupBy(*KEY, "column_name", "_value").agg(F.bit_or("_side").alias("_side"))
    return values.where("_side != 3").select(*KEY, "column_name").distinct()
