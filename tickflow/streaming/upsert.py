"""Merge topic trades into an existing serving table, one stored row per trade.

Stored rows are never rewritten or deleted: the merge only appends trades
whose key (symbol, trade id) no stored row carries. Rows with a null key part
cannot be matched and are always appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.plans.audits import first_stored
from tickflow.plans.enrichment import derive_again, enrich_trades, trade_keys
from tickflow.schema import ANOMALY_THRESHOLD, TRADE_COLUMNS, TRADE_SCHEMA
from tickflow.sources.serving import read_trades
from tickflow.sources.storage import has_rows
from tickflow.streaming.pipeline import TRADE_KEY, TargetNotEmpty, _has_key, with_trade_date


def new_trades(stored: DataFrame, incoming: DataFrame, key: Sequence[str] = TRADE_KEY) -> DataFrame:
    """Incoming trades to append: one per key not yet stored, plus null-key rows.

    Copies inside ``incoming`` are folded first (a two-phase aggregate, so a
    trade sent many times costs one row per map task); rows with a null key part get a
    number that keeps them apart, and no stored key matches them. The left anti join
    then shuffles only keys of the stored table.
    """
    loose = F.when(~_has_key(key), F.monotonically_increasing_id())
    once = incoming.select(*TRADE_COLUMNS, loose.alias("_loose")).dropDuplicates([*key, "_loose"]).drop("_loose")
    stored_keys = stored.where(_has_key(key)).select(*key).distinct()
    return once.join(stored_keys, list(key), "left_anti").select(*TRADE_COLUMNS)


def merged_view(stored: DataFrame, incoming: DataFrame, key: Sequence[str] = TRADE_KEY) -> DataFrame:
    """The serving table as it reads after the merge: stored rows plus new ones."""
    return stored.select(*TRADE_COLUMNS).unionByName(new_trades(stored, incoming, key))


def rebuild_history(
    records: DataFrame, stored: DataFrame, target: str, first_batch: int, threshold: float | Column = ANOMALY_THRESHOLD
) -> None:
    """Write the whole trade history to a new ``target``, with anomalies by ``threshold``.

    Trades that the topic ``records`` still hold come from there, older ones from the
    ``stored`` table, each once. Rows whose key has a null part cannot be matched: all of the
    topic's stay, and of the stored ones those of batches before ``first_batch``, the first
    whose records are all still in the topic. A target that holds rows is refused.
    """
    if has_rows(stored.sparkSession, target, TRADE_SCHEMA):
        raise TargetNotEmpty(f"target {target} already holds rows")
    retained = enrich_trades(records, threshold=threshold)
    loose = F.when(~_has_key(TRADE_KEY), F.monotonically_increasing_id())
    retained = retained.withColumn("_loose", loose).dropDuplicates([*TRADE_KEY, "_loose"]).drop("_loose")
    # Spark takes parsed keys for far smaller than they are, and would broadcast all of the topic's
    keys = trade_keys(records).distinct().hint("merge")
    expired = first_stored(stored.where(_has_key(TRADE_KEY)).join(keys, list(TRADE_KEY), "left_anti"))
    expired = expired.unionByName(stored.where(~_has_key(TRADE_KEY) & (F.col("batch_id") < first_batch)))
    both = retained.unionByName(derive_again(expired, threshold))
    both.write.mode("append").parquet(target)


def append_new_trades(incoming: DataFrame, target: str, key: Sequence[str] = TRADE_KEY) -> int:
    """Append to the table at ``target`` the incoming trades whose key it lacks.

    Returns the number of rows appended. The target is only appended to.
    """
    spark = incoming.sparkSession
    stored = read_trades(spark, target, missing_ok=True)
    fresh = with_trade_date(new_trades(stored, incoming, key)).persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").partitionBy("trade_date").parquet(target)
    finally:
        fresh.unpersist()
    return n


__all__ = ["append_new_trades", "merged_view", "new_trades", "rebuild_history"]
