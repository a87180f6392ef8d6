"""Continuous enrichment of the trade topic into the serving table.

The sink is Spark's file sink: each micro-batch writes new Parquet files and
is then recorded in the sink's own log (``_spark_metadata``), and readers of
the target list files through that log. A batch that fails after writing and
before its commit is re-run with the same batch id; its earlier files never
enter the log, so the rows appear once. Restarting with the same checkpoint
resumes after the last committed batch, whatever the source.

The serving table is partitioned by ``trade_date`` (the date part of
``trade_time``, null for unusable times), so readers can prune by day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.enrichment import enrich_trades
from tickflow.schema import ANOMALY_THRESHOLD, TRADE_COLUMNS, TRADE_SCHEMA
from tickflow.sources.storage import checkpoint_is_new, has_rows, path_exists

TRADE_KEY = ("symbol", "trade_timestamp")


class TargetNotEmpty(RuntimeError):
    """A new checkpoint would write into a serving table that already holds rows."""


def with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", F.substring("trade_time", 1, 10))


def _has_key(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def keep_first_per_key(trades: DataFrame, key: Sequence[str] = TRADE_KEY) -> DataFrame:
    """One row per trade key; rows with a null key part all pass through.

    On a stream this is Spark's stateful deduplication: keys of every earlier
    micro-batch stay in the state store (checkpointed, hash-partitioned by
    key), so copies are removed however late they arrive and across restarts.
    ``dropDuplicates`` would fold null keys into one, so they bypass it.
    """
    keyed = trades.where(_has_key(key)).dropDuplicates(list(key))
    return keyed.unionByName(trades.where(~_has_key(key)))


def keep_first_within_watermark(trades: DataFrame, delay: str = "6 hours", key: Sequence[str] = TRADE_KEY) -> DataFrame:
    """Cheaper deduplication: a copy is dropped only when it arrives within
    ``delay`` of the first one, so the state holds at most ``delay`` of keys.

    The watermark runs on the time at which a record reaches this stream. No
    record is ever late by that clock, so none is lost, also when a backlog
    holds days of trades in any order. Rows without a key pass through unchanged.
    """
    staged = trades.withColumn("_arrival", F.current_timestamp())
    deduped = staged.where(_has_key(key)).withWatermark("_arrival", delay).dropDuplicatesWithinWatermark(list(key))
    return deduped.unionByName(staged.where(~_has_key(key))).drop("_arrival")


def enrich_stream(
    source: DataFrame,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    dedupe: str | None = None,
    watermark_delay: str = "6 hours",
) -> DataFrame:
    """Topic records (batch or stream) to serving rows with their ``trade_date``.

    ``dedupe`` is None (keep every record), ``"key"`` (one row per trade key,
    keys kept in streaming state) or ``"watermark"`` (drop copies only within
    the watermark). The ``"stored"`` mode of ``run_pipeline`` deduplicates in
    the sink instead.
    """
    trades = enrich_trades(source, threshold=threshold, tz=tz)
    if dedupe == "key":
        trades = keep_first_per_key(trades)
    elif dedupe == "watermark":
        trades = keep_first_within_watermark(trades, watermark_delay)
    elif dedupe is not None:
        raise ValueError(f"unknown dedupe mode: {dedupe}")
    return with_trade_date(trades.select(*TRADE_COLUMNS))


# What the keyed write reads back from the target: the trade key and the date
# partition it lives in.
_STORED_KEYS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_timestamp", T.LongType()),
        T.StructField("trade_date", T.StringType()),
    ]
)


def of_same_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``stored``, partitioned by ``trade_date``, with a date that ``batch`` holds too.

    Spark finds the dates while the query runs and reads no other partition. There are at most
    3.7 million, all days of the years 1 to 9999, so they can be broadcast.
    """
    # the comparison leaves out null dates, and Spark only prunes by a side that has a filter
    dates = batch.where("trade_date >= ''").select("trade_date").distinct()
    rows = stored.join(F.broadcast(dates), "trade_date", "left_semi").select(stored.columns)
    if batch.where("trade_date is null").isEmpty():
        return rows
    return rows.unionByName(stored.where("trade_date is null"))


def write_keyed_batch(
    trades: DataFrame, batch_id: int, target: str, key: Sequence[str] = TRADE_KEY, run_id: str = "", per_date: bool = False
) -> None:
    """Append one micro-batch of serving rows, storing each trade key once.

    Copies inside the batch are folded with a two-phase aggregate. Keys are
    then checked only against stored rows of the batch's own trade dates
    (copies of a trade carry the same trade time), which partition pruning
    reads cheaply. Rows with a null key part bypass the check. Each row keeps
    the ids of the run and batch that wrote it. A failure can leave part of a batch in
    the target; the re-run adds what is missing and stores no row twice. With
    ``per_date`` a trade stored under another date only counts as new.
    """
    spark = trades.sparkSession
    stored = spark.read.schema(_STORED_KEYS).parquet(target) if path_exists(spark, target) else None
    trades = with_trade_date(trades.select(*TRADE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # a null date equals a null one
        same = [*key, "_date"] if per_date else list(key)
        date = F.coalesce("trade_date", F.lit("")).alias("_date")
        fresh = trades.where(_has_key(key)).select("*", date).dropDuplicates(same)
        if stored is not None:
            stored_keys = of_same_dates(stored, trades).where(_has_key(key)).select(*key, date).select(*same).distinct()
            fresh = fresh.join(stored_keys, same, "left_anti")
        fresh = fresh.select(trades.columns)
        # fresh column identities, as rows of both parts meet again in the union
        loose = trades.where(~_has_key(key)).select(*[F.col(c).alias(c) for c in trades.columns])
        if stored is not None:
            whole = T.StructType([*loose.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("run_id", T.StringType())])
            own = spark.read.schema(whole).parquet(target).where((F.col("run_id") == run_id) & (F.col("batch_id") == batch_id))
            own = of_same_dates(own, trades).where(~_has_key(key))
            loose = loose.exceptAll(own.select(loose.columns))
        out = fresh.unionByName(loose)
        out = out.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("run_id", F.lit(run_id))
        out.write.mode("append").partitionBy(
            "trade_date"
        ).parquet(target)
    finally:
        trades.unpersist()


def run_pipeline(
    source: DataFrame,
    target: str,
    checkpoint: str,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    trigger: Mapping[str, object] | None = None,
    dedupe: str | None = None,
    watermark_delay: str = "6 hours",
    query_name: str | None = None,
    per_date: bool = False,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = ("trade_date",),
) -> StreamingQuery:
    """Start the streaming enrichment of ``source`` into the serving table at ``target``.

    Refuses to start when ``checkpoint`` is new but ``target`` already holds
    rows or the log of an earlier run, even one that wrote no rows: a new checkpoint starts again at batch 0, and the file sink would
    take the old target's batches as already written and skip them.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` for a bounded run); the default is Spark's.

    ``dedupe="stored"`` keeps one row per trade key by checking each batch
    against the keys already stored (``write_keyed_batch``): no key state
    grows in the checkpoint, and copies are removed however late they come. This
    mode also takes a new checkpoint on a table that holds rows, unless Spark's file sink
    wrote it: readers of such a table see only the files in the sink's log.
    ``fmt`` and ``options`` name another sink for the other modes; one without partitions takes
    ``partition_by=()``.
    """
    spark = source.sparkSession
    used = path_exists(spark, f"{target}/_spark_metadata")
    used = used or (dedupe != "stored" and fmt == "parquet" and has_rows(spark, target, TRADE_SCHEMA))
    if used and checkpoint_is_new(spark, checkpoint):
        raise TargetNotEmpty(f"new checkpoint {checkpoint} but target {target} already holds rows")
    if dedupe == "stored":
        trades = enrich_trades(source, threshold=threshold, tz=tz)

        def write(batch: DataFrame, batch_id: int) -> None:
            # the checkpoint keeps the query's id over restarts
            run = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
            write_keyed_batch(batch, batch_id, target, run_id=run, per_date=per_date)

        writer = trades.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()
    out = enrich_stream(source, threshold=threshold, tz=tz, dedupe=dedupe, watermark_delay=watermark_delay)
    return write_trades(out, target, checkpoint, trigger=trigger, query_name=query_name, fmt=fmt, options=options, partition_by=partition_by)


def write_trades(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = ("trade_date",),
) -> StreamingQuery:
    """Append a stream of serving rows (with ``trade_date``) to the table at ``target``.

    ``fmt`` and ``options`` name the sink; sinks without partitions take ``partition_by=()``.

    The file sink creates the target on the first batch and records each
    committed batch in its log, so a re-run batch is never visible twice.
    """
    if "trade_date" not in trades.columns:
        trades = with_trade_date(trades)
    writer = (
        trades.writeStream.format(fmt)
        .options(**dict(options or {}))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(target)


def reprocess(
    source: DataFrame,
    new_target: str,
    new_checkpoint: str,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run the same enrichment over the whole retained log into a new target.

    Both the checkpoint and the target must be new; the old target is never
    touched. A non-empty target raises ``TargetNotEmpty`` before anything runs.
    """
    return run_pipeline(source, new_target, new_checkpoint, threshold=threshold, tz=tz, trigger=trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
