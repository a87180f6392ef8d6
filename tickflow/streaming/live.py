"""Live dashboard panels kept current from the trade stream.

Streams reject ranking windows and, without a watermark, append-mode
aggregates; complete mode would keep every second in state forever. Instead
each micro-batch writes small mergeable partials, tagged with its batch id:

* ``time_direction``: counts and exact sums per (trade_time, trade_direction),
  which serve the total, share, quantity, busiest and activity panels;
* ``sell_prices``: sell-trade counts per exact price, for the exact median;
* ``values``: counts and sums per direction and value bucket, for the histogram, at
  every bucket width that later batches can still call for.

Readers merge partials by key. A batch re-run after a failure replaces the
folders of its own batch id, so nothing is counted twice. Partials are
partitioned by batch id, and every few batches they are compacted into a new
folder; readers take the latest compaction plus the batches after it, so a
read costs the number of keys, not of batches. After each batch the
panels are recomputed from the merged partials and written as that batch's
snapshot, so the latest snapshot is always current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import SUM_TYPE, add_up, as_double
from tickflow.operators.buckets import ladder_parts, merge_ladders
from tickflow.operators.filters import apply_where
from tickflow.plans import dashboard
from tickflow.plans.enrichment import enrich_trades
from tickflow.schema import ANOMALY_THRESHOLD
from tickflow.sources.storage import checkpoint_is_new, list_dirs, path_exists
from tickflow.streaming.pipeline import TargetNotEmpty

ALL_PANELS = tuple(dashboard.PANELS)

PARTIAL_SCHEMAS = {
    "time_direction": f"trade_time string, trade_direction string, trade_count long, quantity_sum {SUM_TYPE}, value_sum {SUM_TYPE}",
    "sell_prices": "price double, trade_count long",
    "values": f"trade_direction string, lo double, hi double, top double, width double, bucket long, trade_count long, value_sum {SUM_TYPE}",
}
# Columns of a dashboard snapshot, as written after each micro-batch.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("trade_direction", T.StringType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("is_other", T.BooleanType()),
        T.StructField("is_other_direction", T.BooleanType()),
        T.StructField("bucket_start", T.DoubleType()),
        T.StructField("measure", T.DoubleType()),
        T.StructField("share", T.DoubleType()),
    ]
)

PARTIALS = {
    "time_direction": dashboard.time_direction_partials,
    "sell_prices": dashboard.sell_price_counts,
    "values": lambda trades: ladder_parts(trades, "trade_value", "trade_direction"),
}


def _merge(rows: DataFrame, name: str) -> DataFrame:
    """Partials of several batches as those of one."""
    if name == "values":
        return merge_ladders(rows, "trade_direction")
    keys = [c for c in rows.columns if not c.endswith(("_count", "_sum"))]
    return rows.groupBy(*keys).agg(*[add_up(rows, c) for c in rows.columns if c not in keys])


def latest_compaction(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """The newest complete compaction of one partial kind: (last batch id, path)."""
    folder = f"{root}/compacted/{name}"
    if not path_exists(spark, folder):
        return None
    done = []
    for entry in list_dirs(spark, folder):
        label = entry.rsplit("/", 1)[-1]
        if label.startswith("upto=") and path_exists(spark, f"{entry}/_SUCCESS"):
            done.append((int(label[len("upto=") :].split("-", 1)[0]), entry))
    return max(done) if done else None


def _all_partials(spark: SparkSession, root: str, name: str, upto: int | None = None) -> DataFrame:
    """The latest compaction of one partial kind and the batches after it, not yet merged.

    The folder is partitioned by batch id, so older batches are pruned at listing time.
    """
    schema, path = PARTIAL_SCHEMAS[name], f"{root}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    latest = latest_compaction(spark, root, name)
    if latest:
        rows = rows.where(F.col("batch_id") > latest[0])
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    rows = rows.drop("batch_id")
    return rows.unionByName(spark.read.schema(schema).parquet(latest[1])) if latest else rows


def read_partials(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Merged partials of one kind: one row per key, summed over all batches.

    Reads the latest compaction plus only the batches written after it.
    """
    return _merge(_all_partials(spark, root, name), name)


def compact_partials(spark: SparkSession, root: str, upto: int) -> None:
    """Merge every partial of batches up to ``upto`` into a new compacted table.

    Each compaction goes to its own new folder and is complete once Spark has
    written its ``_SUCCESS`` marker; nothing is overwritten or removed, so a
    reader always sees either the previous or the new compaction.
    """
    for name in PARTIAL_SCHEMAS:
        latest = latest_compaction(spark, root, name)
        if not path_exists(spark, f"{root}/{name}") or (latest and latest[0] >= upto):
            continue
        merged = _merge(_all_partials(spark, root, name, upto), name)
        merged.write.mode("errorifexists").parquet(f"{root}/compacted/{name}/upto={upto}-{uuid.uuid4().hex}")


def _kinds(names: Iterable[str]) -> list[str]:
    """The partial kinds that the named panels read."""
    return sorted({dashboard.PANELS[name][0] for name in names})


def panels(spark: SparkSession, root: str, names: Iterable[str] = ALL_PANELS) -> DataFrame:
    """The named panels over everything the stream has delivered so far."""
    parts = {kind: read_partials(spark, root, kind) for kind in _kinds(names) if kind != "values"}
    parts = {kind: dashboard.materialize(part) for kind, part in parts.items()}
    if "values" in _kinds(names):
        parts["values"] = merge_ladders(_all_partials(spark, root, "values"), "trade_direction", final=True)
    return dashboard.panels_from_parts(parts, names)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The panel snapshot written after the latest micro-batch (empty before the first)."""
    if not path_exists(spark, f"{root}/snapshots"):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    snaps = spark.read.schema(T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/snapshots")
    last = snaps.agg(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == last).drop("batch_id")


def write_batch(
    trades: DataFrame,
    batch_id: int,
    root: str,
    names: Iterable[str] = ALL_PANELS,
    snapshot: bool = True,
    compact_every: int = 50,
) -> None:
    """foreachBatch body: write the partials of one batch of enriched trades.

    A batch has folders of its own, which a retry of the batch writes anew.

    Every ``compact_every`` batches the partials so far are compacted, so
    reads stay proportional to the number of keys, not of batches.
    """
    spark = trades.sparkSession
    trades = trades.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in _kinds(names):
            PARTIALS[kind](trades).write.mode("overwrite").parquet(f"{root}/{kind}/batch_id={batch_id}")
    finally:
        trades.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_partials(spark, root, batch_id)
    if snapshot:
        panels(spark, root, names).write.mode("overwrite").parquet(f"{root}/snapshots/batch_id={batch_id}")


def maintain_panels(
    source: DataFrame,
    root: str,
    checkpoint: str,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    trigger: Mapping[str, object] | None = None,
    snapshot: bool = True,
    compact_every: int = 50,
    names: Iterable[str] = ALL_PANELS,
    where: Column | None = None,
) -> StreamingQuery:
    """Start the stream that keeps partials (and panel snapshots) under ``root``.

    ``names`` limits the work to some panels; ``where`` is a filter on the enriched
    columns that holds for all of them.
    Late records count like any other; nothing is dropped for lateness. A new
    ``checkpoint`` needs a new ``root``: its batches count from 0 again and would
    replace those of the earlier run.
    """
    if path_exists(source.sparkSession, root) and checkpoint_is_new(source.sparkSession, checkpoint):
        raise TargetNotEmpty(f"new checkpoint {checkpoint} but {root} already holds live panels")

    def write(records: DataFrame, batch_id: int) -> None:
        trades = apply_where(enrich_trades(records, threshold=threshold, tz=tz), where)
        write_batch(trades, batch_id, root, names, snapshot, compact_every)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def partials_view(spark: SparkSession, root: str) -> DataFrame:
    """The merged per-second, per-direction partials with double totals."""
    td = read_partials(spark, root, "time_direction")
    return td.select(
        "trade_time",
        "trade_direction",
        F.col("trade_count").cast("long").alias("trade_count"),
        as_double(F.col("quantity_sum")).alias("total_quantity"),
        as_double(F.col("value_sum")).alias("total_value"),
    )


def sell_prices_view(spark: SparkSession, root: str) -> DataFrame:
    return read_partials(spark, root, "sell_prices").select(
        "price", F.col("trade_count").cast("long").alias("trade_count")
    )


__all__ = [
    "compact_partials",
    "latest_compaction",
    "latest_snapshot",
    "maintain_panels",
    "panels",
    "partials_view",
    "read_partials",
    "sell_prices_view",
    "write_batch",
]
