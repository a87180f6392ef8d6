"""A small summary of everything a stream has delivered, carried from batch to batch.

Each micro-batch folds its records into the summary of the batch before and writes the
result to a folder of its own. A batch that runs again replaces its folder and starts from
the same predecessor, so nothing counts twice; a restart goes on from the last summary.
What is kept grows with the summary alone, not with the records behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.sources.storage import checkpoint_is_new, list_dirs, path_exists, remove_dir
from tickflow.streaming.pipeline import TargetNotEmpty

#: Summaries that stay beside the latest one, for readers that have just begun.
SPARE = 3


def _latest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    if not path_exists(spark, root):
        return None
    batches = {int(path.rsplit("=", 1)[1]): path for path in list_dirs(spark, root) if "/batch_id=" in path}
    done = [n for n in sorted(batches, reverse=True) if before is None or n < before]
    return next((batches[n] for n in done if path_exists(spark, f"{batches[n]}/_SUCCESS")), None)


def read_summary(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The summary after the latest batch, or after the latest one ``before`` a batch; empty if there is none."""
    path = _latest(spark, root, before)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def keep_summary(
    source: DataFrame,
    root: str,
    checkpoint: str,
    schema: str,
    fold: Callable[[DataFrame, DataFrame], DataFrame],
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the summary of ``source`` under ``root``.

    ``fold`` takes the summary so far and a batch of records and returns the new summary,
    both with ``schema``. A new checkpoint needs a new root.
    """
    if path_exists(source.sparkSession, root) and checkpoint_is_new(source.sparkSession, checkpoint):
        raise TargetNotEmpty(f"new checkpoint {checkpoint} but {root} already holds a summary")
    written: list[str] = []

    def write(records: DataFrame, batch_id: int) -> None:
        spark, folder = records.sparkSession, f"{root}/batch_id={batch_id}"
        known = read_summary(spark, root, schema, before=batch_id)
        fold(known, records).write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        if len(written) > 1 + SPARE:
            remove_dir(spark, written.pop(0))

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
