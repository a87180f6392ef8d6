"""The serving table: the stored trades every dashboard query reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schema import STORED_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from tickflow.sources.storage import total_bytes


def read_trades(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the twelve serving columns with their fixed schema, no inference.

    Columns outside the schema (a document id, a batch id, partition columns
    of a layout) are not returned. With ``missing_ok`` a path that does not
    exist reads as an empty table.
    """
    try:
        df = spark.read.schema(TRADE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or err):
            return spark.createDataFrame([], TRADE_SCHEMA)
        raise
    return df.select(*TRADE_COLUMNS)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read stored documents with their id and batch columns (fourteen columns)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_SCHEMA.fieldNames())


def store_by_date(trades: DataFrame, target: str) -> None:
    """Write a new serving table partitioned by ``trade_date``, null for unusable times.

    Spark evens out the written files: it splits large dates and joins small ones.
    """
    dated = trades.withColumn("trade_date", F.substring("trade_time", 1, 10))
    dated.hint("rebalance", "trade_date").write.mode("errorifexists").partitionBy("trade_date").parquet(target)


def read_days(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Stored rows with a trade date from ``first`` to ``last``, both included (``yyyy-MM-dd``).

    Only the partitions of these dates are read.
    """
    schema = T.StructType([*STORED_SCHEMA.fields, T.StructField("trade_date", T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("trade_date").between(first, last)).drop("trade_date")


def store_by_id(stored: DataFrame, target: str) -> None:
    """Write a new serving table in which trades can be found by trade id.

    Rows are sorted by id over all files, so an id lies in few of them. A Bloom filter per row
    group also tells which ids between its lowest and highest one it lacks.
    """
    ordered = stored.repartitionByRange("trade_timestamp").sortWithinPartitions("trade_timestamp", "symbol")
    writer = ordered.write.mode("errorifexists").option("parquet.bloom.filter.enabled#trade_timestamp", "true")
    # a filter is no larger than the ids of its row group need
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(target)


def find_trades(spark: SparkSession, path: str, ids: Iterable[int], symbol: str | None = None) -> DataFrame:
    """Stored rows with one of the trade ``ids``, of all symbols or of one, matched exactly."""
    rows = read_stored(spark, path)
    # up to ten values, the Parquet reader checks each one; of more it would only know the range
    wanted, found = sorted(set(ids)), F.lit(False)
    for first in range(0, len(wanted), 10):
        found = found | F.col("trade_timestamp").isin(wanted[first : first + 10])
    return rows.where(found if symbol is None else found & (F.col("symbol") == symbol))


def export_documents(
    stored: DataFrame, target: str, fmt: str = "json", options: Mapping[str, str] | None = None
) -> None:
    """Write the stored rows as documents (``doc_id`` and the trade columns) through any batch sink."""
    documents = stored.select("doc_id", *TRADE_COLUMNS)
    documents.write.format(fmt).options(**dict(options or {})).mode("errorifexists").save(target)


def compact(spark: SparkSession, source: str, target: str, file_bytes: int = 512 * 1024 * 1024) -> int:
    """Rewrite a table grown from many small writes into fewer, larger files.

    The rows, with all columns of the source, are written unchanged to a new
    ``target`` (which must not exist); the source is only read. A table partitioned
    by trade date stays so, its files evened out by Spark. Otherwise the file count is
    the source size divided by ``file_bytes``, and ``coalesce`` merges neighbouring scan
    partitions into that many tasks without a shuffle. Returns that number.
    """
    files = max(1, -(-total_bytes(spark, source) // file_bytes))
    df = spark.read.option("mergeSchema", "true").parquet(source)
    if "trade_date" in df.columns:
        df.hint("rebalance", "trade_date").write.mode("errorifexists").partitionBy("trade_date").parquet(target)
    else:
        df.coalesce(files).write.mode("errorifexists").parquet(target)
    return files
