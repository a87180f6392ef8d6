"""A search index's bulk files as a streaming sink: every document under a stable id.

A search index takes documents in bulk files, where each document follows a line that
names its id, and a document written again under the same id replaces the old one. The sink
here writes such files. Every task of a micro-batch writes one file of its own; the batch
counts once a commit file lists them. Files of a failed batch are in no such list, and a batch that
is run again replaces its own list, so neither leaves a document to be read.

Files go through Arrow's file systems, so the index may lie on any storage that these know.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.enrichment import enrich_trades
from tickflow.schema import ANOMALY_THRESHOLD, TRADE_COLUMNS, TRADE_SCHEMA
from tickflow.sources.storage import checkpoint_is_new, has_entries
from tickflow.streaming.pipeline import TargetNotEmpty

DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), *TRADE_SCHEMA.fields])
FORMAT = "bulk_documents"


def _open(index: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", index))


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote, and how many documents it holds."""

    file: str
    documents: int


class BulkWriter(DataSourceStreamArrowWriter):
    """Writes rows of ``doc_id`` and ``document`` (JSON text) as bulk files."""

    def __init__(self, index: str) -> None:
        self.index = index

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written | None:
        storage, folder = _open(self.index)
        name, count = f"{uuid.uuid4().hex}.json", 0
        storage.create_dir(f"{folder}/documents")
        with storage.open_output_stream(f"{folder}/documents/{name}") as out:
            for batch in iterator:
                for doc_id, document in zip(batch.column("doc_id").to_pylist(), batch.column("document").to_pylist()):
                    out.write(f'{{"index":{{"_id":{json.dumps(doc_id)}}}}}\n{document}\n'.encode())
                count += batch.num_rows
        return Written(name, count)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        storage, folder = _open(self.index)
        storage.create_dir(f"{folder}/commits")
        with storage.open_output_stream(f"{folder}/commits/{batchId}.json") as out:
            out.write("".join(json.dumps(vars(m)) + "\n" for m in messages if m is not None).encode())

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Nothing to undo: files count only once a commit lists them."""


class BulkDocuments(DataSource):
    """The data source behind ``writeStream.format("bulk_documents")``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> BulkWriter:
        return BulkWriter(self.options["path"])


def document_id() -> Column:
    """Trade id and symbol; the record's place in the log where either is missing."""
    trade = F.concat_ws(":", F.col("trade_timestamp").cast("string"), "symbol")
    place = F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return F.when(F.col("trade_timestamp").isNotNull() & F.col("symbol").isNotNull(), trade).otherwise(place)


def stream_documents(
    source: DataFrame,
    index: str,
    checkpoint: str,
    threshold: float | Column = ANOMALY_THRESHOLD,
    tz: str = "UTC",
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start the stream that enriches topic records into documents at ``index``.

    A new checkpoint counts its batches from 0 again and would replace those of an
    earlier run, so it needs a new index.
    """
    spark = source.sparkSession
    if has_entries(spark, f"{index}/commits") and checkpoint_is_new(spark, checkpoint):
        raise TargetNotEmpty(f"new checkpoint {checkpoint} but index {index} already holds documents")
    spark.dataSource.register(BulkDocuments)
    trades = enrich_trades(source, threshold=threshold, tz=tz, keep=["partition", "offset"])
    trades = trades.select(document_id().alias("doc_id"), *TRADE_COLUMNS)
    documents = trades.select("doc_id", F.to_json(F.struct(*DOCUMENT_SCHEMA.fieldNames())).alias("document"))
    writer = documents.writeStream.format(FORMAT).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start(index)


def read_documents(spark: SparkSession, index: str) -> DataFrame:
    """The documents of all committed batches, one per id.

    Documents that share an id are copies of one trade, so any of them will do.
    """
    if not has_entries(spark, f"{index}/commits"):
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    committed = spark.read.schema("file string").json(f"{index}/commits")
    # rows end where a line that names an id ends, so each begins with a document, behind which the parser
    # stops; only the first row of a file has none
    rows = spark.read.schema(DOCUMENT_SCHEMA).option("lineSep", '"}}\n').json(f"{index}/documents")
    rows = rows.select("*", F.col("_metadata.file_name").alias("file")).where("doc_id is not null")
    return rows.join(committed, "file", "left_semi").dropDuplicates(["doc_id"]).select(*DOCUMENT_SCHEMA.fieldNames())
