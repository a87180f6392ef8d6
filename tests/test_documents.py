"""The search index sink keeps each trade once, across batches, failures, retries and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.enrichment import enrich_trades
from tickflow.sources.topic import read_topic
from tickflow.streaming import documents
from tickflow.streaming.documents import read_documents, stream_documents
from tickflow.streaming.pipeline import TargetNotEmpty, run_pipeline, run_to_end

BOUNDED = {"availableNow": True}


def _expected(spark, tables):
    found = {}
    for r in enrich_trades(jobs.topic_records(spark, tables), keep=["partition", "offset"]).collect():
        partition, offset, *trade = r
        full = r.symbol is not None and r.trade_timestamp is not None
        doc_id = f"{r.trade_timestamp}:{r.symbol}" if full else f"{partition}/{offset}"
        found[doc_id] = (doc_id, *trade)
    return list(found.values())


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_documents_hold_every_trade_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(jobs.search_document_stream(spark, tables).collect(), _expected(spark, tables), "documents")


def test_failed_and_repeated_batches_leave_no_second_document(spark, odd_dir, scratch, monkeypatch):
    log, index, checkpoint = (f"{scratch}/{name}" for name in ("log", "index", "checkpoint"))
    records = jobs.topic_records(spark, odd_dir)

    def run():
        run_to_end(stream_documents(read_topic(spark, log, options={"maxFilesPerTrigger": "1"}), index, checkpoint, trigger=BOUNDED))

    assert read_documents(spark, index).count() == 0
    records.where("partition < 4").write.mode("append").parquet(log)
    run()
    before = read_documents(spark, index).count()
    # the tasks of the next batch write their files, then one fails
    records.where("partition between 4 and 7").write.mode("append").parquet(log)
    with monkeypatch.context() as patch:
        patch.setattr(documents, "document_id", lambda: documents.F.raise_error(documents.F.lit("made to fail")))
        with pytest.raises(StreamingQueryException):
            run()
    assert read_documents(spark, index).count() == before
    # a batch whose commit reached the index but not the checkpoint runs again
    run()
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    records.where("partition > 7").write.mode("append").parquet(log)
    run()
    assert_same_rows(read_documents(spark, index).collect(), _expected(spark, odd_dir), "documents")
    with pytest.raises(TargetNotEmpty):
        stream_documents(read_topic(spark, log), index, f"{scratch}/other")


def test_each_document_is_read_as_one_row(spark, odd_dir, scratch):
    index, records = f"{scratch}/index", jobs.topic_records(spark, odd_dir).count()
    run_to_end(stream_documents(jobs.topic_stream(spark, odd_dir), index, f"{scratch}/checkpoint", trigger=BOUNDED))
    # files are read in pieces that end inside documents
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.files.maxPartitionBytes": "3001", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = read_documents(spark, index)
        assert_same_rows(found.collect(), _expected(spark, odd_dir), "documents")
        scans = found._jdf.queryExecution().executedPlan().collectLeaves()
        read = max(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))
        assert read <= records + len(os.listdir(f"{index}/documents"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_other_sinks_go_without_partitions(spark, odd_dir, scratch):
    run_to_end(run_pipeline(jobs.topic_stream(spark, odd_dir), f"{scratch}/json", f"{scratch}/cp", trigger=BOUNDED, fmt="json", partition_by=()))
    assert not any(name.startswith("trade_date=") for name in os.listdir(f"{scratch}/json"))
    assert spark.read.json(f"{scratch}/json").count() == jobs.topic_records(spark, odd_dir).count()
