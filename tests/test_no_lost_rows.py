"""Inputs on which a stream or a parse could lose or invent values. All messages are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tickflow.functions.numbers import number_from_text
from tickflow.functions.payload import typed_wire_fields, wire_struct
from tickflow.schema import TOPIC_SCHEMA
from tickflow.sources.feed import read_feed
from tickflow.sources.topic import read_topic
from tickflow.streaming.live import maintain_panels
from tickflow.streaming.pipeline import TargetNotEmpty, run_pipeline, run_to_end, write_keyed_batch

NOW = {"availableNow": True}


def _parsed(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", wire_struct(F.col("text")).alias("w"))
    return rows.select(*typed_wire_fields(F.col("w"), F.col("text"))).collect()


def test_only_one_whole_object_is_parsed(spark):
    bad = ['{"e":"a"} {"e":"b"}', '{"e":"a"} junk}', "{'e':'a'}", '{"e":"a","p":NaN}', '{"e":"a"},{"e":"b"}', "", "[]"]
    assert all(set(r) == {None} for r in _parsed(spark, bad))
    assert _parsed(spark, [' {"e":"a"} \n'])[0].event_type == "a"


def test_price_is_not_read_from_a_nested_object(spark):
    (row,) = _parsed(spark, ['{"trace":{"p":1},"p":250.5,"q":1.50}'])
    assert (float(row.price_text), row.quantity_text) == (250.5, "1.50")


def test_number_ends_with_the_text(spark):
    got = spark.createDataFrame([("100\n",), ("100",)], "t string").select(number_from_text(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [None, 100.0]


def test_old_files_are_read_by_a_stream(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, age in (("new.log", 0), ("old.log", 400 * 86400)):
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(f"{name}\n")
        stamp = os.path.getmtime(f"{scratch}/in/{name}") - age
        os.utime(f"{scratch}/in/{name}", (stamp, stamp))
    lines = read_feed(spark, f"{scratch}/in", streaming=True, options={"maxFilesPerTrigger": "1"})
    run_to_end(lines.writeStream.option("checkpointLocation", f"{scratch}/c").trigger(**NOW).start(f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def _backlog(spark, scratch, days):
    for day in days:
        message = f'{{"e":"trade","s":"A","t":{day},"p":"1","q":"1","T":1748822400000,"m":true}}'
        row = [(None, bytearray(message.encode()), "trades-raw", 0, day, None, 1)]
        frame = spark.createDataFrame(row, TOPIC_SCHEMA).withColumn("timestamp", F.expr(f"timestamp'2025-06-01' + interval {day} days"))
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    return read_topic(spark, f"{scratch}/log", options={"maxFilesPerTrigger": "1"})


def test_watermark_keeps_a_backlog_out_of_order(spark, scratch):
    source = _backlog(spark, scratch, [5, 1, 3])
    run_to_end(run_pipeline(source, f"{scratch}/t", f"{scratch}/c", trigger=NOW, dedupe="watermark"))
    assert {r.trade_timestamp for r in spark.read.parquet(f"{scratch}/t").collect()} == {1, 3, 5}


def test_a_used_target_needs_its_own_checkpoint(spark, scratch):
    source = _backlog(spark, scratch, [1])
    run_to_end(run_pipeline(source.where("offset < 0"), f"{scratch}/t", f"{scratch}/c", trigger=NOW))
    with pytest.raises(TargetNotEmpty):
        run_pipeline(source, f"{scratch}/t", f"{scratch}/c2", trigger=NOW)
    run_to_end(maintain_panels(source, f"{scratch}/live", f"{scratch}/lc", trigger=NOW))
    with pytest.raises(TargetNotEmpty):
        maintain_panels(source, f"{scratch}/live", f"{scratch}/lc2", trigger=NOW)


def test_half_written_batch_is_completed(spark, scratch):
    from tickflow.plans.enrichment import enrich_trades

    _backlog(spark, scratch, [1, 2, 3])
    trades = enrich_trades(spark.read.parquet(f"{scratch}/log"))
    no_key = trades.limit(1).withColumn("symbol", F.lit(None).cast("string"))
    write_keyed_batch(trades.where("trade_timestamp = 2").unionByName(no_key), 0, f"{scratch}/t")
    write_keyed_batch(trades.unionByName(no_key), 0, f"{scratch}/t")
    got = [(r.symbol, r.trade_timestamp) for r in spark.read.parquet(f"{scratch}/t").collect()]
    assert len(got) == 4 and {t for s, t in got if s} == {1, 2, 3}
