"""Rebuilding the history, looking up trades by id and comparing feed with topic, against plain Python."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.enrichment import enrich_trades
from tickflow.schema import TRADE_COLUMNS
from tickflow.sources.serving import find_trades, store_by_id
from tickflow.streaming.delivery import undelivered_trades, watch_delivery
from tickflow.streaming.pipeline import TargetNotEmpty, run_to_end
from tickflow.streaming.upsert import rebuild_history


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _full(r):
    return r.symbol is not None and r.trade_timestamp is not None


def test_history_from_topic_and_table(spark, tables):
    keyed, loose = {}, []
    for r in enrich_trades(jobs.topic_records(spark, tables), threshold=100250.0).collect():
        if _full(r):
            keyed[r.symbol, r.trade_timestamp] = tuple(r)
        else:
            loose.append(tuple(r))
    old = {}
    for r in sorted(jobs.stored_trades(spark, tables).collect(), key=lambda r: (r.batch_id, r.doc_id)):
        value = None if r.price is None or r.quantity is None else r.price * r.quantity
        anomaly = r.price is not None and not r.price <= 100250.0
        row = (*[r[c] for c in TRADE_COLUMNS[:9]], "Sell" if r.market_status else "Buy", value, anomaly)
        if _full(r):
            old.setdefault((r.symbol, r.trade_timestamp), row)
        elif r.batch_id < 2880:
            loose.append(row)
    assert_same_rows(jobs.reprocess_full_history(spark, tables).collect(), [*{**old, **keyed}.values(), *loose], "history")


def test_history_refuses_a_filled_target(spark, odd_dir, scratch):
    records, stored = jobs.topic_records(spark, odd_dir), jobs.stored_trades(spark, odd_dir)
    rebuild_history(records, stored, f"{scratch}/new", 2880)
    with pytest.raises(TargetNotEmpty):
        rebuild_history(records, stored, f"{scratch}/new", 2880)


def test_history_broadcasts_no_keys(spark, scratch):
    # trades made up for the test: the topic holds ids from 1000, the table those below 2000
    text = F.format_string('{"e":"trade","E":1,"s":"ABC","t":%d,"p":"2.5","q":"1","T":1,"m":true,"M":true}', "id")
    sent = spark.range(3000).select("id", text.cast("binary").alias("value"))
    old = enrich_trades(sent.where("id < 2000"), keep=["id"])
    stored = old.select(F.col("id").cast("string").alias("doc_id"), *TRADE_COLUMNS, F.lit(0).cast("long").alias("batch_id"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        rebuild_history(sent.where("id >= 1000"), stored, f"{scratch}/new", 2880)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    ids = [r.trade_timestamp for r in spark.read.parquet(f"{scratch}/new").select("trade_timestamp").collect()]
    assert sorted(ids) == list(range(3000))


def test_lookup_equals_a_full_scan(spark, tables, scratch):
    rows = jobs.stored_trades(spark, tables).collect()
    store_by_id(jobs.stored_trades(spark, tables), f"{scratch}/by-id")
    many = list(range(3, 400, 9))
    for ids, symbol in (((7, 70, 700, 7000, 70000), None), (many, None), (many + many, "ZORUSDQ"), ((), None), ((-5,), None)):
        got = find_trades(spark, f"{scratch}/by-id", ids, symbol).collect()
        assert_same_rows(got, [r for r in rows if r.trade_timestamp in ids and symbol in (None, r.symbol)], "lookup")


def test_lookup_skips_files_and_row_groups(spark, scratch):
    # ids made up for the test: even ones only, in files of 25,000 rows
    rows = spark.range(100000).selectExpr("cast(id as string) doc_id", "'A' symbol", "id * 2 trade_timestamp")
    store_by_id(rows, f"{scratch}/by-id")

    def read(trade_id):
        found = find_trades(spark, f"{scratch}/by-id", [trade_id])
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < read(5000) < 100000
    assert read(5001) == 0  # inside a range of ids, but absent


def test_either_side_may_come_first(spark, scratch):
    # messages made up for the test
    def send(side, ids):
        rows = [(f'{{"s":"A","t":{n},"E":{n},"T":1749081600000}}',) for n in ids] + [("not json",)]
        spark.createDataFrame(rows, "value string").coalesce(1).write.mode("append").parquet(f"{scratch}/{side}")

    waves = [([1, 2, 3], [3, 4], {1, 2}), ([4, 5, 5], [1, 1], {2, 5}), ([1, 6], [5], {2, 6})]
    for feed, topic, missing in waves:
        send("feed", feed)
        send("topic", topic)
        sides = [spark.readStream.schema("value string").parquet(f"{scratch}/{side}") for side in ("feed", "topic")]
        run_to_end(watch_delivery(*sides, f"{scratch}/seen", f"{scratch}/cp", trigger={"availableNow": True}))
        got = undelivered_trades(spark, f"{scratch}/seen").collect()
        assert sorted(tuple(r) for r in got) == [("A", n, n, "2025-06-05 00:00:00") for n in sorted(missing)]
        assert undelivered_trades(spark, f"{scratch}/seen", since="2025-06-06").count() == 0
