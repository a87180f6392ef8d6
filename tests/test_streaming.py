"""Streams give the batch results for any batch split, across stops, retries and copies."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans import dashboard
from tickflow.plans.enrichment import enrich_trades
from tickflow.schema import TRADE_COLUMNS, TRADE_SCHEMA
from tickflow.sources.serving import read_trades
from tickflow.sources.topic import read_topic
from tickflow.streaming import live
from tickflow.streaming.pipeline import TargetNotEmpty, reprocess, run_pipeline, run_to_end

BOUNDED = {"availableNow": True}
SLICES = ((0, 3), (4, 7), (8, 11))


@pytest.fixture(scope="module")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def stage(spark, tables, log, lo, hi):
    topic = jobs.topic_records(spark, tables)
    topic.where(F.col("partition").between(lo, hi)).write.mode("append").parquet(log)


def log_stream(spark, log):
    return read_topic(spark, log, options={"maxFilesPerTrigger": "1"})


def expected_trades(spark, tables):
    return enrich_trades(jobs.topic_records(spark, tables)).select(*TRADE_COLUMNS).collect()


def test_stream_equals_batch_over_many_batches(spark, small_tables, scratch):
    log, target, cp = f"{scratch}/log", f"{scratch}/serving", f"{scratch}/cp"
    for lo, hi in SLICES:
        stage(spark, small_tables, log, lo, hi)
    q = run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED)
    run_to_end(q)
    assert len(os.listdir(f"{cp}/commits")) >= 3
    assert_same_rows(read_trades(spark, target).collect(), expected_trades(spark, small_tables), "stream")


def test_resume_after_stop(spark, small_tables, scratch):
    log, target, cp = f"{scratch}/log", f"{scratch}/serving", f"{scratch}/cp"
    sizes = []
    for lo, hi in SLICES:
        stage(spark, small_tables, log, lo, hi)
        run_to_end(run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED))
        sizes.append(read_trades(spark, target).count())
    # a restart with nothing new adds nothing
    run_to_end(run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED))
    assert sizes[0] < sizes[1] < sizes[2] == read_trades(spark, target).count()
    assert_same_rows(read_trades(spark, target).collect(), expected_trades(spark, small_tables), "resume")


def _forget_last_commit(spark, checkpoint, target):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    last = commits[-1]
    for folder in (f"{checkpoint}/commits", f"{target}/_spark_metadata"):
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(f"{folder}/{name}"):
                os.remove(f"{folder}/{name}")
    return last


def test_retried_batch_is_not_doubled(spark, small_tables, scratch):
    log, target, cp = f"{scratch}/log", f"{scratch}/serving", f"{scratch}/cp"
    stage(spark, small_tables, log, *SLICES[0])
    run_to_end(run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED))
    _forget_last_commit(spark, cp, target)
    for lo, hi in SLICES[1:]:
        stage(spark, small_tables, log, lo, hi)
    run_to_end(run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED))
    assert_same_rows(read_trades(spark, target).collect(), expected_trades(spark, small_tables), "retry")


def test_reprocess_refuses_filled_target(spark, small_tables, scratch):
    log, target = f"{scratch}/log", f"{scratch}/serving"
    stage(spark, small_tables, log, 0, 11)
    run_to_end(run_pipeline(log_stream(spark, log), target, f"{scratch}/cp1", trigger=BOUNDED))
    before = read_trades(spark, target).count()
    with pytest.raises(TargetNotEmpty):
        reprocess(log_stream(spark, log), target, f"{scratch}/cp2", threshold=100250.0, trigger=BOUNDED)
    assert read_trades(spark, target).count() == before
    assert not os.path.exists(f"{scratch}/cp2/offsets")


def test_reprocess_new_threshold_into_new_target(spark, small_tables, scratch):
    log = f"{scratch}/log"
    stage(spark, small_tables, log, 0, 11)
    run_to_end(run_pipeline(log_stream(spark, log), f"{scratch}/old", f"{scratch}/cp1", trigger=BOUNDED))
    old = read_trades(spark, f"{scratch}/old").collect()
    run_to_end(reprocess(log_stream(spark, log), f"{scratch}/new", f"{scratch}/cp2", threshold=100250.0, trigger=BOUNDED))
    expected = enrich_trades(jobs.topic_records(spark, small_tables), threshold=100250.0).select(*TRADE_COLUMNS)
    assert_same_rows(read_trades(spark, f"{scratch}/new").collect(), expected.collect(), "reprocess")
    assert_same_rows(read_trades(spark, f"{scratch}/old").collect(), old, "old target")


@pytest.mark.parametrize("mode", ["key", "stored"])
def test_keyed_write_keeps_one_row_per_trade(spark, small_tables, scratch, mode):
    log, target, cp = f"{scratch}/log", f"{scratch}/serving", f"{scratch}/cp"
    for lo, hi in SLICES:
        stage(spark, small_tables, log, lo, hi)
    stage(spark, small_tables, log, *SLICES[0])  # the first slice again: every record a late copy
    run_to_end(run_pipeline(log_stream(spark, log), target, cp, trigger=BOUNDED, dedupe=mode))
    again = enrich_trades(jobs.topic_records(spark, small_tables).where(F.col("partition").between(*SLICES[0])))
    again = again.select(*TRADE_COLUMNS).collect()
    rows = expected_trades(spark, small_tables)
    has_key = lambda r: r.symbol is not None and r.trade_timestamp is not None
    # copies of a trade are equal, so any of them stands for it; rows without a key all stay
    expected = list({(r.symbol, r.trade_timestamp): r for r in rows if has_key(r)}.values())
    expected += [r for r in [*rows, *again] if not has_key(r)]
    assert_same_rows(read_trades(spark, target).collect(), expected)


def test_keyed_batch_write_is_idempotent(spark, small_tables, scratch):
    from tickflow.streaming.pipeline import write_keyed_batch

    target = f"{scratch}/serving"
    trades = enrich_trades(jobs.topic_records(spark, small_tables))
    write_keyed_batch(trades, 0, target)
    first = read_trades(spark, target).count()
    write_keyed_batch(trades, 0, target)  # the same batch re-run after a failure
    write_keyed_batch(trades, 1, target)  # every keyed row of a later batch is already stored
    null_key = trades.where(F.col("symbol").isNull() | F.col("trade_timestamp").isNull()).count()
    assert read_trades(spark, target).count() == first + null_key


def test_live_panels_equal_batch_panels(spark, small_tables, scratch):
    log, root, cp = f"{scratch}/log", f"{scratch}/panels", f"{scratch}/cp"
    for lo, hi in reversed(SLICES):  # later partitions first: arrival order must not matter
        stage(spark, small_tables, log, lo, hi)
    run_to_end(live.maintain_panels(log_stream(spark, log), root, cp, trigger=BOUNDED))
    trades = enrich_trades(jobs.topic_records(spark, small_tables))
    assert_same_rows(live.panels(spark, root).collect(), dashboard.dashboard_snapshot(trades).collect(), "live")
    assert_same_rows(live.latest_snapshot(spark, root).collect(), dashboard.dashboard_snapshot(trades).collect(), "snap")


def test_live_panels_with_compaction(spark, small_tables, scratch):
    log, root, cp = f"{scratch}/log", f"{scratch}/panels", f"{scratch}/cp"
    for lo, hi in SLICES:
        stage(spark, small_tables, log, lo, hi)
    run_to_end(live.maintain_panels(log_stream(spark, log), root, cp, trigger=BOUNDED, snapshot=False, compact_every=2))
    assert live.latest_compaction(spark, root, "time_direction")[0] == 1
    trades = enrich_trades(jobs.topic_records(spark, small_tables))
    assert_same_rows(live.panels(spark, root).collect(), dashboard.dashboard_snapshot(trades).collect(), "compacted")
    live.compact_partials(spark, root, 2)
    assert live.latest_compaction(spark, root, "values")[0] == 2
    assert_same_rows(live.panels(spark, root).collect(), dashboard.dashboard_snapshot(trades).collect(), "all compacted")


def test_live_partials_ignore_a_rewritten_batch(spark, small_tables, scratch):
    log, root, cp = f"{scratch}/log", f"{scratch}/panels", f"{scratch}/cp"
    stage(spark, small_tables, log, 0, 11)
    run_to_end(live.maintain_panels(log_stream(spark, log), root, cp, trigger=BOUNDED, snapshot=False))
    trades = enrich_trades(jobs.topic_records(spark, small_tables))
    # the only batch runs again, as after a failure before its commit
    live.write_batch(trades, 0, root, snapshot=False)
    expected = dashboard.total_trade_value(trades).collect()
    got = dashboard.total_from_partials(live.read_partials(spark, root, "time_direction")).collect()
    assert_same_rows(got, expected, "rewritten")


def test_missing_table_reads_empty(spark, scratch):
    df = read_trades(spark, f"{scratch}/nowhere", missing_ok=True)
    assert df.schema == TRADE_SCHEMA and df.count() == 0
    assert dashboard.total_trade_value(df).first().total_value == 0.0
    assert dashboard.median_sell_price(df).first().median_price is None
    with pytest.raises(Exception):
        read_trades(spark, f"{scratch}/nowhere").count()


def test_quarantine_streams_equal_batch(spark, small_tables, scratch):
    from tickflow.plans.audits import validated
    from tickflow.streaming.quarantine import QUARANTINE_SCHEMA, quarantine_part, start_quarantine_streams

    log = f"{scratch}/log"
    for lo, hi in SLICES:
        stage(spark, small_tables, log, lo, hi)
    queries = start_quarantine_streams(
        log_stream(spark, log), f"{scratch}/enriched", f"{scratch}/quarantine", f"{scratch}/cp", trigger=BOUNDED
    )
    for q in queries:
        run_to_end(q)
    expected = quarantine_part(validated(jobs.topic_records(spark, small_tables))).collect()
    got = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{scratch}/quarantine").collect()
    assert_same_rows(got, expected, "quarantine stream")
    assert_same_rows(read_trades(spark, f"{scratch}/enriched").collect(), expected_trades(spark, small_tables), "all")


def test_latest_snapshot_before_any_batch(spark, scratch):
    assert live.latest_snapshot(spark, f"{scratch}/nothing-yet").count() == 0


@pytest.fixture(scope="module")
def topic_folder(spark, tmp_path_factory):
    """A topic table of three files; its trades are made up for the test."""
    tables = str(tmp_path_factory.mktemp("folder"))
    text = F.format_string('{"e":"trade","E":1,"s":"ABC","t":%d,"p":"2.5","q":"1","T":%d,"m":true,"M":true}', F.col("id") % 20, F.col("id") % 20 * 30000)
    records = spark.range(0, 30, 1, 3).select(F.col("id").alias("offset"), F.lit(0).alias("partition"), text.cast("binary").alias("value"))
    records.write.parquet(jobs.table_path(tables, "trade_topic"))
    return tables


def test_keyed_write_reads_a_table_of_many_files(spark, topic_folder):
    stored = jobs.keyed_stream_write(spark, topic_folder).collect()
    assert sorted(r.trade_timestamp for r in stored) == list(range(20))


def test_candles_read_a_table_of_many_files(spark, topic_folder):
    candles = jobs.live_minute_candles(spark, topic_folder).collect()
    assert sorted((r.minute_start, r.trade_count) for r in candles) == [(f"1970-01-01 00:0{m}:00", 2) for m in range(10)]
