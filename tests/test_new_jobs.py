"""Sequence, repair, export and candle jobs against plain Python over the same tables."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tickflow import jobs
from tickflow.functions import as_double, exact_sum
from tickflow.operators.buckets import ladder_parts, merge_ladders
from tickflow.plans import dashboard
from tickflow.plans.audits import table_differences
from tickflow.plans.enrichment import enrich_parsed, enrich_trades, parse_trades
from tickflow.schema import STORED_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _key(r):
    return (r.symbol, r.trade_timestamp)


def _full(r):
    return None not in _key(r)


def _plain(r):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in r)


def test_trade_id_gaps(spark, tables):
    ids = defaultdict(set)
    for r in [*jobs.serving_trades(spark, tables).collect(), *jobs.enrich_topic(spark, tables).collect()]:
        if _full(r):
            ids[r.symbol.strip(" ").upper()].add(r.trade_timestamp)
    expected = []
    for symbol, found in ids.items():
        ordered = sorted(found)
        expected += [(symbol, a + 1, b - 1) for a, b in zip(ordered, ordered[1:]) if b - a > 1]
    assert_same_rows(jobs.trade_id_gaps(spark, tables).collect(), expected, "gaps")


def test_price_jumps(spark, tables):
    prices = {}
    for r in sorted(jobs.stored_trades(spark, tables).collect(), key=lambda r: r.doc_id, reverse=True):
        if _full(r) and r.price is not None and math.isfinite(r.price) and r.price > 0:
            prices[_key(r)] = r.price
    expected, last = [], {}
    for symbol, number in sorted(prices):
        price, before = prices[symbol, number], last.get(symbol)
        if before is not None and abs(price - before) > 0.02 * before:
            expected.append((symbol, number, before, price))
        last[symbol] = price
    assert_same_rows(jobs.price_jump_alerts(spark, tables).collect(), expected, "jumps")


def test_repair_keeps_the_first_row_of_each_trade(spark, tables):
    rows = sorted(jobs.stored_trades(spark, tables).collect(), key=lambda r: (r.batch_id, r.doc_id))
    first = {}
    for r in rows:
        first.setdefault(_key(r) if _full(r) else r.doc_id, []).append(r)
    expected = [r for k, found in first.items() for r in (found[:1] if isinstance(k, tuple) else found)]
    assert_same_rows(jobs.serving_table_repair(spark, tables).collect(), expected, "repair")


def test_cutover_differences(spark, tables):
    sides = []
    new = enrich_trades(jobs.topic_records(spark, tables), threshold=100250.0)
    for table in (jobs.serving_trades(spark, tables), new):
        values = defaultdict(set)
        for r in table.collect():
            if _full(r):
                for name, v in zip(TRADE_COLUMNS, _plain(r)):
                    values[(*_key(r), name)].add(v)
        sides.append(values)
    old, new = sides
    expected = [k for k in old if k in new and old[k] != new[k]]
    assert_same_rows(jobs.reprocess_cutover_diff(spark, tables).collect(), expected, "differences")


def test_differences_of_repeated_and_odd_trades(spark):
    def table(*rows):
        # trades made up for the test: symbol, trade id, price and event type
        found = [(kind, 5, symbol, number, price, 1.0, "", True, None, "Sell", price, False) for symbol, number, price, kind in rows]
        return spark.createDataFrame(found, TRADE_SCHEMA)

    old = table(("A", 1, 1.0, "x"), ("A", 1, 1.0, "x"), ("A", 2, 0.0, None), ("A", 3, float("nan"), ""), ("A", 4, 1.0, "x"), ("A", 4, 2.0, "y"), ("A", 5, 1.0, "x"), (None, 6, 1.0, "x"), ("", 7, 1.0, ""))
    new = table(("A", 1, 1.0, "x"), ("A", 2, -0.0, None), ("A", 3, float("nan"), None), ("A", 4, 1.0, "y"), ("A", 4, 2.0, "x"), ("A", 4, 1.0, "x"), (None, 6, 2.0, "x"), ("", 7, None, ""), ("", 7, 1.0, ""), ("A", None, 2.0, "x"))
    expected = [("A", 3, "event_type"), ("", 7, "price"), ("", 7, "trade_value")]
    assert_same_rows(table_differences(old, new).collect(), expected, "differences")
    assert table_differences(old, table()).count() == 0


def test_document_export_is_exact(spark, tables):
    assert_same_rows(
        jobs.index_document_export(spark, tables).collect(), jobs.stored_trades(spark, tables).drop("batch_id").collect(), "export"
    )


def test_date_range_reads_its_partitions_only(spark, tables):
    got = jobs.serving_table_date_prune(spark, tables)
    dates = F.substring("trade_time", 1, 10).between("2025-06-04", "2025-06-05")
    assert_same_rows(got.collect(), jobs.stored_trades(spark, tables).where(dates).collect(), "dates")
    plan = got._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan and got.columns == STORED_SCHEMA.fieldNames()


def _merged(spark, tables, key):
    stored = jobs.serving_trades(spark, tables).collect()
    known, out = {key(r) for r in stored if _full(r)}, list(stored)
    for r in enrich_trades(jobs.topic_records(spark, tables)).collect():
        if not _full(r) or key(r) not in known:
            out.append(r)
            known.add(key(r))
    return out


def test_upsert_writes_new_trades(spark, tables):
    assert_same_rows(jobs.index_upsert_from_topic(spark, tables).collect(), _merged(spark, tables, _key), "upsert")


def test_upsert_stream_into_a_filled_table(spark, tables):
    expected = _merged(spark, tables, lambda r: (*_key(r), (r.trade_time or "")[:10]))
    assert_same_rows(jobs.keyed_upsert_stream(spark, tables).collect(), expected, "upsert stream")


def test_minute_candles(spark, tables):
    rows = enrich_parsed(parse_trades(jobs.topic_records(spark, tables)), keep=["trade_time_ms"]).collect()
    minutes = defaultdict(dict)
    for r in rows:
        if _full(r) and r.trade_time and r.price is not None and math.isfinite(r.price) and r.price > 0:
            minutes[r.symbol, r.trade_time[:17] + "00"][r.trade_timestamp] = r
    expected = []
    for key, trades in minutes.items():
        ordered = sorted(trades.values(), key=lambda r: (r.trade_time_ms, r.trade_timestamp))
        prices = [r.price for r in ordered]
        volume = math.fsum(r.quantity for r in ordered if r.quantity is not None and math.isfinite(r.quantity))
        expected.append((*key, prices[0], max(prices), min(prices), prices[-1], volume, len(ordered)))
    assert_same_rows(jobs.live_minute_candles(spark, tables).collect(), expected, "candles")


def test_filtered_live_dashboard(spark, tables):
    trades = enrich_trades(jobs.topic_records(spark, tables)).where("symbol = 'ZORUSDQ'")
    assert_same_rows(jobs.live_dashboard_filtered(spark, tables).collect(), dashboard.dashboard_snapshot(trades).collect(), "filtered")


def test_sums_hold_very_large_and_very_small_values(spark):
    rows = spark.createDataFrame([(2e29,), (4e-7,), (float("nan"),), (None,)], "v double")
    assert rows.agg(as_double(exact_sum(F.col("v"))).alias("s")).first().s == 2e29
    tiny = rows.where("v < 1").agg(as_double(exact_sum(F.col("v") / 1e6)).alias("s")).first().s
    assert tiny == pytest.approx(4e-13, rel=1e-12)


@pytest.mark.parametrize("batches", [[[1.0, 2.0], [250.0, -3.5]], [[7.0], [7.0]], [[7.0], [0.5, 900.0], [5.0]], [[1e6, 1e6 + 1], [0.25, 1000.0]]])
def test_histogram_of_batches_equals_that_of_all_values(spark, batches):
    frames = [spark.createDataFrame([("Buy", v) for v in b], "trade_direction string, trade_value double") for b in batches]
    parts, whole = ladder_parts(frames[0], "trade_value", "trade_direction"), frames[0]
    for f in frames[1:]:
        # merged twice on the way, as a compaction does
        parts = merge_ladders(parts.unionByName(ladder_parts(f, "trade_value", "trade_direction")), "trade_direction")
        whole = whole.unionByName(f)
    final = merge_ladders(parts, "trade_direction", final=True)
    assert_same_rows(dashboard.histogram_from_buckets(final).collect(), dashboard.avg_value_histogram(whole).collect(), "batches")
