"""Topic-side queries agree with plain-Python passes over the same records."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from compare import assert_same_rows
from test_enrichment import enriched, wire
from tickflow import jobs
from tickflow.schema import TRADE_COLUMNS
from tickflow.sources.feed import read_feed
from tickflow.sources.serving import compact, read_stored
from tickflow.sources.topic import as_records, publish
from tickflow.streaming.feed import publish_feed_stream
from tickflow.streaming.pipeline import run_to_end
from tickflow.streaming.upsert import append_new_trades, merged_view


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf0.01" else odd_dir


@pytest.fixture(scope="module")
def records(spark, folder):
    return jobs.topic_records(spark, folder).collect()


def _ms(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round(ts.timestamp() * 1000)


def test_replay_text(spark, folder, records):
    expected = [(r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace")) for r in records]
    assert_same_rows(jobs.topic_replay_text(spark, folder).collect(), expected, "replay")


def test_lateness_profile(spark, folder, records):
    bands = [("under_1s", 0), ("1s_to_10s", 1_000), ("10s_to_1m", 10_000), ("1m_to_10m", 60_000),
             ("10m_to_1h", 600_000), ("1h_to_6h", 3_600_000), ("over_6h", 21_600_000)]
    acc = defaultdict(lambda: [0, None])
    for r in records:
        t = wire(r.value)[6]
        if t is None:
            band, late = "unknown", None
        else:
            late = _ms(r.timestamp) - t
            band = "negative" if late < 0 else [b for b, lo in bands if late >= lo][-1]
        acc[band][0] += 1
        if late is not None:
            acc[band][1] = late if acc[band][1] is None else max(acc[band][1], late)
    expected = [(b, n, m) for b, (n, m) in acc.items()]
    assert_same_rows(jobs.late_record_profile(spark, folder).collect(), expected, "lateness")


def test_duplicate_deliveries(spark, folder, records):
    acc = defaultdict(list)
    for r in records:
        w = wire(r.value)
        if w[2] is not None and w[3] is not None:
            acc[(w[2], w[3])].append(r)
    expected = [
        (s, t, len(rs), len({bytes(x.value) for x in rs}), min(x.timestamp for x in rs), max(x.timestamp for x in rs))
        for (s, t), rs in acc.items()
        if len(rs) > 1
    ]
    assert_same_rows(jobs.duplicate_delivery_audit(spark, folder).collect(), expected, "deliveries")


def test_reconciliation(spark, folder, records):
    topic = defaultdict(int)
    for r in records:
        w = wire(r.value)
        if w[2] is not None and w[3] is not None:
            topic[(w[2], w[3])] += 1
    stored = defaultdict(int)
    for r in jobs.stored_trades(spark, folder).select("symbol", "trade_timestamp").collect():
        if r.symbol is not None and r.trade_timestamp is not None:
            stored[(r.symbol, r.trade_timestamp)] += 1
    acc = defaultdict(lambda: [0, 0, 0])
    for k in set(topic) | set(stored):
        status = "both" if k in topic and k in stored else ("topic_only" if k in topic else "index_only")
        acc[status][0] += 1
        acc[status][1] += topic.get(k, 0)
        acc[status][2] += stored.get(k, 0)
    expected = [(s, *v) for s, v in acc.items()]
    assert_same_rows(jobs.index_topic_reconciliation(spark, folder).collect(), expected, "reconcile")


def reason(value):
    e = enriched(value)
    w = wire(value)
    keys = value is not None and _keys_present(value)
    if value is None or not keys:
        return "unparseable"
    symbol, trade_id, price, qty, trade_time, side = e[2], e[3], e[4], e[5], e[6], e[7]
    if symbol is None or trade_id is None:
        return "missing_trade_id"
    if price is None or math.isnan(price) or math.isinf(price):
        return "bad_price"
    if qty is None or math.isnan(qty) or math.isinf(qty):
        return "bad_quantity"
    if trade_time is None:
        return "bad_time"
    if side is None:
        return "missing_side"
    assert w is not None
    return None


def _keys_present(value):
    import json

    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return False
    return isinstance(obj, dict) and any(k in obj for k in ("e", "E", "s", "t", "p", "q", "T", "m", "M"))


def test_quarantine(spark, folder, records):
    expected = [(r.partition, r.offset, reason(r.value), r.value) for r in records if reason(r.value) is not None]
    got = jobs.invalid_message_quarantine(spark, folder).collect()
    assert_same_rows(got, expected, "quarantine")


def test_upsert_view_and_append(spark, folder, records, scratch):
    stored = jobs.serving_trades(spark, folder)
    incoming = jobs.enrich_topic(spark, folder).select(*TRADE_COLUMNS)
    merged = merged_view(stored, incoming).collect()
    stored_rows = stored.collect()
    stored_keys = {(r.symbol, r.trade_timestamp) for r in stored_rows}
    new_keys, new_rows = set(), []
    for r in incoming.collect():
        k = (r.symbol, r.trade_timestamp)
        if r.symbol is None or r.trade_timestamp is None:
            new_rows.append(r)
        elif k not in stored_keys and k not in new_keys:
            new_keys.add(k)
            new_rows.append(r)
    assert len(merged) == len(stored_rows) + len(new_rows)

    target = f"{scratch}/target"
    first = append_new_trades(incoming, target)
    again = append_new_trades(incoming, target)
    n_null = sum(1 for r in incoming.collect() if r.symbol is None or r.trade_timestamp is None)
    assert again == n_null  # keyed trades are never appended twice; null keys cannot be matched
    assert first == len({(r.symbol, r.trade_timestamp) for r in incoming.collect() if r.symbol is not None and r.trade_timestamp is not None}) + n_null


def test_compaction_keeps_rows(spark, folder, scratch):
    target = f"{scratch}/compacted"
    compact(spark, jobs.table_path(folder, "trade_index"), target)
    assert_same_rows(read_stored(spark, target).collect(), jobs.stored_trades(spark, folder).collect(), "compact")


def _write_capture(root, name, lines, final_newline=True):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + ("\n" if final_newline else ""))


# Made-up capture lines: blank, indented, a carriage return inside, non-ASCII.
CAPTURE_A = ['{"e":"trade","s":"AB"}', "", "   {\"e\":\"lead\"}", 'x\ry', "ré ✓"]
CAPTURE_B = ['{"result":null,"id":7}', '{"e":"trade","E":17']


def test_read_feed_lines_exactly(spark, scratch):
    root = f"{scratch}/captures"
    _write_capture(root, "2025-06-03/ab@trade/n001-h001.log", CAPTURE_A)
    _write_capture(root, "2025-06-03/cd@trade/n002-h001.log", CAPTURE_B)
    got = read_feed(spark, root).collect()
    expected = [("2025-06-03/ab@trade/n001-h001.log", v) for v in CAPTURE_A]
    expected += [("2025-06-03/cd@trade/n002-h001.log", v) for v in CAPTURE_B]
    assert_same_rows(got, expected, "feed")


def test_feed_publish_stream_resumes(spark, scratch):
    root, log, cp = f"{scratch}/captures", f"{scratch}/log", f"{scratch}/cp"
    _write_capture(root, "d1/a.log", CAPTURE_A)
    run_to_end(publish_feed_stream(spark, root, log, cp, trigger={"availableNow": True}))
    _write_capture(root, "d2/b.log", CAPTURE_B)
    run_to_end(publish_feed_stream(spark, root, log, cp, trigger={"availableNow": True}))
    got = spark.read.parquet(log).select("topic", "key", "value").collect()
    expected = [("trades-raw", None, v.encode()) for v in CAPTURE_A + CAPTURE_B]
    assert_same_rows(got, expected, "publish")


def test_feed_to_topic_batch(spark, folder, scratch):
    lines = spark.read.parquet(jobs.table_path(folder, "feed_lines"))
    publish(as_records(lines), f"{scratch}/log")
    got = spark.read.parquet(f"{scratch}/log").collect()
    expected = [("trades-raw", None, r.value.encode()) for r in lines.collect()]
    assert_same_rows(got, expected, "feed_to_topic")
