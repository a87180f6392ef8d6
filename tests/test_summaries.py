"""Running summaries of the stream equal a plain count over all records, for any batches and across restarts."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.enrichment import enrich_trades
from tickflow.sources.topic import read_topic
from tickflow.streaming.counters import count_distinct_trades, count_frequent_seconds, distinct_trades, frequent_seconds
from tickflow.streaming.lost_trades import lost_trades, watch_lost_trades
from tickflow.streaming.pipeline import TargetNotEmpty, run_to_end
from tickflow.streaming.summary import SPARE

BOUNDED = {"availableNow": True}


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _lost(rows, latest, start="2025-06-04 00:00:00", delay=dt.timedelta(hours=6)):
    """Gaps of ``rows`` (symbol, id, trade time, arrival), found id by id."""
    seen, watched = defaultdict(dict), {}
    for symbol, number, time, arrival in rows:
        if symbol is None or number is None:
            continue
        symbol = symbol.strip(" ").upper()
        seen[symbol][number] = min(arrival, seen[symbol].get(number, arrival))
        if time is not None and time >= start:
            watched[symbol] = min(number, watched.get(symbol, number))
    out = []
    for symbol, ids in seen.items():
        ordered, since = sorted(ids, reverse=True), dt.datetime.max
        for above, below in zip(ordered, ordered[1:]):
            since = min(since, ids[above])
            if above - below > 1 and symbol in watched and below >= watched[symbol] and since <= latest - delay:
                out.append((symbol, below + 1, above - 1, since))
    return out


def test_lost_trades(spark, tables):
    rows = enrich_trades(jobs.topic_records(spark, tables), keep=["timestamp"]).select("symbol", "trade_timestamp", "trade_time", "timestamp").collect()
    assert_same_rows(jobs.lost_trade_watch(spark, tables).collect(), _lost(rows, max(r.timestamp for r in rows)), "lost trades")


def _send(spark, log, rows):
    """Appends records of trades made up for the test: (symbol, id, hour of arrival)."""
    day = dt.datetime(2025, 6, 5)
    made = [(f'{{"s":"{s}","t":{t},"T":1749081600000}}'.encode(), day + dt.timedelta(hours=h)) for s, t, h in rows]
    frame = spark.createDataFrame(made, "value binary, timestamp timestamp")
    frame.selectExpr("cast(null as binary) key", "value", "'t' topic", "0 partition", "0L offset", "timestamp", "1 timestamp_type").coalesce(1).write.mode("append").parquet(log)


def test_late_trades_close_shorten_and_split_gaps_across_restarts(spark, scratch):
    low, high = -(2**63), 2**63 - 1
    waves = [
        [("A", 1, 0), ("A", 9, 1), ("b", 65530, 0), ("B ", 65540, 2), ("C", low, 0), ("C", high, 0)],
        [("A", 5, 9), ("B", 65536, 9), ("B", 65535, 9)],
        [("A", n, 20) for n in (2, 3, 4)] + [("B", n, 20) for n in range(65531, 65540)],
    ]
    sent = []
    for n, wave in enumerate(waves):
        _send(spark, f"{scratch}/log", wave)
        sent += [(s, t, "2025-06-05 00:00:00", dt.datetime(2025, 6, 5) + dt.timedelta(hours=h)) for s, t, h in wave]
        source = read_topic(spark, f"{scratch}/log", options={"maxFilesPerTrigger": "1"})
        run_to_end(watch_lost_trades(source, f"{scratch}/runs", f"{scratch}/cp", "2025-06-04 00:00:00", trigger=BOUNDED))
        got = lost_trades(spark, f"{scratch}/runs").collect()
        assert_same_rows(got, _lost(sent, max(r[3] for r in sent)), f"wave {n}")
    assert [tuple(r)[:3] for r in got if r.symbol == "A"] == [("A", 6, 8)]
    with pytest.raises(TargetNotEmpty):
        watch_lost_trades(source, f"{scratch}/runs", f"{scratch}/new", "2025-06-04 00:00:00")


def test_distinct_trades(spark, tables):
    def keys(trades):
        found = defaultdict(set)
        for r in trades.collect():
            if r.symbol is not None and r.trade_timestamp is not None:
                found[r.trade_time and r.trade_time[:10]].add((r.symbol, r.trade_timestamp))
        return found

    streamed, stored = keys(enrich_trades(jobs.topic_records(spark, tables))), keys(jobs.serving_trades(spark, tables))
    got = jobs.live_distinct_trades(spark, tables).collect()
    assert sorted(str(r.trade_date) for r in got) == sorted(map(str, streamed))
    for r in got:
        ours, theirs = streamed[r.trade_date], stored[r.trade_date]
        allowed = 0.03 * len(ours | theirs)
        assert abs(r.distinct_trades - len(ours)) <= allowed and abs(r.not_stored - len(ours - theirs)) <= allowed


@pytest.fixture(scope="module")
def log(spark, tables, tmp_path_factory):
    """The topic in files that make many micro-batches."""
    path = str(tmp_path_factory.mktemp("topic") / "log")
    jobs.topic_records(spark, tables).repartition(8).write.parquet(path)
    return path


def test_repeated_batches_do_not_count_twice(spark, tables, log, scratch):
    root, checkpoint = f"{scratch}/dates", f"{scratch}/cp"
    source = lambda: read_topic(spark, log, options={"maxFilesPerTrigger": "1"})
    run_to_end(count_distinct_trades(source(), root, checkpoint, trigger=BOUNDED))
    assert len([name for name in os.listdir(root) if name.startswith("batch_id=")]) == 1 + SPARE
    stored = jobs.serving_trades(spark, tables)
    assert_same_rows(distinct_trades(spark, root, stored).collect(), jobs.live_distinct_trades(spark, tables).collect(), "batches")


@pytest.mark.parametrize("size", [50, 40000])
def test_frequent_seconds_stay_within_their_bound(spark, tables, log, scratch, size):
    root, checkpoint = f"{scratch}/seconds", f"{scratch}/cp"
    source = lambda: read_topic(spark, log, options={"maxFilesPerTrigger": "3"})
    run_to_end(count_frequent_seconds(source(), root, checkpoint, trigger=BOUNDED, size=size))
    # the last batch runs again, as after a failure before its commit
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    run_to_end(count_frequent_seconds(source(), root, checkpoint, trigger=BOUNDED, size=size))
    true = Counter(r.trade_time for r in enrich_trades(jobs.topic_records(spark, tables)).collect() if r.trade_time is not None)
    every = true.total()
    kept = {r.trade_time: r.trade_count for r in frequent_seconds(spark, root, 0.0).collect()}
    assert len(kept) <= size and all(0 <= n - kept.get(t, 0) <= every / size for t, n in true.items())
    share = 3 / size
    got = {r.trade_time for r in frequent_seconds(spark, root, share).collect()}
    assert {t for t, n in true.items() if n > (share + 1 / size) * every} <= got <= {t for t, n in true.items() if n > share * every}


def test_frequent_seconds_of_the_topic(spark, tables):
    true = Counter(r.trade_time for r in enrich_trades(jobs.topic_records(spark, tables)).collect() if r.trade_time is not None)
    got = [tuple(r) for r in jobs.live_frequent_seconds(spark, tables).collect()]
    assert sorted(got) == sorted((t, n) for t, n in true.items() if n > 0.00045 * true.total())
