"""Remaining jobs against brute-force Python over the same tables."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from test_enrichment import enriched, wire
from tickflow import jobs


@pytest.fixture(scope="module")
def records(spark, tables_dir):
    return jobs.topic_records(spark, tables_dir).collect()


def _render(ms, tz):
    if ms is None:
        return None
    secs = int(ms / 1000)
    # Python ends with the year 9999 in UTC; the calendar repeats every 400 years
    years = 400 if secs > 253402000000 else 0
    try:
        utc = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=-years // 400 * 146097, seconds=secs)
        local = utc.astimezone(ZoneInfo(tz))
    except (OverflowError, ValueError):
        return None
    if not 1 <= local.year + years <= 9999:
        return None
    return f"{local.year + years:04d}-{local:%m-%d %H:%M:%S}"


def test_render_zone_new_york(spark, tables_dir, records):
    expected = [(r.partition, r.offset, _render(wire(r.value)[6], "America/New_York")) for r in records]
    assert_same_rows(jobs.trade_time_render_zone(spark, tables_dir).collect(), expected, "zone")


def test_replay_since(spark, tables_dir, records):
    start = dt.datetime(2025, 6, 6, 12, tzinfo=dt.timezone.utc)

    def at(ts):
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)

    expected = [(r.partition, r.offset, *enriched(r.value)) for r in records if at(r.timestamp) >= start]
    assert_same_rows(jobs.replay_since_timestamp(spark, tables_dir).collect(), expected, "replay")


def test_subscribe_earliest(spark, tables_dir, records):
    expected = [
        (r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"), r.timestamp)
        for r in records
    ]
    assert_same_rows(jobs.topic_subscribe_earliest(spark, tables_dir).collect(), expected, "subscribe")


def test_feed_enrich_direct(spark, tables_dir):
    lines = spark.read.parquet(jobs.table_path(tables_dir, "feed_lines")).collect()
    expected = [(r.capture_file, r.line_no, *enriched(r.value.encode("utf-8"))) for r in lines]
    assert_same_rows(jobs.feed_enrich_direct(spark, tables_dir).collect(), expected, "feed")


def test_approx_median_rank_bound_on_table(spark, tables_dir):
    sells = [
        r.price
        for r in jobs.serving_trades(spark, tables_dir).where(F.col("market_status")).select("price").collect()
        if r.price is not None and r.price == r.price
    ]
    m = jobs.median_sell_price_approx(spark, tables_dir).first().median_price
    n = len(sells)
    assert m in sells
    assert sum(v < m for v in sells) <= 0.501 * n and sum(v > m for v in sells) <= 0.501 * n


def test_watermark_dedup_properties(spark, tables_dir):
    got = jobs.dedup_within_watermark_stream(spark, tables_dir).collect()
    rows = jobs.enrich_topic(spark, tables_dir).drop("partition", "offset").collect()
    keys = {(r.symbol, r.trade_timestamp) for r in rows if r.symbol is not None and r.trade_timestamp is not None}
    got_keys = [(r.symbol, r.trade_timestamp) for r in got if r.symbol is not None and r.trade_timestamp is not None]
    # every trade is kept at least once, nothing is invented, and copies are only ever removed
    assert set(got_keys) == keys
    assert len(got) <= len(rows)

    def plain(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert {plain(r) for r in got} <= {plain(r) for r in rows}
