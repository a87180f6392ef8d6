"""Parsing and enrichment agree with a plain-Python reading of the message rules."""

import datetime as dt
import json
import math
import os
import re

import pytest

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.enrichment import enrich_trades

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


class _Num(str):
    """A JSON number token, kept as its literal text."""

    is_int = False


def _int_token(s):
    n = _Num(s)
    n.is_int = True
    return n


def wire(value):
    """The nine wire fields of one payload, per the message rules."""
    nulls = [None] * 9
    if value is None:
        return nulls
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_int=_int_token, parse_float=_Num, parse_constant=lambda c: None)
    except ValueError:
        return nulls
    if not isinstance(obj, dict):
        return nulls

    def string(k):
        v = obj.get(k)
        return v if type(v) is str else None

    def text_or_number(k):
        v = obj.get(k)
        return str(v) if isinstance(v, str) else None  # _Num is a str holding the literal

    def long(k):
        v = obj.get(k)
        if isinstance(v, _Num) and v.is_int and -(2**63) <= int(v) < 2**63:
            return int(v)
        return None

    def boolean(k):
        v = obj.get(k)
        return v if isinstance(v, bool) else None

    return [
        string("e"),
        long("E"),
        string("s"),
        long("t"),
        text_or_number("p"),
        text_or_number("q"),
        long("T"),
        boolean("m"),
        boolean("M"),
    ]


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t.lower() in ("nan", "infinity", "-infinity"):
        return float(t)
    return float(t) if NUMBER.match(t) else None


def render(ms):
    if ms is None:
        return None
    secs = int(ms / 1000) if abs(ms) < 2**52 else None
    if secs is None:
        return None
    try:
        d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
    except OverflowError:
        return None
    return f"{d.year:04d}-{d:%m-%d %H:%M:%S}"


def enriched(value, threshold=100000.0):
    e, big_e, s, t, p, q, big_t, m, big_m = wire(value)
    price, qty = number(p), number(q)
    tv = price * qty if price is not None and qty is not None else None
    anomaly = price is not None and (math.isnan(price) or price > threshold)
    return [e, big_e, s, t, price, qty, render(big_t), m, big_m, "Sell" if m is True else "Buy", tv, anomaly]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_python(spark, tables_dir, odd_dir, which):
    folder = tables_dir if which == "sf0.01" else odd_dir
    records = jobs.topic_records(spark, folder).select("partition", "offset", "value").collect()
    expected = [(r.partition, r.offset, *wire(r.value)) for r in records]
    got = jobs.parse_trade_messages(spark, folder).collect()
    assert_same_rows(got, expected, f"parse@{which}")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_enrich_matches_python(spark, tables_dir, odd_dir, which):
    folder = tables_dir if which == "sf0.01" else odd_dir
    records = jobs.topic_records(spark, folder).select("partition", "offset", "value").collect()
    expected = [(r.partition, r.offset, *enriched(r.value)) for r in records]
    got = jobs.enrich_topic(spark, folder).collect()
    assert_same_rows(got, expected, f"enrich@{which}")


# Made-up messages that exercise each rule.
BASE = {"e": "trade", "E": 1704067200125, "s": "BTCUSDT", "t": 1, "p": "99999.50000000",
        "q": "0.50000000", "T": 1704067200123, "m": True, "M": False}


def _msg(**change):
    d = dict(BASE)
    for k, v in change.items():
        key = {"T_": "T", "M_": "M", "E_": "E"}.get(k, k)
        if v is _DROP:
            d.pop(key, None)
        else:
            d[key] = v
    return json.dumps(d, separators=(",", ":")).encode()


_DROP = object()

CASES = [
    b'{"E":1.0,"t":1e3,"T":"5","s":"a","m":"true","M":0}',
    b'{"E":99999999999999999999,"s":"a","t":9223372036854775807,"T":true,"m":[1],"M":{"a":1}}',
    b'{"E":null,"t":{"a":1},"T":[],"s":"b","m":null,"M":true}',
    _msg(),
    _msg(m=_DROP, M_=True),
    _msg(m="true"),
    _msg(p="abc"),
    _msg(p=100001.5),
    _msg(p=" 1e5 "),
    _msg(p="NaN"),
    _msg(p="-Infinity"),
    _msg(p="1.5d"),
    _msg(p="0x10"),
    _msg(p=""),
    _msg(T_="1704067200123"),
    _msg(T_=1704067200999),
    _msg(T_=-1500),
    _msg(T_=253402300800000),
    _msg(t=_DROP),
    _msg(t=1.5),
    _msg(e=5),
    _msg(s=True),
    _msg(p={"a": 1}),
    b'{"p":1e5,"q":1.50,"s":"X"}',
    b'{"p":-2.5E-3 ,"q":7}',
    _msg(q=[1]),
    _msg(x=1, note="rétro"),
    b"not json",
    b"",
    b"{}",
    b'{"e":"trade","E":17488',
    b'[{"e":"trade"}]',
    b'{"e":"trade"} trailing',
    b'  {"e":"lead","s":"A"}  ',
    b'{"result":null,"id":7}',
    b'{"e":"trade","s":"X","tag":"\xff\xfe\xc3"}',
    None,
]


def test_enrich_rule_cases(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "id int, value binary")
    got = enrich_trades(df, keep=["id"]).collect()
    expected = [(i, *enriched(c)) for i, c in enumerate(CASES)]
    assert_same_rows(got, expected, "cases")


def test_enrich_is_session_independent(spark):
    df = spark.createDataFrame([(0, _msg(T_=1710037800000))], "id int, value binary")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_case = spark.conf.get("spark.sql.caseSensitive")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.caseSensitive", "true")
        row = enrich_trades(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.caseSensitive", old_case)
    assert row.trade_time == "2024-03-10 02:30:00"
    assert row.event_timestamp == 1704067200125 and row.trade_timestamp == 1


def test_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([(0, _msg(p="100100")), (1, _msg(p="100250")), (2, _msg(p="100251"))], "id int, value binary")
    flags = {r.id: r.is_anomaly for r in enrich_trades(df, threshold=100250, keep=["id"]).collect()}
    assert flags == {0: False, 1: False, 2: True}


def test_render_zone(spark):
    rows = [(0, _msg(T_=1710037800000)), (1, _msg(T_=-1500)), (2, _msg(T_=253402300800000))]
    df = spark.createDataFrame(rows, "id int, value binary")
    from pyspark.sql import functions as F

    from tickflow.functions import render_epoch_ms
    from tickflow.plans.enrichment import parse_trades

    got = {
        r.id: r.t
        for r in parse_trades(df, keep=["id"])
        .select("id", render_epoch_ms(F.col("trade_time_ms"), "America/New_York").alias("t"))
        .collect()
    }
    assert got == {0: "2024-03-09 21:30:00", 1: "1969-12-31 18:59:59", 2: "9999-12-31 19:00:00"}


def test_folder_fixture_exists(tables_dir):
    assert os.path.isdir(tables_dir)


def test_parse_rule_cases_keep_literal_text(spark):
    from tickflow.plans.enrichment import parse_trades

    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "id int, value binary")
    got = parse_trades(df, keep=["id"]).collect()
    expected = [(i, *wire(c)) for i, c in enumerate(CASES)]
    assert_same_rows(got, expected, "parse cases")
