"""The seven panels on a twelve-trade table whose results are worked out by hand."""

import json

import pytest

from compare import assert_same_rows
from tickflow.plans import dashboard, explore
from tickflow.plans.enrichment import enrich_trades

# Made-up trades: (trade id, ms after 2024-01-01 00:00:00, price, quantity, side flag).
TWELVE = [
    (1, 100, "100000", "0.01", True),
    (2, 500, "100100", "0.02", False),
    (3, 999, "99900", "0.03", True),
    (4, 1000, "100200", "0.05", False),
    (5, 1400, "99800", "0.01", True),
    (6, 2000, "100000", "0.04", False),
    (7, 2700, "100300", "0.01", True),
    (8, 3100, "99700", "0.02", False),
    (9, 3200, "100400", "0.02", True),
    (10, 4000, "99600", "0.03", False),
    (11, 5000, "100500", "0.03", True),
    (12, 6000, "99500", "0.01", False),
]
T0 = 1704067200000


def _payload(t, offset, p, q, m):
    msg = {"e": "trade", "E": T0 + offset + 2, "s": "BTCUSDT", "t": t, "p": p, "q": q, "T": T0 + offset, "m": m, "M": False}
    return json.dumps(msg, separators=(",", ":")).encode()


@pytest.fixture(scope="module")
def trades(spark):
    rows = [(_payload(*r),) for r in TWELVE]
    return enrich_trades(spark.createDataFrame(rows, "value binary")).cache()


def sec(s):
    return f"2024-01-01 00:00:{s:02d}"


def test_median_sell_price(trades):
    assert dashboard.median_sell_price(trades).collect()[0].median_price == pytest.approx(100150.0)


def test_total_trade_value(trades):
    assert dashboard.total_trade_value(trades).collect()[0].total_value == pytest.approx(28010.0)


def test_value_share(trades):
    got = dashboard.value_share_by_direction(trades).collect()
    assert_same_rows(
        got,
        [("Buy", False, 16989.0, 16989.0 / 28010.0), ("Sell", False, 11021.0, 11021.0 / 28010.0)],
        "share",
    )


def test_top_seconds_by_quantity(trades):
    got = dashboard.top_seconds_by_quantity(trades).collect()
    expected = [
        (sec(0), False, 0.06),
        (sec(1), False, 0.06),
        (sec(2), False, 0.05),
        (sec(3), False, 0.04),
        (sec(4), False, 0.03),
        ("Other", True, 0.04),
    ]
    assert_same_rows(got, expected, "quantity")


def test_busiest_seconds(trades):
    got = dashboard.busiest_seconds(trades).collect()
    expected = [(sec(0), False, 3), (sec(1), False, 2), (sec(2), False, 2), ("Other", True, 5)]
    assert_same_rows(got, expected, "busiest")


def test_avg_value_histogram_five_bars(trades):
    got = dashboard.avg_value_histogram(trades, max_bars=5).collect()
    expected = [
        ("Buy", False, 0.0, 995.0),
        ("Buy", False, 1000.0, 1994.0),
        ("Buy", False, 2000.0, 2495.0),
        ("Buy", False, 4000.0, 4000.0),
        ("Buy", False, 5000.0, 5010.0),
        ("Sell", False, 0.0, 998.0),
        ("Sell", False, 1000.0, 1001.5),
        ("Sell", False, 2000.0, 2502.5),
        ("Sell", False, 3000.0, 3015.0),
    ]
    assert_same_rows(got, expected, "histogram")


def test_activity_by_direction(trades):
    got = dashboard.activity_by_direction(trades).collect()
    expected = [
        (sec(0), False, "Buy", False, 1),
        (sec(0), False, "Sell", False, 2),
        (sec(1), False, "Buy", False, 1),
        (sec(1), False, "Sell", False, 1),
        (sec(2), False, "Buy", False, 1),
        (sec(2), False, "Sell", False, 1),
        (sec(3), False, "Buy", False, 1),
        (sec(3), False, "Sell", False, 1),
        (sec(4), False, "Buy", False, 1),
        (sec(5), False, "Sell", False, 1),
        (sec(6), False, "Buy", False, 1),
    ]
    assert_same_rows(got, expected, "activity")


def test_activity_inner_other(trades):
    got = dashboard.activity_by_direction(trades, outer_n=2, inner_n=1).collect()
    # :00 (3 rows) and :01 (2 rows, beats :02 by name) win; 7 rows fold into Other.
    expected = [
        (sec(0), False, "Sell", False, 2),
        (sec(0), False, "Other", True, 1),
        (sec(1), False, "Buy", False, 1),
        (sec(1), False, "Other", True, 1),
        ("Other", True, "Buy", False, 4),
        ("Other", True, "Other", True, 3),
    ]
    assert_same_rows(got, expected, "activity-other")


def test_other_is_not_an_average_of_averages(trades):
    got = explore.top_seconds_by_avg_value(trades, n=2).collect()
    expected = [(sec(5), False, 1, 3015.0), (sec(1), False, 2, 3004.0), ("Other", True, 9, 18987.0 / 9)]
    assert_same_rows(got, expected, "avg")


def test_snapshot_has_every_panel(trades):
    rows = dashboard.dashboard_snapshot(trades).collect()
    panels = {r.panel for r in rows}
    assert panels == {
        "median_sell_price",
        "total_trade_value",
        "value_share_by_direction",
        "top_seconds_by_quantity",
        "busiest_seconds",
        "avg_value_histogram",
        "activity_by_direction",
    }
    assert len(rows) == len(set(rows))


def test_empty_table(spark):
    from tickflow.schema import TRADE_SCHEMA

    empty = spark.createDataFrame([], TRADE_SCHEMA)
    assert dashboard.median_sell_price(empty).collect()[0].median_price is None
    assert dashboard.total_trade_value(empty).collect()[0].total_value == 0.0
    assert dashboard.busiest_seconds(empty).collect() == []
    assert dashboard.value_share_by_direction(empty).collect() == []
