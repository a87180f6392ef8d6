"""Outliers, price moves, bursts, periods and quantiles against plain Python over the same tables."""

import datetime as dt
import math
import statistics
from bisect import bisect_right
from collections import defaultdict

import pytest

from compare import assert_same_rows
from tickflow import jobs
from tickflow.plans.outliers import rolling_outliers
from tickflow.plans.periods import price_after_trade, trading_bursts
from tickflow.plans.quantiles import price_quantiles, store_price_sketches


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, tables):
    return jobs.stored_trades(spark, tables).orderBy("doc_id").collect()


def _time(text):
    try:
        time = dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return time if len(text) == 19 else None


def _good(x):
    return x is not None and math.isfinite(x)


def _outliers(rows, window, least=20):
    prices = defaultdict(dict)
    for r in rows:
        if r.symbol is not None and r.trade_timestamp is not None and _good(r.price) and r.price > 0:
            prices[r.symbol].setdefault(r.trade_timestamp, r.price)
    out = []
    for symbol, trades in prices.items():
        ordered = sorted(trades.items())
        for i in range(least, len(ordered)):
            before = [p for _, p in ordered[max(0, i - window) : i]]
            median = statistics.median(before)
            spread = statistics.median([abs(p - median) for p in before])
            if abs(ordered[i][1] - median) > 5 * spread:
                out.append((symbol, *ordered[i], median, spread))
    return out


def test_rolling_outliers(spark, tables, rows):
    assert_same_rows(jobs.rolling_price_outliers(spark, tables).collect(), _outliers(rows, 1000), "outliers")


def test_chunks_do_not_change_outliers(spark, tables, rows):
    # chunks shorter than the window need several of their predecessors
    for window, chunk in ((30, 16), (41, 64)):
        assert_same_rows(rolling_outliers(jobs.stored_trades(spark, tables), window=window, chunk=chunk).collect(), _outliers(rows, window), "chunks")


def test_price_after_trade(spark, tables, rows):
    trades = {}
    for r in rows:
        if r.symbol is not None and r.trade_timestamp is not None and _good(r.price) and r.price > 0 and _time(r.trade_time):
            trades.setdefault((r.symbol, r.trade_timestamp), (_time(r.trade_time), r.trade_timestamp, r.price, r.trade_direction))
    series = defaultdict(list)
    for (symbol, _), trade in trades.items():
        series[symbol].append(trade)
    ratios = defaultdict(list)
    for symbol, found in series.items():
        found.sort()
        times = [t for t, *_ in found]
        for time, _, price, direction in found:
            later = found[bisect_right(times, time + dt.timedelta(hours=1)) - 1]
            ratios[symbol, direction].append(later[2] / price)
    assert_same_rows(jobs.price_after_trade(spark, tables).collect(), [(*k, len(v), math.fsum(v) / len(v)) for k, v in ratios.items()], "moves")


def test_trading_bursts(spark, tables, rows):
    series = defaultdict(list)
    for r in rows:
        if r.symbol is not None and _time(r.trade_time):
            series[r.symbol].append((_time(r.trade_time), r.trade_time, r.trade_value if _good(r.trade_value) else 0.0))
    expected = []
    for symbol, found in series.items():
        found.sort()
        run = [found[0]]
        for trade in [*found[1:], None]:
            if trade is None or trade[0] - run[-1][0] >= dt.timedelta(seconds=60):
                expected.append((symbol, run[0][1], run[-1][1], len(run), math.fsum(v for *_, v in run)))
                run = []
            run.append(trade)
    assert_same_rows(jobs.trading_bursts(spark, tables).collect(), expected, "bursts")


def test_a_full_pause_ends_a_burst(spark):
    # trades made up for the test
    made = [("A", "2025-06-02 23:59:30"), ("A", "2025-06-03 00:00:29"), ("A", "2025-06-03 00:01:29"), ("A", "2025-06-31 00:00:00"), ("A", "2025-06-03"), (None, "2025-06-03 00:00:00")]
    frame = spark.createDataFrame([(*r, None) for r in made], "symbol string, trade_time string, trade_value double")
    got = sorted(tuple(r) for r in trading_bursts(frame).collect())
    assert got == [("A", made[0][1], made[1][1], 2, 0.0), ("A", made[2][1], made[2][1], 1, 0.0)]


def test_price_after_trade_takes_the_end_of_the_horizon(spark):
    # trades made up for the test: the third comes exactly an hour after the first, the fourth a second later
    made = [("a", "A", 1, "10:00:00", 1.0), ("b", "A", 2, "10:00:00", 2.0), ("c", "A", 3, "11:00:00", 4.0), ("d", "A", 4, "11:00:01", 64.0)]
    frame = spark.createDataFrame(
        [(d, s, n, f"2025-06-03 {t}", p, "Buy") for d, s, n, t, p in made],
        "doc_id string, symbol string, trade_timestamp long, trade_time string, price double, trade_direction string",
    )
    assert price_after_trade(frame).first().avg_price_ratio == (4 + 2 + 16 + 1) / 4


@pytest.mark.parametrize("horizon", [0, 1, 3600, 5000])
def test_price_after_trade_where_spans_of_time_meet(spark, horizon):
    # trades made up for the test, around 1970 and around the ends of spans; some share a second, some come twice
    seconds = [-20001, -14400, -3600, -1, 0, 0, 1, 3599, 3600, 10799, 10800, 14399, 14400, 14400, 17999, 18000, 19999, 20000, 25000, 90000]
    made = [(f"{i:02}", "A" if i % 3 else "B", i, str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)), 2.0**i, ("Buy", "Sell", None)[i % 2 + (i == 7)]) for i, s in enumerate(seconds)]
    again = [("x" + d, s, n, "1970-01-01 00:00:07", 3.0, "Buy") for d, s, n, *_ in made[::4]]
    odd = [("p", None, 1, made[0][3], 1.0, "Buy"), ("q", "A", None, made[0][3], 1.0, "Buy"), ("r", "A", 99, None, 1.0, "Buy"), ("s", "A", 98, "", 1.0, "Buy"), ("t", "A", 97, made[0][3], None, "Buy")]
    schema = "doc_id string, symbol string, trade_timestamp long, trade_time string, price double, trade_direction string"
    ratios = defaultdict(list)
    for (_, symbol, number, _, price, direction), second in zip(made, seconds):
        later = max((s, m[2], m[4]) for m, s in zip(made, seconds) if m[1] == symbol and s <= second + horizon)
        ratios[symbol, direction].append(later[2] / price)
    got = price_after_trade(spark.createDataFrame(made + again + odd, schema), horizon).collect()
    assert_same_rows(got, [(*k, len(v), math.fsum(v) / len(v)) for k, v in ratios.items()], "moves")
    assert price_after_trade(spark.createDataFrame([], schema), horizon).count() == 0


def test_activity_by_period(spark, tables, rows):
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for r in rows:
        if _time(r.trade_time):
            for level, start in (("minute", r.trade_time[:16] + ":00"), ("hour", r.trade_time[:13] + ":00:00"), ("day", r.trade_time[:10] + " 00:00:00")):
                total = sums[level, start, r.trade_direction]
                total[0] += 1
                total[1] += r.quantity if _good(r.quantity) else 0.0
                total[2] += r.trade_value if _good(r.trade_value) else 0.0
    got = jobs.activity_by_period(spark, tables)
    assert_same_rows(got.collect(), [(*k, *v) for k, v in sums.items()], "periods")
    assert got._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_quantiles_of_any_range_stay_within_their_bound(spark, tables, rows, scratch):
    store_price_sketches(jobs.serving_trades(spark, tables), f"{scratch}/sketches")
    for first, last in (("2025-06-03", "2025-06-05"), ("2025-06-02", "2025-06-08"), ("2025-06-04", "2025-06-04"), ("2025-07-01", "2025-07-02")):
        prices = defaultdict(list)
        for r in rows:
            if r.symbol is not None and r.trade_time is not None and first <= r.trade_time[:10] <= last and _good(r.price):
                prices[r.symbol].append(r.price)
        got = price_quantiles(spark, f"{scratch}/sketches", first, last).collect()
        assert sorted((r.symbol, r["quantile"]) for r in got) == sorted((s, q) for s in prices for q in (0.05, 0.25, 0.5, 0.75, 0.95))
        for r in got:
            held, n = prices[r.symbol], len(prices[r.symbol])
            assert r.trade_count == n and r.price in held
            assert sum(p < r.price for p in held) <= (r["quantile"] + 0.01) * n
            assert sum(p > r.price for p in held) <= (1.01 - r["quantile"]) * n
