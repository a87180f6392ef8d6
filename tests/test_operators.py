"""Operators agree with brute-force Python on small tables with ties, nulls and NaNs."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tickflow.operators.buckets import nice_width, range_buckets
from tickflow.operators.quantile import approx_median, exact_median
from tickflow.operators.topn import nested_top, top_with_other


def brute_top(counts, n):
    """counts: {key: value}; rank by value desc, key asc with None first."""
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    top = [(k, False, v) for k, v in order[:n]]
    rest = order[n:]
    if rest:
        top.append(("Other", True, sum(v for _, v in rest)))
    return top


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_with_other_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [None, "Other", "a", "b", "c", "d", "e", "f", "g"]
    rows = [(rng.choice(keys),) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string")
    agg = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    for n in (1, 3, 5, 20):
        got = top_with_other(agg, "k", ["n"], lambda: F.col("n"), n).collect()
        counts = {}
        for (k,) in rows:
            counts[k] = counts.get(k, 0) + 1
        assert_same_rows(got, brute_top(counts, n), f"top{n}")


def test_ties_break_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), (None, 2)], "k string, n long")
    got = top_with_other(df, "k", ["n"], lambda: F.col("n"), 2).collect()
    assert_same_rows(got, [(None, False, 2), ("a", False, 2), ("Other", True, 4)], "ties")


def test_nested_top_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ABCDEFG"), rng.choice("wxyz")) for _ in range(500)]
    df = spark.createDataFrame(rows, "o string, i string")
    agg = df.groupBy("o", "i").agg(F.count(F.lit(1)).alias("n"))
    got = nested_top(agg, "o", "i", ["n"], lambda: F.col("n"), 3, 2).collect()

    outer = {}
    for o, _ in rows:
        outer[o] = outer.get(o, 0) + 1
    winners = [k for k, _, _ in brute_top(outer, 3) if k != "Other"]
    folded = {}
    for o, i in rows:
        key = (o, False) if o in winners else ("Other", True)
        folded.setdefault(key, {}).setdefault(i, 0)
        folded[key][i] += 1
    expected = []
    for (o, is_other), inner in folded.items():
        for k, flag, v in brute_top(inner, 2):
            expected.append((o, is_other, k, flag, v))
    assert_same_rows(got, expected, "nested")


def brute_median(values):
    vals = [v for v in values if v is not None and not math.isnan(v)]
    return statistics.median(vals) if vals else None


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
@pytest.mark.parametrize("aqe", ["true", "false"])
def test_exact_median_matches_brute_force(spark, partitions, aqe):
    rng = random.Random(int(partitions) * 11)
    groups = ["g1", "g2", "g3"]
    rows = []
    for g in groups:
        n = rng.randint(1, 400)
        for _ in range(n):
            r = rng.random()
            if r < 0.05:
                v = None
            elif r < 0.08:
                v = float("nan")
            elif r < 0.4:
                v = 100000.0  # a value repeated in a third of the rows
            else:
                v = round(rng.uniform(-50, 200000), rng.choice([0, 2, 8]))
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", aqe)
    try:
        got = exact_median(df, "v", group=["g"], max_groups=3).collect()
        whole = exact_median(df, "v").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])
    expected = [(g, brute_median([v for gg, v in rows if gg == g])) for g in groups]
    expected = [e for e in expected if e[1] is not None]
    assert_same_rows(got, expected, "grouped")
    assert_same_rows(whole, [(brute_median([v for _, v in rows]),)], "whole")


def test_weighted_median_equals_row_median(spark):
    rows = [(1.0, 3), (2.0, 1), (10.0, 2), (5.0, 4)]
    df = spark.createDataFrame(rows, "v double, w long")
    expanded = [v for v, w in rows for _ in range(w)]
    got = exact_median(df, "v", weight="w").collect()[0].median
    assert got == pytest.approx(statistics.median(expanded))


def test_approx_median_rank_bound(spark):
    rng = random.Random(5)
    vals = [rng.choice([rng.random() * 1000, 42.0]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    m = df.agg(approx_median(F.col("v"))).collect()[0][0]
    below = sum(1 for v in vals if v < m)
    above = sum(1 for v in vals if v > m)
    assert m in vals
    assert below <= 0.501 * len(vals) and above <= 0.501 * len(vals)


def brute_width(lo, hi, bars):
    if lo == hi:
        return 1.0
    step = (hi - lo) / bars
    best = None
    for k in range(-30, 30):
        p = 10.0**k if k >= 0 else 1.0 / 10.0 ** (-k)
        for d in (1, 2, 5):
            c = d * p
            if c >= step and (best is None or c < best):
                best = c
    return best


def test_nice_width_matches_brute_force(spark):
    rng = random.Random(3)
    cases = [(0.0, 100.0, 100), (0.0, 1000.0, 100), (5.0, 5.0, 100), (995.0, 5010.0, 5), (-3.0, 7.0, 100)]
    cases += [(rng.uniform(-1e6, 1e6), 0.0, rng.choice([5, 10, 100])) for _ in range(40)]
    cases = [(min(a, b), max(a, b), n) for a, b, n in cases]
    cases += [(0.0, 10.0 ** rng.randint(-8, 12) * rng.random(), 100) for _ in range(40)]
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, lo double, hi double, n int")
    by_bars = {}
    for n in sorted({c[2] for c in cases}):
        rows = df.where(F.col("n") == n).select("i", nice_width(F.col("lo"), F.col("hi"), n).alias("w")).collect()
        by_bars.update({r.i: r.w for r in rows})
    for i, (lo, hi, n) in enumerate(cases):
        assert by_bars[i] == brute_width(lo, hi, n), (lo, hi, n)


def test_range_buckets_overlap_and_empty(spark):
    vals = [0.0, 5.0, 999.999, 1000.0, 1500.0, float("nan"), None, float("inf"), -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = range_buckets(df, "v", [(0.0, 1000.0), (500.0, 2000.0), (5000.0, 6000.0)]).collect()
    expected = [
        (0.0, 1000.0, 3, (0.0 + 5.0 + 999.999) / 3),
        (500.0, 2000.0, 3, (999.999 + 1000.0 + 1500.0) / 3),
        (5000.0, 6000.0, 0, None),
    ]
    assert_same_rows(got, expected, "ranges")


def test_top_terms_and_metrics(spark):
    from tickflow.operators.metrics import average, count_rows, median, total
    from tickflow.operators.topn import top_terms

    rows = [("a", 1.0), ("a", 3.0), ("b", 10.0), (None, 5.0), ("c", float("nan")), ("c", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = top_terms(df, "k", 1, metric="sum", field="v").collect()
    assert_same_rows(got, [("b", False, 10.0), ("Other", True, 6.0)], "sum")
    got = top_terms(df, "k", 2, metric="count", missing=True, other=False).collect()
    assert_same_rows(got, [("a", False, 2.0), ("c", False, 2.0)], "count")
    got = top_terms(df, "k", 1, metric="avg", field="v").collect()
    assert_same_rows(got, [("b", False, 10.0), ("Other", True, 2.0)], "avg")
    one = df.agg(count_rows(), total("v"), average("v")).collect()[0]
    assert tuple(one) == (6, 21.0, 21.0 / 5)
    assert median(df, "v").collect()[0][0] == 3.0
    assert median(df, "v", exact=False).collect()[0][0] in (2.0, 3.0, 5.0)


def test_histogram_wrapper(spark):
    from tickflow.operators.buckets import histogram

    df = spark.createDataFrame([(v,) for v in (0.5, 1.5, 1.7, 9.0, float("inf"))], "v double")
    assert_same_rows(
        histogram(df, "v", width=1.0).collect(),
        [(0.0, 1, 0.5), (1.0, 2, 1.6), (9.0, 1, 9.0)],
        "fixed",
    )
    assert_same_rows(
        histogram(df, "v", max_bars=2).collect(),
        [(0.0, 3, (0.5 + 1.5 + 1.7) / 3), (5.0, 1, 9.0)],
        "auto",
    )
