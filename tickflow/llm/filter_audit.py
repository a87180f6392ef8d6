"""How five text filters share the removal of documents, in every order of applying them.

Each document fails some set of the filters. Counting documents per set and part gives what
any coalition of filters removes together, and differences of these counts give every step
of every order. The share that a filter has over all orders is its Shapley value. It solves
a least-squares problem over the coalitions, weighted by their size, with the shares bound to
add up to all removals. The equations are the same for every part, so they are solved once,
in exact fractions, for the coefficient of each coalition.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 2
SIGNS = r"[#$%&*|]"


def shapley_coefficients(players: int) -> list[list[int]]:
    """Per player, the whole number by which each coalition's worth counts in its Shapley value times ``players!``.

    Coalition k holds the players whose bits are set in k. Minimises the weighted squares of
    (worth - sum of the members' shares) while all shares add up to the worth of all: the
    normal equations with one multiplier, by elimination.
    """
    full, n = 2**players - 1, players
    holds = lambda k, i: k >> i & 1
    weight = {k: Fraction(n - 1, comb(n, k.bit_count()) * k.bit_count() * (n - k.bit_count())) for k in range(1, full)}
    rows = []
    for i in range(n):
        left = [sum(w for k, w in weight.items() if holds(k, i) and holds(k, j)) for j in range(n)]
        rows.append([*left, Fraction(1), *(weight.get(k, Fraction(0)) * holds(k, i) for k in range(full + 1))])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(k == full) for k in range(full + 1))])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def _bits(conditions: list[Column]) -> Column:
    total = F.lit(0)
    for i, condition in enumerate(conditions):
        total = total + F.when(condition, 1 << i).otherwise(0)
    return total


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``part``, ``failed`` (a bit per filter), ``good`` and ``toxic``.

    Takes ``doc_id``, ``text`` and ``source``, and labels as ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored. A null text is empty, a null source the part ''.
    A document repeats another if the same text stands under a smaller id; one without an id
    neither repeats nor is repeated. Repeated labels of an id count if any of them is 1.
    """
    text = F.coalesce("text", F.lit(""))
    staged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    staged = staged.withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
    words, characters = F.size("words"), F.length("text")
    own = _bits([
        words < MIN_WORDS,
        F.size(F.array_distinct("words")) * 100 < words * DISTINCT_PERCENT,
        (characters - F.length(F.regexp_replace("text", "[A-Z]+", ""))) * 100 > characters * CAPITAL_PERCENT,
        F.col("text").rlike(SIGNS),
    ])
    rows = staged.select("doc_id", "part", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("same")).checkpoint()
    # only one row per text and task is shuffled, however often a text occurs
    first = rows.groupBy("same").agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null").withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    joined = rows.join(first, ["doc_id", "same"], "left").join(marks, "doc_id", "left")
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("own") + F.when(repeats, 1 << 4).otherwise(0)
    return joined.select("part", failed.alias("failed"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def audit_orders(failed: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failed_filters``.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant``
    ones fail its filter but went earlier; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed. ``shapley``
    is what its filter removes in all orders together. No document, no row.
    """
    every = 2 ** len(FILTERS)
    sets = failed.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def worth(column: str) -> Column:
        hit = [F.when(F.col("failed").bitwiseAND(k) != 0, F.col(column)).otherwise(0) for k in range(every)]
        return F.array(*[F.sum(x) for x in hit])

    parts = sets.groupBy("part").agg(F.sum("n").alias("documents"), worth("n").alias("gone"), worth("good").alias("good"), worth("toxic").alias("toxic"))
    shares = [sum((F.col("gone")[k] * c for k, c in enumerate(row) if c), F.lit(0)) for row in shapley_coefficients(len(FILTERS))]
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = parts.withColumn("shares", F.array(*shares)).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = [F.instr("filter_order", letter) for letter in FILTERS]
    steps = steps.withColumn("before", _bits([p < F.col("step") for p in place])).withColumn("own", _bits([p == F.col("step") for p in place]))
    after = F.col("before") + F.col("own")
    removed = F.col("gone")[after] - F.col("gone")[F.col("before")]
    return steps.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("gone")[after]).alias("kept"),
        removed.alias("removed"),
        (F.col("gone")[F.col("own")] - removed).alias("redundant"),
        (F.col("gone")[every - 1] - F.col("gone")[every - 1 - F.col("own")]).alias("unique_fails"),
        (F.col("good")[after] - F.col("good")[F.col("before")]).alias("good_lost"),
        (F.col("toxic")[after] - F.col("toxic")[F.col("before")]).alias("toxic_lost"),
        F.col("shares")[F.log2("own").cast("int")].alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """The filters' steps in all orders, over all documents."""
    return audit_orders(failed_filters(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")))
