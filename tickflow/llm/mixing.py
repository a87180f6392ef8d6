"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target in words. A document of a source that is to be taken
1.3 times over is taken once and, with probability 0.3, once more. Drawing each
such document on its own would miss the target by chance; the cube method moves
the probabilities together, three documents at a time, along the one direction
that changes neither the expected number of words nor that of documents, until
every probability but two or three is 0 or 1.

The work runs in blocks of ``BLOCK`` documents. What a block leaves open goes on
to the next level, where blocks hold the rests of hundreds of blocks, until each
source has a single block; only there the last documents are drawn outright.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 2000
#: Documents that a block can leave open.
REST = 3
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, most: float = 2.0) -> DataFrame:
    """Target words per source, from its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words. None gets more than ``most`` times its own size;
    the excess goes to the others by weight. That holds when every target is the
    smaller of its limit and ``level * weight`` for one common level, which
    follows from the running totals of the sources in the order in which they
    reach their limits. One row per source, so both windows stay small.
    """
    share = min(share, most)
    ranked = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("reach", F.col("source_size") * most / F.col("weight"))
    before = Window.orderBy("reach", "turn").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("reach", "turn").rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most) / F.sum("weight").over(after)
    # the level is that of the first source which stays below its limit
    ranked = ranked.withColumn("level", level)
    ranked = ranked.withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "turn", "level"))).over(every)["level"])
    target = F.least(F.col("source_size") * most, F.coalesce("level", F.lit(float("inf"))) * F.col("weight"))
    return ranked.select("source", "source_size", "units", target.cast("double").alias("target"))


def flight(sizes: list[int], chances: list[float], rng: random.Random, land: bool) -> list[float]:
    """Moves ``chances`` to 0 or 1 while their sum and the expected size stay as they are.

    At most two stay between; with ``land`` those are settled too, first by keeping
    the expected size alone, then by a draw, whose error in words the documents
    closest to it in size make good.
    """
    wanted = sum(s * c for s, c in zip(sizes, chances))
    free = [i for i, c in enumerate(chances) if 0 < c < 1]
    chances = list(chances)
    open_, rest = [], [i for i in reversed(range(len(sizes))) if 0 < chances[i] < 1]
    while True:
        while rest and len(open_) < 3:
            open_.append(rest.pop())
        if len(open_) == 3:
            a, b, c = (sizes[i] for i in open_)
            move = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        elif len(open_) == 2 and (land or sizes[open_[0]] == sizes[open_[1]]):
            a, b = (sizes[i] for i in open_)
            move = (b, -a) if a or b else (1, -1)
        elif open_ and land:
            move = (1,)
        else:
            break
        up = min((1 - chances[i]) / m if m > 0 else chances[i] / -m for i, m in zip(open_, move) if m)
        down = min(chances[i] / m if m > 0 else (1 - chances[i]) / -m for i, m in zip(open_, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(open_, move):
            chances[i] = min(1.0, max(0.0, chances[i] + step * m))
            if chances[i] < 1e-9 or chances[i] > 1 - 1e-9:
                chances[i] = float(round(chances[i]))
        open_ = [i for i in open_ if 0 < chances[i] < 1]
    for _ in range(REST if land else 0):
        excess = sum(s * c for s, c in zip(sizes, chances)) - wanted
        swap = [i for i in free if chances[i] == (excess > 0)]
        best = min(swap, key=lambda i: abs(sizes[i] - abs(excess)), default=None)
        if best is None or abs(sizes[best] - abs(excess)) >= abs(excess):
            break
        chances[best] = 1 - chances[best]
    return chances


def _settle(level: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # small documents last: what stays open then weighs little
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = random.Random(f"{level} {key[0]} {key[1]}")
        land = bool((rows["blocks"] <= 1).all())
        return rows.assign(chance=flight(rows["size"].tolist(), rows["chance"].tolist(), rng, land))

    return settle


def mix_sources(sized: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, most: float = 2.0) -> DataFrame:
    """How often each document goes into the mix.

    Takes ``doc_id``, ``source`` and ``size`` (words). Returns ``doc_id``,
    ``source``, ``size`` (null: 0), ``source_size``, ``target`` and ``copies``,
    from 0 to ``most`` rounded up. Rows that share source and id are one unit: they
    come back as one row with their sizes added. Documents without words are
    taken like others of their source; a source of no words at all is left out.
    Reruns give the same mix.
    """
    # written once: totals and blocks both need the sizes, and counting words reads every text
    units = sized.groupBy("source", "doc_id").agg(F.sum(F.coalesce("size", F.lit(0))).cast("long").alias("size")).checkpoint()
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(sizes, share, weights, most).checkpoint()
    largest = targets.agg(F.max("units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        units.join(targets, units["source"].eqNullSafe(targets["source"]))
        .select(units["*"], "source_size", "target", F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("chance"), F.ceil(F.col("units") / BLOCK).alias("blocks"))
    )
    done, level = [], 0
    while True:
        block = F.expr(f"pmod(xxhash64(doc_id, {level}), blocks)")
        moved = units.withColumn("block", block).groupBy("source", "block")
        moved = moved.applyInPandas(_settle(level), units.withColumn("block", block).schema).drop("block")
        largest_blocks = -(-largest // BLOCK)
        if largest_blocks <= 1:
            done.append(moved)
            break
        moved = moved.checkpoint()
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(moved.filter(~is_open))
        units = moved.filter(is_open).withColumn("blocks", F.ceil(F.col("blocks") * REST / BLOCK))
        largest, level = largest_blocks * REST, level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    copies = (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    return out.select("doc_id", "source", "size", "source_size", "target", copies)


def word_count(text: str):
    """Words of a text column, where only white space separates; null: 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
