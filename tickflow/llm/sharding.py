"""Placing documents on shards by a weighted hash tree.

Regions hold racks and racks hold shards. A document draws a hash for every
region, divided by the region's weight, and goes to the one with the smallest
draw; then it draws among that region's racks, then among the rack's shards. A
draw depends on the document and the node's name alone, so a change of weights
moves documents only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Documents numbered by one task at a time.
SLOT_BLOCK = 100_000


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> tuple[Shard, ...]:
    """Shards of equal weight, filled rack by rack and region by region."""
    return tuple(Shard(f"region{i // (racks * per_rack)}", f"rack{i // per_rack}", i) for i in range(shards))


def with_new_region(tree: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """The tree with one more shard in a region of its own, which takes documents only into itself."""
    number = max((s.shard for s in tree), default=-1) + 1
    return (*tree, Shard(f"new{number}", f"new{number}", number, weight))


def _draw(key: Column, name: str, weight: float) -> Column:
    # the 53 upper bits of the hash as a number above 0 and below 1
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(2**53)
    return -F.ln(unit) / weight


def _descend(key: Column, groups: dict[str, tuple[Shard, ...]], choose) -> Column:
    """The choice below the node with the smallest draw; equal draws go to the first."""
    if len(groups) == 1:
        return choose(next(iter(groups.values())))
    draws = [_draw(key, name, sum(s.weight for s in below)) for name, below in groups.items()]
    least = F.least(*draws)
    out = None
    for draw, below in zip(draws, groups.values()):
        out = F.when(draw == least, choose(below)) if out is None else out.when(draw == least, choose(below))
    return out


def _grouped(tree: tuple[Shard, ...], name) -> dict[str, tuple[Shard, ...]]:
    out: dict[str, tuple[Shard, ...]] = {}
    for s in tree:
        if s.weight > 0:
            out[name(s)] = (*out.get(name(s), ()), s)
    return out


def shard_of(key: Column, tree: tuple[Shard, ...]) -> Column:
    """The shard of each key; shards of weight 0 get none."""
    if not any(s.weight > 0 for s in tree):
        raise ValueError("a shard tree needs a shard of weight above 0")
    rack = lambda below: _descend(key, _grouped(below, lambda s: f"{s.region}/{s.rack}/{s.shard}"), lambda s: F.lit(s[0].shard))
    region = lambda below: _descend(key, _grouped(below, lambda s: f"{s.region}/{s.rack}"), rack)
    return _descend(key, _grouped(tree, lambda s: s.region), region)


def place(docs: DataFrame, tree: tuple[Shard, ...], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    The key alone decides the shard: rows of one key stay together and a null key
    is a key like any other. Columns of these names are replaced. Slots are counted in blocks of
    about ``SLOT_BLOCK`` rows and each block starts where the one before ends, so
    no task numbers a whole shard.
    """
    placed = docs.drop("shard", "slot", "_block", "_start").withColumn("shard", shard_of(F.col(key), tree))
    blocks = docs.count() // SLOT_BLOCK + 1
    placed = placed.withColumn("_block", F.expr(f"pmod(xxhash64(`{key}`, 'slot'), {64 * blocks})"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").count().select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key))
    numbered = placed.withColumn("slot", within).join(starts, ["shard", "_block"])
    return numbered.select(*[c for c in placed.columns if c != "_block"], (F.col("slot") + F.col("_start") - 1).cast("long").alias("slot"))


def shard_placement(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tree = even_tree(shards)
    facts = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"),
    )
    return place(facts, tree).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
