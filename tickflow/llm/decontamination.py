"""Finding benchmark items inside documents.

An item and every place of a document are compared by windows as long as the
item, or nearly so: ``WHOLE`` lists the lengths, and an item takes the largest
within it. A window's SimHash holds, for each of 64 bits, the majority of that bit over the
hashes of its words, so a changed word moves only some bits. Fingerprints that
differ in at most ``RADIUS`` bits have one of four blocks with at most one changed
bit; an item is therefore listed under its blocks and all their neighbours by one
bit, and equal blocks bring together every such pair.

Short windows at every place of the item (``PARTS``) are a second way to the same
places: however much an edit moves the long fingerprint, it leaves one of them as it was.
Each candidate is then laid over the whole item and compared exactly, shingle by shingle.

Everything is column arithmetic. All 64 bits are counted at once: two counts and
one more word add up to the next count, bit by bit, as in a hardware adder. The counts of
short windows are steps towards those of long ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of windows that stand for a whole item. All lengths are 2**n - 1 words: then a bit has
#: the majority when the top bit of its count is set. Longer items have several such windows side by side.
WHOLE = (31, 15)
#: Bits in which the fingerprint of such a window may differ: a changed word moves 5 of 64 in 31 words, 7 in 15.
RADIUS = 7
#: Lengths of the short windows, each with the least words of an item that it serves, and their radius.
PARTS = {15: 31, 7: 7, 3: 3}
PART_RADIUS = 3
BLOCKS, BLOCK_BITS = 4, 16
SHINGLE = 5
SIMILARITY = 0.8
#: Benchmark fingerprints up to which they are sent to every executor; beyond, both sides are shuffled.
BROADCAST_ROWS = 200_000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _fingerprints(hashed: DataFrame, windows: list[int]) -> DataFrame:
    """One row per place of ``hashes``: ``at`` and, for each window that starts there, ``mark<length>``.

    Words missing at the end of a text count as zeros. Other columns stay.
    """
    least, most = min(windows), max(windows)
    others = [c for c in hashed.columns if c != "hashes"]
    starts = F.when(F.size("hashes") >= least, F.sequence(F.lit(0), F.size("hashes") - least))
    rows = hashed.select(*others, "hashes", F.explode(starts).alias("at"))
    # never null here, and saying so spares a filter that would compute all of it twice
    word = lambda i: F.coalesce(F.get("hashes", F.col("at") + i), F.lit(0).cast("long"))
    rows = rows.select(*others, "at", *[word(i).alias(f"count1_{i}_0") for i in range(most)])
    groups = {most: [0]}
    while (size := min(groups)) > 1:
        groups[size // 2] = [start for first in groups[size] for start in (first, first + size // 2)]
    for size in sorted(groups)[1:]:
        half = size // 2
        carry = {first: f"count1_{first + size - 1}_0" for first in groups[size]}
        for bit in range(half.bit_length()):
            step = {}
            for first in groups[size]:
                a, b, c = F.col(f"count{half}_{first}_{bit}"), F.col(f"count{half}_{first + half}_{bit}"), F.col(carry[first])
                step[f"count{size}_{first}_{bit}"] = a.bitwiseXOR(b).bitwiseXOR(c)
                carry[first] = f"carry{size}_{first}_{bit}" if bit + 1 < half.bit_length() else f"count{size}_{first}_{bit + 1}"
                step[carry[first]] = a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b)))
            rows = rows.withColumns(step)
    return rows.select(*others, "at", *[F.col(f"count{w}_0_{w.bit_length() - 1}").alias(f"mark{w}") for w in windows])


def _blocks(window: int) -> list[Column]:
    """The blocks of a window's fingerprint, each with its number and the window's length in the upper bits."""
    cut = lambda i: F.shiftrightunsigned(f"mark{window}", i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return [cut(i).bitwiseOR(F.lit((window * BLOCKS + i) << BLOCK_BITS)) for i in range(BLOCKS)]


def _sought(items: DataFrame, windows: list[int]) -> DataFrame:
    """The fingerprints of the items (``number``, ``item``), once for each block under which they are looked up."""
    hashed = items.select("number", F.size("item").alias("size"), F.transform("item", lambda w: F.xxhash64(w)).alias("hashes"))
    marks = _fingerprints(hashed, windows).checkpoint()
    flips = F.array(*[F.lit(f).cast("long") for f in (0, *(1 << i for i in range(BLOCK_BITS)))])
    whole = F.coalesce(*[F.when(F.col("size") >= w, w) for w in WHOLE])
    part = F.coalesce(*[F.when(F.col("size") >= least, w) for w, least in PARTS.items()])
    out = []
    for w in windows:
        last = F.col("size") - w
        columns = lambda radius, blocks: ["number", "size", F.col("at").alias("offset"), F.lit(w).alias("window"), F.lit(radius).alias("radius"), F.col(f"mark{w}").alias("sought"), F.explode(blocks).alias("block")]
        out.append(marks.filter((part == w) & (F.col("at") <= last)).select(columns(PART_RADIUS, F.array(*_blocks(w)))))
        if w in WHOLE:
            near = F.flatten(F.transform(F.array(*_blocks(w)), lambda b: F.transform(flips, lambda f: b.bitwiseXOR(f))))
            side_by_side = (F.col("at") % w == 0) & (F.col("at") <= last) | (F.col("at") == last)
            out.append(marks.filter((whole == w) & side_by_side).select(columns(RADIUS, near)))
    return reduce(DataFrame.union, out).checkpoint()


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Places (``id``, ``number`` and ``size`` of the item, ``start``) with a window like one of the item's, some repeatedly."""
    sizes = items.select(F.size("item").alias("size")).distinct()
    used = sizes.agg(*[F.max(F.col("size") >= w).alias(f"_{w}") for w in WHOLE], *[F.max((F.col("size") >= least) & (F.col("size") < above)).alias(f"part_{w}") for (w, least), above in zip(PARTS.items(), (2**31 - 1, *PARTS.values()))]).first().asDict()
    windows = sorted({int(name.split("_")[1]) for name, some in used.items() if some})
    if not windows:
        return texts.select("id", F.lit(0).cast("long").alias("number"), F.lit(0).alias("start"), F.lit(0).alias("size")).limit(0)
    sought = _sought(items, windows)
    if sought.count() <= BROADCAST_ROWS:
        sought = F.broadcast(sought)
    marks = _fingerprints(texts, windows)
    marks = marks.withColumn("block", F.explode(F.array(*[b for w in windows for b in _blocks(w)])))
    mark = F.coalesce(*[F.when(F.col("window") == w, F.col(f"mark{w}")) for w in windows])
    near = marks.join(sought, "block").filter(F.bit_count(mark.bitwiseXOR(F.col("sought"))) <= F.col("radius"))
    return near.select("id", "number", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size")


def _shingles(words: Column) -> Column:
    """Runs of five words; of fewer words, all of them as one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingles: Column) -> Column:
    """Letters count, so that a shingle of long words weighs more than one of short words."""
    return F.aggregate(shingles, F.lit(0), lambda total, x: total + F.length(x))


def _short_leaks(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """The first place of each item of ``size`` words, which are too few for a window, found by equality."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    runs = texts.select("id", F.posexplode(F.transform(starts, lambda i: F.array_join(F.slice("words", i + 1, size), " "))).alias("start", "run"))
    wanted = items.filter(F.size("item") == size).select("item_id", F.array_join("item", " ").alias("run"))
    firsts = runs.join(wanted, "run").groupBy("id", "item_id").agg(F.min("start").cast("long").alias("start"))
    return firsts.select(F.col("id").alias("doc_id"), "item_id", F.lit(1.0).alias("similarity"), "start")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted, of the five-word
    shingles) and ``start``, the place in words from 0: one row for each document
    and item, its most similar place, the first among equals. Case and punctuation do not count. Items of one or
    two words are found where they stand unchanged; ``least_words`` leaves short items out. Null and empty
    texts hold nothing; rows that share an id, or have none, are reported under that id once.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    items = benchmark.select("item_id", _words("text").alias("item")).filter(F.size("item") >= max(least_words, 1)).distinct()
    items = items.withColumn("number", F.xxhash64("item_id", "item")).checkpoint()
    texts = docs.filter("text is not null").select("id", F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    # a text is split once for all its places, and only their own words travel on
    places = _candidates(texts, items).groupBy("id").agg(F.collect_set(F.struct("number", "start", "size")).alias("places"))
    places = places.withColumnRenamed("id", "doc_id")
    pairs = docs.join(places, F.col("id").eqNullSafe(F.col("doc_id"))).select("doc_id", _words("text").alias("words"), "places")
    pairs = pairs.select("doc_id", "words", F.explode("places").alias("place"))
    pairs = pairs.select("doc_id", "place.number", "place.start", F.slice("words", F.col("place.start") + 1, F.col("place.size")).alias("here"))
    pairs = pairs.join(items.select("number", "item_id", _shingles(F.col("item")).alias("there")), "number")
    pairs = pairs.select("doc_id", "item_id", "start", _shingles(F.col("here")).alias("here"), "there")
    similarity = _weight(F.array_intersect("here", "there")) / _weight(F.array_union("here", "there"))
    best = F.max(F.struct(similarity.alias("similarity"), (-F.col("start")).alias("back"))).alias("best")
    leaks = pairs.groupBy("doc_id", "item_id").agg(best).filter(F.col("best.similarity") >= SIMILARITY)
    leaks = leaks.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).cast("long").alias("start"))
    for (size,) in items.filter(F.size("item") < min(PARTS)).select(F.size("item")).distinct().collect():
        leaks = leaks.union(_short_leaks(docs.select("id", _words("text").alias("words")), items, size))
    return leaks


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
