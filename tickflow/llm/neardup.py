"""Near-duplicate documents: classes of texts that share most of their shingles.

A text is the set of its runs of five words, each weighing as much as it has places
in the text. The similarity of two texts is the sum of the smaller weights over that of the
larger ones. Equal texts fold into one representative first. DartMinHash signatures, cut into bands, bring similar
representatives into common buckets; there every text is compared with the
bucket's smallest id rather than with all others. Whatever such comparisons leave
in one class needs no more of them; only texts that a bucket holds outside its
main class are compared with the rest of it, in place. So every pair that shares a
bucket is either linked through others or compared itself, without listing all
pairs of a large group. Every link rests on the exact similarity of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.darts import signatures, strips
from tickflow.llm.words import FOLDED, mix, slices, split

SHINGLE = 5
SIMILARITY = 0.8
#: With 28 bands of 7, a pair of similarity 0.8 misses all common buckets once in 700 times.
BANDS, ROWS = 28, 7
#: Texts of one family that a task compares with as many others.
FAMILY = 2000
#: Parts into which the rows of one text are dealt, so that a very common text keeps no task busy.
PARTS = 256


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as (text, hash, number of places) in ascending order.

    A text of one to four words is a single shingle; one without words has none.
    """
    words = split(texts, FOLDED)
    docs, hashes = [], []
    count = np.diff(words.first)
    for size in {*count[count < SHINGLE].tolist(), SHINGLE} - {0}:
        at, runs = words.runs(size)
        doc = words.doc[at]
        right = count[doc] >= SHINGLE if size == SHINGLE else count[doc] == size
        docs.append(doc[right])
        hashes.append(runs[right])
    doc, hashed = np.concatenate(docs), np.concatenate(hashes)
    order = np.lexsort((hashed, doc))
    doc, hashed = doc[order], hashed[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashed[1:] != hashed[:-1])
    first = np.flatnonzero(new)
    return doc[first], hashed[first], np.diff(first, append=len(doc))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            n = part.num_rows
            doc, hashed, places = shingles(part.column("text"))
            marks = signatures(doc, hashed, places, n, BANDS * ROWS)
            bands = np.zeros((n, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + marks[:, row::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            # the shingles' sums tell texts of equal shingles; two of 64 bits make a chance match as good as impossible
            same = np.zeros((n, 2), np.uint64)
            np.add.at(same[:, 0], doc, hashed * places.astype(np.uint64))
            np.add.at(same[:, 1], doc, mix(hashed) * places.astype(np.uint64))
            some = np.bincount(doc, minlength=n) > 0
            sketch = np.ascontiguousarray((marks & np.uint64(0xFF)).astype(np.uint8))
            out = {
                "doc_id": part.column("doc_id"),
                "same": pa.array([x.tobytes() for x in same], pa.binary(), mask=~some),
                "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()), mask=~some),
                "sketch": pa.array([x.tobytes() for x in sketch], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(out)


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops pairs whose signatures put them five standard errors below the threshold."""
    size = BANDS * ROWS
    least = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / size) ** 0.5
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, size) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(1) >= least))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            doc, hashed, _ = strips(*shingles(part.column("text")))
            cuts = np.searchsorted(doc, np.arange(part.num_rows + 1))
            sets = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashed.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "held"])


def _with_both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole texts reach the similarity."""
    likely = _with_both(pairs, sketches, "sketch").mapInArrow(_agree, "a long, b long").checkpoint()
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(needed, "doc_id").mapInArrow(_sets, "doc_id long, held array<long>")
    both = F.size(F.array_intersect("held_a", "held_b"))
    similarity = both / (F.size("held_a") + F.size("held_b") - both)
    return _with_both(likely, sets, "held").filter(similarity >= SIMILARITY).select("a", "b")


def _links_across(hosts: pa.Table, visitors: pa.Table) -> pa.Table:
    """One link from each visitor to each other class of hosts that has a similar text."""
    found: list[tuple[int, int]] = []
    if hosts.num_rows and visitors.num_rows:
        held = hosts["held"].combine_chunks()
        sizes = np.diff(held.offsets.to_numpy())
        shingle = held.flatten().to_numpy()
        order = np.argsort(shingle, kind="stable")
        shingle, owner = shingle[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        ids, classes = hosts["doc_id"].to_numpy(), hosts["class_id"].to_numpy()
        for own, own_class, mine in zip(visitors["doc_id"].to_pylist(), visitors["class_id"].to_pylist(), visitors["held"]):
            mine = mine.values.to_numpy()
            first, last = np.searchsorted(shingle, mine), np.searchsorted(shingle, mine, "right")
            count = last - first
            places = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            both = np.bincount(owner[places], minlength=len(sizes))
            alike = np.flatnonzero((both >= SIMILARITY * (len(mine) + sizes - both)) & (classes != own_class))
            _, one = np.unique(classes[alike], return_index=True)
            found += [(own, other) for other in ids[alike[one]].tolist()]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def linked_across(families: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between texts of different classes that share a bucket.

    ``families`` has ``main``, a class, with the texts (``doc_id``, ``class_id``) of all
    buckets that it leads. Those of other classes visit the whole family. Most find no partner, so
    they are compared in place: a task takes ``FAMILY`` texts and as many visitors,
    and only links leave it.
    """
    visiting = F.col("class_id") != F.col("main")
    counts = families.groupBy("main").agg(F.count("*").alias("hosts"), F.count(F.when(visiting, 1)).alias("visitors")).filter("visitors > 0")
    families = families.join(counts, "main").checkpoint()
    sets = docs.join(families.select("doc_id").distinct(), "doc_id").mapInArrow(_sets, "doc_id long, held array<long>")
    families = families.join(sets, "doc_id")
    spot = lambda salt, column: f"pmod(xxhash64(doc_id, '{salt}'), {column} div {FAMILY} + 1)"
    every = lambda column: F.explode(F.expr(f"sequence(0L, {column} div {FAMILY})"))
    columns = [F.col(c).alias(c) for c in ("main", "doc_id", "class_id", "held")]
    hosts = families.select(*columns, F.expr(spot("host", "hosts")).alias("part"), every("visitors").alias("party"))
    visitors = families.filter(visiting).select(*columns, F.expr(spot("visitor", "visitors")).alias("party"), every("hosts").alias("part"))
    key = ("main", "part", "party")
    return hosts.groupBy(*key).cogroup(visitors.groupBy(*key)).applyInArrow(_links_across, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``doc_id``, ``class_id``.

    Every step takes the smallest class among an id's neighbours, then the class of
    that class, so chains shorten by half or more each time. Each step is written
    to the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    classes = both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("class_id")).checkpoint()
    while True:
        near = both.join(classes, both["b"] == classes["doc_id"]).groupBy("a").agg(F.min("class_id").alias("near"))
        moved = classes.join(near, classes["doc_id"] == near["a"]).select("doc_id", "class_id", F.least("class_id", "near").alias("next"))
        above = classes.select(F.col("doc_id").alias("next"), F.col("class_id").alias("above"))
        moved = moved.join(above, "next").select("doc_id", F.least("next", "above").alias("new"), "class_id").checkpoint()
        changed = moved.filter("new != class_id").limit(1).count()
        classes = moved.select("doc_id", F.col("new").alias("class_id"))
        if not changed:
            return classes


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the document's near-duplicates.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Case and
    punctuation do not count. A text without words (null, empty, signs only) has no duplicates
    and is a class of its own, as is a row without an id, whose class is null. Rows
    that share an id are one document: it comes back once, in the smallest class
    of its texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = docs.mapInArrow(_signed, "doc_id long, same binary, bands array<long>, sketch binary").checkpoint()
    full = signed.filter("same is not null and doc_id is not null")
    part = F.expr(f"pmod(xxhash64(doc_id), {PARTS})").alias("part")
    parts = full.groupBy("same", part).agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).checkpoint()
    copies = parts.groupBy("same").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    firsts = copies.select(F.col("first").alias("doc_id")).distinct()
    chosen = full.join(firsts, "doc_id").dropDuplicates(["doc_id", "same"])
    entries = chosen.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).filter("lead < last")
    entries = entries.join(buckets.select("band", "lead"), "band").checkpoint()
    sketches = chosen.select("doc_id", "sketch").dropDuplicates(["doc_id"])

    stars = entries.filter("lead != doc_id").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = linked(stars, sketches, docs).checkpoint()
    classes = components(links)

    # texts outside the class of their bucket's lead may still be like another text of the bucket
    own = entries.join(classes, "doc_id", "left").select("lead", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    main = classes.select(F.col("doc_id").alias("lead"), F.col("class_id").alias("main"))
    own = own.join(main, "lead", "left").select(F.coalesce("main", "lead").alias("main"), "doc_id", "class_id").distinct().checkpoint()
    late = linked_across(own, docs).checkpoint()
    if not late.isEmpty():
        classes = components(links.union(late))
    # every row of a repeated text takes the class of the text's smallest id, which reaches it by way of its part
    repeated = copies.filter("rows > 1").join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
    repeated = repeated.select("same", F.coalesce("class_id", "first").alias("class_id"))
    dealt = parts.select("same", "part").join(repeated, "same")
    tied = full.select("doc_id", "same", part).join(dealt, ["same", "part"])
    tied = tied.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    known = classes.unionByName(tied).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = signed.filter("doc_id is not null").select("doc_id").distinct()
    out = ids.join(known, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return out.union(signed.filter("doc_id is null").select("doc_id", F.lit(None).cast("long")))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
