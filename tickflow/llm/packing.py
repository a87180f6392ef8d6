"""Packing documents into as few training sequences of a fixed length as possible.

Which documents share a sequence depends on their lengths alone. So the plan is made from
the number of pieces of every length, a table of at most ``size`` rows however large the
corpus: each pattern of the plan lists lengths and says how many sequences are filled that
way. The pieces of a length are numbered across all tasks, and its number tells each piece
which sequence takes it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tokens import BYTE_LEVEL, byte_level, tokenizer_file
from tickflow.llm.words import slices

SIZE = 2048
END = 0
#: Bits of a piece's number among those of its length.
_NUMBER = 48


class _Supply:
    """How many pieces of each length are left, with an index of the sums that two of them make."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        there = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(there, there)[: len(counts)]

    def take(self, length: int, times: int) -> None:
        self.left[length] -= times
        if times and not self.left[length]:
            self.pairs[length:] -= 2 * (self.left[: len(self.pairs) - length] > 0)
            if 2 * length < len(self.pairs):
                self.pairs[2 * length] -= 1  # with itself

    def two(self, total: int) -> list[int]:
        """Two lengths left that make ``total``, the larger as large as possible."""
        large = np.arange(total - 1, (total - 1) // 2, -1)
        fits = large[(self.left[large] > 0) & (self.left[total - large] > (large == total - large))]
        return [int(fits[0]), total - int(fits[0])] if len(fits) else []

    def exact(self, gap: int) -> list[int]:
        """One, two or three lengths left that fill ``gap`` exactly, if any do."""
        if self.left[gap] > 0:
            return [gap]
        if self.pairs[gap] and (found := self.two(gap)):
            return found
        third = np.arange(gap - 2, 0, -1)
        for length in third[(self.left[third] > 0) & (self.pairs[gap - third] > 0)].tolist():
            self.left[length] -= 1
            found = self.two(gap - length)
            self.left[length] += 1
            if found:
                return [length, *found]
        return []


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns as (pieces per length, number of sequences), for ``counts`` pieces of each length.

    The last length is that of a whole sequence. A sequence begins with the longest piece
    left. A combination of up to three lengths that fills its gap exactly ends it; where there is none,
    the longest piece that fits goes in first. Each pattern is used as often as the pieces last.
    """
    supply, size, plan = _Supply(counts), len(counts) - 1, []
    for longest in range(size, 0, -1):
        while supply.left[longest] > 0:
            held, gap = [longest], size - longest
            supply.take(longest, 1)
            while gap:
                rest = supply.exact(gap)
                if not rest:
                    fits = np.flatnonzero(supply.left[1 : gap + 1] > 0)
                    if not len(fits):
                        break
                    rest = [int(fits[-1]) + 1]
                for length in rest:
                    supply.take(length, 1)
                held += rest
                gap -= sum(rest)
            pattern = Counter(held)
            more = min(int(supply.left[length]) // n for length, n in pattern.items())
            for length, n in pattern.items():
                supply.take(length, n * more)
            plan.append((dict(pattern), 1 + more))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """The plan by length: (length and first number, number of sequences, first sequence, first offset), sorted."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, n in pattern.items():
            rows.append(((length << _NUMBER) + used[length], times, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _cut(definition: bytes, size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_level(definition, plain=False), TaskContext.get().partitionId()
        met = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                doc = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (counts - (pieces - 1) * size)[doc]
                start = np.where(number > 0, first + (number - 1) * size, 0)
                length = np.where(number > 0, size, first)
                at = (np.cumsum(counts) - counts)[doc] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                # the piece's number among those of its length in this task
                order = np.argsort(length, kind="stable")
                run = length[order]
                nth = np.empty(len(run), np.int64)
                nth[order] = np.arange(len(run)) - np.searchsorted(run, run) + met[run]
                met += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(number, pa.int32()),
                    "start": start,
                    "length": length,
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "task": np.full(len(doc), task),
                    "nth": nth,
                })

    return cut


def pack(docs: DataFrame, definition: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """The sequence and offset of every piece of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. A document is its ids by
    the byte-level tokeniser ``definition`` and then ``end``, so a text that is null or empty
    has one id. One that is longer than ``size`` is cut into pieces of that size, the first of
    which may be shorter. Rows alike in id or text are documents of their own. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    found = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # numbers rest on the order of rows in a task, which another run could change
    pieces = texts.mapInArrow(_cut(definition, size, end), found).checkpoint()
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            key = (length << _NUMBER) + number
            first, times, sequence, offset = places[np.searchsorted(places[:, 0], key, "right") - 1].T
            turn, lap = (key - first) % times, (key - first) // times
            kept = batch.drop_columns(["number"])
            yield kept.append_column("sequence_id", pa.array(sequence + turn)).append_column("offset", pa.array(offset + lap * length))

    numbered = pieces.join(tasks.drop("held"), ["length", "task"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(seat, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file(BYTE_LEVEL, tokenizers))
