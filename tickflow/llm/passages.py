"""Removal of passages that already occur earlier in the corpus.

A passage is a run of ``WINDOW`` consecutive words. Hashing the run at every
word of the corpus would move more data than the corpus itself, so only short
runs at cover positions are hashed first: the residues ``COVER`` modulo
``PERIOD`` hold every difference, hence two equal passages, wherever they
stand, have a short run at the same place of both that is hashed in both. Only
around short runs that occur twice are whole passages hashed and compared.

Documents are worked on in blocks of about ``BLOCK_BYTES``. A block tells the
rest of the corpus each hash once, however often it holds it, so a passage in
a third of all documents costs no more than one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.words import PLAIN, Words, split

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words in the short run at a cover position: it fits a passage at each of PERIOD offsets.
ANCHOR = WINDOW - PERIOD + 1
BLOCK_BYTES = 1 << 20
#: Text bytes whose hashes one bucket compares.
BUCKET_BYTES = 1 << 24

_MESSAGE = "bucket long, block long, hashes binary, docs binary"


def _documents(table: pa.Table) -> tuple[pa.Table, np.ndarray, Words]:
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    table = table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    return table, ids, split(table["text"], PLAIN)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = words.runs(ANCHOR)
    covered = np.isin((at - words.first[words.doc[at]]) % PERIOD, COVER)
    return at[covered], hashes[covered]


def _first_seen(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, where each stands first, and which places repeat an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    later = np.zeros(len(hashes), bool)
    later[order[~new]] = True
    return ranked[new], order[new], later


def _messages(block: int, hashes: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    bucket = hashes % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
    parts = np.split(order, cuts[1:]) if len(order) else []
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([int(bucket[p[0]]) for p in parts], pa.int64()),
            pa.array([block] * len(parts), pa.int64()),
            pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
            pa.array([docs[p].tobytes() for p in parts], pa.binary()),
        ],
        names=["bucket", "block", "hashes", "docs"],
    )


def _exchange(messages: DataFrame, earlier: bool) -> DataFrame:
    """What each block's hashes meet elsewhere: any other block, or one with a smaller document."""

    def compare(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        _, inverse = np.unique(np.concatenate(rows), return_inverse=True)
        if earlier:
            docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
            least = np.full(inverse.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, inverse, docs)
            met = docs > least[inverse]
        else:
            met = np.bincount(inverse)[inverse] > 1
        cuts = np.cumsum([len(r) for r in rows])[:-1]
        found = [r[m].tobytes() for r, m in zip(rows, np.split(met, cuts))]
        out = pa.table({"block": table["block"], "met": pa.array(found, pa.binary())})
        return out.filter(pa.array([len(x) > 0 for x in found]))

    return messages.groupBy("bucket").applyInArrow(compare, "block long, met binary")


def _met(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["met"].to_pylist()), np.uint64)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that start earlier in the corpus.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``. Earlier means a smaller ``doc_id``, or an
    earlier start in the same document; a null id comes before all others, and
    rows that share an id follow one another in the order of their texts. Every
    passage is judged on the input, not on what is left of it. Null and empty
    texts have no words; texts of fewer than ``WINDOW`` words keep all.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    dealt = docs.select(F.expr(f"pmod(xxhash64(doc_id), {blocks})").alias("block"), F.col("doc_id").cast("long"), "text")

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes = _anchors(_documents(table)[2])
        hashes = np.unique(hashes)
        return pa.Table.from_batches(_messages(key[0].as_py(), hashes, np.zeros(len(hashes), np.int64), buckets))

    def passages(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        _, ids, words = _documents(table)
        at, hashes = _anchors(words)
        values, places, later = _first_seen(hashes)
        twice = np.isin(hashes, np.concatenate([_met(repeated), hashes[later]]))
        near = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(near, np.maximum(at[twice] - PERIOD + 1, 0), 1)
        np.add.at(near, at[twice] + 1, -1)
        start, whole = words.runs(WINDOW)
        wanted = np.cumsum(near)[start] > 0
        start, whole = start[wanted], whole[wanted]
        values, places, _ = _first_seen(whole)
        return pa.Table.from_batches(_messages(key[0].as_py(), values, ids[words.doc[start[places]]], buckets))

    def kept(table: pa.Table, repeated: pa.Table) -> pa.Table:
        table, _, words = _documents(table)
        start, whole = words.runs(WINDOW)
        gone = start[_first_seen(whole)[2] | np.isin(whole, _met(repeated))]
        edge = np.zeros(len(words.hash) + WINDOW + 1, np.int64)
        np.add.at(edge, gone, 1)
        np.add.at(edge, gone + WINDOW, -1)
        removed = np.cumsum(edge)[: len(words.hash)] > 0
        texts, counts = [], []
        for a, b in zip(words.first, words.first[1:]):
            stay = a + np.flatnonzero(~removed[a:b])
            texts.append(b" ".join([words.data[i:j] for i, j in zip(words.start[stay].tolist(), words.end[stay].tolist())]))
            counts.append(b - a - len(stay))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": np.diff(words.first),
                "n_removed": np.array(counts, np.int64),
            }
        )

    by_block = dealt.groupBy("block")
    shared = _exchange(by_block.applyInArrow(anchors, _MESSAGE), earlier=False)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(passages, _MESSAGE)
    copies = _exchange(windows, earlier=True)
    return by_block.cogroup(copies.groupBy("block")).applyInArrow(
        kept, "doc_id long, text string, n_words long, n_removed long"
    )


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
