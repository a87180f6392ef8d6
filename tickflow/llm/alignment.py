"""How the tokens of two vocabularies line up over the same texts.

Every text is encoded by a byte-level and by a piece tokeniser. Where tokens of both end at
the same byte, the text is cut into groups; two tokens whose bytes overlap are linked. A link
is common or rare by the number of documents in the corpus that hold its pair of ids.

Equal texts meet in a shuffle by their whole text, and each distinct one is encoded once and
counts as often as it occurs. Texts are handled in blocks of a few megabytes. A block keeps
its links as positions in the list of its distinct pairs, so only that list is shuffled to
look up the corpus-wide counts, however often a pair occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tokens import BYTE_LEVEL, PIECES, Encoder, byte_level, sentence_pieces, tokenizer_file
from tickflow.llm.words import slices

#: Bytes of text in a block.
BLOCK_BYTES = 1 << 21
#: A pair is the byte-level id above these bits and the piece id below.
_SECOND = 32
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _lossless(texts: list[bytes], encoder: Encoder, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which texts the bytes of their tokens give back."""
    tokens = list(map(encoder.held.__getitem__, ids.tolist()))
    ends = np.cumsum(counts).tolist()
    return np.array([b"".join(tokens[a:b]) == text for text, a, b in zip(texts, [0, *ends], ends)], bool)


def _written(first: np.ndarray, second: np.ndarray, first_cut: np.ndarray, second_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids as text ``a1,a2|b1;a3|b2``, and where each one of ``first`` would start there.

    The cuts mark the last token of every group on either side.
    """
    first_ends, second_ends = np.flatnonzero(first_cut) + 1, np.flatnonzero(second_cut) + 1
    first_at = np.arange(len(first)) + np.append(0, second_ends)[np.cumsum(first_cut) - first_cut]
    second_at = np.arange(len(second)) + first_ends[np.cumsum(second_cut) - second_cut]
    ids, mark = np.empty(len(first) + len(second), np.int64), np.full(len(first) + len(second), ord(","), np.uint8)
    ids[first_at], ids[second_at] = first, second
    mark[first_at[first_cut]], mark[second_at[second_cut]] = ord("|"), ord(";")
    digits = len(str(ids.max()))
    size = 1 + sum((ids >= 10**d).astype(np.int64) for d in range(1, digits))
    text = np.empty((len(ids), digits + 1), np.uint8)
    rest = ids * 10 ** (digits - size)
    for d in range(digits):
        text[:, d] = rest // 10 ** (digits - 1 - d) % 10 + ord("0")
    text[np.arange(len(ids)), size] = mark
    starts = np.append(0, np.cumsum(size + 1))
    return text[np.arange(digits + 1) <= size[:, None]], starts[np.append(first_at, len(ids))]


def align(texts: list[str], copies: np.ndarray, one: Encoder, other: Encoder) -> dict[str, np.ndarray | list]:
    """Measures of each text, the distinct pairs of all, and which of them each text holds how often."""
    n = len(texts)
    (a, in_a), (b, in_b) = one.encode([f" {t}" for t in texts]), other.encode(texts)
    raw = [f" {t}".encode() for t in texts]
    whole = _lossless(raw, one, a, in_a) & _lossless(raw, other, b, in_b) & np.array([bool(t) for t in texts], bool)
    a, b = a[np.repeat(whole, in_a)], b[np.repeat(whole, in_b)]
    in_a, in_b = in_a * whole, in_b * whole
    out = {"n_a": in_a, "n_b": in_b, "groups_sha256": [""] * n}
    if not len(a):
        none = np.zeros(0, np.int64)
        return out | {"n_groups": in_a, "n_links": in_a, "pairs": none, "weights": none, "held": in_a, "links": np.zeros((0, 2), np.int64)}
    size_a, size_b = (np.fromiter(map(len, e.held), np.int64, len(e.held)) for e in (one, other))
    end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    is_a, is_b = np.zeros(end_a[-1] + 1, bool), np.zeros(end_a[-1] + 1, bool)
    is_a[end_a] = is_b[end_b] = True
    # every stretch between two ends of either side lies in one token of each
    ends = np.flatnonzero(is_a | is_b)
    from_a, from_b = np.cumsum(is_a[ends]) - is_a[ends], np.cumsum(is_b[ends]) - is_b[ends]
    doc = np.repeat(np.arange(n), in_a)
    link_doc = doc[from_a]
    out |= {"n_groups": np.bincount(doc[is_b[end_a]], minlength=n), "n_links": np.bincount(link_doc, minlength=n)}

    written, starts = _written(a, b, is_b[end_a], is_a[end_b])
    starts, written = starts[np.append(0, np.cumsum(in_a))], written.tobytes()
    for i in np.flatnonzero(whole).tolist():
        out["groups_sha256"][i] = hashlib.sha256(written[starts[i] : starts[i + 1] - 1]).hexdigest()

    pairs, number = np.unique(a[from_a] << _SECOND | b[from_b], return_inverse=True)
    held, times = np.unique(link_doc * len(pairs) + number, return_counts=True)
    doc, number = np.divmod(held, len(pairs))
    weights = np.bincount(number, copies[doc], len(pairs)).astype(np.int64)
    return out | {"pairs": pairs, "weights": weights, "held": np.bincount(doc, minlength=n), "links": np.stack([number, times], 1)}


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate(values)))


def _blocks(definition: bytes, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_level(definition, plain=True), sentence_pieces(model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, size=BLOCK_BYTES):
                found = align(part.column("text").to_pylist(), part.column("copies").to_numpy(), one, other)
                texts = pa.StructArray.from_arrays(
                    [part.column("same"), *(pa.array(found[c]) for c in (*MEASURES[:4], "groups_sha256", "held"))],
                    ["same", *MEASURES[:4], "groups_sha256", "held"],
                )
                links = pa.compress(found["links"].astype("<u4").T.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number]),
                    "texts": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts),
                    "links": pa.array([links], pa.binary()),
                    "pairs": _lists([found["pairs"]]),
                    "weights": _lists([found["weights"]]),
                })
                number += 1

    return blocks


_TEXTS = f"array<struct<same: binary, {', '.join(f'{c}: long' for c in MEASURES[:4])}, groups_sha256: string, held: long>>"
_MEASURED = f"same binary, {', '.join(f'{c} long' for c in MEASURES)}, groups_sha256 string"


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the corpus-wide counts over the links of every text of a block."""
    for batch in batches:
        for texts, links, found in zip(batch.column("texts"), batch.column("links"), batch.column("found")):
            texts, found = texts.values, found.values
            held = texts.field("held").to_numpy()
            number, times = np.frombuffer(pa.decompress(links.as_py(), int(held.sum()) * 8, "zstd"), "<u4").reshape(2, -1).astype(np.int64)
            at, count, best = (found.field(c).to_numpy(zero_copy_only=False) for c in ("at", "count", "best"))
            known = np.zeros((2, len(at)), np.int64)
            known[:, at] = count, best
            sums = np.append(np.zeros((2, 1), np.int64), np.cumsum(known[:, number] * times, axis=1), axis=1)
            ends = np.append(0, np.cumsum(held))
            count_sum, n_best = np.diff(sums[:, ends], axis=1)
            yield pa.RecordBatch.from_arrays(
                [texts.field("same"), *(texts.field(c) for c in MEASURES[:4]), pa.array(n_best), pa.array(count_sum), texts.field("groups_sha256")],
                ["same", *MEASURES, "groups_sha256"],
            )


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, with its documents."""
    for batch in batches:
        if batch.num_rows:
            yield from pa.table(batch).group_by("same").aggregate([("doc_id", "list")]).rename_columns(["same", "doc_ids"]).to_batches()


def align_tokens(docs: DataFrame, definition: bytes, model: bytes) -> DataFrame:
    """Per document, how its tokens in both vocabularies line up.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns ``doc_id``, the
    number of tokens of the byte-level tokeniser ``definition`` (``n_a``) and of the piece
    ``model`` (``n_b``), ``n_groups`` and ``n_links``; ``n_best``, the links that no other pair
    of their byte-level id beats in documents; ``count_sum``, the documents of all links' pairs
    added up; and the digest of the groups' ids. A space goes before every text. A text that
    is null or empty, or that its tokens do not give back, has none: zeros and ''. Rows alike in
    id or text are documents of their own.
    """
    same = F.unhex(F.sha2("text", 256)).alias("same")
    filled = docs.select(F.col("doc_id").cast("long"), "text").filter("text != ''")
    distinct = filled.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", same)
    blocks = distinct.mapInArrow(_blocks(definition, model), f"block long, texts {_TEXTS}, links binary, pairs array<long>, weights array<long>").checkpoint()
    partial = blocks.select(F.explode(F.arrays_zip("pairs", "weights")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    counts = partial.agg(F.sum("p.weights").alias("count")).withColumn("first", F.shiftright("pair", _SECOND)).checkpoint()
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    wanted = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    found = wanted.groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("found"))
    # a block without tokens has no pairs to find
    blocks = blocks.select("block", "texts", "links").join(found, "block", "left")
    blocks = blocks.withColumn("found", F.coalesce("found", F.array().cast("array<struct<at: int, count: long, best: boolean>>")))
    measured = blocks.select("texts", "links", "found").mapInArrow(_measured, _MEASURED)

    ids = filled.select("doc_id", same).mapInArrow(_folded, "same binary, doc_ids array<long>")
    out = ids.join(measured, "same").select(F.explode("doc_ids").alias("doc_id"), *MEASURES, "groups_sha256")
    bare = docs.filter("text is null or text = ''").select(F.col("doc_id").cast("long"), *[F.lit(0).cast("long").alias(c) for c in MEASURES], F.lit("").alias("groups_sha256"))
    return out.unionByName(bare)


def token_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    files = (tokenizer_file(name, tokenizers) for name in (BYTE_LEVEL, PIECES))
    return align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), *files)
