"""A quality classifier: regularised quadratic discriminant analysis.

Each text becomes a few numbers that do not depend on its language or topic:
the shares of kinds of characters, word length and repetition. Each class is a
normal distribution of these; its covariance is shrunk towards a diagonal, so
that few labelled rows suffice. The score is the logistic of the difference of
the two log densities, from Mahalanobis distances by Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.samples import hashed_sample, id_remainder
from tickflow.llm.words import PLAIN, slices, split

#: Labelled documents that the classes are fitted on, at most.
SAMPLE = 20_000

#: Kinds of bytes whose shares are measured; all others count as letters.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'-?()\"", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
_KIND = bytes(next((i for i, k in enumerate(_KINDS, 1) if b in k), 0) for b in range(256))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts have zeros."""
    words = split(texts, PLAIN)
    n = len(texts)
    sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts], np.int64)
    kinds = np.frombuffer(words.data.translate(_KIND), np.uint8)
    width = len(_KINDS) + 1
    counts = np.bincount(np.repeat(np.arange(n) * width, sizes) + kinds, minlength=n * width).reshape(n, width)
    count = np.diff(words.first)
    # distinct words and word pairs show how much a text repeats itself
    repeats = []
    for run in (1, 4):
        at, hashes = words.runs(run)
        doc = words.doc[at]
        order = np.lexsort((hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        repeats.append(1 - np.bincount(doc[order], new, n) / np.maximum(np.bincount(doc, minlength=n), 1))
    ends = np.frombuffer(words.data, np.uint8)[words.end - 1] if len(words.end) else np.empty(0, np.uint8)
    marked = np.bincount(words.doc, np.isin(ends, list(_KINDS[-1] + b"!|")), n) / np.maximum(count, 1)
    shares = counts[:, 1:] / np.maximum(sizes, 1)[:, None]
    rest = [np.log1p(sizes) / 10, np.log1p(sizes / np.maximum(count, 1)), *repeats, marked]
    out = np.column_stack([np.sqrt(shares), *rest])
    out[count == 0] = 0
    return out


@dataclass
class Discriminant:
    """Two normal distributions, each with the inverse Cholesky factor of its covariance."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if not self.means:
            return np.full(len(rows), 0.5)
        logs = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrink: float = 0.1, floor: float = 1e-3) -> Discriminant:
    """Fits both classes; without rows of either class every score is 0.5.

    ``shrink`` is the part of each covariance that is replaced by the diagonal of
    the pooled one; ``floor`` keeps constant statistics from dividing by zero.
    """
    if len(np.unique(labels)) < 2:
        return Discriminant([], [], [])
    spread = np.diag(rows.var(0) + floor**2)
    out = Discriminant([], [], [])
    for label in (0, 1):
        own = rows[labels == label]
        centred = own - own.mean(0)
        covariance = (1 - shrink) * centred.T @ centred / len(own) + shrink * spread
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        out.means.append(own.mean(0))
        out.factors.append(factor)
        out.offsets.append(float(np.log(np.diag(factor)).sum() + np.log(len(own) / len(rows))))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Discriminant:
    """Fits on at most ``size`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1, others ignored)."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = F.broadcast(hashed_sample(known, "doc_id", size))  # at most `size` rows

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))], names=["quality", "x"])

    pairs = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("int"), "text")
    rows = pairs.mapInArrow(measure, "quality int, x array<double>").toArrow()
    if not rows.num_rows:
        return Discriminant([], [], [])
    return fit_discriminant(np.array(rows["x"].to_pylist()), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that the whole text is good.

    Null and empty texts are scored like a text whose statistics are all zero. A
    column named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.score(text_statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*names, "quality_score"])

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(0.5)).schema)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = id_remainder("doc_id", 3) == 1
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    scored = score_quality(docs, fit_quality(docs, labels))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
