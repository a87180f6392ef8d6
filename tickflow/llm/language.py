"""Language identification with a string kernel.

Two texts are alike when they share n-grams: the blended-spectrum presence
kernel counts the n-grams of one to four bytes that occur in both, however
often. Ridge regression on that kernel, one language against the rest, would
need all pairs of training texts; Nyström's method needs only their kernel with
a few landmark texts. As the kernel is a product of presence vectors, landmarks
and regression fold into one weight per n-gram and language, and scoring a batch
is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.samples import hashed_sample, id_remainder
from tickflow.llm.words import slices

#: Labelled texts that the model is fitted on, and how many of them are landmarks.
SAMPLE, LANDMARKS = 2000, 256
#: Most frequent n-grams of the landmarks that the kernel looks at.
GRAMS = 4096
_SPACE = 1 << 18
_MULTIPLIER = np.uint32(2654435761)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the text and the hashed n-gram of each place."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy()
    data = np.frombuffer("".join(pc.utf8_lower(texts).to_pylist()).encode(), np.uint8)
    if len(data) != sizes.sum():  # lower case can take more bytes or fewer
        sizes = pc.binary_length(pc.utf8_lower(texts)).to_numpy()
    doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        if len(data) < n:
            return
        code = (code[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        one = doc[: len(code)] == doc[n - 1 :]
        yield doc[: len(code)][one], (((code + np.uint32(n)) * _MULTIPLIER) >> np.uint32(14))[one]


@dataclass
class LanguageModel:
    """``column`` gives an n-gram's column of ``weights`` (the last: not looked at)."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Which n-grams each text holds, scaled to length 1."""
        held = np.zeros((len(texts), len(self.weights) + 1), np.float32)
        for doc, gram in _grams(texts):
            held[doc, self.column[gram]] = 1
        held = held[:, :-1]
        return held / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.presence(texts) @ self.weights


def fit_language(texts: list[str], languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Fits on whole texts and their languages; without texts nothing is learnt."""
    names = sorted(set(languages))
    counts = np.zeros(_SPACE, np.int64)
    for _, gram in (g for text in texts[:LANDMARKS] for g in _grams(pa.array([text]))):
        counts[np.unique(gram)] += 1
    chosen = np.argsort(-counts, kind="stable")[: min(GRAMS, int((counts > 0).sum()))]
    column = np.full(_SPACE, len(chosen), np.int32)
    column[chosen] = np.arange(len(chosen))
    model = LanguageModel(names, column, np.zeros((len(chosen), len(names)), np.float32))
    if not len(chosen):
        return model
    rows = model.presence(pa.array(texts))
    marks = rows[:LANDMARKS]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    features = rows @ marks.T @ root
    truth = np.array(languages)[:, None] == np.array(names)
    inner = features.T @ features + ridge * len(texts) * np.eye(features.shape[1]) / features.shape[1]
    model.weights = (marks.T @ (root @ np.linalg.solve(inner, features.T @ truth))).astype(np.float32)
    return model


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has learnt no language.
    """
    docs = docs.select("doc_id", "text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if model.languages:
                    scores = model.scores(text)
                    best = np.array(model.languages, object)[scores.argmax(1)]
                    sure = np.clip(scores.max(1), 0, 1).astype(float)
                else:
                    best, sure, known = np.full(len(text), "und", object), np.zeros(len(text)), np.zeros(len(text), bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.where(known, best, "und"), pa.string()), pa.array(np.where(known, sure, 0.0))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    known = hashed_sample(docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()), "doc_id", SAMPLE)
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "lang").toArrow()
    model = fit_language(rows["text"].to_pylist(), rows["lang"].to_pylist())
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
