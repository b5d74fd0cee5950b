"""Text quality on an ordered scale: cumulative-link regression over hashed text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.llm.words import drawn, slices, split_words
from plantflux.session import cut_lineage

BITS = 16  # of the hashed weights
SCORED = "doc_id long, expected_grade double, tail_probability double, kept boolean"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all three-byte runs of whole texts, where each text's begin, and a few rates per text."""
    words = split_words(texts, fold=True)
    n = len(words.first) - 1
    data = words.data.astype(np.uint32)
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    edge = np.concatenate([[0], np.cumsum(sizes)])
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.empty(0, np.uint32)
    grams = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    inside = np.ones(len(grams), dtype=bool)
    for back in (1, 2):
        at = edge[1:-1] - back
        inside[at[(at >= 0) & (at < len(grams))]] = False
    at = np.concatenate([[0], np.cumsum(inside)])[np.minimum(edge, len(inside))]

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[edge]) / np.maximum(sizes, 1)

    counts = np.diff(words.first)
    owner = words.owner()
    distinct = np.bincount(np.unique(np.rec.fromarrays([owner, words.hashes])).f0.astype(np.int64), minlength=n)
    upper = (words.data >= 65) & (words.data <= 90)
    letters = share(_LETTER[words.data])
    rates = np.column_stack([distinct / np.maximum(counts, 1), np.log1p(counts) / 10, share(upper),
                             1 - letters - share(words.data == 32), share(words.data == 10) * 10,
                             np.minimum(sizes / np.maximum(counts, 1), 30) / 10])
    return grams[inside].astype(np.int32), at, rates


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs, also of empty ones."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[at])


@dataclass
class GradeModel:
    """One weight for each hashed run and rate, and a threshold between every two grades."""

    weights: np.ndarray
    rates: np.ndarray
    thresholds: np.ndarray

    def position(self, texts: pa.Array) -> np.ndarray:
        grams, at, rates = text_features(texts)
        return sums(self.weights[grams], at) / np.maximum(np.diff(at), 1) + rates @ self.rates

    def above(self, texts: pa.Array) -> np.ndarray:
        """Probability (texts x thresholds) that the grade lies above each threshold."""
        return _sigmoid(self.position(texts)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(texts: pa.Array, grades: np.ndarray, levels: int, rounds: int = 80, rate: float = 0.1,
               decay: float = 1e-4) -> GradeModel:
    """Fit by maximum likelihood with Adam steps over all given texts."""
    grams, at, rates = text_features(texts)
    size = np.maximum(np.diff(at), 1)
    seen = np.bincount(grades, minlength=levels) + 1.0
    start = np.log(np.cumsum(seen)[:-1] / (seen.sum() - np.cumsum(seen)[:-1]))
    value = [np.zeros(1 << BITS), np.zeros(rates.shape[1]), start]
    mean, spread = [np.zeros_like(v) for v in value], [np.zeros_like(v) for v in value]
    owner = np.repeat(np.arange(len(size), dtype=np.int32), np.diff(at))
    rows = np.arange(len(grades))
    for step in range(1, rounds + 1 if len(grades) else 1):
        place = sums(value[0][grams], at) / size + rates @ value[1]
        below = np.column_stack([np.zeros(len(place)), _sigmoid(value[2] - place[:, None]), np.ones(len(place))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        pull = (slope[rows, grades] - slope[rows, grades + 1]) / chance / len(grades)
        by_threshold = np.zeros((len(grades), levels + 1))
        by_threshold[rows, grades + 1] += slope[rows, grades + 1] / chance
        by_threshold[rows, grades] -= slope[rows, grades] / chance
        up = [np.bincount(grams, (pull / size)[owner], minlength=1 << BITS), pull @ rates,
              by_threshold[:, 1:-1].mean(axis=0)]
        for i, gradient in enumerate(up):
            gradient = gradient - decay * value[i] * (i < 2) / len(gradient)
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            spread[i] = 0.99 * spread[i] + 0.01 * gradient ** 2
            value[i] = value[i] + rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-9)
        value[2] = np.maximum.accumulate(value[2])
    return GradeModel(*value)


def grade_documents(docs: DataFrame, ratings: DataFrame, levels: int, max_rows: int = 2_500, max_bytes: int = 32_000_000,
                    least: int = 1, tail: float = 0.5) -> DataFrame:
    """Expected grade of every whole text, learnt from ``ratings(doc_id, grade)`` with grades 0 to levels - 1.

    Fits on at most about ``max_rows`` rated documents, and ``max_bytes`` of their text, chosen by hashes of their
    ids. Returns
    ``doc_id``, ``expected_grade``, ``tail_probability`` (of grade ``least`` or better) and ``kept``
    (whether that reaches ``tail``). Null and empty texts are graded by their rates alone, ratings
    that are null or out of range are ignored, and without any rating all grades are equally likely.
    Other columns are ignored.
    """
    ratings = (ratings.where(F.col("grade").between(0, levels - 1) & F.col("doc_id").isNotNull())
               .groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade")))
    n = ratings.count()
    # About max_rows rows of two numbers, so the documents are not shuffled for the join.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(ratings.where(drawn("grade", max_rows, n))),
                                                            "doc_id"))
    if n > max_rows and sample.isEmpty():
        raise ValueError(f"none of the {n} ratings drawn belongs to a document")
    size = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = sample.where(drawn("bytes", max_bytes, size)).orderBy("doc_id").toArrow()
    model = fit_grades(sample.column("text").combine_chunks(), sample.column("grade").to_numpy().astype(np.int64), levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                above = model.above(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, least - 1]),
                     pa.array(above[:, least - 1] >= tail)], names=[c.split()[0] for c in SCORED.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCORED)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of the whole ``documents`` table: 0 for poor, 1 for sound but toxic, 2 for sound and clean texts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return grade_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                           labels.select("doc_id", grade.alias("grade")), levels=3)
