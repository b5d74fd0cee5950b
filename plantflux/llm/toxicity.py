"""Toxicity scores from gradient-boosted trees over a few dense text features, with isotonic calibration."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from plantflux.llm.words import drawn
from plantflux.session import cut_lineage

# Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes "
                          "vous votre vos tú usted ustedes tus vosotros".split())
# Characters written in place of letters.
LOOK_ALIKE = str.maketrans("013457@$!*", "oieastasi ")
WORD = re.compile(r"[^\s.,;:?\"'()\[\]{}<>|#%&/\\=+~`^-]+")
STEM = 5  # letters that stand for a word and its inflections
NEAR = 5  # words


def stem(word: str) -> str:
    """A lower-cased word cut to its first letters, look-alike characters undone."""
    return word.translate(LOOK_ALIKE)[:STEM]


def terms(stems: list[str]) -> set[str]:
    """What a lexicon can hold of a text: its stems, and with a plus sign those that it repeats."""
    return {s for s in stems} | {f"{s}+" for s, n in Counter(stems).items() if n > 1}


@F.pandas_udf(ArrayType(StringType()))
def distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(terms([stem(w) for w in WORD.findall((t or "").lower())])))


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words) or 1
    lowered = [w.lower() for w in words]
    cut = [stem(w) for w in lowered]
    found = {t: lexicon[t] for t in terms(cut) if t in lexicon}
    stems = {t.rstrip("+") for t in found}
    hits = [i for i, w in enumerate(cut) if w in stems]
    addressed = [i for i, w in enumerate(lowered) if w in SECOND_PERSON]
    near = 0
    if hits and addressed:
        at, to = np.array(hits), np.array(addressed)
        k = np.searchsorted(to, at)
        gap = np.minimum(np.abs(at - to[np.minimum(k, len(to) - 1)]), np.abs(at - to[np.maximum(k - 1, 0)]))
        near = int((gap <= NEAR).sum())
    disguised = sum(1 for i in hits if not lowered[i].isalpha())
    mixed = sum(1 for w in lowered if not w.isalpha() and not w.isdigit() and any(c.isalpha() for c in w))
    return [math.log1p(n), len(hits) / n, sum(found.values()) / n, max(found.values(), default=0.0), len(hits),
            sum(found.values()), max(Counter(cut[i] for i in hits).values(), default=0), len(addressed) / n, near / n,
            sum(map(str.isupper, text)) / max(1, len(text)), sum(1 for w in words if len(w) > 2 and w.isupper()) / n,
            (text.count("!") + text.count("?")) / n, disguised / n, mixed / n]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    """The features of a text column as an ML vector."""
    @F.pandas_udf(ArrayType(DoubleType()))
    def dense(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, lexicon))

    return array_to_vector(dense(text))


def learn_lexicon(sample: DataFrame, size: int, min_docs: int) -> dict[str, float]:
    """Terms far more frequent in toxic than in other texts, with their log odds ratio."""
    n = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n[0] or not n[1]:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (n[0] + 1)) - F.log((F.col("good") + 0.5) / (n[1] + 1))
    rows = (sample.select("toxic", F.explode(distinct_terms("text")).alias("term"))
            .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
            .where(F.col("bad") >= min_docs).withColumn("odds", odds).where("odds > 2")
            .orderBy(F.desc(F.col("odds") * F.col("bad")), "term").limit(size).collect())
    return {r["term"]: r["odds"] for r in rows}


@dataclass
class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibration; the last two are None if labels were one-sided."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` as a struct ``row`` and its ``score`` in 0 to 1."""
        rows = docs.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.prior))
        rows = with_margin(self.trees, rows.withColumn("features", feature_column(F.col("row.text"), self.lexicon)))
        return (self.calibration.transform(rows)
                .select("row", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score")))


def with_margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, lexicon_size: int = 500,
                 min_docs: int = 4) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents, chosen by a hash of their id.

    A quarter of them calibrates the trees' output and takes no part in fitting these. Labels that
    are null are ignored; if all labels are alike, every text later gets that label's value.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = labels.count()
    chosen = labels.where(drawn("sample", max_rows, n))
    # At most about max_rows rows of two numbers, so the documents are not shuffled for the join.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    if n > max_rows and sample.isEmpty():
        raise ValueError(f"none of the {n} labels drawn belongs to a document")
    seen = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    lexicon = learn_lexicon(sample.where(~calibrating), lexicon_size, min_docs)
    if len(seen) < 2:
        return ToxicityModel(lexicon, None, None, float(next(iter(seen), 0)))
    rows = cut_lineage(sample.select("doc_id", F.col("toxic").cast("double").alias("label"),
                                     feature_column(F.col("text"), lexicon).alias("features"))).coalesce(4)
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=32).fit(rows.where(~calibrating))
    held = with_margin(trees, rows.where(calibrating))
    if not held.head(1):
        held = with_margin(trees, rows)
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(held.select("label", "margin"))
    return ToxicityModel(lexicon, trees, calibration)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from fitting: every fifth by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Score every document; fit only on labels outside ``held_out``.

    Each row gives one row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score at
    least 0.5). Null and empty texts are scored as texts without words. Other columns are ignored.
    """
    model = fit_toxicity(docs, labels.where(~held_out()), **options)
    return model.score(docs.select("doc_id", "text")).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Remove the documents that score at least 0.5; the others keep all their columns."""
    model = fit_toxicity(docs, labels.where(~held_out()), **options)
    return model.score(docs).where("score < 0.5").select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
