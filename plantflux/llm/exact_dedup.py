"""Exact duplicates of whole texts, combined in three steps so that no group of copies lands in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

EXACT_DUPLICATES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY folded)
"""


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty. Plain ASCII texts take Spark's faster ``lower``."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, salts: int = 16,
                     digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """Tell for every document which of its exact copies stays: the one with the largest ``doc_id``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.

    Copies are first merged inside each task (the map side of the first aggregation), then by
    digest and salt, then the winners of the salts globally. Every step groups by digest and full
    content, so texts that share a digest are never merged. Documents then find their group by
    digest, length, a second hash and their salt, so copies of one text stay spread over tasks.

    Rows of one ``doc_id`` and text count singly in ``group_size`` and share ``kept``. Rows without
    ``doc_id`` count, and stay only if their whole group has none. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id"), fold_case(F.col("text")).alias("folded"))
    rows = rows.select("doc_id", "folded", digest(F.col("folded")).alias("text_sha256"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    salted = (rows.groupBy("text_sha256", "folded", salt)
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows")))
    groups = (salted.groupBy("text_sha256", "folded")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("rows").alias("group_size"), F.collect_set("salt").alias("salts")))
    key = [F.col("text_sha256").alias("text_sha256"), F.length("folded").alias("length"),
           F.xxhash64("folded").alias("second")]
    return (rows.select("doc_id", *key, salt)
            .join(groups.select("keep_id", "group_size", *key, F.explode("salts").alias("salt")),
                  ["text_sha256", "length", "second", "salt"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep of every group of equal texts the document with the largest ``doc_id``, with all its columns."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_doc_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_doc_id"]), "left_semi")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
