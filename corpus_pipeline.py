"""A corpus cleaned and packed for training: every stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantflux.llm.exact_dedup import drop_exact_duplicates
from plantflux.llm.near_dedup import drop_near_duplicates
from plantflux.llm.packing import pack_documents
from plantflux.llm.pseudonyms import TRIAL_KEY, hide_personal_data
from plantflux.llm.toxicity import drop_toxic
from plantflux.session import cut_lineage


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go; what is toxic is learnt from the ``labels`` table."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts one stays."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one stays."""
    return drop_near_duplicates(docs)


def hide_persons(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal numbers, dates and addresses become pseudonyms."""
    return hide_personal_data(docs, spark.conf.get("spark.plantflux.pseudonymKey", TRIAL_KEY))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are cut and packed into sequences that hold every source in its share."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("personal data", hide_persons),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
