"""Loading the input tables of a fleet export.

Each table is one Parquet dataset ``<folder>/<name>.parquet``; readers return
lazy DataFrames so column pruning and time filters reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "readings"
RESPONSES = "responses"
TAG_CATALOG = "tag_catalog"
CELLS = "cells"
CHECKPOINTS = "checkpoints"
TAG_MAP = "tag_map"
FETCHES = "fetches"
FETCH_REPLIES = "fetch_replies"
TURBINE_SAMPLES = "turbine_samples"

CHECKPOINT_SCHEMA = "export string, plant string, tag string, last_ts timestamp, run_ts timestamp"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def tag_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAG_CATALOG)


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CELLS)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESPONSES)


def tag_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TAG_MAP)


def checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The progress log; a missing log is an empty table (no progress)."""
    try:
        df = spark.read.parquet(table_path(folder, CHECKPOINTS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    return df.select(*[F.col(c) for c in ("export", "plant", "tag", "last_ts", "run_ts")])
