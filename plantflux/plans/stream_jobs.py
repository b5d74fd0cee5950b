"""Streaming jobs over the readings table, each run to completion in a fresh state folder.

The state folder (stream checkpoint, landed rows, output table) is created
under the shared checkpoint folder that the session names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plantflux.session import checkpoint_dir
from plantflux.streaming import jobs

# Period of the streamed summaries.
PERIOD_START, PERIOD_END = "2024-03-01 00:00:00", "2024-03-15 00:00:00"


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A name for a new folder below the shared one; whoever writes there first creates it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stream_solar_averages(spark: SparkSession, folder: str) -> DataFrame:
    """10-minute time-weighted means of every tag kept up to date from a readings stream."""
    stream = jobs.readings_stream(spark, folder)
    return jobs.stream_time_weighted(stream, new_state_dir(spark, "stream-averages"), PERIOD_START, PERIOD_END,
                                     "10m")


def stream_event_weighted_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum of good samples per tag from a readings stream."""
    stream = jobs.readings_stream(spark, folder)
    return jobs.stream_event_windows(stream, new_state_dir(spark, "stream-windows"), PERIOD_START, "1h")


def stream_current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's latest sample kept in a table updated in place from a readings stream."""
    stream = jobs.readings_stream(spark, folder)
    return jobs.stream_latest_values(stream, new_state_dir(spark, "stream-latest"))
