"""A solar export whose publish fails for every second slice, followed by a clean rerun.

It proves that an export interrupted in the middle of its deliveries ends, after a rerun,
with the progress of one clean run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux import storage
from plantflux.functions.timefuncs import export_cutoff
from plantflux.operators import incremental as inc
from plantflux.plans import export_jobs as jobs
from plantflux.plans import exports as ex
from plantflux.plans.stream_jobs import new_state_dir
from plantflux.sinks import files
from plantflux.sources import tables


def failing_for(names: set[str], destination: str):
    """Copy into ``destination`` except for the named files, which always fail."""
    deliver = files.folder_publisher(destination)

    def copy(path: str) -> None:
        if storage.name_of(path) in names:
            raise OSError("delivery host refused the file")
        deliver(path)

    return copy


def rerun_after_failed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported solar tag's checkpoint after a run whose second slices failed to arrive, and a rerun."""
    state = new_state_dir(spark, "rerun")
    dest = os.path.join(state, "delivered")
    readings, cells = tables.readings(spark, folder), tables.cells(spark, folder)
    catalog, tag_map = tables.tag_catalog(spark, folder), tables.tag_map(spark, folder)
    cps = tables.checkpoints(spark, folder)
    cutoff = export_cutoff(jobs.AS_OF)
    layout = ex.export_layout(ex.planned_tags(cells, catalog, cps, ex.SOLAR, cutoff), ex.SOLAR, cutoff, None)
    second = {r["file"] for r in layout.where(F.col("slice_no") == 1).select("file").distinct().collect()}
    first = ex.run_export(spark, readings, cells, catalog, cps, tag_map, ex.SOLAR, jobs.AS_OF,
                          state_dir=os.path.join(state, "export"), copy=failing_for(second, dest),
                          run_ts=jobs.RUN_TS, attempts=2)
    again = ex.run_export(spark, readings, cells, catalog, first.checkpoints, tag_map, ex.SOLAR, jobs.AS_OF,
                          state_dir=os.path.join(state, "export"), copy=files.folder_publisher(dest),
                          run_ts=jobs.RUN_TS)
    out = inc.effective_checkpoints(again.checkpoints, "solar")
    listed = ex.listed_export_tags(cells, catalog, ex.SOLAR)
    names = listed.where(F.col("tag").isNotNull()).select("plant", "tag").distinct()
    return out.join(names, on=["plant", "tag"], how="left_semi").select("plant", "tag", "last_ts")
