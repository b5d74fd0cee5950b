"""Export jobs and their planning reports over a folder of input tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. The export jobs write
their files, deliver them and log checkpoints in a run folder of their own, and
return the exported rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.functions.tagfuncs import trim_tag
from plantflux.functions.timefuncs import (MICROS_PER_DAY, export_cutoff, floor_div, instant_micros, interval_micros,
                                           to_datetime)
from plantflux.operators import channels as ch
from plantflux.operators import incremental as inc
from plantflux.operators import reshape
from plantflux.operators.samples import KEYS, order_key
from plantflux.plans import exports as ex
from plantflux.plans.late_buckets import late_candidates
from plantflux.plans.stream_jobs import new_state_dir
from plantflux.sinks import files
from plantflux.sinks.progress_log import ProgressLog
from plantflux.sources import tables
from plantflux.session import bounded_broadcast, cut_lineage

# The run every export report is planned for: as of the end of the two weeks, UTC.
AS_OF = "2024-03-15 00:00:00"
# Time the planned run logs in the progress log.
RUN_TS = "2024-03-15 01:00:00"
SOLAR_INTERVAL, SOLAR_MAX_DAYS = "10m", 4


def run_with_delivery(spark: SparkSession, folder: str, spec: ex.ExportSpec) -> tuple[ex.ExportRun, str]:
    """Run one export that delivers into a new folder; the run and that folder."""
    state = new_state_dir(spark, f"export-{spec.name}")
    cells, catalog = tables.cells(spark, folder), tables.tag_catalog(spark, folder)
    listed = ex.saved_listed_tags(spark, cells, catalog, spec, os.path.join(state, "listed"))
    delivered = os.path.join(state, "delivered")
    run = ex.run_export(spark, tables.readings(spark, folder), cells, catalog, tables.checkpoints(spark, folder),
                        tables.tag_map(spark, folder), spec, AS_OF, state_dir=state,
                        copy=files.folder_publisher(delivered), run_ts=RUN_TS, listed=listed)
    return run, delivered


def _exported(spark: SparkSession, folder: str, spec: ex.ExportSpec) -> DataFrame:
    """Run one export with delivery into its run folder; the rows from each tag's resume point on."""
    run, _ = run_with_delivery(spark, folder, spec)
    return run.values.where("bucket_ts >= due")


def export_solar(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed solar tag as 10-minute time-weighted means from its resume point to the cutoff."""
    v = _exported(spark, folder, ex.SOLAR)
    return v.select("plant", "tag", "column_name", "bucket_ts", "value")


def export_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracker position tag as daily time-weighted standard deviations."""
    v = _exported(spark, folder, ex.TRACKER)
    return v.select("plant", "tag", "bucket_ts", "value")


def export_turbines(spark: SparkSession, folder: str) -> DataFrame:
    """Each wind turbine's signals as 10-minute mean, extremes and deviation; its state as a mean."""
    v = _exported(spark, folder, ex.TURBINES)
    return v.select("plant", F.col("asset").alias("turbine"), "tag", "statistic", "column_name", "bucket_ts",
                    "value")


def export_wind_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Each wind plant's power tag as 10-minute mean, extremes and deviation."""
    v = _exported(spark, folder, ex.WIND_PLANT)
    return v.select("plant", "tag", "statistic", "column_name", "bucket_ts", "value")


def export_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Every battery tag as 10-minute time-weighted means in numbered batches of 500 tags."""
    v = _exported(spark, folder, ex.BATTERY)
    return v.select("plant", "server", "tag", "column_name", "batch", "bucket_ts", "value")


def battery_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Battery file names from plant, two-digit batch and slice start date."""
    cutoff = export_cutoff(AS_OF)
    tags = ex.planned_tags(tables.cells(spark, folder), tables.tag_catalog(spark, folder),
                           tables.checkpoints(spark, folder), ex.BATTERY, cutoff)
    layout = ex.export_layout(tags, ex.BATTERY, cutoff, None)
    return layout.select("plant", "batch", "slice_start", F.col("file").alias("file_name")).distinct()


def _listed_solar(spark: SparkSession, folder: str) -> DataFrame:
    return ch.channels(tables.cells(spark, folder)).where(F.col("export") == "solar")


def resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed solar tag's next start: checkpoint plus one interval, else the plant's start date."""
    r = inc.resume_points(_listed_solar(spark, folder), tables.checkpoints(spark, folder), "solar", SOLAR_INTERVAL)
    return r.select("plant", "tag", "start", "source")


def split_new_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Listed solar tags split into those with a checkpoint and new ones."""
    return inc.split_new_tags(_listed_solar(spark, folder), tables.checkpoints(spark, folder), "solar")


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each new solar tag's catch-up range from the plant's start date to where the plant's other tags stand."""
    return inc.backfill_ranges(_listed_solar(spark, folder), tables.checkpoints(spark, folder), "solar",
                               export_cutoff(AS_OF))


def time_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed solar tag's pending range cut into files of at most four days."""
    r = inc.resume_points(_listed_solar(spark, folder), tables.checkpoints(spark, folder), "solar", SOLAR_INTERVAL)
    return inc.time_slices(r, export_cutoff(AS_OF), SOLAR_MAX_DAYS, SOLAR_INTERVAL).select(
        "plant", "tag", "slice_no", "slice_start", "slice_end", "last_bucket", "n_buckets")


BATCH_SIZES = {"solar": 1000, "tracker": 1000, "battery": 500}
INTERVALS = {"solar": "10m", "tracker": "1d", "battery": "10m"}


def tag_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each plant's listed tags in export batches by list order: 1,000 for solar and trackers, 500 for battery."""
    c = ch.channels(tables.cells(spark, folder))
    cps = tables.checkpoints(spark, folder)
    out = None
    for export, size in BATCH_SIZES.items():
        listed = c.where(F.col("export") == export)
        pos = listed.groupBy("plant", "tag").agg(
            F.min(F.struct("source", "sheet", "col_no", "row_no")).alias("_p"))
        starts = inc.resume_points(listed, cps, export, INTERVALS[export]).select("plant", "tag", "start")
        t = pos.join(starts, on=["plant", "tag"]).select(
            F.lit(export).alias("export"), "plant", "tag", "start", F.col("_p.source").alias("_src"),
            F.col("_p.sheet").alias("_sheet"), F.col("_p.col_no").alias("_col"), F.col("_p.row_no").alias("_row"))
        b = inc.tag_batches(t, size).select("export", "plant", "tag", "start", "batch")
        out = b if out is None else out.unionByName(b)
    return out


def estimate_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per solar plant: pending tags, ten-minute points and tag-days before the cutoff; fleet tag-days."""
    r = inc.resume_points(_listed_solar(spark, folder), tables.checkpoints(spark, folder), "solar", SOLAR_INTERVAL)
    return inc.estimate_backlog(r, export_cutoff(AS_OF), SOLAR_INTERVAL)


def upsert_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The progress log after a completed solar run, committed as a new version: exported tags at their last
    bucket, the rest unchanged."""
    cutoff = export_cutoff(AS_OF)
    cells, catalog = tables.cells(spark, folder), tables.tag_catalog(spark, folder)
    cps = tables.checkpoints(spark, folder)
    tags = cut_lineage(ex.planned_tags(cells, catalog, cps, ex.SOLAR, cutoff))
    layout = cut_lineage(ex.export_layout(tags, ex.SOLAR, cutoff, None))
    step = interval_micros(ex.SOLAR.interval)
    slices = layout.select(F.lit("solar").alias("export"), "plant", "tag", "slice_no", "file",
                            F.timestamp_micros(F.unix_micros("slice_end") - F.lit(step)).alias("last_bucket"))
    delivered = layout.select("file", F.lit(True).alias("delivered"))
    updates = inc.advance_checkpoints(slices.distinct(), delivered)
    log = ProgressLog(spark, os.path.join(new_state_dir(spark, "checkpoints"), "log"))
    log.add_run(cps, [r["export"] for r in cps.select("export").distinct().collect()])
    version, _ = log.add_run(updates.withColumn("run_ts", F.lit(to_datetime(RUN_TS))), ["solar"])
    return log.read(version)


# Buckets of the rewind report are anchored here.
REWIND_ANCHOR = "2024-03-01 00:00:00"


def late_data_rewind(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoints whose exported buckets received rows after the checkpointing run, and where to rewind."""
    ck = tables.checkpoints(spark, folder).where(F.col("last_ts").isNotNull()).select(
        "export", trim_tag("plant").alias("plant"), trim_tag("tag").alias("tag"), "last_ts", "run_ts")
    eff = ck.groupBy("export", "plant", "tag").agg(F.max(F.struct("last_ts", "run_ts")).alias("_m")).select(
        "export", "plant", "tag", "_m.last_ts", "_m.run_ts")
    step = interval_micros(SOLAR_INTERVAL)
    eff = bounded_broadcast(eff.withColumn("_end", F.unix_micros("last_ts") + F.lit(step)))
    r = late_candidates(tables.readings(spark, folder), eff, "_end").select("tag", "ts", "seq", "received_at")
    late = r.join(eff, on="tag").where((F.unix_micros("ts") < F.col("_end")) & (F.col("received_at") > F.col("run_ts")))
    agg = late.groupBy("export", "plant", "tag").agg(F.count_distinct("seq").alias("late_rows"),
                                                     F.min("ts").alias("first_late_ts"))
    anchor = instant_micros(REWIND_ANCHOR)
    k = floor_div(F.unix_micros("first_late_ts") - F.lit(anchor), step)
    rewind = F.timestamp_micros(F.lit(anchor) + k * F.lit(step) - F.lit(step))
    return agg.select("export", "plant", "tag", "late_rows", "first_late_ts", rewind.alias("rewind_to"))


# Daily replay: runs on 2024-03-02 .. 2024-03-15, each as of midnight.
REPLAY_FIRST, REPLAY_RUNS = "2024-03-01 00:00:00", 14


def _replayed_readings(spark: SparkSession, readings: DataFrame, listed: DataFrame, first, runs: int, path: str):
    """Save the listed tags' readings by the day they belong to, and return a function giving a run its share.

    ``share(r, start)`` holds all readings that run ``r`` sees from the day of ``start`` on and, of each earlier day,
    every tag's last kept sample: an export starting there needs no more of them than the value carried in. So
    a run reads its own days, not all the history before it.
    """
    origin = instant_micros(first)
    keys, fields = list(KEYS), ["ts", "seq", "value", "is_good"]

    def day(t):  # 0 for all time before the first day
        return F.greatest(F.lit(0), floor_div(t - F.lit(origin), MICROS_PER_DAY) + 1).cast("int")

    tags = bounded_broadcast(listed.where(F.col("tag").isNotNull()).select(*keys).distinct())
    (readings.where(F.col("received_at") < F.lit(to_datetime(origin + runs * MICROS_PER_DAY)))
     .join(tags, on=keys, how="left_semi")
     .select(*keys, *fields, F.least(day(F.unix_micros("ts")), F.lit(runs + 1)).alias("day"),
             F.greatest(F.lit(1), day(F.unix_micros("received_at"))).alias("seen_by"))
     .write.partitionBy("day").parquet(os.path.join(path, "readings")))
    rows = spark.read.schema("server string, tag string, ts timestamp, seq long, value double, is_good boolean, "
                             "seen_by int, day int").parquet(os.path.join(path, "readings"))
    key = order_key(F.unix_micros("ts"), F.col("seq"), latest_first=True)
    lasts = cut_lineage(rows.groupBy(*keys, "day", "seen_by").agg(*[F.max_by(F.col(c), key).alias(c) for c in fields]))

    def share(run: int, start) -> DataFrame:
        since = max(0, (instant_micros(start) - origin) // MICROS_PER_DAY + 1)
        seen = F.col("seen_by") <= run
        return (rows.where(seen & (F.col("day") >= since)).select(*keys, *fields)
                .unionByName(lasts.where(seen & (F.col("day") < since)).select(*keys, *fields)))

    return share


def replay_daily_runs(spark: SparkSession, folder: str, spec: ex.ExportSpec, first, runs: int,
                      state_dir: str) -> DataFrame:
    """Run an export once a day, each run seeing only rows received before it, chaining checkpoints.

    Run ``r`` uses ``as_of = first + r days``; its checkpoint snapshot is the next
    run's input. Returns every exported bucket once with the run that exported it.
    """
    readings, cells = tables.readings(spark, folder), tables.cells(spark, folder)
    catalog, tag_map = tables.tag_catalog(spark, folder), tables.tag_map(spark, folder)
    cps = tables.checkpoints(spark, folder)
    out = os.path.join(state_dir, "exported")
    listed = ex.saved_listed_tags(spark, cells, catalog, spec, os.path.join(state_dir, "listed"))
    first_dt = to_datetime(first)
    share = _replayed_readings(spark, readings, listed, first, runs, os.path.join(state_dir, "replayed"))
    for r in range(1, runs + 1):
        as_of = first_dt + dt.timedelta(days=r)
        due = ex.planned_tags(cells, catalog, cps, spec, export_cutoff(as_of), listed, whole_files=True)
        start = due.agg(F.min(F.unix_micros("start"))).first()[0]
        seen = share(r, as_of if start is None else start)
        run = ex.run_export(spark, seen, cells, catalog, cps, tag_map, spec, as_of,
                            state_dir=os.path.join(state_dir, "export"), copy=None, run_ts=as_of, listed=listed)
        (run.values.where(F.col("statistic") == spec.statistics[0])
         .select("plant", "tag", "bucket_ts", F.lit(r).alias("run_no"), "value")
         .write.mode("append").parquet(out))
        cps = run.checkpoints
    return spark.read.parquet(out)


def daily_catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The solar export run once a day over two weeks, each run seeing only rows received before it."""
    state = new_state_dir(spark, "daily-runs")
    return replay_daily_runs(spark, folder, ex.SOLAR, REPLAY_FIRST, REPLAY_RUNS, state)


def publish_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the solar export files and deliver them with bounded retries; the per-file audit."""
    state = new_state_dir(spark, "publish")
    run = ex.run_export(spark, tables.readings(spark, folder), tables.cells(spark, folder),
                        tables.tag_catalog(spark, folder), tables.checkpoints(spark, folder),
                        tables.tag_map(spark, folder), ex.SOLAR, AS_OF, state_dir=state,
                        copy=files.folder_publisher(os.path.join(state, "delivered")), run_ts=RUN_TS)
    return run.audit


# Which exports a run executes, in order, and whether files and logs are transferred.
DEFAULT_SETTINGS = {"solar": True, "tracker": True, "turbines": True, "wind_plant": True, "battery": True,
                    "transfer": True}


def run_enabled_exports(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """Run the enabled exports in turn, each starting from the previous one's checkpoints, then ship the
    progress log. Returns the files of all runs and of the log, and whether they were delivered."""
    cfg = dict(DEFAULT_SETTINGS, **(settings or {}))
    state = new_state_dir(spark, "exports")
    dest = os.path.join(state, "delivered")
    copy = files.folder_publisher(dest) if cfg["transfer"] else None
    readings, cells = tables.readings(spark, folder), tables.cells(spark, folder)
    catalog, tag_map = tables.tag_catalog(spark, folder), tables.tag_map(spark, folder)
    cps = tables.checkpoints(spark, folder)
    manifests = []
    for key, spec in ex.SPECS.items():
        if not cfg.get(key):
            continue
        listed = ex.saved_listed_tags(spark, cells, catalog, spec, os.path.join(state, key, "listed"))
        run = ex.run_export(spark, readings, cells, catalog, cps, tag_map, spec, AS_OF,
                            state_dir=os.path.join(state, key), copy=copy, run_ts=RUN_TS, listed=listed)
        manifests.append(run.manifest.join(run.audit.select("file", "delivered"), on="file", how="left")
                         .withColumn("run", F.lit(key)))
        cps = run.checkpoints
    shipped = ship_logs(spark, cps, os.path.join(state, "logs"), dest if cfg["transfer"] else None)
    out = manifests[0] if manifests else None
    for m in manifests[1:]:
        out = out.unionByName(m)
    log_row = shipped.select(F.lit("logs").alias("run"), "file", "delivered")
    if out is None:
        return log_row
    return out.select("run", "file", "delivered").unionByName(log_row)


def ship_logs(spark: SparkSession, checkpoints: DataFrame, log_dir: str, destination: str | None) -> DataFrame:
    """Write the progress log as zipped CSV files per export and deliver them; each file and whether it arrived.

    Files are written and delivered in tasks. With ``destination`` None, transfer is off and they stay in ``log_dir``.
    """
    staging = os.path.join(log_dir, "staging")
    written = files.write_log_files(inc.effective_checkpoints(checkpoints), "export", staging,
                                    os.path.join(log_dir, "manifest"))
    if destination is None:
        return written.select("file", F.lit(False).alias("delivered"))
    return files.publish(written, staging, files.folder_publisher(destination), os.path.join(log_dir, "audit")).select(
        "file", "delivered")


def ship_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the whole progress log as zipped files per export; each file and whether it arrived."""
    state = new_state_dir(spark, "logs")
    return ship_logs(spark, tables.checkpoints(spark, folder), os.path.join(state, "logs"),
                     os.path.join(state, "delivered"))


def to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Solar export rows widened: one row per file and timestamp, with the file's tags as columns in list order."""
    return reshape.to_wide(cut_lineage(ex.export_values(spark, folder, ex.SOLAR, AS_OF)), ("file",))


def align_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Every turbine's statistic series aligned on timestamp: one row per turbine and timestamp."""
    v = cut_lineage(ex.export_values(spark, folder, ex.TURBINES, AS_OF))
    return reshape.to_wide(v.withColumnRenamed("asset", "turbine"), ("plant", "turbine"))


def unknown_export_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tags of every export that the catalog does not hold on their server, per export and server."""
    cells, catalog = tables.cells(spark, folder), tables.tag_catalog(spark, folder)
    out = None
    for key, spec in ex.SPECS.items():
        u = ex.unknown_tags(cells, catalog, spec).select(F.lit(key).alias("export"), "server", "plant",
                                                         F.col("source_name").alias("tag"))
        out = u if out is None else out.unionByName(u)
    return out.distinct()


LATE_DATA_REWIND_SQL = f"""
WITH ck AS (
  SELECT export, regexp_replace(plant, '^[ \\t]+|[ \\t]+$', '', 'g') AS plant,
         regexp_replace(tag, '^[ \\t]+|[ \\t]+$', '', 'g') AS tag, last_ts, run_ts
  FROM checkpoints WHERE last_ts IS NOT NULL),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY export, plant, tag
                                                 ORDER BY last_ts DESC, run_ts DESC) AS rn FROM ck) WHERE rn = 1),
late AS (SELECT e.export, e.plant, e.tag, r.seq, r.ts FROM readings r JOIN e ON r.tag = e.tag
         WHERE epoch_us(r.ts) < epoch_us(e.last_ts) + {interval_micros(SOLAR_INTERVAL)} AND r.received_at > e.run_ts)
SELECT export, plant, tag, count(DISTINCT seq) AS late_rows, min(ts) AS first_late_ts,
       make_timestamp({instant_micros(REWIND_ANCHOR)}
         + ((epoch_us(min(ts)) - {instant_micros(REWIND_ANCHOR)}) // {interval_micros(SOLAR_INTERVAL)})
         * {interval_micros(SOLAR_INTERVAL)} - {interval_micros(SOLAR_INTERVAL)}) AS rewind_to
FROM late GROUP BY ALL"""


def export_file_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The files the solar run as of the cutoff would write: per file its plant, batch, slice, tag count and
    bucket count, before any reading is summarised."""
    cutoff = export_cutoff(AS_OF)
    tags = cut_lineage(ex.planned_tags(tables.cells(spark, folder), tables.tag_catalog(spark, folder),
                                       tables.checkpoints(spark, folder), ex.SOLAR, cutoff))
    layout = ex.export_layout(tags, ex.SOLAR, cutoff, tables.tag_map(spark, folder))
    step = interval_micros(ex.SOLAR.interval)
    return layout.groupBy("file", "plant", "batch", "slice_start", "slice_end").agg(
        F.count_distinct("tag").alias("n_tags"),
        F.max(F.ceil((F.unix_micros("slice_end") - F.unix_micros("slice_start")) / F.lit(step))).cast("long")
        .alias("n_buckets"))
