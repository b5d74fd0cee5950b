"""The plant exports: solar, tracker, wind turbine, wind plant and battery.

One pipeline serves all five: channel lists -> catalog match -> resume points
-> batches and slices -> time-weighted summaries -> renamed columns -> files
-> delivery -> checkpoints. Tags are values until the writer widens a file.

``export_frame`` builds the long result (one row per tag, statistic and
bucket, NULL where a bucket has no covered time). ``run_export`` writes the
files, publishes them, and commits a new checkpoint snapshot that advances
each tag only over slices delivered without a gap from its start. A log of
delivered slices per tag makes reruns write only what is still missing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflux.functions.timefuncs import (MICROS_PER_DAY, export_cutoff, instant_micros, interval_micros,
                                           to_datetime)
from plantflux.operators import channels as ch
from plantflux.operators import incremental as inc
from plantflux.operators.reshape import WIND_STATISTICS
from plantflux.operators.summaries import summarize
from plantflux.operators.validation import catalog_lookup
from plantflux.session import bounded_broadcast, cut_lineage
from plantflux.sinks import files
from plantflux.sources import tables
from plantflux.sources.tag_map import read_tag_map


@dataclasses.dataclass(frozen=True)
class ExportSpec:
    """What one export computes and how it cuts files."""

    name: str
    listed: str              # channel-list export the tags come from
    interval: str
    max_days: int
    batch_size: int | None   # tags per file; None for one file per asset
    statistics: tuple        # statistic names computed per tag
    map_file: str | None
    zipped: bool
    batch_by_plant: bool = False
    scope: str = "tags"      # 'tags', 'turbines' or 'plant_tag'


SOLAR = ExportSpec("solar", "solar", "10m", 4, 1000, ("Avg",), "tag_map_solar.csv", True)
TRACKER = ExportSpec("tracker", "tracker", "1d", 7, 1000, ("StD",), None, True)
TURBINES = ExportSpec("wind", "wind", "10m", 4, None, WIND_STATISTICS, "tag_map_wind.csv", True, scope="turbines")
WIND_PLANT = ExportSpec("wind", "wind", "10m", 4, None, WIND_STATISTICS, "tag_map_wind.csv", True,
                        scope="plant_tag")
BATTERY = ExportSpec("battery", "battery", "10m", 4, 500, ("Avg",), "tag_map_battery.csv", False,
                     batch_by_plant=True)
SPECS = {"solar": SOLAR, "tracker": TRACKER, "turbines": TURBINES, "wind_plant": WIND_PLANT, "battery": BATTERY}

_STAT_COLUMN = {"Avg": "avg", "Min": "min", "Max": "max", "StD": "std"}


def listed_export_tags(cells: DataFrame, catalog: DataFrame, spec: ExportSpec) -> DataFrame:
    """Listed tags of an export matched to catalog points (server and name ignoring case).

    One row per ``(plant, server, tag)``, for turbines also per ``asset``, where ``tag`` is the catalog name and
    ``source_name`` the listed (trimmed) name, with the first listing's position,
    asset and role. Unmatched listings have ``tag`` NULL.
    """
    c = ch.channels(cells).where(F.col("export") == spec.listed)
    if spec.scope in ("turbines", "plant_tag"):
        roles = ch.wind_roles(cells)
        keep = roles.where(F.col("role") == "plant") if spec.scope == "plant_tag" else \
            roles.where(F.col("role").isin("state", "signal"))
        keep = keep.select("plant", "tag", F.col("role").alias("_role"),
                           F.col("turbine").alias("_turbine")).distinct()
        c = c.join(keep, on=["plant", "tag"], how="inner")
        c = c.where((F.col("_turbine").isNull()) | (F.col("asset") == F.col("_turbine")))
        c = c.withColumn("role", F.col("_role")).withColumn(
            "asset", F.when(F.col("_role") == "plant", F.lit("Plant")).otherwise(F.col("asset")))
        c = c.drop("_role", "_turbine")
    look = catalog_lookup(catalog).withColumn("_lserver", F.lower("server")).withColumnRenamed("server", "_server")
    m = c.withColumn("_ltag", F.lower("tag")).withColumn("_lserver", F.lower("server"))
    m = m.join(look, on=["_lserver", "_ltag"], how="left").withColumn("server", F.coalesce("_server", "server"))
    own = ["asset"] if spec.scope == "turbines" else []
    first = F.min(F.struct("source", "sheet", "col_no", "row_no")).alias("_pos")
    g = m.groupBy("plant", "server", F.coalesce("catalog_tag", F.col("tag")).alias("_key"),
                  F.col("catalog_tag").isNotNull().alias("known"), *own).agg(
        first, F.min_by("tag", F.struct("source", "sheet", "col_no", "row_no")).alias("source_name"),
        F.min("cod").alias("cod"), F.min("role").alias("role"),
        *([] if own else [F.min_by("asset", F.struct("source", "sheet", "col_no", "row_no")).alias("asset")]))
    return g.select("plant", "server", F.when(F.col("known"), F.col("_key")).alias("tag"), "source_name", "cod",
                    "asset", "role", F.col("_pos.source").alias("_src"), F.col("_pos.sheet").alias("_sheet"),
                    F.col("_pos.col_no").alias("_col"), F.col("_pos.row_no").alias("_row"))


def unknown_tags(cells: DataFrame, catalog: DataFrame, spec: ExportSpec, listed: DataFrame | None = None) -> DataFrame:
    """Listed tags of an export that the catalog does not hold on their server."""
    t = listed if listed is not None else listed_export_tags(cells, catalog, spec)
    return t.where(F.col("tag").isNull()).select("plant", "server", "source_name")


def planned_tags(cells: DataFrame, catalog: DataFrame, checkpoints: DataFrame, spec: ExportSpec, cutoff,
                 listed: DataFrame | None = None, whole_files: bool = False) -> DataFrame:
    """Known export tags with their start (checkpoint + interval, else start date), batch and anchor.

    The anchor is where the slices of a tag's files begin: the earliest start among the tags that
    share them. With ``whole_files`` all tags of a numbered battery file start there (but not before
    their plant), so a file written again under its fixed name holds everything it held before.

    ``listed`` may carry a saved ``listed_export_tags`` result, so repeated runs
    over the same channel lists do not normalise the workbooks again.
    """
    t = listed if listed is not None else listed_export_tags(cells, catalog, spec)
    if spec.batch_by_plant:  # unknown tags keep their positions, so batches stay when the catalog changes
        t = inc.tag_batches(t, spec.batch_size, group_cols=("plant",))
    t = t.where(F.col("tag").isNotNull())
    step = interval_micros(spec.interval)
    ck = inc.effective_checkpoints(checkpoints, spec.name).select("plant", "tag", "last_ts")
    t = t.join(ck, on=["plant", "tag"], how="left")
    start = F.when(F.col("last_ts").isNotNull(), F.timestamp_micros(F.unix_micros("last_ts") + F.lit(step))) \
        .otherwise(F.col("cod"))
    t = t.withColumn("start", start).withColumn("due", start).where(F.col("start").isNotNull())
    if spec.batch_size is None:
        t = t.withColumn("batch", F.lit(1))
    elif not spec.batch_by_plant:
        t = inc.tag_batches(t, spec.batch_size, group_cols=("plant", "start"))
    t = t.where(F.col("start") < F.lit(to_datetime(cutoff)))
    together = {"turbines": ["plant", "asset"], "plant_tag": ["plant"]}.get(spec.scope, ["plant", "batch"])
    if not spec.batch_by_plant and spec.scope == "tags":
        return t.withColumn("anchor", F.col("start"))
    t = t.withColumn("anchor", F.min("start").over(Window.partitionBy(*together)))
    if whole_files and spec.batch_by_plant:  # whole steps back, so buckets stay where they were
        wanted = F.unix_micros(F.greatest("anchor", F.least("cod", "start")))
        back = F.floor((F.unix_micros("start") - wanted) / F.lit(step)).cast("long") * F.lit(step)
        t = t.withColumn("start", F.timestamp_micros(F.unix_micros("start") - back))
    return t


def _statistics(spec: ExportSpec) -> F.Column:
    if spec.scope == "turbines":
        return F.when(F.col("role") == "state", F.array(F.lit("Avg"))).otherwise(
            F.array(*[F.lit(s) for s in spec.statistics]))
    return F.array(*[F.lit(s) for s in spec.statistics])


def export_layout(tags: DataFrame, spec: ExportSpec, cutoff, tag_map: DataFrame | None) -> DataFrame:
    """Per tag, slice and statistic: its file, column ordinal in the file and column name.

    A small table (tags x slices x statistics). Files are deterministic: battery
    ``<plant>BEST-File<NN>_<yyyyMMdd>.csv``; the others carry plant, asset, batch,
    slice start and end and a short hash of the file's tags, so equal names mean
    equal tags and times.
    """
    span = spec.max_days * MICROS_PER_DAY
    cut_us = instant_micros(cutoff)
    s0 = F.unix_micros("anchor")
    first = F.floor((F.unix_micros("start") - s0) / F.lit(span)).cast("int")
    n_slices = F.ceil((F.lit(cut_us) - s0) / F.lit(span)).cast("int")
    t = tags.withColumn("slice_no", F.explode(F.sequence(first, n_slices - 1)))
    lo = s0 + F.col("slice_no").cast("long") * F.lit(span)
    t = (t.withColumn("slice_start", F.timestamp_micros(lo))
         .withColumn("slice_end", F.timestamp_micros(F.least(lo + F.lit(span), F.lit(cut_us))))
         .withColumn("statistic", F.explode(_statistics(spec))))
    if spec.name == "battery":
        name = F.concat(F.col("plant"), F.lit("BEST-File"), F.lpad(F.col("batch").cast("string"), 2, "0"),
                        F.lit("_"), F.date_format("slice_start", "yyyyMMdd"), F.lit(".csv"))
        t = t.withColumn("file", name)
    else:
        if spec.scope == "tags":
            t = t.withColumn("asset", F.lit(None).cast("string"))
            keys = ["plant", "batch", "anchor", "slice_no"]
        else:
            keys = ["plant", "asset", "batch", "anchor", "slice_no"]
        h = t.groupBy(*keys).agg(
            F.substring(F.sha2(F.concat_ws("|", F.array_sort(F.collect_set("tag"))), 256), 1, 8).alias("_h"))
        t = t.join(h, on=keys, how="left")
        plant = F.regexp_replace(F.col("plant"), " ", "_")
        asset = F.regexp_replace(F.col("asset"), "[ /\\\\]", "_")
        name = F.concat_ws("_", plant, asset, F.concat(F.lit("B"), F.lpad(F.col("batch").cast("string"), 2, "0")),
                           F.date_format("slice_start", "yyyyMMddHHmm"), F.date_format("slice_end", "yyyyMMddHHmm"),
                           F.col("_h"))
        t = t.withColumn("file", F.concat(name, F.lit(".csv.zip" if spec.zipped else ".csv"))).drop("_h")
    stat_order = F.array_position(F.array(*[F.lit(x) for x in WIND_STATISTICS]), F.col("statistic"))
    w = Window.partitionBy("file").orderBy("_src", "_sheet", "_col", "_row", "tag", stat_order)
    t = t.withColumn("ordinal", F.dense_rank().over(w))
    source = F.concat(F.col("tag"), F.lit("_"), F.col("statistic")) if spec.name == "wind" else F.col("tag")
    t = t.withColumn("_source_col", source)
    if spec.map_file and tag_map is not None:
        m = read_tag_map(tag_map).where(F.col("map_file") == spec.map_file).select(
            F.col("old_tag").alias("_source_col"), F.col("new_tag").alias("_new"))
        t = t.join(m, on="_source_col", how="left")
    else:
        t = t.withColumn("_new", F.lit(None).cast("string"))
    return t.withColumn("column_name", F.coalesce("_new", "_source_col")).drop("_new", "_source_col")


def export_frame(readings: DataFrame, cells: DataFrame, catalog: DataFrame, checkpoints: DataFrame,
                 tag_map: DataFrame | None, spec: ExportSpec, as_of, *, chunk=None,
                 listed: DataFrame | None = None, whole_files: bool = False) -> DataFrame:
    """The long export: one row per (plant, tag, statistic, bucket) from each tag's start to the cutoff.

    Columns: export, plant, asset, server, tag, source_name, statistic, file,
    column_name, ordinal, batch, start, due, slice_no, slice_start, slice_end,
    bucket_ts, value. Buckets before ``due``, where the tag resumes, only complete a rewritten file.
    """
    cutoff = export_cutoff(as_of)
    tags = cut_lineage(planned_tags(cells, catalog, checkpoints, spec, cutoff, listed, whole_files))
    layout = cut_lineage(export_layout(tags, spec, cutoff, tag_map))
    bounds = tags.groupBy(*SERIES).agg(F.min("start").alias("range_start")).withColumn("range_end", F.lit(cutoff))
    s = summarize(readings, end=cutoff, interval=spec.interval, bounds=bounds, keys=SERIES, chunk=chunk)
    return _long_rows(s, tags, layout, spec, cutoff)


# What one summarised series belongs to.
SERIES = ("plant", "server", "tag")


def _long_rows(summaries: DataFrame, tags: DataFrame, layout: DataFrame, spec: ExportSpec, cutoff) -> DataFrame:
    """The rows of ``export_frame`` from its tags' summaries: every bucket of each tag, with or without a value."""
    step = interval_micros(spec.interval)
    span = spec.max_days * MICROS_PER_DAY
    s0 = F.unix_micros("start")
    n = F.ceil((F.lit(instant_micros(cutoff)) - s0) / F.lit(step)).cast("long")
    grid = tags.select(*SERIES, "start", "anchor").distinct()
    grid = grid.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    grid = grid.withColumn("bucket_ts", F.timestamp_micros(s0 + F.col("_k") * F.lit(step)))
    since = F.unix_micros("bucket_ts") - F.unix_micros("anchor")
    grid = grid.withColumn("slice_no", F.floor(since / F.lit(span)).cast("int")).drop("_k")
    vals = grid.join(summaries, on=[*SERIES, "bucket_ts"], how="left")
    vals = vals.join(layout.drop("start"), on=[*SERIES, "anchor", "slice_no"], how="inner")
    value = F.lit(None).cast("double")
    for stat, col in _STAT_COLUMN.items():
        if col in summaries.columns:
            value = F.when(F.col("statistic") == stat, F.col(col)).otherwise(value)
    return vals.select(F.lit(spec.name).alias("export"), "plant", "asset", "server", "tag", "source_name",
                       "statistic", "file", "column_name", "ordinal", "batch", "start", "due", "slice_no", "slice_start",
                       "slice_end", "bucket_ts", value.alias("value"))


def _file_columns(layout: DataFrame, spec: ExportSpec, cutoff) -> DataFrame:
    """The layout's rows that hold buckets, with ``first_us`` and ``next_us``: the tag's first bucket in the slice and
    the end of its last one."""
    step, start = interval_micros(spec.interval), F.unix_micros("start")

    def bucket_from(instant):
        return start + F.greatest(F.lit(0), F.ceil((F.unix_micros(instant) - start) / F.lit(step))).cast("long") * F.lit(step)

    return (layout.withColumn("export", F.lit(spec.name)).withColumn("zipped", F.lit(spec.zipped))
            .withColumn("first_us", bucket_from("slice_start"))
            .withColumn("next_us", F.least(bucket_from("slice_end"), F.lit(instant_micros(cutoff))))
            .where(F.col("first_us") < F.unix_micros("slice_end")))


def _write_files(summaries: DataFrame, todo: DataFrame, spec: ExportSpec, staging: str, manifest_path: str) -> DataFrame:
    """Write the files of ``todo`` from the summaries of their tags; the manifest.

    Each summary moves once, as plain numbers: a table with a row per tag tells its file and its place there.
    """
    numbers = cut_lineage(todo.select("file").distinct().withColumn("file_no", F.monotonically_increasing_id()))
    tag = [*SERIES, "asset", "anchor"]
    place = F.min("ordinal").over(Window.partitionBy("file", *SERIES))
    plan = cut_lineage(todo.join(numbers, on="file").withColumn("place", place))
    slices = F.collect_set(F.struct("slice_no", F.struct("file_no", "place").alias("at")))
    tags = bounded_broadcast(plan.groupBy(*tag).agg(F.map_from_entries(slices).alias("_slices")))
    slice_no = F.floor((F.unix_micros("bucket_ts") - F.unix_micros("anchor")) / F.lit(spec.max_days * MICROS_PER_DAY))
    values = (summaries.join(tags, on=list(SERIES))
              .withColumn("_at", F.try_element_at("_slices", slice_no.cast("int"))).where(F.col("_at").isNotNull())
              .select("_at.file_no", "_at.place", F.unix_micros("bucket_ts").alias("bucket_us"),
                      *[F.col(_STAT_COLUMN[s]).alias(s) for s in spec.statistics]))
    plan = plan.select("file_no", "file", "zipped", "export", "plant", "asset", "batch", "slice_start", "slice_end",
                       "place", "statistic", "ordinal", "column_name", "first_us")
    return files.write_planned_files(plan, values, interval_micros(spec.interval), staging, manifest_path)


@dataclasses.dataclass
class ExportRun:
    """Outcome of one export run: what was written, delivered and committed."""

    manifest: DataFrame
    audit: DataFrame
    checkpoints: DataFrame
    run_dir: str
    long_rows: Callable[[], DataFrame]

    @functools.cached_property
    def values(self) -> DataFrame:
        """The rows of ``export_frame`` for this run, also those of files that an earlier run delivered."""
        return self.long_rows()


# What was delivered: one tag's slice in one file.
DELIVERY = ["file", "plant", "server", "tag", "slice_start", "slice_end"]


def _delivery_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last run's log: delivered slices past each tag's checkpoint, and that checkpoint (``reached``)."""
    try:
        log = spark.read.parquet(os.path.join(state_dir, "deliveries"))
    except AnalysisException:  # no run yet
        return spark.createDataFrame([], "file string, plant string, server string, tag string, slice_start timestamp, "
                                         "slice_end timestamp, reached timestamp")
    return log.where(F.col("run") == log.agg(F.max("run")).first()[0]).drop("run")


def run_export(spark: SparkSession, readings: DataFrame, cells: DataFrame, catalog: DataFrame,
               checkpoints: DataFrame, tag_map: DataFrame | None, spec: ExportSpec, as_of, *,
               state_dir: str, copy: Callable[[str], None] | None = None, run_ts=None,
               attempts: int = 3, listed: DataFrame | None = None) -> ExportRun:
    """Write, publish and checkpoint one export run.

    ``state_dir`` is the export's shared folder: it keeps the delivery log and a
    new checkpoint snapshot per run. A file is not written again if every tag in
    it was delivered for the same slice, unless the tag's checkpoint was set back
    since. With ``copy`` None, transfer is off and staged files
    count as delivered.

    The run folder also gets two headed CSV reports: ``unknown_tags`` per server, and ``collisions``,
    the files held back because two of their columns would get one name.
    """
    run_id = f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    run_dir = os.path.join(state_dir, run_id)
    staging = os.path.join(run_dir, "staging")
    if listed is None:
        listed = cut_lineage(listed_export_tags(cells, catalog, spec))
    cutoff = export_cutoff(as_of)
    tags = cut_lineage(planned_tags(cells, catalog, checkpoints, spec, cutoff, listed, whole_files=True))
    layout = cut_lineage(export_layout(tags, spec, cutoff, tag_map))
    before = inc.effective_checkpoints(checkpoints, spec.name).select("plant", "tag", "last_ts")
    known = (_delivery_log(spark, state_dir).join(before, on=["plant", "tag"], how="left")
             .where(F.col("reached").isNull() | (F.col("last_ts") >= F.col("reached")))
             .select(*DELIVERY, F.lit(True).alias("known")))
    files.write_report(unknown_tags(cells, catalog, spec, listed), os.path.join(run_dir, "unknown_tags"),
                       partition_by="server")
    # The layout tells what each file will hold, so only tags and times still to be delivered are summarised.
    held = _file_columns(layout, spec, cutoff)
    clashes = cut_lineage(name_collisions(held))
    files.write_report(clashes, os.path.join(run_dir, "collisions"))
    parts = held.select(*DELIVERY).distinct()
    done = cut_lineage(parts.join(known, on=DELIVERY, how="left").groupBy("file")
                       .agg(F.every(F.coalesce("known", F.lit(False))).alias("delivered")).where("delivered"))
    wanted = held.join(done, on="file", how="left_anti")
    bounds = wanted.groupBy(*SERIES).agg(F.timestamp_micros(F.min("first_us")).alias("range_start"),
                                         F.timestamp_micros(F.max("next_us")).alias("range_end"))
    saved = os.path.join(run_dir, "summaries")
    (summarize(readings, end=cutoff, interval=spec.interval, bounds=bounds, keys=SERIES)
     .select(*SERIES, "bucket_ts", *[_STAT_COLUMN[s] for s in spec.statistics]).write.parquet(saved))
    summaries = spark.read.parquet(saved)

    def long_rows() -> DataFrame:
        if not done.isEmpty():
            return export_frame(readings, cells, catalog, checkpoints, tag_map, spec, as_of, listed=listed,
                                whole_files=True)
        return _long_rows(summaries, tags, layout, spec, cutoff)

    manifest = _write_files(summaries, wanted.join(clashes, on="file", how="left_anti"), spec, staging,
                            os.path.join(run_dir, "manifest"))
    if copy is None:
        audit = manifest.select("file", F.lit(0).alias("attempts"), F.lit(True).alias("delivered"),
                                F.lit(None).cast("string").alias("error"), "digest")
        audit.write.mode("overwrite").parquet(os.path.join(run_dir, "audit"))
        audit = spark.read.parquet(os.path.join(run_dir, "audit"))
    else:
        audit = files.publish(manifest, staging, copy, os.path.join(run_dir, "audit"), attempts=attempts,
                              delete_delivered=True)
    delivered = audit.select("file", "delivered").unionByName(done.select("file", "delivered"))
    keys = ["export", "plant", "tag"]
    slices = held.select(*keys, "asset", "slice_no", "file", "slice_end").distinct()
    step = interval_micros(spec.interval)
    slices = slices.withColumn("last_bucket", F.timestamp_micros(F.unix_micros("slice_end") - F.lit(step)))
    # A tag in the files of several turbines stands where the slowest of them does.
    per_asset = inc.advance_checkpoints(slices, delivered, keys=(*keys, "asset"))
    assets = slices.select(*keys, "asset").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("assets"))
    updates = (per_asset.groupBy(*keys).agg(F.min("last_ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
               .join(assets, on=keys).where("n = assets").select(*keys, "last_ts"))
    old = inc.effective_checkpoints(checkpoints)
    new = inc.upsert_checkpoints(old, updates, run_ts or dt.datetime.now(dt.timezone.utc))
    snap = os.path.join(run_dir, "checkpoints")
    new.write.mode("overwrite").parquet(snap)
    snapshot = spark.read.parquet(snap)
    reached = snapshot.where(F.col("export") == spec.name).select("plant", "tag", F.col("last_ts").alias("reached"))
    sent = parts.join(audit.where("delivered").select("file"), on="file", how="left_semi")
    log = sent.unionByName(known.drop("known")).distinct().join(reached, on=["plant", "tag"], how="left")
    (log.where(F.col("reached").isNull() | (F.unix_micros("slice_end") - F.lit(step) > F.unix_micros("reached")))
     .write.parquet(os.path.join(state_dir, "deliveries", f"run={run_id}")))
    return ExportRun(manifest, audit, snapshot, run_dir, long_rows)


def name_collisions(long: DataFrame) -> DataFrame:
    """Names that several columns of a file got by renaming: ``file``, ``column_name``, ``n``."""
    return (long.select("file", "column_name", "ordinal").distinct()
            .groupBy("file", "column_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def export_values(spark: SparkSession, folder: str, spec: ExportSpec, as_of) -> DataFrame:
    """The long export of one spec over the tables in ``folder``."""
    return export_frame(tables.readings(spark, folder), tables.cells(spark, folder),
                        tables.tag_catalog(spark, folder), tables.checkpoints(spark, folder),
                        tables.tag_map(spark, folder), spec, as_of)


def saved_listed_tags(spark: SparkSession, cells: DataFrame, catalog: DataFrame, spec: ExportSpec,
                      path: str) -> DataFrame:
    """``listed_export_tags`` written once as a table under ``path`` and read back."""
    listed_export_tags(cells, catalog, spec).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
