"""Jobs over the versioned progress log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux import storage
from plantflux.plans.stream_jobs import new_state_dir
from plantflux.session import cut_lineage
from plantflux.sinks.progress_log import ProgressLog
from plantflux.sources import tables

REPLAY_PROGRESS_LOG_SQL = """
WITH entries AS (
  SELECT DISTINCT export, trim(plant, ' \t') AS plant, trim(tag, ' \t') AS tag, run_ts::DATE AS run_day, last_ts
  FROM checkpoints),
runs AS (SELECT DISTINCT export, run_day FROM entries),
after AS (
  SELECT r.export, r.run_day, e.plant, e.tag, max(e.last_ts) AS last_ts,
         max(e.last_ts) FILTER (WHERE e.run_day < r.run_day) AS was
  FROM runs r JOIN entries e ON e.export = r.export AND e.run_day <= r.run_day WHERE e.last_ts IS NOT NULL GROUP BY ALL)
SELECT r.export, r.run_day, count(a.tag) FILTER (WHERE was IS NULL) AS added,
       count(*) FILTER (WHERE last_ts > was) AS moved, count(a.tag) AS entries, max(last_ts) AS latest_ts
FROM runs r LEFT JOIN after a USING (export, run_day) GROUP BY ALL"""


def replay_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged export run committed again to one versioned log, and what each of them changed.

    All runs of a day are committed at the same time, as the exports of a fleet would.
    """
    logged = cut_lineage(tables.checkpoints(spark, folder).withColumn("run_day", F.to_date("run_ts")))
    days: dict = {}
    for run in logged.select("export", "run_day").distinct().collect():
        days.setdefault(run["run_day"], []).append(run["export"])
    log = ProgressLog(spark, storage.join(new_state_dir(spark, "progress"), "log"))

    def commit(day, export: str) -> tuple:
        run = logged.where((F.col("run_day") == F.lit(day)) & (F.col("export") == export)).drop("run_day")
        _, written = log.add_run(run, [export])
        return export, day, written[export].rsplit("/", 1)[-1]

    done = []
    with ThreadPoolExecutor(max_workers=8) as pool:
        for day in sorted(days):
            done += pool.map(lambda export: commit(day, export), days[day])
    runs = spark.createDataFrame(done, "export string, run_day date, written string")
    if not done:
        return runs.select("export", "run_day", *[F.lit(0).cast("long").alias(c) for c in ("added", "moved", "entries")],
                           F.lit(None).cast("timestamp").alias("latest_ts"))
    held = spark.read.parquet(*[storage.join(log.folder, "entries", name) for *_, name in done])
    held = held.withColumn("written", F.element_at(F.split(F.input_file_name(), "/"), -2)).groupBy("written").agg(
        F.count_if(F.col("was").isNull()).alias("added"), F.count_if(F.col("last_ts") > F.col("was")).alias("moved"),
        F.count(F.lit(1)).alias("entries"), F.max("last_ts").alias("latest_ts"))
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "moved", "entries")]
    return runs.join(held, "written", "left").select("export", "run_day", *count, "latest_ts")
