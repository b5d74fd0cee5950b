"""Export files, delivery and reports.

Files are written by executors: the long export rows are grouped by file and
each group (bounded by the batch size times the slice length) is widened and
written in its task. Names are deterministic, so a retried task rewrites the
same file; files go through ``storage``, so folders may lie on any shared file system.
The manifest and the delivery audit are written as tables and read back, so
side effects are never evaluated twice.
"""

from __future__ import annotations

import io
import json
import time
import zipfile
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflux import storage

MANIFEST_SCHEMA = ("export string, plant string, asset string, batch int, slice_start timestamp, "
                   "slice_end timestamp, file string, n_rows long, n_columns int, last_ts timestamp, digest string")
AUDIT_SCHEMA = "file string, attempts int, delivered boolean, error string, digest string"
# Ending of the note that a staged file was delivered.
RECEIPT = ".delivered.json"


def _csv_bytes(long: pa.Table) -> bytes:
    """Headed CSV with a row per time and a column per ordinal; of several values in one place the first filled one."""
    ordinals, first, column = np.unique(long["ordinal"].to_numpy(), return_index=True, return_inverse=True)
    times, row = np.unique(long["bucket_ts"].cast(pa.int64()).to_numpy(), return_inverse=True)
    wide = np.full((len(times), len(ordinals)), np.nan)
    _fill(wide, row, column, long["value"].to_numpy())
    return _wide_csv(times, long["column_name"].take(first).to_pylist(), wide)


def _fill(wide: np.ndarray, row: np.ndarray, column: np.ndarray, values: np.ndarray) -> None:
    filled = np.flatnonzero(~np.isnan(values))[::-1]
    wide[row[filled], column[filled]] = values[filled]


def _wide_csv(times: np.ndarray, names: list, wide: np.ndarray) -> bytes:
    index = pd.Index(pd.to_datetime(times, unit="us").strftime("%Y-%m-%d %H:%M:%S"), name="timestamp")
    buf = io.StringIO()
    pd.DataFrame(wide, index=index, columns=names).to_csv(buf)
    return buf.getvalue().encode()


def _zipped(name: str, data: bytes) -> bytes:
    """A ZIP archive of one file; equal content gives equal bytes."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return out.getvalue()


def export_file_writer(out_dir: str):
    """A grouped-map function writing one file per group and returning its manifest row."""

    def write(long: pa.Table) -> pa.Table:
        first = long.slice(0, 1)
        return _written(first, out_dir, _csv_bytes(long), pc.count_distinct(long["bucket_ts"]).as_py(),
                        pc.count_distinct(long["ordinal"]).as_py(), pc.max(long["bucket_ts"]))

    return write


def _written(first: pa.Table, out_dir: str, data: bytes, n_rows: int, n_columns: int, last_ts: pa.Scalar) -> pa.Table:
    """Write a file's content, zipped if its first row says so, and return its manifest row."""
    name = first["file"][0].as_py()
    if first["zipped"][0].as_py():
        data = _zipped(name.removesuffix(".zip"), data)
    digest = storage.write_file(storage.join(out_dir, name), data)
    row = first.select(["export", "plant", "asset", "batch", "slice_start", "slice_end", "file"])
    for column, value in (("n_rows", pa.scalar(n_rows, pa.int64())), ("n_columns", pa.scalar(n_columns, pa.int32())),
                          ("last_ts", last_ts), ("digest", pa.scalar(digest))):
        row = row.append_column(column, pa.array([value.as_py()], value.type))
    return row


def write_export_files(long: DataFrame, out_dir: str, manifest_path: str) -> DataFrame:
    """Write one headed, time-sorted wide file per ``file`` and return the materialised manifest.

    ``long`` needs ``file``, ``zipped``, ``export``, ``plant``, ``asset``, ``batch``,
    ``slice_start``, ``slice_end``, ``bucket_ts``, ``ordinal``, ``column_name``, ``value``.
    """
    spark = long.sparkSession
    cols = ["file", "zipped", "export", "plant", "asset", "batch", "slice_start", "slice_end", "bucket_ts",
            "ordinal", "column_name", "value"]
    manifest = long.select(*cols).groupBy("file").applyInArrow(export_file_writer(out_dir), MANIFEST_SCHEMA)
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def planned_file_writer(out_dir: str, step_us: int):
    """A cogrouped-map function writing one file from its planned columns and the values known for them."""

    def write(plan: pa.Table, values: pa.Table) -> pa.Table:
        end = plan["slice_end"].cast(pa.int64())[0].as_py()
        times = np.unique(np.concatenate([np.arange(t, end, step_us) for t in pc.unique(plan["first_us"]).to_pylist()]))
        ordinals, first, column = np.unique(plan["ordinal"].to_numpy(), return_index=True, return_inverse=True)
        wide = np.full((len(times), len(ordinals)), np.nan)
        bucket, place = values["bucket_us"].to_numpy(), values["place"].to_numpy()
        row = np.searchsorted(times, bucket)
        planned = times[np.minimum(row, len(times) - 1)] == bucket
        statistic, places = np.array(plan["statistic"].to_pylist()), plan["place"].to_numpy()
        for name in np.unique(statistic) if len(row) else ():
            of = np.full(max(places.max(), place.max()) + 1, -1)
            of[places[statistic == name]] = column[statistic == name]
            held = planned & (of[place] >= 0)
            _fill(wide, row[held], of[place][held], values[name].to_numpy()[held])
        data = _wide_csv(times, plan["column_name"].take(first).to_pylist(), wide)
        last = pa.scalar(int(times[-1]), pa.int64()).cast(plan["slice_end"].type)
        return _written(plan.slice(0, 1), out_dir, data, len(times), len(ordinals), last)

    return write


def write_planned_files(plan: DataFrame, values: DataFrame, step_us: int, out_dir: str, manifest_path: str) -> DataFrame:
    """Write the planned files like ``write_export_files``, from numbers only; return the materialised manifest.

    ``plan`` has a row per file column: ``file_no``, ``file``, ``zipped``, ``export``, ``plant``, ``asset``, ``batch``,
    ``slice_start``, ``slice_end``, ``place`` (a tag's number in the file), ``statistic``, ``ordinal``, ``column_name`` and
    ``first_us``, its first bucket. ``values`` has ``file_no``, ``place``, ``bucket_us`` and a column per
    statistic; buckets without a row stay blank in the file.
    """
    spark = plan.sparkSession
    manifest = plan.groupBy("file_no").cogroup(values.groupBy("file_no")).applyInArrow(
        planned_file_writer(out_dir, step_us), MANIFEST_SCHEMA)
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def folder_publisher(destination: str) -> Callable[[str], None]:
    """A copy function delivering a staged file into a destination folder."""

    def copy(path: str) -> None:
        storage.copy_file(path, storage.join(destination, storage.name_of(path)))

    return copy


def publish(manifest: DataFrame, staging_dir: str, copy: Callable[[str], None], audit_path: str, *,
            attempts: int = 3, wait_s: float = 0.0, delete_delivered: bool = True) -> DataFrame:
    """Deliver each staged file with bounded retries; delete it on success; return the audit table.

    The copy function runs in executor tasks, one call per file and attempt.
    Failed files are kept in the staging folder and reported.

    ``manifest`` holds ``file`` and the ``digest`` of its content. Before a delivered file is deleted, a receipt with
    its digest is left in its place, so a task that runs again after losing its executor reports the file as delivered
    and does not send it twice.
    """
    spark = manifest.sparkSession

    def deliver(batches):
        for pdf in batches:
            rows = []
            for name, digest in zip(pdf["file"], pdf["digest"]):
                path = storage.join(staging_dir, name)
                receipt = json.loads(storage.read_file(path + RECEIPT) or b"{}")
                ok = bool(receipt) and receipt["digest"] == digest
                tries, error = receipt["attempts"] if ok else 0, None
                while tries < attempts and not ok:
                    tries += 1
                    try:
                        copy(path)
                        ok = True
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if tries < attempts and wait_s:
                            time.sleep(wait_s)
                if ok:
                    error = None
                    storage.write_file(path + RECEIPT, json.dumps({"digest": digest, "attempts": tries}).encode())
                    if delete_delivered:
                        storage.delete_file(path)
                rows.append({"file": name, "attempts": tries, "delivered": ok, "error": error, "digest": digest})
            yield pd.DataFrame(rows, columns=["file", "attempts", "delivered", "error", "digest"])

    audit = manifest.select("file", "digest").mapInPandas(deliver, AUDIT_SCHEMA)
    audit.write.mode("overwrite").parquet(audit_path)
    return spark.read.parquet(audit_path)


def write_report(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Save a report as headed CSV, optionally one folder per value of a column (e.g. per server)."""
    w = df.write.mode("overwrite").option("header", True)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


# Rows of a log that one file holds at most, on average.
LOG_FILE_ROWS = 200_000


def write_log_files(log: DataFrame, key: str, out_dir: str, manifest_path: str) -> DataFrame:
    """Write a log as zipped, headed CSV files per value of ``key`` and return their names and digests.

    Values with many rows get several files, so no file is more than a task can hold.
    """
    spark = log.sparkSession
    parts = log.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(LOG_FILE_ROWS)).alias("_parts"))
    part = F.pmod(F.xxhash64(*log.columns), F.col("_parts")) + 1
    named = log.join(parts, key).withColumn(
        "_file", F.concat_ws("_", key, F.format_string("%03d.csv.zip", part))).drop("_parts")
    columns = log.columns

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        name = pdf["_file"].iloc[0]
        text = pdf[columns].sort_values(columns).to_csv(index=False)
        digest = storage.write_file(storage.join(out_dir, name), _zipped(name.removesuffix(".zip"), text.encode()))
        return pd.DataFrame([{"file": name, "n_rows": len(pdf), "digest": digest}])

    manifest = named.groupBy("_file").applyInPandas(write, "file string, n_rows long, digest string")
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
