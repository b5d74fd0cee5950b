"""The shared progress log of all export runs, kept in numbered versions.

A version is one small file that names, per export, the table holding its entries. Runs write their table first and
then create the next version's file, which only one of several runs can do. The others find their version outdated,
merge into the newest one and try again, so runs at the same time lose nothing. Versions stay readable by number.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux import storage
from plantflux.sources.tables import CHECKPOINT_SCHEMA
from plantflux.sources.tag_map import read_checkpoints

ENTRY = ["export", "plant", "tag"]


class ProgressLog:
    """A progress log in a shared folder; a folder without one is an empty log, version 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _file(self, version: int) -> str:
        return storage.join(self.folder, "versions", f"{version:012d}.json")

    def latest(self) -> int:
        """The newest version's number."""
        names = [n.removesuffix(".json") for n in storage.names_in(storage.join(self.folder, "versions"))]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def _tables(self, version: int) -> dict[str, str]:
        """Per export the table of its entries."""
        return json.loads(storage.read_file(self._file(version))) if version else {}

    def read(self, version: int | None = None) -> DataFrame:
        """The entries of a version, by default the newest: ``export, plant, tag, last_ts, run_ts``."""
        held = self._tables(self.latest() if version is None else version)
        paths = [storage.join(self.folder, p) for p in held.values()]
        if not paths:
            return self.spark.createDataFrame([], CHECKPOINT_SCHEMA)
        return self.spark.read.parquet(*paths).select(*ENTRY, "last_ts", "run_ts")

    def write_entries(self, base: int, export: str, run: DataFrame) -> str:
        """Merge a run into the entries that version ``base`` holds for its export; the new table's name.

        An entry moves to the greatest ``last_ts`` logged for it, never back. ``was`` keeps the one before.
        """
        table = f"entries/{uuid.uuid4().hex}"
        old = self.read(base).where(F.col("export") == export)
        merged = read_checkpoints(old.unionByName(run.select(*old.columns).where(F.col("export") == export)))
        before = old.select(*ENTRY, F.col("last_ts").alias("was"))
        merged.join(before, ENTRY, "left").write.parquet(storage.join(self.folder, table))
        return table

    def commit(self, base: int, tables: dict[str, str]) -> bool:
        """Make ``tables`` part of version ``base + 1``; False if that version exists, so ``base`` is outdated."""
        content = json.dumps(self._tables(base) | tables).encode()
        return storage.create_new(self.spark, self._file(base + 1), content)

    def add_run(self, run: DataFrame, exports: list[str]) -> tuple[int, dict[str, str]]:
        """Commit a run's checkpoints of the named exports; the version's number and its new tables.

        When another run was faster, only entries of exports that it changed are merged again.
        """
        written: dict[str, tuple[str | None, str]] = {}
        while True:
            base = self.latest()
            held = self._tables(base)
            for export in exports:
                if export not in written or written[export][0] != held.get(export):
                    written[export] = held.get(export), self.write_entries(base, export, run)
            tables = {export: table for export, (_, table) in written.items()}
            if self.commit(base, tables):
                return base + 1, tables
