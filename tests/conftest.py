"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from plantflux.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


READING_SCHEMA = ("server string, tag string, ts timestamp, value double, value_str string, is_good boolean, "
                  "seq bigint, received_at timestamp")


def make_readings(spark, rows):
    """Readings from (tag, 'YYYY-MM-DD HH:MM[:SS]', value, is_good[, seq[, value_str]]) tuples."""
    out = []
    for i, r in enumerate(rows):
        tag, when, value, good = r[:4]
        seq = r[4] if len(r) > 4 else i
        value_str = r[5] if len(r) > 5 else None
        t = ts(when)
        out.append(("S1", tag, t, value, value_str, good, seq, t))
    return spark.createDataFrame(out, READING_SCHEMA)


CELL_SCHEMA = "source string, sheet string, row_no int, col_no int, text string"


def make_cells(spark, source, sheet, grid):
    """Cells from a list of rows (lists of texts; None leaves the cell out)."""
    rows = []
    for r, line in enumerate(grid):
        for c, text in enumerate(line):
            if text is not None:
                rows.append((source, sheet, r, c, text))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def exchanges(df) -> int:
    """How often a query moves rows by key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
