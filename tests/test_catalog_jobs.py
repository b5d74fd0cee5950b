"""Catalog, channel-list and health jobs on small tables with results worked out by hand."""

from __future__ import annotations

import pytest

from plantflux.operators import catalog
from tests.conftest import make_cells, make_readings, ts

CATALOG_SCHEMA = ("server string, tag string, point_id long, point_type string, units string, descriptor string, "
                  "attributes array<struct<key:string,value:string>>, created_at timestamp")


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    """A wind plant with one known, one silent and one unknown signal tag, and a solar plant with two inverters."""
    folder = str(tmp_path_factory.mktemp("plant"))
    wind = make_cells(spark, "wind.xlsx", "Channel_Tags", [
        ["PlantName", "PI Server Name", "Plant Start (COD)", "Turbine Name", "Plant Active Power",
         "Wind Turbine Operating State", "Wind Speed"],
        ["Gale", "S1", "2024-03-01", "T1", "G.P", "G.T1.STATE", " g.t1.ws "],
        [None, None, None, "T2", None, None, "G.T2.WS"]])
    solar = make_cells(spark, "solar.xlsx", "Channel_Tags", [
        ["PlantName", "PI Server Name", "Plant Start (COD)", "Inverter Group Name", "Inverter Power Tag"],
        ["Sun", "S1", "3/1/2024", "I1", "S.I1.P "], [None, None, None, "I2", "S.I1.P"], [None, None, None, "I3", "B.I3.P"]])
    wind.unionByName(solar).write.parquet(f"{folder}/cells.parquet")
    points = [("S1", tag, i, "Float32", "MW", None, [("EngUnits", "MW")], ts("2024-01-01 00:00"))
              for i, tag in enumerate(["G.P", "G.T1.STATE", "G.T1.WS", "S.I1.P"])]
    spark.createDataFrame(points, CATALOG_SCHEMA).write.parquet(f"{folder}/tag_catalog.parquet")
    make_readings(spark, [("G.T1.WS", "2024-03-12 00:01", 4.0, True), ("G.T1.WS", "2024-03-12 00:05", 6.0, True),
                          ("G.T1.WS", "2024-03-12 00:20", 9.0, True), ("G.P", "2024-03-12 00:20", 1.0, False),
                          ("S.I1.P", "2024-03-01 00:00", 1.0, True)]).write.parquet(f"{folder}/readings.parquet")
    return folder


def test_browse_tags(spark, plant):
    points = catalog.browse_tags(spark.read.parquet(f"{plant}/tag_catalog.parquet"), "g.", "S")
    assert {(r["tag"], r["depth"]) for r in points.collect()} == {("G.T1.STATE", 2), ("G.T1.WS", 2)}


@pytest.fixture(scope="module")
def batteries(spark, tmp_path_factory):
    """One battery workbook that names two servers, one that names one, and a catalog in other letter case."""
    folder = str(tmp_path_factory.mktemp("batteries"))
    sheets = [make_cells(spark, source, "BEST_Tags", [["Plant Name", "PI Server Name", "Plant Start (COD)", "BEST Tags"],
                                                      *[["Cell", "S1", "2024-03-01", path] for path in paths]])
              for source, paths in {"two.xlsx": ["\\\\S1\\B.A", "\\\\S2\\B.B"], "one.xlsx": ["\\\\s1\\b.a"]}.items()]
    sheets[0].unionByName(sheets[1]).write.parquet(f"{folder}/cells.parquet")
    spark.createDataFrame([("S1", "B.a", 7, "Float32", None, None, [], ts("2024-01-01 00:00")),
                           ("S1", "X.REV.P", 8, "Float32", None, None, [], ts("2024-01-01 00:00"))],
                          CATALOG_SCHEMA).write.parquet(f"{folder}/tag_catalog.parquet")
    return folder
