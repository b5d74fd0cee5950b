"""Channel-list normalisation on small made-up workbooks of every layout."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantflux.operators import channels as ch
from tests.conftest import make_cells

HEAD = ["PlantName", "PI Server Name", "Plant Start (COD)", "Inverter Group Name", "Revenue Power Tag",
        "Revenue Energy Tag", "Revenue Reactive Tag", "Inverter Power Tag", "Inverter Energy Tag",
        "Inverter Reactive Tag"]


def flat_solar(spark):
    return make_cells(spark, "solar.xlsx", "Channel_Tags", [
        HEAD,
        ["Plant A ", "SRV1", "45292.5", "INV01", "A.REV.P", "A.REV.E", None, " A.INV01.P\t", "A.INV01.E", ""],
        [None, None, None, "INV02", None, None, None, "A.INV02.P", "A.INV01.E", None],
        ["Plant B", "SRV2", "TBD", "INV01", "B.REV.P", None, None, "B.INV01.P", None, None],
    ])


def block_solar(spark):
    head = [None, None, None, "Inverter Group Name", "DCCap (MW)"] + HEAD[4:]
    return make_cells(spark, "blocks.xlsx", "Channel_Tags", [
        ["Notes (made up for the test)"], ["more notes"], head,
        ["PlantName", "Plant C", None, "G1", "1.5", "C.REV.P", None, None, "C.G1.P"],
        ["PI Server Name", "SRV3", None, "G2", "x", None, None, None, "C.G2.P"],
        ["Plant Start (COD)", "2024-02-01", None, "G3", "2.0", None, None, None, "C.G3.P"],
        ["PI Server Name", "SRV3B", None, None, None],
        ["PlantName", "Meter", None, "G4", "1", None, None, None, "M.G4.P"],
        ["Plant meter unit", "yes"],
    ])


def wind(spark):
    return make_cells(spark, "wind.xlsx", "Channel_Tags", [
        ["PlantName", "PI Server Name", "Plant Start (COD)", "Turbine Name", "Plant Active Power",
         "Wind Turbine Operating State", "Wind Speed", "Active Power"],
        ["Wind W", "SRV4", "2024-02-26", "WTG01", "W.PLANT.P", "W.T1.STATE", "W.T1.WSPD", "W.T1.P",
         "W.PLANT.P"],
        [None, None, None, "WTG02", None, "W.T2.STATE", " W.T2.WSPD ", None],
        [None, None, None, None, None, "W.T3.STATE"],
    ])


def tracker_and_battery(spark):
    t = make_cells(spark, "solar.xlsx", "Tracker_Tags", [
        ["Channel list - rev 3"],
        ["PlantName", "PI Server Name", "Plant Start (COD)", "Inverter Name", "Tracker Position Tags"],
        ["Plant A", "SRV1", "2024-03-01", "INV01", "\\A.TRK01.POS"],
    ])
    b = make_cells(spark, "battery.xlsx", "BEST_Tags", [
        ["PlantName", "PI Server Name", "Plant Start (COD)", "BEST Tags"],
        ["Store S", "SRV5", "3/1/2024", "\\\\SRV5\\S.PCS.P"],
        [None, None, None, "//SRV6/S.BANK.SOC"],
        [None, None, None, "S.BANK.V"],
    ])
    return t.unionByName(b)


@pytest.fixture(scope="module")
def cells(spark):
    return flat_solar(spark).unionByName(block_solar(spark)).unionByName(wind(spark)).unionByName(
        tracker_and_battery(spark))


def test_one_schema_for_all_layouts(cells):
    rows = ch.channels(cells).collect()
    by = {(r["source"], r["row_no"], r["col_no"]): r for r in rows}
    a = by[("solar.xlsx", 1, 7)]
    assert (a["plant"], a["server"], a["tag"], a["role"], a["export"]) == ("Plant A", "SRV1", "A.INV01.P", "signal",
                                                                          "solar")
    assert a["cod"] == dt.datetime(2024, 1, 1, 12)
    assert by[("solar.xlsx", 2, 7)]["plant"] == "Plant A"
    assert by[("solar.xlsx", 1, 4)]["role"] == "plant"
    assert by[("solar.xlsx", 3, 4)]["cod"] is None
    assert ("solar.xlsx", 1, 9) not in by
    c = by[("blocks.xlsx", 4, 8)]
    assert (c["plant"], c["server"], c["cod"]) == ("Plant C", "SRV3B", dt.datetime(2024, 2, 1))
    assert not any(r["tag"] == "M.G4.P" for r in rows)
    w = by[("wind.xlsx", 1, 5)]
    assert (w["role"], w["asset"], w["label"]) == ("state", "WTG01", "Wind Turbine Operating State")
    assert by[("wind.xlsx", 1, 8)]["label"] is None and by[("wind.xlsx", 2, 6)]["tag"] == "W.T2.WSPD"
    assert by[("solar.xlsx", 2, 4)]["tag"] == "A.TRK01.POS"
    bat = sorted((r["server"], r["tag"]) for r in rows if r["export"] == "battery")
    assert bat == [("SRV5", "S.BANK.V"), ("SRV5", "S.PCS.P"), ("SRV6", "S.BANK.SOC")]


def test_blocks_and_conversion(cells):
    blocks = {r["start_row"]: r for r in ch.plant_blocks(cells).collect()}
    assert blocks[3]["server"] == "SRV3B" and blocks[3]["cod_text"] == "2024-02-01" and not blocks[3]["dropped"]
    assert blocks[7]["dropped"] and blocks[7]["server"] == ""
    flat = ch.convert_block_channel_list(cells).orderBy("row_no").collect()
    assert [(r["row_no"], r["group_name"], r["dc_cap_mw"]) for r in flat] == [(3, "G1", 1.5), (4, "G2", None),
                                                                              (5, "G3", 2.0)]


def test_fill_down_and_plant_attributes(cells):
    fd = {(r["source"], r["sheet"], r["row_no"]): r for r in ch.fill_down(cells).collect()}
    assert fd[("solar.xlsx", "Channel_Tags", 2)]["plant"] == "Plant A "
    assert fd[("solar.xlsx", "Channel_Tags", 2)]["server"] == "SRV1"
    attrs = {(r["sheet"], r["plant"]): r for r in ch.plant_attributes(cells).collect()}
    assert attrs[("Channel_Tags", "Plant A")]["first_row"] == 1
    assert attrs[("BEST_Tags", "Store S")]["cod"] == dt.datetime(2024, 3, 1)


def test_unpivot_order(cells):
    u = ch.unpivot_tags(cells).where(F.col("source") == "solar.xlsx").where(F.col("sheet") == "Channel_Tags")
    got = [(r["row_no"], r["col_no"]) for r in u.orderBy("ordinal").collect()]
    assert got[:3] == [(1, 4), (3, 4), (1, 5)]
    w = ch.unpivot_tags(cells).where(F.col("source") == "wind.xlsx").orderBy("ordinal").collect()
    assert [(r["row_no"], r["col_no"]) for r in w][:4] == [(1, 5), (1, 6), (1, 7), (1, 8)]


def test_wind_roles(cells):
    roles = {(r["turbine"], r["tag"], r["role"]) for r in ch.wind_roles(cells).collect()}
    assert (None, "W.PLANT.P", "plant") in roles
    assert ("WTG01", "W.PLANT.P", "signal") not in roles
    assert ("WTG02", "W.T2.WSPD", "signal") in roles and ("WTG01", "W.T1.STATE", "state") in roles
    assert not any(t == "W.T3.STATE" for _, t, _ in roles)


def test_missing_header_fails(spark):
    bad = make_cells(spark, "bad.xlsx", "BEST_Tags", [["no labels here"], ["at all"]])
    with pytest.raises(Exception, match="no header row"):
        ch.channels(bad).collect()


def test_extract_columns_leftmost_label(spark):
    t = make_cells(spark, "t.xlsx", "Tracker_Tags", [
        ["note"], ["PlantName", "Tracker Position Tags", "Tracker Position Tags"], ["P", "T1", "T2"]])
    got = [(r["label"], r["text"]) for r in ch.extract_columns(t).collect()]
    assert sorted(got) == [("PlantName", "P"), ("Tracker Position Tags", "T1")]


def test_cell_order_and_copies_do_not_matter(spark, cells):
    shuffled = cells.unionByName(cells.limit(7)).orderBy(F.rand(3)).repartition(3)
    cols = ["source", "sheet", "row_no", "col_no", "export", "plant", "server", "cod", "asset", "label", "role",
            "tag"]
    a = sorted(tuple(r) for r in ch.channels(cells).select(*cols).collect())
    b = sorted(tuple(r) for r in ch.channels(shuffled).select(*cols).collect())
    assert a == b
