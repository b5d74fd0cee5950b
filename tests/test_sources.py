"""Sources: workbook decoding, REST page flattening, tag maps, progress logs, batch fetching."""

from __future__ import annotations

import datetime as dt
import json
import zipfile
from plantflux.sources.fetch import fetch_batches
from plantflux.sources.tag_map import read_checkpoints, read_tag_map

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _write_xlsx(path, sheets):
    """A minimal workbook: {sheet name: {"A1": text or number}} (made up for the test)."""
    shared, rels, entries, parts = [], [], [], {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rels.append(f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>')
        entries.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rows = {}
        for ref, val in cells.items():
            rows.setdefault(int(ref[1:]), []).append((ref, val))
        xml_rows = []
        for r in sorted(rows):
            cs = []
            for ref, val in rows[r]:
                if isinstance(val, str):
                    shared.append(val)
                    cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"><v>{val}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    parts["xl/workbook.xml"] = f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{"".join(entries)}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>'
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_tag_map_last_line_wins(spark):
    df = spark.createDataFrame([("m.csv", 1, " A ", "X"), ("m.csv", 5, "A", " Y "), ("m.csv", 2, "B", "Y"),
                                ("m.csv", 3, "C", "  "), ("m.csv", 4, "\t", "Z")],
                               "map_file string, row_no int, old_tag string, new_tag string")
    got = {r["old_tag"]: (r["new_tag"], r["collides"]) for r in read_tag_map(df).collect()}
    assert got == {"A": ("Y", True), "B": ("Y", True), "C": (None, False)}


def test_effective_checkpoints(spark):
    t = dt.datetime
    df = spark.createDataFrame([("solar", "P ", "A", t(2024, 3, 1), t(2024, 3, 2)),
                                ("solar", "P", "A\t", t(2024, 3, 1), t(2024, 3, 3)),
                                ("solar", "P", "A", t(2024, 2, 1), t(2024, 3, 9)),
                                ("solar", "P", "B", None, t(2024, 3, 9))],
                               "export string, plant string, tag string, last_ts timestamp, run_ts timestamp")
    got = [tuple(r) for r in read_checkpoints(df).collect()]
    assert got == [("solar", "P", "A", t(2024, 3, 1), t(2024, 3, 3))]
    assert read_checkpoints(df.limit(0)).count() == 0


def test_fetch_halves_a_failing_batch(spark):
    def fetch(tags, start, end):
        # A made-up historian that rejects any request naming the poisoned tag.
        if "BAD" in tags:
            raise RuntimeError("server rejected the request")
        return [(t, start, 1.0) for t in tags]

    day = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))
    req = spark.createDataFrame([(1, ["A", "B", "C", "BAD", "D", "E"], *day), (2, ["A", "BAD", "C", "D"], *day)],
                                "request_id long, tags array<string>, slice_start timestamp, slice_end timestamp")
    rows = fetch_batches(req, fetch, min_tags=2).collect()

    def tags(rid, kind):
        return sorted(r["tag"] for r in rows if r["request_id"] == rid and r["kind"] == kind)

    assert tags(1, "dropped") == ["BAD"] and tags(1, "point") == ["A", "B", "C", "D", "E"]
    assert tags(2, "dropped") == ["A", "BAD"] and tags(2, "point") == ["C", "D"]
