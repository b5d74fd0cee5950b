"""Channel lists: from workbook cells to one table of listed tags.

Input is the long ``cells(source, sheet, row_no, col_no, text)`` table, one row
per non-empty or explicitly blank cell, so many workbooks are normalised in one
job. ``annotate`` shuffles the cells once by ``(source, sheet)``; every later
window partitions by a superset of those keys, so the layout, header, labels,
fill-down, plant attributes and plant blocks all come out of that single
exchange. A sheet is bounded by the workbook format, never by data volume.

Layouts (``kind``):

* ``solar_flat`` - ``Channel_Tags`` with ``PlantName`` in row 0 and no ``Turbine Name``;
* ``solar_block`` - ``Channel_Tags`` whose column 0 opens key/value plant blocks
  with ``PlantName`` at row 2 or below; inverter rows stand to the right;
* ``wind`` - ``Channel_Tags`` with ``Turbine Name`` in row 0;
* ``tracker`` - ``Tracker_Tags``; ``battery`` - ``BEST_Tags``.

The header row is the first row holding one of the layout's labels (exact
text); each label's column is its leftmost occurrence in that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.numeric import coerce_numeric
from plantflux.functions.tagfuncs import not_blank, path_server, path_tag, remove_backslashes, trim_tag
from plantflux.functions.timefuncs import to_utc

SHEET_KEYS = ["source", "sheet"]

# Header labels of the channel-list layouts, as written in the workbooks.
PLANT_LABELS = ("PlantName", "PI Server Name", "Plant Start (COD)")
SOLAR_TAG_LABELS = ("Revenue Power Tag", "Revenue Energy Tag", "Revenue Reactive Tag",
                    "Inverter Power Tag", "Inverter Energy Tag", "Inverter Reactive Tag")
SOLAR_LABELS = ("Inverter Group Name", "DCCap (MW)") + SOLAR_TAG_LABELS
TRACKER_LABELS = PLANT_LABELS + ("Inverter Name", "Tracker Position Tags")
BATTERY_LABELS = PLANT_LABELS + ("BEST Tags",)
WIND_LABELS = PLANT_LABELS + ("Turbine Name", "Plant Active Power", "Wind Turbine Operating State")
# Block keys that mark a metering block, which is not exported.
DROPPED_BLOCK_KEYS = ("Plant meter unit", "Inverter meter unit")

LABELS_BY_KIND = {
    "solar_flat": PLANT_LABELS + SOLAR_LABELS,
    "solar_block": SOLAR_LABELS,
    "wind": WIND_LABELS,
    "tracker": TRACKER_LABELS,
    "battery": BATTERY_LABELS,
}
EXPORT_BY_KIND = {"solar_flat": "solar", "solar_block": "solar", "wind": "wind", "tracker": "tracker",
                  "battery": "battery"}
FLAT_KINDS = ("solar_flat", "wind", "tracker", "battery")


def _map_col(mapping: dict, key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr


def _label_match(kind: Column, text: Column) -> Column:
    expr = F.lit(False)
    for k, labels in LABELS_BY_KIND.items():
        expr = expr | ((kind == k) & text.isin(*labels))
    return expr


def _blank_to_null(c: Column) -> Column:
    return F.when(not_blank(c), c)


def annotate(cells: DataFrame, fail_without_header: bool = True) -> DataFrame:
    """Every distinct cell of a channel sheet with its sheet's layout and its row's plant context.

    Added columns: ``kind``, ``header_row``, ``is_body``, ``label`` (known label of
    the column, leftmost occurrence), ``header_text``, row texts ``plant_text``,
    ``server_text``, ``cod_text``, ``asset_text``, the carried-down ``fd_plant``,
    ``fd_server``, ``fd_cod`` texts, block fields ``block_start``, ``block_plant``,
    ``block_server``, ``block_cod``, ``block_dropped``, and the resolved ``plant``,
    ``plant_server``, ``plant_cod_text``, ``first_row``.
    """
    c = cells.where(F.col("sheet").isin("Channel_Tags", "Tracker_Tags", "BEST_Tags")).repartition(*SHEET_KEYS)
    c = c.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*SHEET_KEYS, "row_no", "col_no").orderBy(F.col("text").asc_nulls_last())))
    c = c.where(F.col("_rn") == 1).drop("_rn")
    ws = Window.partitionBy(*SHEET_KEYS)
    t, row, col, sheet = F.col("text"), F.col("row_no"), F.col("col_no"), F.col("sheet")
    c = (c.withColumn("_wind", F.max((row == 0) & (t == "Turbine Name")).over(ws))
         .withColumn("_flat", F.max((row == 0) & (t == "PlantName")).over(ws))
         .withColumn("_blocks", F.max((col == 0) & (row >= 2) & (trim_tag(t) == "PlantName")).over(ws)))
    kind = (F.when(sheet == "BEST_Tags", "battery").when(sheet == "Tracker_Tags", "tracker")
            .when(F.col("_wind"), "wind").when(F.col("_flat"), "solar_flat")
            .when(F.col("_blocks"), "solar_block").otherwise("solar_flat"))
    c = c.withColumn("kind", kind).drop("_wind", "_flat", "_blocks")
    match = _label_match(F.col("kind"), t)
    c = c.withColumn("_h", F.min(F.when(match, row)).over(ws))
    if fail_without_header:
        msg = F.concat(F.lit("no header row in sheet "), sheet, F.lit(" of "), F.col("source"))
        c = c.withColumn("header_row", F.when(F.col("_h").isNull(), F.raise_error(msg).cast("int"))
                         .otherwise(F.col("_h")))
    else:
        c = c.where(F.col("_h").isNotNull()).withColumn("header_row", F.col("_h"))
    c = c.drop("_h")
    head = row == F.col("header_row")
    c = c.withColumn("_lcol", F.min(F.when(head & match, col)).over(Window.partitionBy(*SHEET_KEYS, "text")))
    wc = Window.partitionBy(*SHEET_KEYS, "col_no")
    c = (c.withColumn("label", F.max(F.when(head & match & (col == F.col("_lcol")), t)).over(wc))
         .withColumn("header_text", F.max(F.when(head, t)).over(wc))
         .withColumn("is_body", row > F.col("header_row")).drop("_lcol"))
    wr = Window.partitionBy(*SHEET_KEYS, "row_no")
    body = F.col("is_body")

    def row_text(label):
        return F.max(F.when(body & (F.col("label") == label), t)).over(wr)

    c = (c.withColumn("plant_text", row_text("PlantName"))
         .withColumn("server_text", row_text("PI Server Name"))
         .withColumn("cod_text", row_text("Plant Start (COD)"))
         .withColumn("asset_text", F.coalesce(row_text("Inverter Group Name"), row_text("Inverter Name"),
                                              row_text("Turbine Name")))
         .withColumn("_key", F.max(F.when(col == 0, trim_tag(t))).over(wr))
         .withColumn("_val", F.max(F.when(col == 1, t)).over(wr)))
    down = Window.partitionBy(*SHEET_KEYS).orderBy("row_no").rangeBetween(Window.unboundedPreceding, 0)

    def carry(label):
        return F.last(F.when(body & (F.col("label") == label) & not_blank(t), t), ignorenulls=True).over(down)

    c = (c.withColumn("fd_plant", carry("PlantName")).withColumn("fd_server", carry("PI Server Name"))
         .withColumn("fd_cod", carry("Plant Start (COD)")))
    # Flat sheets: a plant's attributes come from the lowest body row holding its name.
    c = c.withColumn("_fplant", trim_tag("fd_plant"))
    wp = Window.partitionBy(*SHEET_KEYS, "_fplant")
    holds = body & not_blank("plant_text") & (trim_tag("plant_text") == F.col("_fplant"))
    c = c.withColumn("first_row", F.min(F.when(holds, row)).over(wp))
    at_first = row == F.col("first_row")
    c = (c.withColumn("_fserver", F.max(F.when(at_first, F.col("server_text"))).over(wp))
         .withColumn("_fcod", F.max(F.when(at_first, F.col("cod_text"))).over(wp)))
    # Block sheets: key/value blocks in columns 0-1 from row 2, each opened by PlantName.
    opens = (F.col("kind") == "solar_block") & (row >= 2) & (col == 0) & (trim_tag(t) == "PlantName")
    c = c.withColumn("block_start", F.last(F.when(opens, row), ignorenulls=True).over(down))
    wb = Window.partitionBy(*SHEET_KEYS, "block_start")
    key_cell = (col == 0) & F.col("block_start").isNotNull()

    def block_value(key):
        return F.max_by(F.col("_val"), F.when(key_cell & (F.col("_key") == key), row)).over(wb)

    c = (c.withColumn("block_plant", F.max(F.when((row == F.col("block_start")) & (col == 1), trim_tag(t))).over(wb))
         .withColumn("_bhs", F.max(key_cell & (F.col("_key") == "PI Server Name")).over(wb))
         .withColumn("_bhc", F.max(key_cell & (F.col("_key") == "Plant Start (COD)")).over(wb))
         .withColumn("_bs", block_value("PI Server Name"))
         .withColumn("_bc", block_value("Plant Start (COD)"))
         .withColumn("block_dropped", F.coalesce(F.max(key_cell & F.col("_key").isin(*DROPPED_BLOCK_KEYS)).over(wb),
                                                 F.lit(False))))
    c = (c.withColumn("block_server", F.when(F.col("_bhs"), F.col("_bs")).otherwise(F.lit("")))
         .withColumn("block_cod", F.when(F.col("_bhc"), F.col("_bc")).otherwise(F.lit(""))))
    is_block = F.col("kind") == "solar_block"
    kept_block = F.col("block_start").isNotNull() & ~F.col("block_dropped")
    plant = F.when(is_block, F.when(kept_block, _blank_to_null(F.col("block_plant")))) \
        .otherwise(_blank_to_null(F.col("_fplant")))
    server = F.when(is_block, F.when(kept_block, F.col("block_server"))).otherwise(F.col("_fserver"))
    cod = F.when(is_block, F.when(kept_block, F.col("block_cod"))).otherwise(F.col("_fcod"))
    return (c.withColumn("plant", plant)
            .withColumn("plant_server", _blank_to_null(trim_tag(server)))
            .withColumn("plant_cod_text", cod)
            .withColumnRenamed("_key", "row_key")
            .drop("_val", "_fplant", "_fserver", "_fcod", "_bhs", "_bhc", "_bs", "_bc"))


def tag_cells(annotated: DataFrame) -> DataFrame:
    """Non-blank tag cells of every layout with label and role.

    Solar: the six Revenue/Inverter tag columns (Revenue tags are plant tags).
    Tracker: Tracker Position Tags. Battery: BEST Tags. Wind: the Plant Active
    Power column and every column from the operating state on.
    """
    a = annotated
    ws = Window.partitionBy(*SHEET_KEYS)
    head = F.col("row_no") == F.col("header_row")
    a = (a.withColumn("_pap", F.min(F.when(head & (F.col("label") == "Plant Active Power"), F.col("col_no"))).over(ws))
         .withColumn("_state", F.min(F.when(head & (F.col("label") == "Wind Turbine Operating State"),
                                            F.col("col_no"))).over(ws)))
    kind, label, col = F.col("kind"), F.col("label"), F.col("col_no")
    solar = kind.isin("solar_flat", "solar_block")
    is_tag = (
        (solar & label.isin(*SOLAR_TAG_LABELS))
        | ((kind == "tracker") & (label == "Tracker Position Tags"))
        | ((kind == "battery") & (label == "BEST Tags"))
        | ((kind == "wind") & ((col == F.col("_pap")) | (col >= F.col("_state")))))
    role = (F.when(solar & label.startswith("Revenue"), "plant")
            .when((kind == "wind") & (col == F.col("_pap")), "plant")
            .when((kind == "wind") & (col == F.col("_state")), "state")
            .otherwise("signal"))
    label_out = F.when(kind == "wind", F.col("header_text")).otherwise(label)
    return (a.where(F.col("is_body") & is_tag & not_blank("text"))
            .withColumn("role", role).withColumn("label", label_out).withColumn("raw", F.col("text"))
            .drop("_pap", "_state"))


def channels(cells: DataFrame) -> DataFrame:
    """One row per listed tag cell: export, plant, server, start date, asset, label, role, tag.

    Tags are trimmed of spaces and tabs; tracker tags lose backslashes; battery
    paths ``\\\\server\\tag`` or ``//server/tag`` give their own server. Rows
    without a plant (including those of dropped blocks) are dropped.
    """
    t = tag_cells(annotate(cells)).where(F.col("plant").isNotNull())
    kind = F.col("kind")
    tag = (F.when(kind == "tracker", trim_tag(remove_backslashes("raw")))
           .when(kind == "battery", path_tag("raw"))
           .otherwise(trim_tag("raw")))
    server = F.when(kind == "battery", F.coalesce(path_server("raw"), F.col("plant_server"))) \
        .otherwise(F.col("plant_server"))
    asset = F.when(kind != "battery", _blank_to_null(trim_tag("asset_text")))
    return t.select(*SHEET_KEYS, "row_no", "col_no", _map_col(EXPORT_BY_KIND, kind).alias("export"), "plant",
                    server.alias("server"), to_utc("plant_cod_text").alias("cod"), asset.alias("asset"), "label",
                    "role", tag.alias("tag"))


def promote_header(cells: DataFrame) -> DataFrame:
    """Wind sheets: every body cell named by the row-0 cell of its column."""
    a = annotate(cells, fail_without_header=False).where(F.col("kind") == "wind")
    head0 = F.max(F.when(F.col("row_no") == 0, F.col("text"))).over(Window.partitionBy(*SHEET_KEYS, "col_no"))
    return (a.withColumn("column_name", head0).where(F.col("row_no") > 0)
            .select(*SHEET_KEYS, "row_no", "col_no", "column_name", "text"))


def extract_columns(cells: DataFrame) -> DataFrame:
    """Tracker and battery sheets: the cells below the header under each known label's leftmost column."""
    a = annotate(cells).where(F.col("kind").isin("tracker", "battery"))
    return a.where(F.col("is_body") & F.col("label").isNotNull()).select(
        *SHEET_KEYS, "header_row", "label", "row_no", "text")


def _one_per_row(a: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SHEET_KEYS, "row_no").orderBy("col_no")
    return a.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def fill_down(cells: DataFrame) -> DataFrame:
    """Flat sheets: plant, server and start date text carried down blank cells, each column separately."""
    a = annotate(cells, fail_without_header=False).where(F.col("kind").isin(*FLAT_KINDS) & F.col("is_body"))
    return _one_per_row(a).select(*SHEET_KEYS, "row_no", F.col("fd_plant").alias("plant"),
                                  F.col("fd_server").alias("server"), F.col("fd_cod").alias("cod_text"))


def plant_attributes(cells: DataFrame) -> DataFrame:
    """Flat sheets: each plant's server and start date from the plant's first row."""
    a = annotate(cells, fail_without_header=False).where(F.col("kind").isin(*FLAT_KINDS) & F.col("is_body"))
    first = a.where((F.col("row_no") == F.col("first_row")) & F.col("plant").isNotNull())
    return _one_per_row(first).select(
        *SHEET_KEYS, "plant", F.col("plant_server").alias("server"),
        F.when(not_blank("plant_cod_text"), to_utc("plant_cod_text")).alias("cod"), "first_row")


def plant_blocks(cells: DataFrame) -> DataFrame:
    """Block sheets: one record per plant block (last repeated key wins; absent server or date is '')."""
    a = annotate(cells, fail_without_header=False).where(F.col("kind") == "solar_block")
    opening = a.where((F.col("row_no") == F.col("block_start")) & (F.col("col_no") == 0))
    return opening.select(*SHEET_KEYS, F.col("block_start").alias("start_row"), F.col("block_plant").alias("plant"),
                          F.col("block_server").alias("server"), F.col("block_cod").alias("cod_text"),
                          F.col("block_dropped").alias("dropped"))


def convert_block_channel_list(cells: DataFrame) -> DataFrame:
    """Block sheets as flat rows: each inverter row with its kept block's plant, server and start date text."""
    a = annotate(cells).where((F.col("kind") == "solar_block") & F.col("is_body"))
    dc = F.max(F.when(F.col("label") == "DCCap (MW)", F.col("text"))).over(Window.partitionBy(*SHEET_KEYS, "row_no"))
    a = a.withColumn("_dc", dc)
    rows = _one_per_row(a).where(not_blank("asset_text") & F.col("block_start").isNotNull()
                                 & ~F.col("block_dropped"))
    return rows.select("source", "row_no", F.col("block_plant").alias("plant"), F.col("block_server").alias("server"),
                       F.col("block_cod").alias("cod_text"), trim_tag("asset_text").alias("group_name"),
                       coerce_numeric("_dc").alias("dc_cap_mw"))


def unpivot_tags(cells: DataFrame) -> DataFrame:
    """Non-blank tag cells in reading order with an ordinal per sheet.

    Column-major for solar, tracker and battery; row-major for wind, whose tag
    columns are the operating state and every column right of it.
    """
    t = tag_cells(annotate(cells)).where(~((F.col("kind") == "wind") & (F.col("role") == "plant")))
    wind = F.col("kind") == "wind"
    first = F.when(wind, F.col("row_no")).otherwise(F.col("col_no"))
    second = F.when(wind, F.col("col_no")).otherwise(F.col("row_no"))
    w = Window.partitionBy(*SHEET_KEYS).orderBy(first, second)
    return t.select(*SHEET_KEYS, "row_no", "col_no", trim_tag("raw").alias("tag"),
                    F.row_number().over(w).cast("int").alias("ordinal"))


def wind_roles(cells: DataFrame) -> DataFrame:
    """Wind plants' power tag and, per turbine, the operating-state tag and signal tags.

    The plant tag is the plant's first non-blank Plant Active Power cell; it is
    removed from turbine lists. Turbines without tags give no rows.
    """
    ch = channels(cells).where(F.col("export") == "wind")
    plant_tag = (ch.where(F.col("role") == "plant").groupBy("plant")
                 .agg(F.min_by("tag", F.struct("row_no", "source", "col_no")).alias("plant_tag")))
    turb = (ch.where(F.col("role").isin("state", "signal") & F.col("asset").isNotNull())
            .join(plant_tag, on="plant", how="left")
            .where(~F.col("tag").eqNullSafe(F.col("plant_tag")))
            .select("plant", F.col("asset").alias("turbine"), "tag", "role"))
    plants = plant_tag.select("plant", F.lit(None).cast("string").alias("turbine"),
                              F.col("plant_tag").alias("tag"), F.lit("plant").alias("role"))
    return turb.unionByName(plants).dropDuplicates(["plant", "turbine", "tag", "role"])
