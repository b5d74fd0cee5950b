"""Tag renaming files and the export progress log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.tagfuncs import not_blank, trim_tag


def read_tag_map(tag_map: DataFrame) -> DataFrame:
    """One mapping per ``(map_file, old_tag)``: the trimmed new name of the old name's last line.

    A blank new name leaves the tag unmapped (NULL). ``collides`` marks old names
    of one file mapped onto the same new name.
    """
    m = tag_map.select("map_file", "row_no", trim_tag("old_tag").alias("old_tag"),
                       F.when(not_blank("new_tag"), trim_tag("new_tag")).alias("new_tag"))
    m = m.where(not_blank("old_tag"))
    last = m.groupBy("map_file", "old_tag").agg(F.max_by("new_tag", "row_no").alias("new_tag"))
    w = Window.partitionBy("map_file", "new_tag")
    n = F.when(F.col("new_tag").isNotNull(), F.count(F.lit(1)).over(w)).otherwise(F.lit(0))
    return last.withColumn("collides", n > 1).select("map_file", "old_tag", "new_tag", "collides")


def read_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """One effective checkpoint per ``(export, plant, tag)`` (trimmed, exact after trimming).

    ``last_ts`` is the greatest non-null one; ``run_ts`` the greatest run time among
    rows holding it. Rows without ``last_ts`` are ignored; copies count once.
    """
    c = checkpoints.where(F.col("last_ts").isNotNull()).select(
        "export", trim_tag("plant").alias("plant"), trim_tag("tag").alias("tag"), "last_ts", "run_ts")
    best = F.max(F.struct("last_ts", "run_ts")).alias("_m")
    return c.groupBy("export", "plant", "tag").agg(best).select("export", "plant", "tag", "_m.last_ts", "_m.run_ts")
