"""Export shaping: statistic column names, tag renaming, long-to-wide widening.

Results stay long (one row per tag, statistic and bucket) through the whole
plan; files are widened only at the edge. ``to_wide`` pivots on column
*ordinals*, not names, because tags contain dots and may differ only in case.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.session import BROADCAST_MAX_ROWS, bounded_broadcast

# Statistic suffixes of wind export columns, in file order.
WIND_STATISTICS = ("Avg", "Min", "Max", "StD")

# Wide rows are shared out so that one task holds about this much of them; a value takes 8 bytes.
TASK_BYTES, VALUE_BYTES = 128 << 20, 8


def name_statistics(roles: DataFrame) -> DataFrame:
    """Wind column names: tag + ``_`` + statistic; signal and plant tags get all four, the state tag ``Avg``."""
    stats = F.when(F.col("role") == "state", F.array(F.lit("Avg"))).otherwise(
        F.array(*[F.lit(s) for s in WIND_STATISTICS]))
    out = roles.withColumn("statistic", F.explode(stats))
    return out.select("plant", "turbine", "tag", "role", "statistic",
                      F.concat(F.col("tag"), F.lit("_"), F.col("statistic")).alias("column_name"))


def apply_tag_map(names: DataFrame, mapping: DataFrame, *, map_file: str, source_col: str = "source_name",
                  group_cols=("export", "plant")) -> DataFrame:
    """Rename ``source_col`` through one mapping file; unmapped names stay; flag names colliding per group."""
    m = mapping.where(F.col("map_file") == map_file).select(
        F.col("old_tag").alias(source_col), F.col("new_tag").alias("_new"))
    out = names.join(m, on=source_col, how="left")
    out = out.withColumn("column_name", F.coalesce(F.col("_new"), F.col(source_col))).drop("_new")
    w = Window.partitionBy(*group_cols, "column_name")
    return out.withColumn("collides", F.size(F.collect_set(source_col).over(w)) > 1)


def to_wide(long: DataFrame, table_cols, time_col: str = "bucket_ts") -> DataFrame:
    """One row per table and timestamp, the outer alignment of the table's series.

    Tables (say, files or turbines) differ in their series, so value columns are numbered ``1`` to the widest
    table's count in the series' ``ordinal`` order, and ``names`` lists what each of a row's columns holds. ``long``
    needs ``tag``, ``statistic``, ``column_name``, ``ordinal`` and ``value``, and is read more than once.
    """
    keys = [*table_cols, "tag", "statistic", "column_name"]
    place = F.row_number().over(Window.partitionBy(*table_cols).orderBy("_o", "tag", "statistic", "column_name"))
    series = long.groupBy(*keys).agg(F.max("ordinal").alias("_o")).withColumn("_place", place).drop("_o")
    series = bounded_broadcast(series)
    n_series, widest = series.agg(F.count(F.lit(1)), F.max("_place")).first()
    widest = widest or 1
    names = series.groupBy(*table_cols).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_place", "column_name"))), lambda s: s["column_name"]).alias("names"))
    if n_series <= BROADCAST_MAX_ROWS:  # one name per series: wide rows need not be sorted to get theirs
        names = F.broadcast(names)
    # Long rows move, not wide ones: a row's values meet before they are widened. Since wide rows take far more room
    # than the long ones they come from, their size says how many tasks share them.
    n_rows = long.agg(F.approx_count_distinct(F.xxhash64(*table_cols, time_col))).first()[0]
    shares = math.ceil(n_rows * widest * VALUE_BYTES / TASK_BYTES)
    fixed = [max(shares, int(long.sparkSession.conf.get("spark.sql.shuffle.partitions")))] if shares > 1 else []
    cells = long.join(series, on=keys).select(*table_cols, time_col, "_place", "value")
    wide = (cells.repartition(*fixed, *table_cols, time_col).groupBy(*table_cols, time_col)
            .pivot("_place", list(range(1, widest + 1))).agg(F.first("value")))
    return names.join(wide, on=list(table_cols)).select(*table_cols, time_col, "names",
                                                        *[str(i) for i in range(1, widest + 1)])
