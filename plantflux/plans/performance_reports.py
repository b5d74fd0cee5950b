"""Performance of wind, solar and battery plants over the reporting period.

Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.functions.numeric import is_finite
from plantflux.functions.tagfuncs import trim_tag
from plantflux.operators import channels as ch
from plantflux.operators import performance
from plantflux.operators.cycles import charge_cycles
from plantflux.plans.summary_reports import PERIOD_END, PERIOD_START
from plantflux.session import bounded_broadcast
from plantflux.sources import tables

PERIOD_DAYS = 14


def _listed(spark: SparkSession, folder: str, export: str) -> DataFrame:
    listed = ch.channels(tables.cells(spark, folder)).where(F.col("export") == export)
    return listed.withColumn("plant", trim_tag("plant"))


def wind_power_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Every turbine's measured power curve: mean active power per half metre per second of wind speed."""
    return performance.power_curves(tables.readings(spark, folder), _listed(spark, folder, "wind"), PERIOD_START,
                                    PERIOD_END, speed_label="Wind Speed", power_label="Active Power")


def solar_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy of every solar plant by its inverters, its revenue meter and that meter's counter, to find
    losses and faulty meters."""
    return performance.energy_balance(
        tables.readings(spark, folder), _listed(spark, folder, "solar"), PERIOD_START, PERIOD_DAYS,
        inverter_label="Inverter Power Tag", revenue_label="Revenue Power Tag", counter_label="Revenue Energy Tag")


def inverter_specific_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy of every solar inverter per installed capacity, against the median inverter of its plant."""
    cells = tables.cells(spark, folder)
    power = ch.channels(cells).where((F.col("sheet") == "Channel_Tags") & (F.col("export") == "solar")
                                     & (F.col("label") == "Inverter Power Tag"))
    first = power.groupBy("source", "row_no").agg(F.min_by(F.struct("server", "tag"), "col_no").alias("_t"))
    sized = ch.convert_block_channel_list(cells).where(is_finite("dc_cap_mw") & (F.col("dc_cap_mw") > 0))
    inverters = sized.drop("server", "cod_text").join(first, on=["source", "row_no"]).select(
        "source", "row_no", "plant", "group_name", "dc_cap_mw", "_t.*")
    return performance.specific_yield(tables.readings(spark, folder), inverters, PERIOD_START, PERIOD_DAYS)


def battery_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Charge cycles of every battery bank by depth, from its state of charge, to compare wear."""
    listed = ch.channels(tables.cells(spark, folder)).where(
        (F.col("export") == "battery") & (F.substring_index("tag", ".", -1) == "SOC"))
    banks = bounded_broadcast(listed.select("plant", F.lower("server").alias("_lserver"), F.lower("tag").alias("_ltag"))
                              .distinct())
    cycles = charge_cycles(performance.readings_of(tables.readings(spark, folder), banks))
    return cycles.join(banks, (F.lower("server") == F.col("_lserver")) & (F.lower("tag") == F.col("_ltag"))).select(
        "plant", "server", "tag", "depth_bin", "cycles", "full_cycles")
