"""Validation of listed tags against the catalog and the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflux.functions.numeric import good_value
from plantflux.functions.tagfuncs import trim_tag
from plantflux.functions.timefuncs import floor_div, instant_micros, interval_micros, to_datetime
from plantflux.operators import channels as ch
from plantflux.operators.catalog import catalog_points
from plantflux.operators.samples import kept_samples
from plantflux.session import bounded_broadcast


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """``(server, _ltag) -> catalog_tag``: points keyed by server and lower-cased tag (smallest tag on a clash)."""
    pts = catalog_points(catalog)
    return (pts.groupBy("server", F.lower("tag").alias("_ltag"))
            .agg(F.min(F.struct(F.col("tag").cast("binary").alias("b"), F.col("tag").alias("t"))).alias("_m"))
            .select("server", "_ltag", F.col("_m.t").alias("catalog_tag")))


def match_catalog(listed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed ``(server, tag)`` rows with ``exists`` and ``catalog_tag`` (same server, tag equal ignoring case)."""
    look = catalog_lookup(catalog)
    j = listed.withColumn("_ltag", F.lower("tag")).join(look, on=["server", "_ltag"], how="left").drop("_ltag")
    return j.withColumn("exists", F.col("catalog_tag").isNotNull())


def wind_listed_tags(cells: DataFrame) -> DataFrame:
    """Distinct trimmed tags of wind sheets (Plant Active Power column and right of it) with the sheet's
    server: the PI Server Name of its first data row."""
    a = ch.annotate(cells).where(F.col("kind") == "wind")
    ws = Window.partitionBy(*ch.SHEET_KEYS)
    a = a.withColumn("_first", F.min(F.when(F.col("is_body"), F.col("row_no"))).over(ws))
    a = a.withColumn("_sheet_server", F.max(F.when(F.col("row_no") == F.col("_first"),
                                                   F.col("server_text"))).over(ws))
    t = ch.tag_cells(a)
    return t.select(trim_tag("_sheet_server").alias("server"), trim_tag("raw").alias("tag")).distinct()


def validate_tags(listed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per listed ``(server, tag)`` with whether the catalog knows it."""
    return match_catalog(listed.select("server", "tag").distinct(), catalog).select("server", "tag", "exists")


def validation_counts(report: DataFrame) -> DataFrame:
    """Per server: listed, existing and missing tag counts."""
    return report.groupBy("server").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("exists")).alias("existing"),
        F.count_if(~F.col("exists")).alias("missing"))


def tag_health(listed: DataFrame, catalog: DataFrame, readings: DataFrame, start, end, interval="15m") -> DataFrame:
    """Per listed tag: existence, recent data and statistics of its recent bucket averages.

    Bucket averages are event-weighted means of good kept samples per bucket
    anchored at ``start``; empty buckets are absent.
    """
    m = match_catalog(listed.select("server", "tag").distinct(), catalog)
    lo = instant_micros(start)
    step = interval_micros(interval)
    r = readings.where((F.col("ts") >= F.lit(to_datetime(start))) & (F.col("ts") < F.lit(to_datetime(end))))
    known = m.where(F.col("exists")).select("server", F.col("catalog_tag").alias("tag")).distinct()
    r = r.join(bounded_broadcast(known), on=["server", "tag"], how="left_semi")
    kept = kept_samples(r.select("server", "tag", "ts", "seq", "value", "is_good"))
    good = kept.where(good_value("is_good", "value"))
    buckets = (good.withColumn("_k", floor_div(F.unix_micros("ts") - F.lit(lo), step))
               .groupBy("server", "tag", "_k").agg(F.avg("value").alias("bavg")))
    stats = buckets.groupBy("server", "tag").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.max_by("bavg", "_k").alias("latest_value"),
        F.max("_k").alias("_kmax"),
        F.round(F.avg("bavg"), 4).alias("avg_value"),
        F.min("bavg").alias("min_value"), F.max("bavg").alias("max_value"))
    j = m.join(stats.withColumnRenamed("tag", "catalog_tag"), on=["server", "catalog_tag"], how="left")
    has = F.coalesce(F.col("data_points"), F.lit(0)) > 0
    error = F.when(~F.col("exists"), F.lit("Tag not found")).when(~has, F.lit("No recent data"))
    return j.select(
        "server", "tag", "exists", has.alias("has_recent_data"),
        F.coalesce("data_points", F.lit(0)).cast("long").alias("data_points"), "latest_value",
        F.timestamp_micros(F.lit(lo) + F.col("_kmax") * F.lit(step)).alias("latest_time"),
        "avg_value", "min_value", "max_value", error.alias("error"))


def health_summary(report: DataFrame, first_n: int = 20) -> DataFrame:
    """One row: counts of total, existing, missing, silent and active tags and the first ``first_n``
    missing and silent tags in binary order (a bounded top-k per status), with how many are left over."""
    counts = report.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("exists")).alias("existing"),
        F.count_if(~F.col("exists")).alias("missing"),
        F.count_if(F.col("exists") & ~F.col("has_recent_data")).alias("silent"),
        F.count_if(F.col("has_recent_data")).alias("active")).withColumn("_k", F.lit(0))

    def first(cond):
        top = (report.where(cond).select(F.col("tag").cast("binary").alias("b"), "tag")
               .orderBy("b").limit(first_n))
        return top.agg(F.array_sort(F.collect_list(F.struct("b", "tag"))).alias("_l")).select(
            F.transform("_l", lambda s: s["tag"]).alias("l")).withColumn("_k", F.lit(0))

    missing = first(~F.col("exists")).withColumnRenamed("l", "missing_first")
    silent = first(F.col("exists") & ~F.col("has_recent_data")).withColumnRenamed("l", "silent_first")
    out = counts.join(missing, on="_k", how="left").join(silent, on="_k", how="left")
    empty = F.array().cast("array<string>")
    mf = F.coalesce("missing_first", empty)
    sf = F.coalesce("silent_first", empty)
    return out.select(
        "total", "existing", "missing", "silent", "active", mf.alias("missing_first"),
        F.greatest(F.col("missing") - F.size(mf), F.lit(0)).cast("long").alias("missing_more"),
        sf.alias("silent_first"),
        F.greatest(F.col("silent") - F.size(sf), F.lit(0)).cast("long").alias("silent_more"))


def review_listings(current: DataFrame, following: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listings that only one of two channel-list revisions has: 'added' or 'removed', and whether the catalog
    knows the tag on a server that the listing gives.

    A listing is an (export, plant, tag); plants and tags are trimmed and tags compared ignoring case, so
    repeats and moves between files or rows give no row.
    """
    def side(listed, name):
        return listed.select("export", trim_tag("plant").alias("plant"), F.lower(trim_tag("tag")).alias("tag"),
                             F.lower("server").alias("_lserver"), F.lit(name).alias("change"))

    rows = side(current, "removed").unionByName(side(following, "added")).distinct()
    points = catalog.select(F.lower("server").alias("_lserver"), F.lower("tag").alias("tag"),
                            F.lit(True).alias("_known")).distinct()
    return (rows.join(points, on=["_lserver", "tag"], how="left").groupBy("export", "plant", "tag")
            .agg(F.min("change").alias("change"), F.max("change").alias("_other"),
                 F.max(F.coalesce("_known", F.lit(False))).alias("known"))
            .where("change = _other").drop("_other"))


def missing_by_plant(listed: DataFrame, catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Per plant: distinct listed tags (ignoring case), those unknown to the catalog, and known but silent ones."""
    lt = listed.select("plant", "server", F.lower("tag").alias("_ltag")).distinct()
    look = catalog_lookup(catalog)
    j = lt.join(look, on=["server", "_ltag"], how="left")
    active = (readings.where(good_value("is_good", "value")).groupBy("server", "tag").agg(F.lit(True).alias("_active"))
              .withColumnRenamed("tag", "catalog_tag"))
    j = j.join(active, on=["server", "catalog_tag"], how="left")
    known = F.col("catalog_tag").isNotNull()
    return j.groupBy("plant").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(~known).alias("unknown"),
        F.count_if(known & F.col("_active").isNull()).alias("silent"))
