"""Tag catalog operators: point lookups, pattern search, browsing, attributes, tag sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflux.functions.numeric import coerce_numeric
from plantflux.functions.tagfuncs import wildcard_regex


def catalog_points(catalog: DataFrame) -> DataFrame:
    """One row per ``(server, tag)``; repeated catalog rows of a point are copies."""
    return catalog.dropDuplicates(["server", "tag"])


def search_tags(catalog: DataFrame, patterns: list[str]) -> DataFrame:
    """Catalog points whose whole name matches a wildcard pattern, ignoring case.

    ``*`` matches any run of characters, ``?`` exactly one; everything else is
    literal. ``first_hit`` marks, per pattern, the match with the smallest tag
    (binary order, then server), which is what a single-hit lookup keeps.
    One scan of the catalog tests every pattern; no join is needed.
    """
    points = catalog_points(catalog).select("server", "tag")
    hits = F.array(*[F.when(F.col("tag").rlike(wildcard_regex(p)), F.lit(p)) for p in patterns])
    matched = (points.withColumn("pattern", F.explode(hits)).where(F.col("pattern").isNotNull()))
    first = matched.groupBy("pattern").agg(F.min(F.struct(F.col("tag").cast("binary").alias("b"), "server"))
                                           .alias("_first"))
    return (matched.join(first, on="pattern", how="left")
            .withColumn("first_hit", (F.col("tag").cast("binary") == F.col("_first.b"))
                        & (F.col("server") == F.col("_first.server")))
            .select("pattern", "server", "tag", "first_hit"))


def browse_tags(catalog: DataFrame, path: str = "", search: str = "") -> DataFrame:
    """Points under a path prefix, at any depth, whose remaining name contains ``search`` (both ignore case)."""
    points = catalog_points(catalog).select("server", "tag")
    lower = F.lower(F.col("tag"))
    rest = F.substring(F.col("tag"), len(path) + 1, 1 << 30)
    cond = lower.startswith(path.lower()) if path else F.lit(True)
    if search:
        cond = cond & F.lower(rest).contains(search.lower())
    depth = F.when(rest == "", F.lit(0)).otherwise(F.size(F.split(rest, r"\.", -1)))
    return points.where(cond).select("server", "tag", depth.cast("int").alias("depth"))


def lower_key_attributes(attributes: Column) -> Column:
    """Attribute pairs to a map with lower-cased keys; on a clash the greatest original key wins."""
    ordered = F.array_sort(F.transform(attributes, lambda kv: F.struct(
        kv["key"].cast("binary").alias("k"), kv["key"].alias("key"), kv["value"].alias("value"))))
    last = F.aggregate(
        ordered, F.create_map().cast("map<string,string>"),
        lambda acc, kv: F.map_concat(F.map_filter(acc, lambda k, v: k != F.lower(kv["key"])),
                                     F.create_map(F.lower(kv["key"]), kv["value"])))
    return last


def tag_attributes(catalog: DataFrame, chosen=("engunits", "zero", "span")) -> DataFrame:
    """Each point's id, type, units, descriptor and attributes (keys lower-cased), chosen keys as columns."""
    pts = catalog_points(catalog).withColumn("attrs", lower_key_attributes(F.col("attributes")))
    cols = [F.col("attrs").getItem(k).alias(k) for k in chosen]
    out = pts.select("server", "tag", "point_id", "point_type", "units", "descriptor", "attrs", *cols)
    if "span" in chosen:
        out = out.withColumn("span_value", coerce_numeric("span"))
    return out
