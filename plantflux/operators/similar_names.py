"""Finding the most similar names within a few edits, without comparing every name with every other.

Two names are at most k edits apart only if deleting at most k characters from each can give the same text. So
names meet in a join on such shortened forms, and only pairs that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflux.functions.tagfuncs import trim_tag
from plantflux.session import cut_lineage


def _one_shorter(name: Column) -> Column:
    size = F.char_length(name)
    forms = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(
        name.substr(F.lit(1), i - F.lit(1)), name.substr(i + F.lit(1), size)))
    return F.array_distinct(forms)


def shortened_forms(name: Column, deletions: int) -> Column:
    """Hashes of the name and of all texts left when up to ``deletions`` of its characters are deleted."""
    level = F.array(name)
    forms = level
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, _one_shorter)))
        forms = F.concat(forms, level)
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def nearest_names(names: DataFrame, candidates: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each distinct ``name`` the candidates (``candidate``) at its smallest distance, if at most ``max_edits``.

    Distances count inserted, deleted and replaced characters. Names that found a candidate at one distance take no
    part in the search at the next, whose forms are more numerous. NULL names match nothing. Returns ``name``,
    ``candidate`` and ``distance``; all ties are kept.
    """
    left, right = cut_lineage(names.select("name").distinct()), cut_lineage(candidates.select("candidate").distinct())
    found = left.join(right, F.col("name") == F.col("candidate")).withColumn("distance", F.lit(0))
    for edits in range(1, max_edits + 1):
        left = cut_lineage(left.join(found, on="name", how="left_anti"))
        pairs = (left.withColumn("_form", F.explode(shortened_forms(F.col("name"), edits)))
                 .join(right.withColumn("_form", F.explode(shortened_forms(F.col("candidate"), edits))), on="_form"))
        near = pairs.withColumn("distance", F.levenshtein("name", "candidate")).where(F.col("distance") == edits)
        found = cut_lineage(found.unionByName(near.select("name", "candidate", "distance").distinct()))
    return found


def suggest_corrections(listings: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Listed tags unknown to the catalog, with the unlisted catalog points whose names come closest.

    Case and white space around listed names don't matter; a listed tag without a server is unknown. A point on any
    server may be suggested, so distance 0 means that the tag is on another server. Without a point within
    ``max_edits`` the suggestion is NULL.
    """
    listed = listings.select(F.lower(trim_tag("server")).alias("server"), F.lower(trim_tag("tag")).alias("tag"))
    listed = cut_lineage(listed.distinct())
    points = catalog.select(F.col("server").alias("suggested_server"), F.col("tag").alias("suggested_tag")).distinct()
    points = points.withColumn("_server", F.lower("suggested_server")).withColumn("candidate", F.lower("suggested_tag"))
    same = (F.col("server") == F.col("_server")) & (F.col("tag") == F.col("candidate"))
    unknown, unlisted = listed.join(points, same, "left_anti"), points.join(listed, same, "left_anti")
    near = nearest_names(unknown.select(F.col("tag").alias("name")), unlisted, max_edits)
    return (unknown.join(near.withColumnRenamed("name", "tag"), on="tag", how="left")
            .join(unlisted, on="candidate", how="left")
            .select("server", "tag", "suggested_server", "suggested_tag", "distance"))
