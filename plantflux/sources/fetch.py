"""Pulling aggregate pages from a remote historian per tag batch and time slice.

Each request row (one batch of tags for one slice) is fetched in a task with
the caller's fetch function, which returns points for a list of tags or
raises. A failing batch is halved and each half retried, down to
``min_tags``; the tags of a batch that still fails at that size are returned
as dropped rows, so one poisoned tag cannot sink the rest of its batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = ("request_id long, kind string, tag string, ts timestamp, value double, error string")


def fetch_with_halving(tags: list[str], fetch: Callable[[list[str]], Iterable[tuple]], min_tags: int = 2):
    """Fetch ``tags``; on failure split in halves until ``min_tags``. Returns (points, dropped)."""
    points, dropped = [], []
    pending = [list(tags)]
    while pending:
        group = pending.pop()
        try:
            points.extend(fetch(group))
        except Exception as exc:
            if len(group) > min_tags:
                half = len(group) // 2
                pending.append(group[half:])
                pending.append(group[:half])
            else:
                dropped.extend((t, f"{type(exc).__name__}: {exc}") for t in group)
    return points, dropped


def fetch_batches(requests: DataFrame, fetch: Callable[[list[str], object, object], Iterable[tuple]],
                  min_tags: int = 2) -> DataFrame:
    """Run every request ``(request_id, tags array<string>, slice_start, slice_end)`` through ``fetch``.

    ``fetch(tags, start, end)`` returns ``(tag, ts, value)`` tuples. Output rows
    are ``kind='point'`` with the data or ``kind='dropped'`` with the error.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for rid, tags, start, end in zip(pdf["request_id"], pdf["tags"], pdf["slice_start"], pdf["slice_end"]):
                pts, bad = fetch_with_halving(list(tags), lambda g, s=start, e=end: fetch(g, s, e), min_tags)
                rows += [(rid, "point", t, ts, v, None) for t, ts, v in pts]
                rows += [(rid, "dropped", t, None, None, err) for t, err in bad]
            yield pd.DataFrame(rows, columns=["request_id", "kind", "tag", "ts", "value", "error"])

    return requests.select("request_id", "tags", "slice_start", "slice_end").mapInPandas(run, RESULT_SCHEMA)


def _last_list(position: Column, size: Column, min_tags: int) -> Column:
    """Where the list begins that a tag is last asked with, when its list is halved down to ``min_tags``."""
    def halve(part: Column, _: Column) -> Column:
        half = F.shiftright(part["size"], 1)
        lower = F.struct(part["begin"].alias("begin"), half.alias("size"))
        upper = F.struct((part["begin"] + half).alias("begin"), (part["size"] - half).alias("size"))
        return F.when(part["size"] <= min_tags, part).when(position < part["begin"] + half, lower).otherwise(upper)

    whole = F.struct(F.lit(0).alias("begin"), size.alias("size"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(31)), whole, halve)["begin"]


def history_of_fetches(fetches: DataFrame, replies: DataFrame, min_tags: int = 2) -> DataFrame:
    """The series that bulk requests bring when a failing tag list is halved down to ``min_tags``.

    A list fails if any of its tags has a page whose status is not ``Good``. So a tag is lost exactly if its smallest
    list holds such a tag, whatever happened to the larger ones. Rows are ``kind='point'``, or ``kind='dropped'``
    with the status of the list's first failing tag. NULL and repeated tags are asked for once or not at all; of
    points repeated on a later page the first page's counts.
    """
    wanted = F.array_distinct(F.filter("tags", lambda tag: tag.isNotNull()))
    asked = (fetches.select("fetch_id", F.size(wanted).alias("_size"), F.posexplode(wanted).alias("_pos", "tag"))
             .select("fetch_id", "tag", "_pos", _last_list(F.col("_pos"), F.col("_size"), min_tags).alias("_list")))
    failed = (replies.where(~F.col("status").eqNullSafe("Good")).groupBy("fetch_id", "tag")
              .agg(F.min_by(F.coalesce("status", F.lit("no status")), "page_no").alias("_status")))
    lost = (asked.join(failed, on=["fetch_id", "tag"]).groupBy("fetch_id", "_list")
            .agg(F.min_by("_status", "_pos").alias("error")))
    outcome = asked.join(lost, on=["fetch_id", "_list"], how="left").select("fetch_id", "tag", "error")
    order = F.col("page_no").cast("long") * F.lit(1 << 32) + F.col("_n")
    points = (replies.select("fetch_id", "tag", "page_no", F.posexplode("points").alias("_n", "_p"))
              .groupBy("fetch_id", "tag", F.col("_p.ts").alias("ts")).agg(F.min_by("_p.value", order).alias("value")))
    kept = outcome.where(F.col("error").isNull()).join(points, on=["fetch_id", "tag"])
    dropped = outcome.where(F.col("error").isNotNull())
    return (kept.select("fetch_id", F.lit("point").alias("kind"), "tag", "ts", "value", "error")
            .unionByName(dropped.withColumn("kind", F.lit("dropped")), allowMissingColumns=True))
