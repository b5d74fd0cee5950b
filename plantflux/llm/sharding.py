"""A uniform shuffle of a corpus into shards of exact sizes.

Every stored part of the input learns how many of its rows go to each shard from a matrix of counts, drawn from
the hypergeometric distribution that a uniform shuffle would give it. The part deals its rows out in random order,
the rows are exchanged, and each shard is put in random order again. No step needs the rows of a shard in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflux.session import bounded_broadcast, cut_lineage

SHARDS = 8
SEED = 11
BUCKET_ROWS = 5_000  # rows of a shard, on average, that one task puts in order
_ROW_BITS = 33  # monotonically_increasing_id: the part above, the row below


def draw_count(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among the ``good`` ones, when taken from ``good + bad`` without return.

    Inverts the distribution within 12 deviations of its mean, so populations may be of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    reach = 12 * (mean * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5 + 30
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach)) + 1, dtype=np.float64)
    ratio = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    share = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(int(np.searchsorted(share, rng.random() * share[-1], "right")), len(k) - 1)])


def counts_of_part(sizes: np.ndarray, shards: int, seed: int, part: int) -> np.ndarray:
    """One row of the matrix: how many rows of a part go to each shard.

    ``sizes`` are the rows of all parts. The set of parts is halved until only this one is left; at every step the
    rows that each shard takes are split between the halves. All parts agree on these draws, as their seeds name the
    halved set, so the columns of the matrix add up to shard sizes at most one apart.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    total = int(before[-1])
    takes = [total // shards + (j < total % shards) for j in range(shards)]
    begin, end = 0, len(sizes)
    while end - begin > 1:
        middle = (begin + end) // 2
        rng = np.random.default_rng([seed, begin, end])
        left, pool = int(before[middle] - before[begin]), int(before[end] - before[begin])
        first = []
        for take in takes:
            first.append(draw_count(rng, take, pool - take, left))
            left, pool = left - first[-1], pool - take
        begin, end, takes = (begin, middle, first) if part < middle else \
            (middle, end, [a - b for a, b in zip(takes, first)])
    return np.array(takes, dtype=np.int64)


def _deal(parts: np.ndarray, sizes: np.ndarray, shards: int, seed: int):
    """A column function from stored row numbers to shards."""

    def cards(part: int) -> np.ndarray:
        place = int(np.searchsorted(parts, part))
        each = np.repeat(np.arange(shards, dtype=np.int32), counts_of_part(sizes, shards, seed, place))
        return np.random.default_rng([seed, place]).permutation(each)

    @F.pandas_udf("int")
    def shard(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held: dict[int, np.ndarray] = {}  # the last part met
        for row in rows:
            at = row.to_numpy()
            part, inside = at >> _ROW_BITS, at & ((1 << _ROW_BITS) - 1)
            out = np.empty(len(at), np.int32)
            for one in np.unique(part):
                if one not in held:
                    held = {one: cards(int(one))}
                mine = part == one
                out[mine] = held[one][inside[mine]]
            yield pd.Series(out)

    return shard


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Shard sizes are at most one row apart, and every order of the rows is equally likely. The input is written to the
    shared folder first: rows then keep their numbers whatever executors are lost, so each one gets exactly one place,
    and the same stored input and ``seed`` give the same shuffle.

    Rows are shuffled whatever they hold, also nulls and repeated rows, each for itself; an empty table gives
    an empty result. Columns of the input named ``shard`` or ``slot``, in any case, are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = cut_lineage(docs.select(F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("row")))
    per_part = rows.groupBy(F.shiftright("row", _ROW_BITS).alias("part")).count().orderBy("part").collect()
    parts, sizes = (np.array([r[i] for r in per_part], dtype=np.int64) for i in (0, 1))
    deal = _deal(parts, sizes, shards, seed)
    buckets = max(1, int(sizes.sum()) // (shards * BUCKET_ROWS))
    place = F.xxhash64(F.lit(seed), "row")
    dealt = (rows.withColumn("shard", deal("row")).withColumn("place", place)
             .withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int")))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = bounded_broadcast(dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("place", "row")) - 1
    return (dealt.withColumn("inside", inside).join(begins, ["shard", "bucket"], "left")
            .select("kept.*", "shard", (F.col("begin") + F.col("inside")).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` shuffled into eight shards; shown by size and checksum of their texts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
