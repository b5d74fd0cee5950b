"""Near duplicates by word shingles: banded MinHash candidates, sequential Bayesian pruning, exact checks."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.llm.components import components
from plantflux.llm.words import mix, ngrams, same_text, slices, split_words
from plantflux.session import cut_lineage

SHINGLE = 5  # words
PERCENT = 85  # least similarity: shared shingles in percent of all
# A pair at the least similarity shares none of the bands with probability (1 - 0.85^5)^25 = 4e-7.
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
SALTS = 16
BATCH = 25  # signature values compared before the next decision
MISS = 1e-5  # probability of a similar pair at which a candidate is given up
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 1_500_000  # most of one group that a task compares with as many others

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one after the other, and where each text's begin."""
    words = split_words(texts, fold=True)
    grams, whole = ngrams(words.hashes, SHINGLE), same_text(words.first, SHINGLE)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= SHINGLE:
            sets.append(np.unique(grams[begin:end - SHINGLE + 1]))
        else:  # fewer words make one shingle, none make none
            sets.append(ngrams(words.hashes[begin:end], int(end - begin), seed=7) if end > begin else grams[:0])
    assert whole.sum() == sum(max(0, n - SHINGLE + 1) for n in np.diff(words.first))
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), at


def signatures(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values (texts x HASHES) of non-empty shingle sets."""
    out = np.empty((len(at) - 1, HASHES), dtype=np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(((sets * _FACTORS[k]) >> np.uint64(32)).astype(np.uint32), at[:-1])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; equal bands of different positions differ."""
    wide = signature.astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), wide.shape[:2]).copy()
    for r in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, r])
    return key.view(np.int64)


SKETCH = "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1_500_000):
            sets, at = shingle_sets(part.column("text"))
            size = np.diff(at)
            full = size > 0
            bands, packed = [None] * len(size), [None] * len(size)
            if full.any():
                values = signatures(sets, at[np.append(full, True)])
                for i, keys, value in zip(np.flatnonzero(full), band_keys(values), values.astype(np.uint16)):
                    bands[i], packed[i] = keys, value.tobytes()
            ids = [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None
                   for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "bands", "signature"])


def least_matches(n: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest of n equal signature values at which a similarity of ``percent`` stays likelier than ``miss``.

    With every similarity equally likely beforehand, the posterior after m matches is a beta
    distribution; its upper tail equals that of a binomial with n + 1 draws.
    """
    t, tail = percent / 100, 0.0
    for m in range(n + 1):
        tail += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        if tail >= miss:
            return m
    return n


def forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever chains of similar items connect, without listing all similar pairs.

    ``similar(i, others)`` tells which of the others item i is similar to. Every item is compared
    with all that are not yet connected to it.
    """
    links, left, queue = [], np.arange(1, count), [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        item = queue.pop()
        hit = similar(item, left)
        links += [(item, int(other)) for other in left[hit]]
        queue += left[hit].tolist()
        left = left[~hit]
    return links


def _groups(table: pa.Table, of: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``of``."""
    table = table.sort_by(of)
    values = table.column(of).to_numpy()
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else []
    for begin, end in zip(edges, [*edges[1:], len(values)]):
        yield table.slice(begin, end - begin)


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _plausible(table: pa.Table) -> pa.Table:
    """Links between members of a band that the signatures do not rule out."""
    need = [least_matches(n) for n in range(BATCH, HASHES + 1, BATCH)]
    pairs: set[tuple[int, int]] = set()
    for group in _groups(table, "part"):
        ids = group.column("doc_id").to_numpy()
        values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(len(ids), HASHES)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            alive, equal = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
            for k, least in enumerate(need):
                cut = slice(k * BATCH, (k + 1) * BATCH)
                equal = equal + (values[others[alive], cut] == values[i, cut]).sum(axis=1)
                alive, equal = alive[equal >= least], equal[equal >= least]
            hit = np.zeros(len(others), dtype=bool)
            hit[alive] = True
            return hit

        pairs.update((int(ids[i]), int(ids[j])) for i, j in forest(len(ids), similar))
    return _edges(sorted(pairs))


def _confirmed(table: pa.Table) -> pa.Table:
    """Links between texts of a cluster that are similar by their full shingle sets."""
    pairs = []
    for group in _groups(table, "part"):
        ids = group.column("doc_id").to_numpy()
        sets, at = shingle_sets(group.column("text"))
        size = np.diff(at)
        distinct, number = np.unique(sets, return_inverse=True)
        marked = np.zeros(len(distinct), dtype=np.int32)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = number[at[i]:at[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[number], at[:-1])[others].astype(np.int64)
            marked[own] = 0
            return 100 * shared >= PERCENT * (size[i] + size[others] - shared)

        pairs += [(int(ids[i]), int(ids[j])) for i, j in forest(len(ids), similar)]
    return _edges(pairs)


def links(members: DataFrame, key: str, limit: int, per_task: int, content: DataFrame, compare) -> DataFrame:
    """Links ``(a, b)`` that join all similar members of each ``key``, directly or through others.

    ``members`` holds ``key``, ``doc_id`` and ``weight``; ``compare`` gets the rows of ``content`` for whole
    ``part``s and returns their links. A group heavier than ``limit`` is cut into blocks, each joined by the
    group's first member. Only members that are then not connected with the first one meet every block. So a
    large group of copies is compared in about one pass, and no task holds more than two blocks of a group.
    """
    groups = cut_lineage(members.groupBy(key).agg(F.sum("weight").alias("total"), F.min("doc_id").alias("head"),
                                                  F.count(F.lit(1)).alias("n")).where("n > 1")
                         .withColumn("blocks", F.ceil(F.col("total") / limit).cast("long")).drop("n"))
    ids = members.join(groups, key).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))

    def upto(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    def meet(parts: DataFrame, total: int) -> DataFrame:
        parts = parts.withColumn("shard", F.pmod("part", F.lit(1 + (total or 0) // per_task)))
        return cut_lineage(parts.select("shard", "part", "doc_id").join(content, "doc_id")
                           .groupBy("shard").applyInArrow(compare, "a long, b long"))

    total, most = groups.agg(F.sum("total"), F.max("blocks")).first()
    block = F.explode(F.when(F.col("doc_id") == F.col("head"), upto("blocks")).otherwise(F.array("own")))
    found = meet(ids.withColumn("block", block).withColumn("part", F.xxhash64(key, "block")), total)
    if (most or 0) < 2:
        return found

    large = ids.where("blocks > 1")
    joined = components(found)
    apart = (large.join(joined.select(F.col("node").alias("doc_id"), F.col("component").alias("root")), "doc_id", "left")
             .join(joined.select(F.col("node").alias("head"), F.col("component").alias("main")), "head", "left")
             .where(F.coalesce("root", "doc_id") != F.coalesce("main", "head")))
    apart = cut_lineage(apart.select(key, "doc_id", "weight", "blocks"))
    turns = cut_lineage(apart.groupBy(key).agg(F.sum("weight").alias("rest"))
                        .withColumn("turns", F.ceil(F.col("rest") / limit).cast("long")))
    everyone = large.join(turns, key).withColumn("turn", F.explode(upto("turns"))).withColumn("block", F.col("own"))
    rest = (apart.join(turns, key).withColumn("turn", F.pmod(F.xxhash64("doc_id", F.lit("turn")), F.col("turns")))
            .withColumn("block", F.explode(upto("blocks"))))
    again = [rows.select("doc_id", F.xxhash64(key, "block", "turn").alias("part")) for rows in (everyone, rest)]
    total = groups.join(turns, key).agg(F.sum(F.col("total") * F.col("turns") + F.col("rest") * F.col("blocks"))).first()[0]
    return found.unionByName(meet(again[0].unionByName(again[1]).distinct(), total))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that chains of near copies connect.

    A text is the set of its runs of five words, with A-Z lower-cased; a shorter text is one run,
    and one without words has none. Two are linked if they share at least 85 % of all their runs.

    Equal sets are merged first. The rest meet in bands of MinHash values; within a band, batches
    of values are compared until a posterior bound rules a pair out. What stays is compared by its
    full sets. Large groups are split into blocks (see ``links``), and no group of linked documents is
    torn apart; only links that join something are written, never all pairs.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` of the
    group) and ``kept`` (whether it is that one). Texts without words, and rows without ``doc_id``,
    are linked with nothing; the latter have no ``component_id`` and are kept. Other columns are
    ignored.
    """
    sketches = cut_lineage(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH))
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))  # spreads the copies of one set when they find their group
    distinct = cut_lineage(full.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "signature")).alias("s"), F.collect_set(salt).alias("salts"))
        .select("set_id", "salts", "s.*"))

    banded = distinct.select("doc_id", F.explode("bands").alias("band"), F.lit(1).alias("weight"))
    plausible = links(banded, "band", BLOCK_DOCS, 40_000, distinct.select("doc_id", "signature"), _plausible)

    clusters = components(plausible).withColumnRenamed("node", "doc_id")
    clusters = clusters.join(distinct.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id")
    confirmed = links(clusters, "component", BLOCK_SHINGLES, BLOCK_SHINGLES, docs.select("doc_id", "text"), _confirmed)

    groups = components(confirmed).withColumnRenamed("node", "first_id")
    firsts = distinct.select("set_id", F.col("doc_id").alias("first_id"), "salts").join(groups, "first_id", "left")
    firsts = firsts.withColumn("salt", F.explode("salts")).drop("salts")
    component = F.coalesce("component", "first_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_id", salt.alias("salt")).join(firsts, ["set_id", "salt"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every group of near copies, with all its columns."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_doc_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_doc_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
