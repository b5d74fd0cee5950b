"""Nearest neighbours by inner product: a navigable small-world graph per shard, results merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantflux.session import cut_lineage

SHARD = 8192  # about as many distinct vectors share a graph
LINKS = 16  # neighbours that a node chooses; others may add as many again
LEVEL = 16  # every so many nodes of a level also belong to the next
BEAM = 96  # nodes that a search keeps
QUERY_BLOCK = 8192  # queries that visit a shard together
STEP = 256  # queries searched at a time

INDEX = "shard long, vectors binary, ids binary, id_at binary, levels binary, links binary"
FOUND = "query_id long, vec_id long, score double"

NEAREST_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
             AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.e, v.e) AS score
          FROM v q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER w AS rank, vec_id, score FROM pairs
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 20
"""


def _diverse(near: np.ndarray, like: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Of each node's nearest others (best first), those that are nearer to it than to any chosen before."""
    chosen = np.full((len(near), LINKS), -1, dtype=np.int32)
    count = np.zeros(len(near), dtype=np.int64)
    for c in range(near.shape[1]):
        candidate = near[:, c]
        between = np.einsum("nkd,nd->nk", vectors[np.maximum(chosen, 0)], vectors[candidate])
        shadowed = ((between > like[:, c:c + 1]) & (chosen >= 0)).any(axis=1)
        take = np.flatnonzero(~shadowed & (count < LINKS))
        chosen[take, count[take]] = candidate[take]
        count[take] += 1
    return chosen


def build_level(vectors: np.ndarray) -> np.ndarray:
    """Flat neighbour array (nodes x 2 LINKS, -1 for none) over one level's vectors of equal length."""
    n = len(vectors)
    links = np.full((n, 2 * LINKS), -1, dtype=np.int32)
    wide = min(n - 1, 3 * LINKS)
    if wide < 1:
        return links
    for begin in range(0, n, 512):
        like = vectors[begin:begin + 512] @ vectors.T
        like[np.arange(len(like)), np.arange(begin, begin + len(like))] = -np.inf
        near = np.argpartition(-like, wide - 1, axis=1)[:, :wide]
        order = np.argsort(-np.take_along_axis(like, near, 1), axis=1)
        near = np.take_along_axis(near, order, 1)
        links[begin:begin + len(like), :LINKS] = _diverse(near, np.take_along_axis(like, near, 1), vectors)
    # Links back: whoever is chosen also points to those that chose it, as far as there is room.
    source, slot = np.nonzero(links[:, :LINKS] >= 0)
    target = links[source, slot]
    order = np.lexsort((slot, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    room = rank < LINKS
    links[target[room], LINKS + rank[room]] = source[room]
    return links


def search_level(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entry: np.ndarray,
                 beam: int) -> np.ndarray:
    """Best nodes (queries x beam, -1 for none) found from ``entry`` (queries x any) along the links."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)  # the last column takes missing links
    seen[:, -1] = True

    def score(nodes: np.ndarray) -> np.ndarray:
        known = seen[rows, nodes]
        seen[rows, nodes] = True
        out = np.einsum("qnd,qd->qn", vectors[np.maximum(nodes, 0)], queries)
        ranked = np.sort(nodes, axis=1)
        if (ranked[:, 1:] == ranked[:, :-1]).any():  # a node listed twice counts once
            order = np.argsort(nodes, axis=1, kind="stable")
            twice = np.zeros_like(known)
            again = np.take_along_axis(nodes, order, 1)
            np.put_along_axis(twice, order[:, 1:], again[:, 1:] == again[:, :-1], 1)
            known |= twice
        return np.where(known, -np.inf, out)

    nodes, value = entry.astype(np.int64), score(entry)
    opened = ~np.isfinite(value)
    while True:
        waiting = np.where(opened, -np.inf, value)
        best = waiting.argmax(axis=1)[:, None]
        busy = np.isfinite(np.take_along_axis(waiting, best, 1))[:, 0]
        if not busy.any():
            return np.where(np.isfinite(value), nodes, -1)
        np.put_along_axis(opened, best, True, 1)
        new = np.where(busy[:, None], links[np.take_along_axis(nodes, best, 1)[:, 0]], -1).astype(np.int64)
        gain = score(new)
        nodes, value = np.hstack([nodes, new]), np.hstack([value, gain])
        opened = np.hstack([opened, ~np.isfinite(gain)])
        if nodes.shape[1] > beam:
            keep = np.argpartition(-value, beam - 1, axis=1)[:, :beam]
            nodes, value, opened = (np.take_along_axis(x, keep, 1) for x in (nodes, value, opened))


def _levels(n: int) -> list[int]:
    """Nodes in each level, the lowest first; a level holds the first nodes of the one below."""
    sizes = [n]
    while sizes[-1] > 2 * LEVEL:
        sizes.append(sizes[-1] // LEVEL)
    return sizes


def build_index(vectors: DataFrame, longest: float, shards: int, copies: int) -> DataFrame:
    """A row per shard with its graph as flat arrays.

    Nodes are distinct vectors; each keeps its ``copies`` smallest ids, as no further one can be
    among the nearest. One more component brings all nodes to the length of the longest vector, so
    the largest inner product is also the nearest node.
    """
    def build(table: pa.Table) -> pa.Table:
        raw = np.array(table.column("embedding").combine_chunks().flatten(), dtype=np.float32).reshape(len(table), -1)
        ids = table.column("ids").combine_chunks()
        order = np.random.default_rng(7).permutation(len(raw))
        raw, ids = raw[order], ids.take(pa.array(order))
        rest = np.maximum(0, longest ** 2 - (raw.astype(np.float64) ** 2).sum(axis=1)) ** 0.5
        even = (np.column_stack([raw, rest]) / longest).astype(np.float32)
        sizes = _levels(len(raw))
        links = [build_level(even[:n]) for n in sizes]
        flat, at = np.asarray(ids.flatten(), dtype=np.int64), np.cumsum([0, *ids.value_lengths().to_pylist()])
        row = [table.column("shard")[0].as_py(), raw.tobytes(), flat.tobytes(), at.astype(np.int64).tobytes(),
               np.array(sizes, np.int64).tobytes(), np.concatenate(links).tobytes()]
        return pa.table([pa.array([x]) for x in row], names=[c.split()[0] for c in INDEX.split(", ")])

    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (vectors.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= copies)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    return cut_lineage(distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
                       .groupBy("shard").applyInArrow(build, INDEX))


def _search(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(index) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        cell = {c: index.column(c)[0].as_py() for c in ("vectors", "ids", "id_at", "levels", "links")}
        ids, at, sizes = (np.frombuffer(cell[c], np.int64) for c in ("ids", "id_at", "levels"))
        raw = np.frombuffer(cell["vectors"], np.float32).reshape(len(at) - 1, -1)
        links = np.split(np.frombuffer(cell["links"], np.int32).reshape(-1, 2 * LINKS), np.cumsum(sizes)[:-1])
        asked = np.array(queries.column("embedding").combine_chunks().flatten(), dtype=np.float32).reshape(len(queries), -1)
        asking = queries.column("query_id").to_numpy()
        out = []
        for begin in range(0, len(asked), STEP):
            some = asked[begin:begin + STEP]
            nodes = np.broadcast_to(np.arange(min(sizes[-1], 2 * LEVEL)), (len(some), min(sizes[-1], 2 * LEVEL))).copy()
            for level in range(len(sizes) - 1, -1, -1):
                beam = max(BEAM, 2 * k) if level == 0 else 2 * LINKS
                nodes = search_level(some, raw[:sizes[level]], links[level], nodes, beam)
            exact = np.einsum("qnd,qd->qn", raw[np.maximum(nodes, 0)].astype(np.float64), some.astype(np.float64))
            for query, own, score in zip(asking[begin:begin + STEP], nodes, exact):
                own, score = own[own >= 0], score[own >= 0]
                count = at[own + 1] - at[own]
                inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found, value = ids[np.repeat(at[own], count) + inside], np.repeat(score, count)
                found, value = found[found != query], value[found != query]
                best = np.lexsort((found, -value))[:k]
                out.append((np.full(len(best), query), found[best], value[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return search


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row that ``is_query`` selects.

    Distinct vectors are dealt to shards of bounded size by hash, each with a hierarchical graph;
    every query searches every shard, in blocks, and the shards' best are merged. Scores are exact,
    in double precision; the search itself is approximate.

    Vectors that are null or zero, hold null or non-finite components, or differ in length from the
    most common one take no part, nor do rows without ``vec_id``. Ties go to the smaller ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"),
                              is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    sizes = (rows.groupBy(F.size("embedding").alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"), F.count_if("is_query").alias("asked"))
             .orderBy(F.desc("n"), "size").first())
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])
    shards, blocks = -(-sizes["n"] // SHARD), 1 + sizes["asked"] // QUERY_BLOCK
    index = build_index(rows.select("vec_id", "embedding"), sizes["longest"], shards, k + 1)
    queries = (rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
               .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    found = (index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(_search(k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of the whole ``embeddings`` table for every twentieth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
