"""A hash tree over a corpus, by which any document can be proved unchanged.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, form a tree whose nodes hash up to 16
nodes below them; the roots of all sources form one more such tree, and its root stands for the whole corpus.

A tree is stored in aligned blocks of up to 4,096 leaves, whose roots are the leaves of further blocks. Inside a block
nodes lie in van Emde Boas order: the tree is cut at half its height, the top part comes first, then every part below
it, each laid out in the same way. A path from a leaf upwards therefore stays within few short runs of memory, and the
place of a node follows from its level and number alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflux.session import bounded_broadcast, cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")  # what a leaf covers
FAN_BITS = 4  # a node covers up to 16 nodes
FAN = 1 << FAN_BITS
BLOCK_BITS = 3 * FAN_BITS
LEAVES = 1 << BLOCK_BITS  # most leaves of a block
BLOCK = "tree string, block long, n long, cells binary, root binary"
PATH = "runs array<binary>, places array<int>"


def leaf_digest(fields=FIELDS) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its value, or ``-`` if null."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` (0: the root) lie in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    part = index >> FAN_BITS * (depth - top)
    inside = index - (part << FAN_BITS * (depth - top))
    return nodes_in(top) + part * nodes_in(levels - top) + address(depth - top, inside, levels - top)


def levels_of(n: int) -> int:
    """Levels of a block in a tree of ``n`` leaves: up to its root, but no more than a full block has."""
    levels = 1
    while FAN ** (levels - 1) < min(n, LEAVES):
        levels += 1
    return levels


def digest_of(nodes: bytes) -> bytes:
    """A node's digest: SHA-256 of the digests below it, written in hexadecimal one after the other."""
    return hashlib.sha256(nodes.hex().encode()).digest()


class Block:
    """Nodes of a block: level by level, ``counts`` many at each depth."""

    def __init__(self, cells: np.ndarray, n: int, number: int):
        self.cells, self.levels = cells, levels_of(n)
        self.counts = [min(n - number * LEAVES, LEAVES)]
        while len(self.counts) < self.levels:
            self.counts.insert(0, -(-self.counts[0] // FAN))

    def run(self, depth: int, number: int) -> bytes:
        """The digests that the node ``number`` one level higher covers."""
        index = np.arange(number * FAN, min(number * FAN + FAN, self.counts[depth]))
        return self.cells[address(depth, index, self.levels)].tobytes()


def build_block(table: pa.Table) -> pa.Table:
    """Hash one block of nodes (``tree``, ``block``, ``n``, ``position``, ``digest``) up to its root."""
    tree, number, n = (table[c][0].as_py() for c in ("tree", "block", "n"))
    table = table.sort_by("position")
    leaves = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
    levels = levels_of(n)
    block = Block(np.zeros((nodes_in(levels), 32), np.uint8), n, number)
    block.cells[address(levels - 1, np.arange(len(leaves)), levels)] = leaves
    for depth in range(levels - 1, 0, -1):
        at = address(depth - 1, np.arange(block.counts[depth - 1]), levels)
        for i, place in enumerate(at):
            block.cells[place] = np.frombuffer(digest_of(block.run(depth, i)), np.uint8)
    return pa.table({"tree": pa.array([tree], pa.string()), "block": [number], "n": [n],
                     "cells": pa.array([block.cells.tobytes()], pa.binary()),
                     "root": pa.array([block.cells[0].tobytes()], pa.binary())})


def _blocks(table: pa.Table | pa.RecordBatch):
    """Every stored block of a table with the path above it."""
    for row in table.select(["tree", "block", "n", "cells", "runs", "places"]).to_pylist():
        cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, 32)
        yield row["tree"], row["block"], Block(cells, row["n"], row["block"]), list(zip(row["runs"], row["places"]))


def _paths(batches):
    """A row for every leaf of the given blocks: the runs of digests on its way to the root, and its place in each."""
    for batch in batches:
        for tree, number, block, above in _blocks(batch):
            rows = []
            for leaf in range(block.counts[-1]):
                path, at = [], leaf
                for depth in range(block.levels - 1, 0, -1):
                    path.append((block.run(depth, at // FAN), at % FAN))
                    at //= FAN
                path += above
                rows.append({"tree": tree, "block": number * LEAVES + leaf, "runs": [r for r, _ in path],
                             "places": [p for _, p in path]})
                if len(rows) == 256:
                    yield _path_batch(rows)
                    rows = []
            if rows:
                yield _path_batch(rows)


def _path_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("tree", pa.string()), ("block", pa.int64()), ("runs", pa.list_(pa.binary())),
        ("places", pa.list_(pa.int32()))]))


class _Climb:
    """Folds leaves of one block up to the root; what several of them share is hashed once."""

    def __init__(self, block: Block, above: list[tuple[bytes, int]]):
        self.block, self.above = block, above
        self.known: dict = {}

    def step(self, height: int, at: int) -> tuple[bytes, bytes]:
        """The siblings before and after a node, ``height`` steps above the leaves."""
        if height < self.block.levels - 1:
            run, place = self.block.run(self.block.levels - 1 - height, at // FAN), at % FAN
        else:
            run, place = self.above[height - self.block.levels + 1]
        return run[:32 * place], run[32 * place + 32:]

    def fold(self, height: int, at: int, digest: bytes) -> tuple[bytes, bytes]:
        """All siblings from here up, and the root that they give with ``digest``."""
        if height == self.block.levels - 1 + len(self.above):
            return b"", digest
        key = (height, at, digest)
        if key not in self.known:
            before, after = self.step(height, at)
            siblings, root = self.fold(height + 1, at // FAN, digest_of(before + digest + after))
            if height == 0:  # met once
                return before + after + siblings, root
            self.known[key] = before + after + siblings, root
        return self.known[key]


def check_block(claims: pa.Table, blocks: pa.Table) -> pa.Table:
    """Fold the claimed leaves of one block (``doc_id``, ``position``, ``leaf``, ``claimed``) with its siblings."""
    siblings: list = [None] * len(claims)
    roots: list = [None] * len(claims)
    for _, number, block, above in _blocks(blocks):
        climb = _Climb(block, above)
        for i, (at, digest) in enumerate(zip(claims["position"].to_pylist(), claims["claimed"].to_pylist())):
            siblings[i], roots[i] = climb.fold(0, at - number * LEAVES, digest)
    subroot = blocks["subroot"][0].as_py() if len(blocks) else None
    return pa.table({"doc_id": claims["doc_id"], "leaf": claims["leaf"],
                     "subroot": pa.array([subroot] * len(claims), pa.binary()),
                     "siblings": pa.array(siblings, pa.binary()), "folded_root": pa.array(roots, pa.binary())})


@dataclass
class Manifest:
    """A stored hash tree: ``leaves`` (``tree``, ``doc_id``, ``digest``, ``position``), the blocks of all sources'
    trees and of the tree above them, lowest first, and the sources' roots, numbered as leaves of that upper tree
    (``tree``, ``subroot``, ``position``)."""

    leaves: DataFrame
    stages: list[DataFrame]
    top: list[DataFrame]
    subroots: DataFrame
    root: bytes | None


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's number of rows ``n``; no tree needs one task."""
    sort = ["tree", *order]
    rows = cut_lineage(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                       .withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("row", 33))
    ahead = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    starts = bounded_broadcast(starts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(ahead), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n")))
    return rows.join(starts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Hash numbered nodes into blocks, and the roots of these into further ones, until each tree has one root."""
    stages = []
    while True:
        nodes = nodes.select("tree", F.shiftright("position", BLOCK_BITS).alias("block"), "n", "position", "digest")
        stages.append(cut_lineage(nodes.groupBy("tree", "block").applyInArrow(build_block, BLOCK)))
        open_trees = stages[-1].where(F.col("n") > LEAVES)
        if open_trees.isEmpty():
            return stages
        nodes = open_trees.select("tree", F.col("block").alias("position"), F.col("root").alias("digest"),
                                  F.shiftright(F.col("n") + (LEAVES - 1), BLOCK_BITS).alias("n"))


def _roots(stages: list[DataFrame]) -> DataFrame:
    done = [s.where(F.col("n") <= LEAVES).select("tree", F.col("root").alias("digest")) for s in stages]
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _tree_of(source: Column) -> Column:
    """A name for a source's tree that is never null and sorts like the source, null first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def build_manifest(docs: DataFrame, fields=FIELDS) -> Manifest:
    """Hash all documents into one tree.

    Leaves are ordered by ``doc_id``, rows that share one by their digest; null comes first. Documents without a
    source form a tree of their own. An empty table gives a manifest without a root. Columns that are not among
    ``fields`` are ignored.
    """
    leaves = cut_lineage(docs.select(_tree_of(F.col("source")).alias("tree"), "doc_id",
                                     F.unhex(leaf_digest(fields)).alias("digest")))
    leaves = cut_lineage(_numbered(leaves, ["doc_id", "digest"]))
    stages = _grow(leaves)
    named = _roots(stages).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = cut_lineage(_numbered(named, ["source_tree"]))
    top = _grow(subroots)
    last = _roots(top).first()
    return Manifest(leaves, stages, top, subroots.select(F.col("source_tree").alias("tree"), F.col("digest").alias(
        "subroot"), "position"), bytes(last["digest"]) if last else None)


def _with_paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the path from their root on; ``above`` holds that of each tree's root."""
    known = None
    for blocks in reversed(stages):
        out = blocks.where(F.col("n") <= LEAVES).join(above.select("tree", "runs", "places"), "tree")
        if known is not None:
            out = out.unionByName(blocks.where(F.col("n") > LEAVES).join(known, ["tree", "block"]))
        known = out.mapInArrow(_paths, f"tree string, block long, {PATH}")
    return out


def check_documents(docs: DataFrame, manifest: Manifest, fields=FIELDS) -> DataFrame:
    """Check documents, perhaps a later copy of the corpus, against a manifest.

    Per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` and ``root`` as the manifest holds them, ``siblings``
    (the digests beside the document's path, from its leaf to the root, left to right), ``folded_root``, which they
    give together with the digest of the row, and ``verified``: whether that is the root.

    Rows whose source and ``doc_id`` the manifest does not hold are not verified and have neither leaf nor siblings.
    Rows that share both are matched in the order of their digests.
    """
    spark = docs.sparkSession
    same = Window.partitionBy("tree", "doc_id").orderBy("digest")
    claims = docs.select(_tree_of(F.col("source")).alias("tree"), "doc_id",
                         F.unhex(leaf_digest(fields)).alias("digest")).withColumn("copy", F.row_number().over(same))
    held = manifest.leaves.withColumn("copy", F.row_number().over(same)).select(
        F.col("tree").alias("_tree"), F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy"),
        F.col("digest").alias("leaf"), "position")
    matched = claims.join(held, (F.col("tree") == F.col("_tree")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                          & (F.col("copy") == F.col("_copy")), "left")
    nowhere = -1 - F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))  # spread rows that no block holds
    matched = matched.select("doc_id", "tree", "leaf", F.col("digest").alias("claimed"), "position",
                             F.coalesce(F.shiftright("position", BLOCK_BITS), nowhere).alias("block"))
    end = spark.createDataFrame([("", [], [])], f"tree string, {PATH}")
    top = _with_paths(manifest.top, end).mapInArrow(_paths, f"tree string, block long, {PATH}")
    above = cut_lineage(manifest.subroots.join(top.select(F.col("block").alias("position"), "runs", "places"), "position"))
    blocks = cut_lineage(_with_paths(manifest.stages, above).join(manifest.subroots.select("tree", "subroot"), "tree"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    folded = (matched.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        check_block, f"doc_id {id_type}, leaf binary, subroot binary, siblings binary, folded_root binary"))
    root = F.lit(manifest.root).cast("binary")
    return folded.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "siblings", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
