"""Ranked lexical search: the best documents of every search item, found mask by mask.

One pass over the texts finds, per document, its number of terms and the terms that any item names.
Documents are then ranked in blocks, once their statistics are known: bitmaps tell which of an item's
terms each document of the block holds, documents with the same mask form a group, and groups are
scored in order of the most they could reach until no group left can enter the item's list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflux.llm.words import slices, split_words
from plantflux.session import cut_lineage

BEST = 10  # documents listed per item
ITEM_BYTES = 4_000_000  # text of items searched for in one pass over the documents
BLOCK_DOCS, BLOCK_MATCHES = 16_384, 4_000_000  # most documents and matched terms ranked at once
MASK_BITS = 40  # terms told apart in one step of grouping

# Terms are runs of anything but these bytes: [^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+
BETWEEN = np.zeros(256, dtype=bool)
BETWEEN[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

LEXICAL_SEARCH_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term FROM documents),
item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM tf, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM item_terms JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


@dataclass
class Item:
    """Distinct terms of a search item, as numbers in the shared vocabulary, and how often it names each."""

    terms: np.ndarray
    times: np.ndarray


def read_items(texts: list[str | None]) -> tuple[np.ndarray, list[Item]]:
    """The sorted term hashes of all items together and each item's terms."""
    words = split_words(pa.array(texts, pa.string()), fold=True, between=BETWEEN)
    vocabulary, number = np.unique(words.hashes, return_inverse=True)
    return vocabulary, [Item(*np.unique(number[a:b], return_counts=True)) for a, b in zip(words.first, words.first[1:])]


def _match(vocabulary: np.ndarray):
    """A task that turns texts into their number of terms and the counted terms of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), fold=True, between=BETWEEN)
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == words.hashes
                size = len(vocabulary)
                pair, times = np.unique(words.owner()[hit] * size + at[hit], return_counts=True)
                edges = pa.array(np.searchsorted(pair, np.arange(len(part) + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(words.first), pa.int64()),
                    pa.ListArray.from_arrays(edges, pa.array(pair % size, pa.int32())),
                    pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return run


class Ranking:
    """The best documents of every item among all blocks seen so far."""

    def __init__(self, items: list[Item], weights: np.ndarray, docs: int, terms: int, best: int):
        self.items, self.weights, self.docs, self.terms, self.best = items, weights, docs, terms, best
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)

    def add(self, table: pa.Table) -> None:
        """Rank a block of documents (``doc_id``, ``n``, ``terms``, ``times``)."""
        table = table.combine_chunks()
        ids = np.asarray(table["doc_id"], np.int64)
        n = np.asarray(table["n"], np.int64)
        held = pa.concat_arrays(table["terms"].chunks)
        edges, term = np.asarray(held.offsets, np.int64), np.asarray(held.values, np.int64)
        times = np.asarray(pa.concat_arrays(table["times"].chunks).values, np.int64)
        doc = np.repeat(np.arange(len(ids)), np.diff(edges))
        m = 25 + (75 * n * self.docs) // max(self.terms, 1)
        value = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * m[doc]))
        order = np.argsort(term, kind="stable")
        begin = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(most, term, value)
        asked = np.zeros(len(self.weights), np.int64)
        for i, item in enumerate(self.items):
            group, bound = group_by_mask([doc[order[begin[t]:begin[t + 1]]] for t in item.terms],
                                         item.times * most[item.terms], len(ids))
            asked[item.terms] = item.times
            self.found[i] = self._search(i, ids, edges, value * asked[term], group, bound)
            asked[item.terms] = 0

    def _search(self, i: int, ids, edges, value, group, bound) -> tuple[np.ndarray, np.ndarray]:
        """Score groups of documents, those that may reach most first, until no other can enter the list."""
        scores, listed = self.found[i]
        reach = bound[group]
        order = np.argsort(-reach, kind="stable")
        total = np.concatenate([[0], np.cumsum(value)])
        at, step = 0, 4 * self.best
        while at < len(order):
            least = scores[-1] if len(scores) == self.best else 1
            if reach[order[at]] < least:
                break
            end = at + step  # whole groups: all documents that may reach as much as the last one taken
            end = len(order) if end >= len(order) else int(np.searchsorted(-reach[order], -reach[order[end - 1]], "right"))
            docs = order[at:end]
            got = total[edges[docs + 1]] - total[edges[docs]]
            scores, listed = np.concatenate([scores, got[got > 0]]), np.concatenate([listed, ids[docs][got > 0]])
            top = np.lexsort((listed, -scores))[:self.best]
            scores, listed = scores[top], listed[top]
            at, step = end, 2 * step
        return scores, listed


def group_by_mask(holders: list[np.ndarray], most: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Group ``size`` documents by which terms they hold: each one's group, and the most that each group can score.

    ``holders`` lists the documents that hold each term, ``most`` what the term adds to a score at best.
    """
    group, bound = np.zeros(size, np.int64), np.zeros(1, np.int64)
    for begin in range(0, len(holders), MASK_BITS):
        mask = group << MASK_BITS
        part = holders[begin:begin + MASK_BITS]
        for bit, docs in enumerate(part):
            mask[docs] |= 1 << bit
        masks, group = np.unique(mask, return_inverse=True)
        bits = (masks[:, None] >> np.arange(len(part))) & 1
        bound = bound[masks >> MASK_BITS] + bits @ most[begin:begin + MASK_BITS]
    return group, bound


def _rank(items: list[Item], weights: np.ndarray, docs: int, terms: int, best: int):
    """A task that ranks all its documents for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, weights, docs, terms, best)
        waiting, rows, matches = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                waiting.append(part)
                rows, matches = rows + len(part), matches + len(part.column("terms").flatten())
                if rows >= BLOCK_DOCS or matches >= BLOCK_MATCHES:
                    ranking.add(pa.Table.from_batches(waiting))
                    waiting, rows, matches = [], 0, 0
        if rows:
            ranking.add(pa.Table.from_batches(waiting))
        for i, (scores, listed) in enumerate(ranking.found):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), i), pa.int32()), pa.array(listed),
                                                  pa.array(scores)], ["item", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, in which only A-Z are lower-cased. A term
    weighs floor(1000 ln((2N + 2) / (2df + 1))) and adds more the more often a document holds it and the
    shorter that document is; terms that an item repeats count each time. Only scores above 0 are listed, the
    highest first, equal ones by ``doc_id``.

    Texts that are null or hold no term match nothing. Documents without ``doc_id`` count in the statistics but
    are not listed; rows that share a ``doc_id`` are ranked singly. Repeated rows of ``items`` count once;
    an ``item_id`` with several texts gets a list for each. Other columns are ignored.

    Items are searched for in passes over all documents of at most ``ITEM_BYTES`` of their text (or one longer
    text), so what tasks are given stays bounded.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // ITEM_BYTES))
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    lists = None
    for i in range(passes):
        found = _search_pass(spark, docs, asked.where(place == i), best)
        lists = found if lists is None else lists.unionByName(found)
    return lists


def _search_pass(spark: SparkSession, docs: DataFrame, asked: DataFrame, best: int) -> DataFrame:
    rows = asked.collect()
    vocabulary, items = read_items([r["text"] for r in rows])
    if not len(vocabulary):
        return (asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                             F.lit(0).cast("long").alias("score")).where(F.lit(False)))
    matched = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _match(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"))
    n_docs, n_terms = matched.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), 0, np.int64)
    for term, df in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = matched.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _rank(items, weights, n_docs, n_terms, best), "item int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", place).where(F.col("rank") <= best)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                  f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for every ``benchmark`` item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
