"""Removal of passages that an earlier document already holds, located by Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.llm.words import Words, ngrams, same_text, slices, split_words

WINDOW = 13  # words that make a passage
ANCHOR = 5  # words of the run that stands for a window in the first search
BLOCK_BYTES = 4_000_000  # text of the documents that one task reads together
BUCKET_KEYS = 2_000_000  # about as many keys are compared in one task
AUTOMATON_BYTES = 2_000_000  # most text compiled into one automaton
SLICE_BYTES = 1_000_000
RUN_WINDOWS = 20_000  # most windows of one passage; longer ones are cut into overlapping passages
LAST = np.iinfo(np.int64).max  # stands for a missing doc_id

KEYS = "block long, bucket long, keys binary, first binary, last binary"
SHARED = "block long, keys binary, first binary"

REPEATED_PASSAGES_SQL = """
WITH words AS (
  SELECT doc_id, list_filter(string_split_regex(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), lambda x: x <> '') AS w
  FROM documents),
windows AS (
  SELECT doc_id, unnest(range(1, len(w) - 11)) AS i, w[i:i + 12] AS seq FROM words),
repeated AS (
  SELECT doc_id, i FROM (SELECT doc_id, i, min(doc_id) OVER (PARTITION BY seq) AS first FROM windows)
  WHERE first < doc_id),
removed AS (SELECT DISTINCT doc_id, i + k AS i FROM repeated, range(0, 13) r(k)),
removal AS (SELECT doc_id, list(i) AS gone FROM removed GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(len(gone), 0) AS n_removed,
  sha256(array_to_string(list_filter(w, lambda x, i: NOT list_contains(coalesce(gone, []), i)), ' ')) AS kept_sha256
FROM words LEFT JOIN removal USING (doc_id)
"""


def anchors(words: Words) -> np.ndarray:
    """For every window of words, the smallest hash of the shorter runs in it; equal windows agree."""
    runs = ngrams(words.hashes, ANCHOR)
    n = max(0, len(words.hashes) - WINDOW + 1)
    least = runs[:n].copy()
    for shift in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, runs[shift:shift + n], out=least)
    return least


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").fill_null(LAST).to_numpy()


def _packed(block: int, buckets: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Distinct keys of a block with the first and last document that holds each, one row per bucket."""
    keys = np.concatenate([k for k, _ in found]) if found else np.empty(0, np.uint64)
    owner = np.concatenate([o for _, o in found]) if found else np.empty(0, np.int64)
    bucket = keys % np.uint64(buckets)
    order = np.lexsort((owner, keys, bucket))
    keys, owner, bucket = keys[order], owner[order], bucket[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    ends = np.append(begins[1:], len(keys)) - 1 if len(keys) else begins
    keys, first, last, bucket = keys[begins], owner[begins], owner[ends], bucket[begins]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else []
    rows = [(block, int(bucket[a]), keys[a:b].tobytes(), first[a:b].tobytes(), (last - first)[a:b].tobytes())
            for a, b in zip(cuts, [*cuts[1:], len(keys)])]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _types(KEYS))],
                    names=["block", "bucket", "keys", "first", "last"])


def _types(ddl: str) -> list[pa.DataType]:
    return [pa.int64() if part.endswith("long") else pa.binary() for part in ddl.split(",")]


def _numbers(cells: list[bytes], dtype) -> np.ndarray:
    return np.frombuffer(b"".join(cells), dtype)


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket's keys, those that several documents hold, returned to each block with the first one."""
    packed = table.column("keys").to_pylist()
    keys, first = _numbers(packed, np.uint64), _numbers(table.column("first").to_pylist(), np.int64)
    last = first + _numbers(table.column("last").to_pylist(), np.int64)
    distinct, number = np.unique(keys, return_inverse=True)
    lowest, highest = np.full(len(distinct), LAST), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(lowest, number, first)
    np.maximum.at(highest, number, last)
    keep = (lowest < highest)[number]
    at = np.cumsum([0, *(len(p) // 8 for p in packed)])
    rows = [(block, keys[a:b][keep[a:b]].tobytes(), lowest[number[a:b]][keep[a:b]].tobytes())
            for block, a, b in zip(table.column("block").to_pylist(), at[:-1], at[1:]) if keep[a:b].any()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, _types(SHARED))],
                    names=["block", "keys", "first"])


class _Known:
    """Looks keys up among those that a block received."""

    def __init__(self, table: pa.Table):
        keys = _numbers(table.column("keys").to_pylist(), np.uint64)
        order = np.argsort(keys)
        self.keys, self.first = keys[order], _numbers(table.column("first").to_pylist(), np.int64)[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its first document."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool), np.full(len(keys), LAST)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.first[at]


def _passages(part: pa.Table, known: _Known, ids: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """Longest runs of windows that each begin in an earlier document: text, and the latest of these documents."""
    words = split_words(part.column("text"))
    windows = ngrams(words.hashes, WINDOW)
    if not len(windows):
        return
    hit, first = known.find(windows)
    owner = words.owner()[:len(windows)]
    hit &= same_text(words.first, WINDOW) & (first < ids[owner])
    at = np.flatnonzero(hit)
    if not len(at):
        return
    begins = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0)))
    latest = np.maximum.reduceat(first[at], begins)
    for first_window, last_window, doc in zip(at[begins], at[np.append(begins[1:], len(at)) - 1], latest):
        for a in range(first_window, last_window + 1, RUN_WINDOWS):
            b = min(a + RUN_WINDOWS - 1, last_window) + WINDOW - 1
            yield b" ".join(words.data[words.starts[a]:words.ends[b]].tobytes().split()), int(doc)


def _automata(passages: dict[bytes, int]) -> Iterator[ahocorasick.Automaton]:
    """Automata over the passages, each of bounded size; texts are bytes read as Latin-1."""
    automaton, size = ahocorasick.Automaton(), 0
    for text, doc in passages.items():
        if size and size + len(text) > AUTOMATON_BYTES:
            automaton.make_automaton()
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
        automaton.add_word(f" {text.decode('latin-1')} ", (len(text) + 2, doc))
        size += len(text)
    if size:
        automaton.make_automaton()
        yield automaton


def _cleaned(docs: pa.Table, shared: pa.Table) -> pa.Table:
    """One result row for each document of a block."""
    known, passages = _Known(shared), {}
    for part in slices(docs, "text", SLICE_BYTES):
        for text, doc in _passages(part, known, _ids(part)):
            passages[text] = min(doc, passages.get(text, LAST))
    ids = _ids(docs)
    covered: dict[int, list[tuple[int, int]]] = {}
    for automaton in _automata(passages):
        for row, text in enumerate(docs.column("text")):
            joined = f" {b' '.join((text.as_py() or '').encode().split()).decode('latin-1')} "
            for end, (length, doc) in automaton.iter(joined):
                if doc < ids[row]:
                    covered.setdefault(row, []).append((end - length + 1, end))
    rows = []
    for row, text in enumerate(docs.column("text")):
        words = (text.as_py() or "").encode().split()
        kept = words
        if row in covered:
            starts = np.cumsum([0, *(len(w) + 1 for w in words)])  # of the space before each word
            change = np.zeros(len(words) + 1, dtype=np.int64)
            spans = np.searchsorted(starts, np.array(covered[row]))
            np.add.at(change, spans[:, 0], 1)
            np.add.at(change, spans[:, 1], -1)
            kept = [w for w, times in zip(words, np.cumsum(change)) if not times]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    n_words, n_removed, kept_text = zip(*rows) if rows else ([], [], [])
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept_text, pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every run of 13 words that also begins in a document with a smaller ``doc_id``.

    Words are what white space separates, compared unchanged. All windows are judged on the input.

    Documents are read in blocks. Which windows recur is found in two steps of hashes: first one
    five-word run for each window, then the windows whose run several documents hold. Each block
    then compiles the passages confirmed for it into automata of bounded size and streams its
    documents through them. A key held by many documents reaches its bucket once for each block.
    Windows are confirmed by 64-bit hashes; among n distinct windows about n^2 / 2^65 pairs clash.

    Returns for every row ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined
    by one space). Null texts have no words. Rows without ``doc_id`` come after all others, and rows
    with the same one do not affect each other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    blocks = 1 + (size or 0) // BLOCK_BYTES
    buckets = 1 + (size or 0) // (6 * BUCKET_KEYS)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def found(table: pa.Table, choose) -> pa.Table:
        out = []
        for part in slices(table, "text", SLICE_BYTES):
            words = split_words(part.column("text"))
            keys, rows = choose(words)
            pairs = np.unique(np.rec.fromarrays([keys, _ids(part)[words.owner()[rows]]], names="k,o"))
            out.append((pairs.k, pairs.o))
        return _packed(table.column("block")[0].as_py(), buckets, out)

    def runs(table: pa.Table) -> pa.Table:
        def choose(words: Words):
            rows = np.flatnonzero(same_text(words.first, WINDOW))
            keys, owner = anchors(words)[rows], words.owner()[rows]
            # Neighbours in a text mostly share theirs; the next text holds the same key anew.
            new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[:len(keys)]
            return keys[new], rows[new]

        return found(table, choose)

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        known = _Known(shared)

        def choose(words: Words):
            rows = np.flatnonzero(same_text(words.first, WINDOW))
            rows = rows[known.find(anchors(words)[rows])[0]]
            return ngrams(words.hashes, WINDOW)[rows], rows

        return found(table, choose) if len(table) else _packed(0, 1, [])

    def recurring(keys: DataFrame) -> DataFrame:
        return keys.groupBy("bucket").applyInArrow(_shared, SHARED)

    by_block = docs.groupBy("block")
    shared_runs = recurring(by_block.applyInArrow(runs, KEYS))
    shared_windows = recurring(by_block.cogroup(shared_runs.groupBy("block")).applyInArrow(windows, KEYS))
    return (by_block.cogroup(shared_windows.groupBy("block"))
            .applyInArrow(_cleaned, "doc_id long, n_words long, n_removed long, kept_text string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from the whole ``documents`` table, the kept text as a digest."""
    out = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
