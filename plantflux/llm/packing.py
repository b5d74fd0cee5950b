"""Packing of tokenised documents into training sequences that hold every source in its share."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantflux.llm.tokens import default_file, encode, load_encoding
from plantflux.session import cut_lineage

WINDOW = 1024  # tokens of a sequence
END = 0  # token after each document
LEAST_PIECE = 256  # tokens; shorter pieces only where a document or a sequence ends
PART_TOKENS = 2_000_000  # tokens that one task packs
LEAST_RUN = WINDOW  # tokens of one source that stay together
CHUNK = 1 << 16  # most tokens of a document in one row

TOKENS = "doc_id long, source string, task int, at long, start long, length long, doc_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "source string")


def tokenise(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document in rows of at most ``CHUNK``, placed in the stream of their source.

    ``at`` counts the tokens of the source before the row within one ``task``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pack = load_encoding(tokenizer), zstandard.ZstdCompressor(level=1)
        task, before, types = TaskContext.get().partitionId(), {}, None
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "text"))):
                ids = np.append(encode(encoding, text or ""), END).astype("<u4")
                for start in range(0, len(ids), CHUNK):
                    part = ids[start:start + CHUNK]
                    at = before.get(source, 0)
                    before[source] = at + len(part)
                    planes = part.view(np.uint8).reshape(-1, 4).T.tobytes()  # equal bytes together pack better
                    rows.append((doc_id, source, task, at, start, len(part), len(ids), pack.compress(planes)))
            types = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)],
                                             names=[c.split()[0] for c in TOKENS.split(", ")])

    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(run, TOKENS)


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def taken_before(part: int, parts: int, first: int, runs: int, total: int) -> int:
    """Tokens of a source in the parts before ``part``.

    Its ``runs`` runs, equal up to one token, lie evenly spread over all parts from part ``first`` on, past the end.
    """
    def tokens(begin: int, end: int) -> int:  # of the runs that lie so many parts behind the first
        return -(-end * runs // parts) * total // runs - (-(-begin * runs // parts) * total // runs) if end > begin else 0

    return tokens(0, part - first) + tokens(parts - first, min(parts, parts - first + part))


def fill_windows(queues: dict[str, deque], share: dict[str, float], credit: dict[str, float]) -> Iterator[tuple]:
    """Deficit round-robin: pieces ``(source, item, start, length, window, offset)`` that fill windows in turn.

    ``queues`` hold ``[item, start, length]``. Before each round every source earns its share of
    the room left; it sends while it has credit, may overdraw to finish a piece, and keeps the rest
    for later rounds and windows.
    """
    names, window, room = [s for s, q in sorted(queues.items()) if q], 0, WINDOW
    while names:
        weight = sum(share[s] for s in names)
        for s in names:
            credit[s] += room * share[s] / weight
        if all(credit[s] <= 0 for s in names):  # all are overdrawn; who owes least goes on
            debt = max(credit[s] for s in names)
            for s in names:
                credit[s] += 1 - debt
        for s in sorted(names, key=lambda s: -credit[s]):
            queue = queues[s]
            while queue and credit[s] > 0 and room:
                item, start, length = queue[0]
                n = min(length, room, max(LEAST_PIECE, int(credit[s])))
                if length - n < LEAST_PIECE // 4:
                    n = min(length, room)
                yield s, item, start, n, window, WINDOW - room
                credit[s] -= n
                room -= n
                if n == length:
                    queue.popleft()
                else:
                    queue[0] = [item, start + n, length - n]
            if not room:
                window, room = window + 1, WINDOW
                break
        names = [s for s in names if queues[s]]


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, each followed by token 0, into sequences of 1024 tokens.

    Every sequence holds the sources in their share of all tokens, as nearly as pieces of at least
    ``LEAST_PIECE`` tokens allow. The tokens of each source are dealt to parts of bounded size in equal
    runs, one for each part or, from rare sources, for evenly spread ones; within a part deficit round-robin fills the sequences. What a source got too little or too
    much of carries over to the next sequence, and a part opens with what the parts before it leave
    by their sizes. Only the last sequence of a part is short.

    Returns a row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids`` (its token ids
    as little-endian 32-bit numbers), ``doc_tokens`` of the document, ``sequence_id``, ``offset`` in
    the sequence and ``source``. A sequence is the ``ids`` of its pieces joined by ``offset``. Null texts are empty
    documents, null sources one source named ``''``. Repeated rows are packed like any others. Other columns are ignored.
    """
    tokens = cut_lineage(tokenise(docs, tokenizer or default_file()))
    sums = tokens.groupBy("source", "task").agg(F.sum("length").alias("n"))
    by_source = Window.partitionBy("source")
    sums = cut_lineage(sums.select("source", "task", F.sum("n").over(by_source).alias("total"), F.coalesce(
        F.sum("n").over(by_source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        "n"))
    everything = sums.agg(F.sum("n")).first()[0] or 0
    parts = 1 + everything // PART_TOKENS

    # Decimals: positions times runs outgrow 64 bits in large corpora.
    run_of = "CAST((CAST({} + 1 AS DECIMAL(38, 0)) * runs - 1) DIV total AS BIGINT)"
    edge = "CAST((CAST({} AS DECIMAL(38, 0)) * total) DIV runs AS BIGINT)"
    runs = F.greatest(F.lit(1), F.least(F.lit(parts), F.expr(f"total DIV {LEAST_RUN}"))).cast("long")
    placed = (tokens.join(sums.drop("n"), ["source", "task"]).withColumn("at", F.col("at") + F.col("base"))
              .withColumn("runs", runs).withColumn("first", F.pmod(F.xxhash64("source"), F.lit(parts)))
              .withColumn("k", F.explode(F.sequence(F.expr(run_of.format("at")), F.expr(run_of.format("at + length - 1")))))
              .withColumn("part", (F.col("first") + F.expr(f"k * {parts} DIV runs")) % parts)
              .withColumn("skip", F.greatest(F.expr(edge.format("k")) - F.col("at"), F.lit(0)))
              .withColumn("n", F.least(F.expr(edge.format("(k + 1)")) - F.col("at"), "length") - F.col("skip")))

    def pack(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("source", "ascending"), ("at", "ascending"), ("skip", "ascending")]).to_pylist()
        queues, share, credit, part = {}, {}, {}, rows[0]["part"]
        for i, row in enumerate(rows):
            source = row["source"]
            if source not in queues:
                queues[source], share[source] = deque(), row["total"] / everything
                credit[source] = row["total"] * part / parts - taken_before(part, parts, row["first"], row["runs"],
                                                                           row["total"])
            queues[source].append([i, row["skip"], row["n"]])
        out, last, ids = [], {}, None
        for source, i, start, n, window, offset in fill_windows(queues, share, credit):
            if last.get(source, (None,))[0] != i:
                last[source] = i, unpack_ids(rows[i]["ids"])
            ids = last[source][1]
            out.append((rows[i]["doc_id"], rows[i]["start"] + start, n, ids[start:start + n].tobytes(),
                        rows[i]["doc_tokens"], (part << 32) + window, offset, source))
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [*[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 3, pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return (placed.select("part", "doc_id", "source", "at", "start", "doc_tokens", "ids", "skip", "n", "total", "runs",
                          "first").groupBy("part").applyInArrow(pack, PIECES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the whole ``documents`` table, the ids of each piece as a checksum."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
