"""Sampled subword segmentations that a row's key reproduces, and lossless decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflux.llm.words import mix, slices

SPACE = "▁"  # stands for a space in pieces
LONGEST = 16  # characters of the longest piece
# Pieces hold spaces only in front or nothing else, and no line breaks, so texts can be cut before runs of spaces.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")
HASH, SPREAD, ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(1)
SAMPLED = "doc_id long, ids array<int>, n_pieces long, lossless boolean"


def default_file() -> str:
    """The piece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A model's pieces with log weights, found by hashes of their characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
                 and len(names[i]) <= LONGEST and (not names[i].strip(SPACE) or SPACE not in names[i][1:])]
        score = np.array([model.get_score(i) for i in plain])
        if (score == np.round(score)).all():  # merge ranks; by Zipf's law the weight falls as one over the rank
            score = -np.log(2.0 - np.maximum(score, -1e6))
        self.log_weight = score - np.log(np.exp(score).sum())
        self.first_byte = next(i for i in range(n) if model.is_byte(i))
        self.text = [bytes([i - self.first_byte]) if model.is_byte(i) else
                     b"" if model.is_control(i) or model.is_unknown(i) else name.replace(SPACE, " ").encode()
                     for i, name in enumerate(names)]
        keys = np.array([self.key(np.array(list(map(ord, names[i].replace(SPACE, " "))), np.uint64)) for i in plain])
        order = np.argsort(keys)
        self.keys, self.ids, self.log_weight = keys[order], np.array(plain)[order], self.log_weight[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)  # quick refusal of most strings
        self.maybe[(self.keys * SPREAD) >> np.uint64(44)] = True

    @staticmethod
    def key(codes: np.ndarray) -> np.uint64:
        h = np.zeros(1, np.uint64)
        for c in codes:
            h = h * HASH + c + ONE
        return h[0]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


@dataclass
class Lattice:
    """All ways to cut distinct segments into pieces, as nodes between characters.

    Nodes lie by position, longest segment first: that before character t of a segment is
    ``at[t] + rank``. A node's row tells for the pieces that end there, by length, the cumulative
    probability to come by one so short, and the piece (a negative code point: its bytes).
    """

    lengths: np.ndarray
    rank: np.ndarray
    at: np.ndarray
    chance: np.ndarray
    piece: np.ndarray


def lattice(segments: list[str], pieces: Pieces) -> Lattice:
    """Forward filtering: sum the weights of all ways to each node."""
    lengths = np.array([len(s) for s in segments])
    codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).astype(np.uint64)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    longest = int(lengths.max())
    alive = np.searchsorted(-lengths[order], -np.arange(longest + 1), side="right")  # segments that reach position t
    at = np.concatenate([[0], np.cumsum(alive)])
    begin = (np.cumsum(lengths) - lengths)[order]
    # For every node but the first ones: the character before it, and the node before that.
    char = np.concatenate([codes[begin[:n] + t] for t, n in enumerate(alive[1:])])
    back = np.arange(at[1], at[-1]) - np.repeat(alive[:-1], alive[1:])

    weight = np.full((at[-1], LONGEST), -np.inf, dtype=np.float32)
    piece = np.zeros((at[-1], LONGEST), dtype=np.int32)
    h = np.zeros(at[-1], np.uint64)  # of the characters that end at each node
    for size in range(min(LONGEST, longest)):
        first, skip = at[size + 1], at[size + 1] - at[1]
        h[first:] = h[back[skip:]] * HASH + char[skip:] + ONE
        test = np.flatnonzero(pieces.maybe[(h[first:] * SPREAD) >> np.uint64(44)]) + first
        place = np.minimum(np.searchsorted(pieces.keys, h[test]), len(pieces.keys) - 1)
        hit = pieces.keys[place] == h[test]
        weight[test[hit], size], piece[test[hit], size] = pieces.log_weight[place[hit]], pieces.ids[place[hit]]
        if size == 0:  # characters without a piece are spelt as bytes
            bare = np.flatnonzero(np.isinf(weight[first:, 0]))
            weight[first + bare, 0], piece[first + bare, 0] = -25.0, -char[bare].astype(np.int64)

    reach = np.zeros(at[-1], dtype=np.float64)
    chance = np.ones((at[-1], LONGEST), dtype=np.float32)
    for t in range(1, longest + 1):
        n, wide = alive[t], min(t, LONGEST)
        ways = np.stack([reach[at[t - k]:at[t - k] + n] for k in range(1, wide + 1)], axis=1)
        ways += weight[at[t]:at[t] + n, :wide]
        top = ways.max(axis=1)
        part = np.cumsum(np.exp((ways - top[:, None]).astype(np.float32)), axis=1)
        reach[at[t]:at[t] + n] = top + np.log(part[:, -1])
        chance[at[t]:at[t] + n, :wide - 1] = part[:, :-1] / part[:, -1:]
    return Lattice(lengths, rank, at, chance, piece)


def sample(texts: list[str], keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and where each text's begin.

    Backward sampling from the end of each segment; draws depend on the text's key and the place in
    the text only.
    """
    split = [SEGMENT.findall(" " + t) if t else [] for t in texts]
    count = np.array([len(s) for s in split], dtype=np.int64)
    number, distinct = pd.factorize(np.array([s for part in split for s in part], dtype=object))
    if not len(number):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    ways = lattice(list(distinct), pieces)
    begin = np.cumsum(count) - count
    draw = np.repeat(mix(keys.astype(np.int64).view(np.uint64)), count)
    draw = mix(draw + (np.arange(len(number)) - np.repeat(begin, count)).astype(np.uint64))
    left, rank = ways.lengths[number], ways.rank[number]
    active, steps = np.arange(len(number)), []
    while len(active):
        draw[active] = mix(draw[active] + np.uint64(0x9E3779B97F4A7C15))
        u = (draw[active] >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        node = ways.at[left[active]] + rank[active]
        size = (ways.chance[node] <= u[:, None]).sum(axis=1)
        steps.append((active, ways.piece[node, size]))
        left[active] -= size + 1
        active = active[left[active] > 0]
    pieces_of = np.zeros(len(number), dtype=np.int64)
    for which, _ in steps:
        pieces_of[which] += 1
    stop = np.cumsum(pieces_of)
    out = np.empty(int(stop[-1]), dtype=np.int64)
    for back, (which, ids) in enumerate(steps, start=1):
        out[stop[which] - back] = ids
    edges = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(count)])]

    spelt = np.flatnonzero(out < 0)
    if len(spelt):
        code = -out[spelt]
        width = np.ones(len(out), dtype=np.int64)
        width[spelt] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        place = np.concatenate([[0], np.cumsum(width)])
        edges, out = place[edges], np.repeat(out, width)
        data = np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out[out < 0] = data + pieces.first_byte
    return out.astype(np.int32), edges


def decode(ids, pieces: Pieces) -> str:
    """The text that piece ids spell."""
    return b"".join([pieces.text[i] for i in ids]).decode()[1:]


def sample_pieces(docs: DataFrame, model: str | None = None, seed: int = 0) -> DataFrame:
    """One sampled segmentation of every whole text into the model's pieces.

    A segmentation's probability is the product of its pieces' weights; the draw depends on ``seed``
    and ``doc_id`` only, so a rerun or another partitioning gives the same ids. Characters without a
    piece are spelt as bytes, so decoding returns every text exactly.

    Returns ``doc_id``, ``ids``, ``n_pieces`` and ``lossless`` (whether decoding the ids gave the
    text). Null and empty texts have no pieces; rows without ``doc_id`` share one key. Other columns
    are ignored.
    """
    path = model or default_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        for batch in batches:
            for part in slices(batch, "text", 3_000_000):
                texts = [t or "" for t in part.column("text").to_pylist()]
                keys = part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
                ids, at = sample(texts, keys ^ (seed << 32), pieces)
                flat = ids.tolist()
                same = [decode(flat[a:b], pieces) == t for a, b, t in zip(at[:-1], at[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(at), pa.int64()), pa.array(same)], names=["doc_id", "ids", "n_pieces", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(run, SAMPLED)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of the whole ``documents`` table."""
    return sample_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
