"""Word and n-gram hashes of whole Arrow text columns, computed with numpy on the raw UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but these bytes: [^\x20\x09-\x0D]+
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_PLAIN = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] += np.uint64(32)  # A-Z only
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of several texts: a hash for each, its byte range in ``data``, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text and one more: words of text i are first[i]:first[i + 1]
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, fold: bool = False, between: np.ndarray = SPACE) -> Words:
    """Split texts into words and hash them; ``fold`` lower-cases A-Z first.

    ``between`` marks the bytes that belong to no word.
    """
    data, at = _utf8(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(at), np.int64), data)
    word = ~between[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = at[:-1][at[:-1] < at[1:]]  # texts touch each other in the buffer
    begins[edge] = word[edge]
    ends[edge[1:] - 1] = word[edge[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, stops, first, data)
    lengths = stops - starts
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = (_FOLDED if fold else _PLAIN)[data[word]] * powers[inside]
    return Words(mix(np.add.reduceat(values, np.cumsum(lengths) - lengths)), starts, stops, first, data)


def ngrams(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hashes of every n consecutive words, also across texts; mask those with ``same_text``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, np.uint64(seed + 1))
    for i in range(n):
        out *= _STEP
        out += hashes[i:i + count]
    return mix(out)


def same_text(first: np.ndarray, n: int) -> np.ndarray:
    """For every n consecutive words: whether one text holds them all."""
    total = int(first[-1])
    ok = np.ones(max(0, total - n + 1), dtype=bool)
    for k in range(1, n):  # the last n - 1 words of a text begin no run
        at = first[1:-1] - k
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def slices(table: pa.RecordBatch | pa.Table, column: str, most: int = 4_000_000):
    """Cut a batch into runs of rows with about ``most`` bytes of text, or one longer text."""
    data = table.column(column)
    sizes = np.asarray(pc.binary_length(data).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield table.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if len(sizes) > begin:
        yield table.slice(begin)


def drawn(purpose: str, most: int, rows: int, key=("doc_id",)) -> Column:
    """A condition that draws about ``most`` of so many rows by a hash of their ``key``.

    The bound lies in the whole range of 64-bit hashes, so a share of any size draws its rows.
    """
    bound = min((1 << 63) - 1, int((1 << 64) * (most / max(rows, 1)) - (1 << 63)))
    return F.xxhash64(*key, F.lit(purpose)) <= bound
