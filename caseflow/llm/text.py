"""Vectorised scanning of text columns inside Arrow tasks, and row keys.

Operators that need words or n-grams of whole texts read the UTF-8 bytes of an Arrow
string column directly: one boolean table says which bytes belong to a word, word
boundaries are where that flag changes, and word hashes are differences of a prefix
sum, so no Python object is made per word.  Texts are taken in chunks of about a
megabyte, which bounds a task's memory; a longer text is a chunk of its own.

All hashes are 64 bits wide.  Two different words or n-grams share a hash with a
probability of about n * n / 2**65 for n distinct values.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """64-bit key of a row's id and text; equal rows share it, NULLs count as values."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(text_col).isNull())


def stored(df: DataFrame) -> DataFrame:
    """Rows written to the shared checkpoint folder and read from there, so they are made once."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_caches: list = []
_running = ""


def worker_cache(make: Callable) -> Callable:
    """Keep what ``make`` returns for as long as a worker process serves the same operator."""
    cached = functools.lru_cache(maxsize=1)(make)
    _caches.append(cached)
    return cached


def begin(operator: str) -> None:
    """Free what earlier operators kept in this worker process, which Spark uses for one after another."""
    global _running
    if operator != _running:
        for cached in _caches:
            cached.cache_clear()
        pa.default_memory_pool().release_unused()
        _running = operator


def bound_batches() -> None:
    """Let the session send texts to Python in batches of a few megabytes.

    Spark's default batch of 10,000 rows would tie a task's memory to the length of the texts.
    A batch size that the session already sets is left alone.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(BATCH_BYTES))


def text_udf(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """An Arrow function of a text column, fed with batches of a few megabytes (see ``bound_batches``)."""
    bound_batches()
    operator = f"{function.__module__}.{function.__qualname__}"

    def run(texts: pa.Array) -> pa.Array:
        begin(operator)
        return function(texts)

    return F.arrow_udf(run, returns)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags for the 256 byte values: true within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


@dataclass
class Chunk:
    """Consecutive texts: their UTF-8 bytes and the byte offset where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string column in order, in chunks of at most ``limit`` bytes or one text.

    NULL is an empty text.  A chunk has fewer than 65,536 texts, so 16 bits number them.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), at + 65_535, len(texts))
        yield Chunk(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span."""
    up, down = _POWERS.of(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


@dataclass
class Words:
    """Words of a chunk: byte spans, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def runs(flags: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of set flags that stay within one text."""
    before = np.zeros(len(flags), bool)
    before[1:] = flags[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    before[firsts] = False
    starts = np.flatnonzero(flags & ~before)
    after = np.zeros(len(flags), bool)
    after[:-1] = flags[1:]
    after[firsts[1:] - 1] = False
    ends = np.flatnonzero(flags & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes, texts not considered."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _GRAM + words[i : n + i]
    return mix(out)


def whole_grams(text_of: np.ndarray, size: int) -> np.ndarray:
    """Whether the n-gram that begins at each word lies within one text."""
    n = max(0, len(text_of) - size + 1)
    return text_of[:n] == text_of[size - 1 : size - 1 + n]


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Flags for 0..total-1: true within any of the given ranges."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range between neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def distinct_counts(values: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct 64-bit values of each text."""
    order = np.lexsort((values, text_of))
    values, text_of = values[order], text_of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    return np.bincount(text_of[new], minlength=texts)
