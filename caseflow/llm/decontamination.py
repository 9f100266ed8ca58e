"""Benchmark decontamination by winnowed fingerprints.

A document is contaminated when it shares ``span`` consecutive words with a benchmark
item.  Looking up every n-gram of a large corpus would shuffle more rows than the corpus
has words, so both sides are winnowed: of each ``span`` consecutive words only the
smallest hash among their ``gram``-word n-grams is kept.  Equal spans keep the same
n-gram, so each shared span leaves at least one fingerprint that both sides have.

The benchmark's fingerprints are also folded into a bitmap of fixed size, which drops
almost all document fingerprints before the join.  Each fingerprint carries the words
next to it, so a hit is extended to the left and right in the join itself, without
reading a text again, and counts when at least ``span`` words agree.

An item of fewer than ``span`` words has one fingerprint, the hash of all its words, which
is looked up at every word of a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import byte_table, chunks, gram_hashes, row_key, runs, span_hashes, stored, text_udf, whole_grams

SPAN_WORDS = 10
GRAM_WORDS = 5
_REACH = SPAN_WORDS - GRAM_WORDS
#: Digits, lower-case ASCII letters and every character beyond ASCII.
WORD_BYTES = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.where(byte_table((0x41, 0x5A)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: A megabyte of bits, whatever the size of the benchmark.
FILTER_BITS = 1 << 23

_NEAR = [f"{side}{i}" for side in ("before", "after") for i in range(1, _REACH + 1)]
_MARK = ", ".join(["mark: long", "words: int", "place: long", *(f"{c}: long" for c in _NEAR)])
_SCAN = f"n_words long, marks array<struct<{_MARK}>>"


def _winnowed(grams: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Whether each n-gram is the smallest of some ``SPAN_WORDS`` words of one text."""
    n = len(text_of) - SPAN_WORDS + 1
    if n <= 0:
        return np.zeros(len(grams), bool)
    least = grams[:n].copy()
    for i in range(1, _REACH + 1):
        np.minimum(least, grams[i : n + i], out=least)
    least[~whole_grams(text_of, SPAN_WORDS)] = 0
    best = np.zeros(len(grams), np.uint64)
    for i in range(_REACH + 1):
        np.maximum(best[i : n + i], least, out=best[i : n + i])
    return (best == grams) & (best > 0)


def _scan(texts: pa.Array, short_sizes: list[int] | None, wanted: np.ndarray | None, outside: int) -> pa.Array:
    """Words and fingerprints of each text.

    ``short_sizes`` lists the word counts of short items to look up at every word; None
    takes the texts as benchmark items.  ``wanted`` flags the folded fingerprints to keep.
    ``outside`` stands for the words before and after a text and must differ between the
    two sides of the join, so that they never agree.
    """
    n_words, lengths, columns = [], [], []
    for chunk in chunks(texts):
        data = _LOWER[chunk.data]
        words = runs(WORD_BYTES[data], chunk.offsets)
        text_of, counts = words.text_of(), np.diff(words.offsets)
        hashes = span_hashes(data, words.starts, words.ends)
        grams = gram_hashes(hashes, GRAM_WORDS)
        found = [(grams, _winnowed(grams, text_of), 0)]
        for size in range(1, SPAN_WORDS) if short_sizes is None else short_sizes:
            keep = whole_grams(text_of, size)
            if short_sizes is None:
                keep &= counts[text_of[: len(keep)]] == size
            found.append((gram_hashes(hashes, size) + np.uint64(size), keep, size))
        marks, places, sizes = [], [], []
        for values, keep, size in found:
            if wanted is not None:
                keep = keep & wanted[values & np.uint64(FILTER_BITS - 1)]
            at = np.flatnonzero(keep)
            marks.append(values[at]), places.append(at), sizes.append(np.full(len(at), size, np.int32))
        place, size, mark = map(np.concatenate, (places, sizes, marks))
        order = np.argsort(place, kind="stable")
        place, size, mark = place[order], size[order], mark[order]
        own = text_of[place]
        near = []
        for shift in [*range(-1, -_REACH - 1, -1), *range(GRAM_WORDS, GRAM_WORDS + _REACH)]:
            at = np.clip(place + shift, 0, max(0, len(hashes) - 1))
            inside = (at == place + shift) & (text_of[at] == own) & (size == 0)
            near.append(np.where(inside, hashes[at], np.uint64(outside)).view(np.int64))
        n_words.append(counts)
        lengths.append(np.bincount(own, minlength=len(chunk)))
        columns.append([mark.view(np.int64), size, place - words.offsets[own], *near])
    empty = [[np.zeros(0, np.int32 if i == 1 else np.int64)] for i in range(3 + len(_NEAR))]
    arrays = [pa.array(np.concatenate(c)) for c in (zip(*columns) if columns else empty)]
    marks = pa.StructArray.from_arrays(arrays, names=["mark", "words", "place", *_NEAR])
    ends = np.cumsum(np.concatenate([[0], *lengths])).astype(np.int32)
    counts = pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]))
    return pa.StructArray.from_arrays([counts, pa.ListArray.from_arrays(pa.array(ends), marks)], names=["n_words", "marks"])


def fingerprints(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct fingerprint of each item, with the words around it; stored."""
    scan = text_udf(lambda texts: _scan(texts, None, None, 0), _SCAN)
    marks = benchmark.select(F.col(item_col).alias("item"), scan(text_col).alias("scan")).select("item", F.inline("scan.marks"))
    return stored(marks.drop("place").distinct())


def _bitmap(marks: DataFrame) -> np.ndarray:
    """The fingerprints folded into ``FILTER_BITS`` flags."""
    folded = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = marks.groupBy(F.bitmap_bucket_number(folded).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(folded)).alias("bits"))
    flags = np.zeros(FILTER_BITS + (1 << 15), bool)
    for part, bits in parts.collect():  # at most 257 rows of 4 KB
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        # Bucket 1 holds the values 1 to 32768, bucket 0 only the value 0.
        first = (part - 1) * len(own) + 1 if part > 0 else 0
        flags[first : first + len(own)] |= own[: len(flags) - first].astype(bool)
    return flags[:FILTER_BITS]


def scanned(text_col: str, marks: DataFrame) -> Column:
    """Word count of a text and those of its fingerprints that ``marks`` may hold."""
    sizes = sorted(r[0] for r in marks.where("words > 0").select("words").distinct().collect())  # 1 to 9
    packed = np.packbits(_bitmap(marks))

    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, sizes, np.unpackbits(packed).astype(bool), 1)

    return text_udf(scan, _SCAN)(text_col)


def hits(found: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """Rows (key, item, first, last + 1) for word ranges that a text shares with an item.

    ``found`` has the key and one fingerprint in each row.
    """
    def agree(side: str) -> Column:
        run = F.lit(_REACH)
        for i in range(_REACH, 0, -1):
            run = F.when(F.col(f"a.{side}{i}") != F.col(f"b.{side}{i}"), i - 1).otherwise(run)
        return run

    pairs = found.alias("a").join(marks.alias("b"), (F.col("a.mark") == F.col("b.mark")) & (F.col("a.words") == F.col("b.words")))
    ranges = pairs.select(F.col(f"a.{key}").alias(key), "item", "a.words", "place", agree("before").alias("l"), agree("after").alias("r"))
    return ranges.where((F.col("words") > 0) | (F.col("l") + F.col("r") >= _REACH)).select(
        key, "item",
        F.when(F.col("words") > 0, F.col("place")).otherwise(F.col("place") - F.col("l")).alias("first"),
        F.when(F.col("words") > 0, F.col("place") + F.col("words")).otherwise(F.col("place") + GRAM_WORDS + F.col("r")).alias("end"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's words, words inside shared spans, and the items that it shares spans with.

    One row per input row, repeated rows included.  NULL and empty texts have no words and
    share nothing; an empty benchmark leaves every document clean.  Items without an id
    count towards the words hit but not towards the items.
    """
    marks = fingerprints(benchmark)
    scans = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), scanned(text_col, marks).alias("scan"))
    scans = stored(scans.select("row", "id", "scan.*"))
    shared = hits(scans.select("row", F.inline("marks")), marks, "row")
    spans = F.sort_array(F.collect_set(F.struct("first", "end")))
    per_row = shared.groupBy("row").agg(spans.alias("spans"), F.collect_set(F.col("item").cast("string")).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    n_hit = F.aggregate("spans", start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["upto"]))).alias("n"),
        F.greatest(a["upto"], s["end"]).alias("upto"),
    ), lambda a: a["n"])
    per_row = per_row.select("row", n_hit.alias("n_hit"), F.sort_array("items").alias("items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return scans.drop("marks").join(per_row, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.array_join(items, ",").alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no span with the benchmark, with their columns unchanged."""
    marks = fingerprints(benchmark)
    found = docs.select(row_key(id_col, text_col).alias("key"), scanned(text_col, marks).alias("scan"))
    tainted = stored(hits(found.select("key", F.inline("scan.marks")), marks, "key").select("key").distinct())
    return docs.join(tainted, row_key(id_col, text_col) == tainted["key"], "left_anti")
