"""How far the sources of each language differ in their wording.

Every source's terms are counted over whole texts and smoothed into shares per thousand million.
Two reports come from them: the divergence of each source from every other source of its language,
summed over all terms of the language, and the terms that a source uses more than its language does.

Most terms are missing from most sources, yet a missing term has a share too.  So each pair of
sources starts from the value it would have if both lacked every term, and terms correct that:

* A term that one source holds changes the value against every peer in the same way whether or
  not the peer holds it.  Terms of equal count change it equally, so a source's distinct counts do.
* A term that both hold needs the true value in place of the two changes.  These terms are found by
  rows, as in a sparse matrix product: a source follows its terms into an index from terms to
  sources and adds each correction to one array with a place for every peer.  No pair of entries
  leaves the task, only the sums do.

The index is a stored table with one row for each term.  Tasks take it in batches, so neither a
term nor a source gathers in one task.  Sources are numbered on the driver, which also keeps their
word totals; the report itself has a row for every pair of them, a far larger table.
All arithmetic is on 64-bit integers and exact, for up to 10 ** 14 words in a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text import Chunk, bound_batches, byte_table, chunks, mix, runs, span_hashes
from caseflow.sources.tables import snapshot
from caseflow.sources.workspace import new_run_dir

#: ASCII letters and all characters beyond ASCII.
TERM_BYTES = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Counts that a task gathers before it passes them on.
HELD_COUNTS = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_KEY = ["lang", "term", "number"]


def _chunk_counts(number: np.ndarray, lang: np.ndarray, chunk: Chunk) -> pa.Table:
    """Occurrences and documents of each term in each source of one chunk's texts."""
    data = _LOWER[chunk.data]
    words = runs(TERM_BYTES[data], chunk.offsets)
    text_of = words.text_of()
    keys = mix(span_hashes(data, words.starts, words.ends) + number[text_of].astype(np.uint64))
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    holders = np.unique(which * len(chunk) + text_of) // len(chunk)
    sizes = (words.ends - words.starts)[first]
    ends = np.append(0, np.cumsum(sizes))
    letters = data[np.repeat(words.starts[first] - ends[:-1], sizes) + np.arange(ends[-1])]
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters.tobytes()))
    owner = text_of[first]
    columns = {"lang": lang[owner], "term": terms.cast(pa.string()), "number": number[owner], "count": count, "docs": np.bincount(holders, minlength=len(first))}
    return pa.table(columns)


def term_index(docs: DataFrame, sources: list[tuple[str, str]]) -> DataFrame:
    """Rows (lang, term, total, held) of the terms in at least three documents of a language.

    ``docs`` has ``lang``, ``source`` and ``text`` without NULLs; ``sources`` lists the pairs of the first
    two in order.  ``lang`` is the number of the language's first source, ``held`` the
    occurrences in each source that has any, ``total`` their sum.
    """
    numbers = {pair: i for i, pair in enumerate(sources)}
    firsts = _first_of_language(sources)

    def merged(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by(_KEY).aggregate([("count", "sum"), ("docs", "sum")])
        return sums.select([*_KEY, "count_sum", "docs_sum"]).rename_columns([*_KEY, "count", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            number = np.fromiter(map(numbers.__getitem__, zip(batch["lang"].to_pylist(), batch["source"].to_pylist())), np.int64, len(batch))
            done = 0
            for chunk in chunks(batch["text"]):
                own = number[done : done + len(chunk)]
                held.append(_chunk_counts(own, firsts[own], chunk))
                done += len(chunk)
            if sum(map(len, held)) > HELD_COUNTS:
                held = [merged(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    bound_batches()
    counts = docs.select("lang", "source", "text").mapInArrow(count, "lang long, term string, number long, count long, docs long")
    # Rows dealt by language and term serve both aggregations without another shuffle.
    each = counts.repartition("lang", "term").groupBy(*_KEY).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = each.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("number", "count")).alias("held"))
    return terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def _first_of_language(sources: list[tuple[str, str]]) -> np.ndarray:
    """For each source the number of the first one of its language."""
    starts = [i if i == 0 or sources[i - 1][0] != lang else 0 for i, (lang, _) in enumerate(sources)]
    return np.maximum.accumulate(np.array(starts, np.int64)) if starts else np.zeros(0, np.int64)


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10 ** 9 * (count + 1) / total), in two steps that stay within 64 bits."""
    whole, rest = np.divmod(32_000 * (count + 1), np.maximum(total, 1))
    return 1 + 31_250 * whole + 31_250 * rest // np.maximum(total, 1)


def _share_sql(count: str, total: str) -> str:
    """``share`` as an SQL expression over two columns."""
    scaled = f"(32000 * ({count} + 1))"
    return f"(1 + 31250 * ({scaled} div {total}) + 31250 * ({scaled} % {total}) div {total})"


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The part of the divergence that a term with shares p and q makes up."""
    return (p - q) ** 2 // q


def _entries(held: pa.Array) -> tuple[np.ndarray, ...]:
    """The two fields of all list entries, and where each row's entries begin and end."""
    flat = held.flatten()
    ends = np.append(0, np.cumsum(held.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
    return *(flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2)), ends


def _shared_terms(held: pa.Array, scale: np.ndarray) -> Iterator[np.ndarray]:
    """Corrections for terms that both sources of a pair hold, as rows (one, two, value)."""
    peer, count, ends = _entries(held)
    term, p, zero = np.repeat(np.arange(len(held)), np.diff(ends)), share(count, scale[peer]), share(0, scale[peer])
    sums, rows = np.zeros(len(scale), np.int64), np.argsort(peer, kind="stable")
    for mine in np.split(rows, np.flatnonzero(np.diff(peer[rows])) + 1) if len(rows) else []:
        first, size = ends[term[mine]], np.diff(ends)[term[mine]]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        own, own_zero = np.repeat(p[mine], size), zero[mine[0]]
        np.add.at(sums, peer[at], distance(own, p[at]) - distance(own, zero[at]) - distance(own_zero, p[at]) + distance(own_zero, zero[at]))
        me = peer[mine[0]]
        sums[me] = 0
        others = np.flatnonzero(sums)
        yield np.stack([np.full(len(others), me), others, sums[others]])
        sums[others] = 0


def _own_terms(number: np.ndarray, held: pa.Array, peers: list[np.ndarray], terms: np.ndarray, scale: np.ndarray) -> Iterator[np.ndarray]:
    """Each source's value towards every peer and from every peer, as if no term were in both."""
    counts, times, ends = _entries(held)
    zeros = share(0, scale)
    for g, begin, end in zip(number.tolist(), ends, ends[1:]):
        p, n = share(counts[begin:end], scale[g]), times[begin:end]
        for peer in peers[g][peers[g] != g].tolist():
            towards, back = distance(zeros[g], zeros[peer]), distance(zeros[peer], zeros[g])
            yield np.array([[g, peer, terms[g] * towards + (n * (distance(p, zeros[peer]) - towards)).sum()],
                            [peer, g, (n * (distance(zeros[peer], p) - back)).sum()]]).T


def _batch(parts: Iterator[np.ndarray]) -> pa.RecordBatch:
    one, two, value = np.concatenate([*parts, np.zeros((3, 0), np.int64)], 1)
    return pa.record_batch({"one": one, "two": two, "value": value})


def divergence_report(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` holds the divergence from each other source of the language, part ``term`` the
    terms that the source uses more than its language, up to rank 200.  Ranks go from the largest
    value; ties go by the item's UTF-8 bytes.  Terms in fewer than three documents of a language
    don't count.  NULL texts, languages and sources are taken as empty; a repeated row counts again.
    Other columns than ``lang``, ``source`` and ``text`` are not read and cannot clash.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = sorted(map(tuple, docs.select("lang", "source").distinct().collect()), key=lambda pair: (pair[0].encode(), pair[1].encode()))
    firsts = _first_of_language(sources)
    index = snapshot(term_index(docs, sources), f"{new_run_dir(spark, 'source_divergence')}/index.parquet")
    entries = index.select("lang", "term", "total", F.inline("held"))

    words, kept = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    for r in entries.groupBy("number").agg(F.sum("count").alias("words")).collect():  # one row for each source
        words[r["number"]] = r["words"]
    for r in index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")).collect():  # one row for each language
        kept[firsts == r["lang"]] = r["terms"]
    scale = words + kept
    usual = np.bincount(firsts, words, minlength=len(sources)).astype(np.int64)[firsts] + kept if sources else kept

    peers = {first: np.flatnonzero(firsts == first) for first in set(firsts.tolist())}
    peers = [peers[first] for first in firsts.tolist()]
    found = "one long, two long, value long"

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(_shared_terms(batch["held"], scale))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(_own_terms(batch["number"].to_numpy(), batch["held"], peers, kept, scale))

    rows = [(i, *pair, int(scale[i]), int(usual[i])) for i, pair in enumerate(sources)]
    names = spark.createDataFrame(rows, "number long, lang_name string, source string, scale long, usual long")
    spectrum = entries.groupBy("number", "count").agg(F.count(F.lit(1)).alias("times"))
    spectrum = spectrum.groupBy("number").agg(F.collect_list(F.struct("count", "times")).alias("held"))
    alone = names.select("number").join(spectrum, "number", "left")
    values = index.select("held").mapInArrow(shared, found).unionByName(alone.mapInArrow(own, found))
    values = values.groupBy("one", "two").agg(F.sum("value").alias("value"))
    pairs = values.join(names.select(F.col("number").alias("one"), F.col("lang_name").alias("lang"), "source"), "one").join(
        names.select(F.col("number").alias("two"), F.col("source").alias("item")), "two")

    # Terms are rated by built-in functions, so that no further Python worker holds memory beside the index.
    rated = entries.join(names, "number").selectExpr(
        "number", "lang_name AS lang", "source", "term AS item", f"{_share_sql('count', 'scale')} AS p", f"{_share_sql('total', 'usual')} AS q")
    typical = rated.where("p > q").selectExpr("number", "lang", "source", "item", "(p - q) * (p - q) div q AS value")
    order = [F.desc("value"), "item"]
    typical = typical.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= TOP_TERMS)
    typical = typical.withColumn("part", F.lit("term"))
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(Window.partitionBy("one").orderBy(*order)))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.select(*columns).unionByName(typical.select(*columns))
