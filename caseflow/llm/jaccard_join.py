"""Similarity join of documents on word 5-grams: Jaccard similarity of at least 0.8.

Documents with the same set of 5-grams are one set from the start, so copies cost nothing
after the first aggregation.  Candidates among the distinct sets come from chosen paths:

1. each run samples one shared token of every set: the 5-gram that is smallest under the
   run's hash function.  Sets with the same token fall into one bucket;
2. a bucket of more than ``BUCKET_SETS`` sets is split again on the next sampled token, down
   to ``LEVELS`` tokens; a bucket that is still larger then holds mostly near copies, and is
   cut into blocks so that each pair of blocks meets in one task;
3. small buckets are compared set by set on their sampled tokens, which estimate the
   similarity.  A bucket reports its groups of similar sets, never pairs;
4. runs repeat: two sets of similarity s share a path of d tokens with probability s**d, so
   ``runs_for`` gives the number of runs for a target recall.

The groups found are then joined into components, the texts of those components alone are
read again, and the exact similarity of all pairs inside a component decides the links.  A
component larger than a bucket is compared block by block as well.  The comparisons of a
group of n different near copies grow with n * n and spread over (n / BUCKET_SETS)**2 / 2
tasks; the rows grow with n * n / BUCKET_SETS.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.decontamination import _LOWER, WORD_BYTES
from caseflow.llm.text import begin, chunks, gram_hashes, mix, row_key, runs, span_hashes, stored, text_udf, whole_grams
from caseflow.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LEVELS = 4
RECALL = 0.98
BUCKET_SETS = 500


def runs_for(recall: float, similarity: float = SIMILARITY, levels: int = LEVELS) -> int:
    """Runs after which two sets this similar have met with probability ``recall``, at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**levels))


RUNS = runs_for(RECALL)
_TOKENS = RUNS * LEVELS
_FACTORS = mix(np.arange(1, _TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
#: Four standard deviations below the threshold for an estimate from this many tokens.
_LEAST_ESTIMATE = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / _TOKENS)


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: the distinct 5-grams of all texts, 48 bits each, and their offsets.

    A text of one to four words has all its words as its only shingle.
    """
    for chunk in chunks(texts):
        data = _LOWER[chunk.data]
        words = runs(WORD_BYTES[data], chunk.offsets)
        text_of = words.text_of()
        hashes = span_hashes(data, words.starts, words.ends)
        found = []
        for size in range(1, SHINGLE_WORDS + 1):
            keep = whole_grams(text_of, size)
            if size < SHINGLE_WORDS:
                keep &= np.diff(words.offsets)[text_of[: len(keep)]] == size
                if not keep.any():
                    continue
            grams = gram_hashes(hashes, size)[keep]
            found.append((text_of[: len(keep)][keep].astype(np.uint64) << np.uint64(48)) | (grams >> np.uint64(16)))
        keys = np.sort(np.concatenate(found))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        edges = np.searchsorted(keys, np.arange(len(chunk) + 1, dtype=np.uint64) << np.uint64(48))
        yield keys & np.uint64((1 << 48) - 1), edges


def _sketch(texts: pa.Array) -> pa.Array:
    """A key of each text's set of shingles and its sampled tokens; NULL for a text without words."""
    keys, tokens = [np.zeros(0, np.uint64)], [np.zeros((0, _TOKENS), np.uint32)]
    for grams, edges in _shingle_sets(texts):
        total = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mix(grams + np.uint64(1)), out=total[1:])
        sizes = np.diff(edges)
        keys.append(np.where(sizes > 0, mix(total[edges[1:]] - total[edges[:-1]]) | np.uint64(1), np.uint64(0)))
        own = np.zeros((len(sizes), _TOKENS), np.uint32)
        some = np.flatnonzero(sizes)
        if len(some):
            for i, factor in enumerate(_FACTORS):
                own[some, i] = np.minimum.reduceat(((grams * factor) >> np.uint64(32)).astype(np.uint32), edges[:-1][some])
        tokens.append(own)
    keys, tokens = np.concatenate(keys), np.concatenate(tokens).view(np.int32)
    offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * _TOKENS)
    key = pa.array(keys.view(np.int64), mask=keys == 0)
    return pa.StructArray.from_arrays([key, pa.ListArray.from_arrays(offsets, pa.array(tokens.ravel()))], names=["set_key", "tokens"])


def _groups(similar: np.ndarray) -> np.ndarray:
    """For each member of a bucket, the first member that similarities connect it with."""
    label = np.arange(len(similar))
    while True:
        low = np.where(similar, label, len(label)).min(1)
        low = np.minimum(low, label)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _buckets(df: DataFrame, compare: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """``compare`` over the rows of each bucket (column ``bucket``), which are few enough for one task."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(compare.__name__)
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, rows]) if rest is not None and len(rest) else rows
            keys = rest["bucket"].to_numpy()
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1 if len(keys) else None))
            yield from compared([rest.slice(a, b - a) for a, b in zip(starts[:-1], starts[1:])])
            rest = rest.slice(starts[-1]) if len(starts) else None
        if rest is not None:
            yield from compared([rest])

    def compared(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        out = [x for x in map(compare, tables) if x is not None]
        if out:
            yield from pa.concat_tables(out).combine_chunks().to_batches()

    return df.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(each, schema)


def _blocks(size: Column, key: str) -> Column:
    """The block pairs that a member takes part in, so that all members of a large bucket meet."""
    count = F.ceil(size / BUCKET_SETS).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), key), count).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        own.alias("own"), F.least(own, i).alias("one"), F.greatest(own, i).alias("two")))


def _similar_tokens(rows: pa.Table) -> pa.Table | None:
    """Links from each set to the first similar one of its bucket, by the sampled tokens."""
    if len(rows) < 2:
        return None
    tokens = rows["tokens"].combine_chunks().flatten().to_numpy().reshape(len(rows), _TOKENS)
    same = np.zeros((len(rows), len(rows)), np.uint8)
    for column in tokens.T:
        same += column[:, None] == column
    label = _groups(same >= _LEAST_ESTIMATE * _TOKENS)
    linked = np.flatnonzero(label != np.arange(len(label)))
    keys = rows["set_key"].to_numpy()
    return pa.table({"one": keys[linked], "two": keys[label[linked]]}) if len(linked) else None


def _candidates(sets: DataFrame) -> DataFrame:
    """Links between sets that are probably similar, a number that grows with the sets."""
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    paths = sets.select("set_key", "tokens", run).select("set_key", "run", F.xxhash64("run", F.col("tokens")[F.col("run") * LEVELS]).alias("path"))
    found = []
    for level in range(1, LEVELS + 1):
        sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stored(paths.join(sizes, "path"))
        found.append(shared if level == LEVELS else shared.where(F.col("size") <= BUCKET_SETS))
        large = shared.where(F.col("size") > BUCKET_SETS)
        if level == LEVELS or large.isEmpty():
            break
        token = F.col("tokens")[F.col("run") * LEVELS + level]
        paths = large.join(sets, "set_key").select("set_key", "run", F.xxhash64("path", token).alias("path"))
    members = found[0]
    for more in found[1:]:
        members = members.union(more)
    blocks = members.select("set_key", "path", F.inline(_blocks(F.col("size"), "set_key")))
    buckets = blocks.select("set_key", F.xxhash64("path", "one", "two").alias("bucket"))
    return _buckets(buckets.join(sets, "set_key").select("bucket", "set_key", "tokens"), _similar_tokens, "one long, two long")


def _exact(rows: pa.Table) -> pa.Table:
    """For each set of a bucket, the documents of similar sets and the first set it connects to.

    Rows carry their block; two sets of one block are counted only where both sides of the
    bucket are that block, so that each pair counts once.
    """
    sets = [grams[a:b] for grams, edges in _shingle_sets(rows["text"].combine_chunks()) for a, b in zip(edges[:-1], edges[1:])]
    sizes = np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.diff(grams, prepend=~grams[:1]) != 0
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1
    owner, number = owner[several], np.cumsum(new[several]) - 1
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 22) // len(sets))
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, (low, low + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], number[a:b] - low] = 1
        both += held @ held.T
    similar = both >= SIMILARITY * (sizes[:, None] + sizes - both) - 1e-3
    np.fill_diagonal(similar, False)
    own, one, two = (rows[c].to_numpy() for c in ("own", "one", "two"))
    if one[0] != two[0]:
        similar &= own[:, None] != own
    keys = rows["set_key"].to_numpy()
    return pa.table({"set_key": keys, "links": similar @ rows["copies"].to_numpy(), "linked": keys[_groups(similar)]})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's class of similar documents and its number of links.

    Returns ``id_col``, ``row_key`` (see ``text.row_key``), ``class_key``, ``class_id``, the smallest id of
    the documents that links connect, and ``n_links``, the number of other documents with a
    similarity of 0.8 or more, copies included.  One row per input row; equal rows are
    copies of one another.  NULL, empty and wordless texts link to nothing and have their
    own id as class and no class key.  A class whose ids are all NULL has a NULL class id.
    """
    row = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"), text_udf(_sketch, "set_key long, tokens array<int>")(text_col).alias("s"))
    rows = stored(row.select("id", "row_key", "s.*"))
    sets = stored(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.min("row_key").alias("source"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens")))
    near = connected_components(_candidates(sets.select("set_key", "tokens")))
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    wanted = stored(near.join(sizes, "component").join(sets, near["node"] == sets["set_key"]).select("set_key", "source", "copies", "component", "size"))

    texts = docs.select(row_key(id_col, text_col).alias("source"), F.col(text_col).alias("text")).join(wanted, "source").dropDuplicates(["source"])
    blocks = texts.select("*", F.inline(_blocks(F.col("size"), "set_key")))
    buckets = blocks.select(F.xxhash64("component", "one", "two").alias("bucket"), "own", "one", "two", "set_key", "copies", "text")
    exact = stored(_buckets(buckets, _exact, "set_key long, links long, linked long"))
    classes = connected_components(exact.select("set_key", "linked"))
    links = exact.groupBy("set_key").agg(F.sum("links").alias("links"))

    labelled = sets.select("set_key", "first_id", "copies").join(links, "set_key", "left").join(
        classes.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    labelled = labelled.join(first, "component").select("set_key", F.col("component").alias("class_key"), "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.drop("tokens").join(labelled, "set_key", "left").select(
        F.col("id").alias(id_col), "row_key", "class_key", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without near copies: of each class the row with the smallest id stays.

    Texts without words are in no class and all stay.  Of equal rows one stays.
    """
    rows = stored(similar_documents(docs, id_col, text_col).where("class_key is not null"))
    best = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row_key"))
    kept = stored(rows.groupBy("class_key").agg(best.alias("best")).select("class_key", F.col("best.row_key").alias("_key")))
    others = rows.join(kept, rows["row_key"] == kept["_key"], "left_anti").select(F.col("row_key").alias("_key")).distinct()
    repeated = stored(rows.join(kept.select("_key"), rows["row_key"] == F.col("_key")).groupBy("_key").count().where("count > 1").select("_key"))
    keyed = docs.select(row_key(id_col, text_col).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    result = keyed.join(stored(others.union(repeated)), "_key", "left_anti")
    if not repeated.isEmpty():
        result = result.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return result.select("_row.*")
