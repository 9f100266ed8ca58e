"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most documents of one label that a classifier is fitted on, and most characters of them all.
DOCS_PER_LABEL = 3000
SAMPLE_CHARS = 30_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, docs_per_label: int = DOCS_PER_LABEL) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts of at most ``docs_per_label`` documents of each label, their labels and weights.

    ``docs`` has ``doc_id`` and ``text``; ids are drawn by their hash, so the same tables give
    the same sample.  The weights restore the share that each label has in ``labels``.
    Other columns are not read and cannot clash; NULL is an empty text, and of repeated ids one row counts.
    A text that would exceed ``SAMPLE_CHARS`` in all is left out; shorter ones after it still count.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label_col).alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_per_label)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"])
    sizes = texts.select("doc_id", F.length("text").alias("n")).orderBy(F.xxhash64("doc_id")).collect()
    total, fits = 0, []
    for r in sizes:
        if total + r["n"] <= SAMPLE_CHARS:
            total += r["n"]
            fits.append(r["doc_id"])
    if len(fits) < len(sizes):
        texts = texts.where(F.col("doc_id").isin(fits))
    table = texts.toArrow()
    table = table.take(np.argsort(table["doc_id"].to_numpy()))
    label = table["label"].to_numpy().astype(np.int64)
    taken = np.bincount(label, minlength=2)
    weight = np.array([counts.get(y, 0) / max(taken[y], 1) for y in (0, 1)])
    return table["text"].combine_chunks(), label, weight[label] / max(weight[label].mean(), 1e-9) if len(label) else weight[label]
