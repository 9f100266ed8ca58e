"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each document is described by a few statistics of its words, lines and characters.  The trees
are grown on binned statistics of a bounded labelled sample: every candidate split of a level
comes from one histogram of gradients for each feature.  All trees have the same depth, so they
flatten into arrays in which the children of node i are 2i + 1 and 2i + 2, and a batch of
documents walks down all trees at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.llm.quality_rules import LEADING, SYMBOLS, WORD_BYTES, _repetition
from caseflow.llm.text import byte_table, chunks, distinct_counts, runs, span_hashes, sums, text_udf

DEPTH, TREES, RATE, BINS = 4, 80, 0.15, 64
_UPPER, _LETTER = byte_table((0x41, 0x5A)), byte_table((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xFF))
_DIGIT, _MARKS = byte_table((0x30, 0x39)), np.isin(np.arange(256), list(b"!?|;:()[]{}\"'"))
_SENTENCE = np.isin(np.arange(256), list(b".,"))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; NULL and empty texts have zeros."""
    rows = [np.zeros((0, 14))]
    for chunk in chunks(texts):
        words = runs(WORD_BYTES[chunk.data], chunk.offsets)
        hashes, text_of = span_hashes(chunk.data, words.starts, words.ends), words.text_of()
        lines, repeated = _repetition(chunk, words, hashes, text_of)
        n_words = np.diff(words.offsets)
        size = sums(LEADING[chunk.data], chunk.offsets)
        some_words, some = np.maximum(n_words, 1), np.maximum(size, 1)
        share = lambda table: sums(table[chunk.data], chunk.offsets) / some
        upper_first = np.bincount(text_of[_UPPER[chunk.data[words.starts]]], minlength=len(chunk)) if len(text_of) else n_words
        rows.append(np.column_stack([
            np.log1p(size), np.log1p(n_words), size / some_words, distinct_counts(hashes, text_of, len(chunk)) / some_words,
            repeated / some_words, np.log1p(lines), share(SYMBOLS), share(_UPPER) / np.maximum(share(_LETTER), 1e-9), share(_DIGIT),
            share(_MARKS), share(_SENTENCE), sums(chunk.data == 0x0A, chunk.offsets) / some_words, upper_first / some_words,
            sums(words.ends - words.starts == 1, words.offsets) / some_words,
        ]))
    return np.concatenate(rows)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth as arrays of (tree, node): inner nodes, then leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        for low in range(0, len(x), 4096):
            part = x[low : low + 4096]
            rows, trees = np.arange(len(part))[:, None], np.arange(len(self.feature))
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (part[rows, self.feature[trees, node]] > self.threshold[trees, node])
            total[low : low + 4096] += self.leaf[trees, node - (2**DEPTH - 1)].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _grow(binned: np.ndarray, cuts: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree: features, thresholds and leaf values, and each row's leaf."""
    features = binned.shape[1]
    feature, threshold = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    for level in range(DEPTH):
        nodes, first = 2**level, 2**level - 1
        bin_of = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
        g, h = (np.bincount(bin_of.ravel(), np.repeat(v, features), nodes * features * BINS).reshape(nodes, features, BINS).cumsum(2) for v in (slope, curve))
        value = lambda a, b: a * a / (b + 1.0)
        gain = value(g, h) + value(g[..., -1:] - g, h[..., -1:] - h) - value(g[..., -1:], h[..., -1:])
        gain[(h < 1.0) | (h[..., -1:] - h < 1.0)] = 0
        best = gain.reshape(nodes, -1).argmax(1)
        split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
        own = slice(first, first + nodes)
        feature[own] = best // BINS
        threshold[own] = np.where(split, cuts[best // BINS, best % BINS], np.inf)
        right = binned[np.arange(len(binned)), feature[node]] > np.where(split, best % BINS, BINS)[node - first]
        node = 2 * node + 1 + right
    leaf = node - (2**DEPTH - 1)
    g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, curve))
    return feature, threshold, -RATE * g / (h + 1.0), leaf


def fit(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> BoostedTrees:
    """Boosted trees from statistics and labels; without rows of both labels, a constant."""
    prior = float(np.clip(np.average(label, weights=weight) if len(label) else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(prior / (1 - prior)))
    if len(set(label.tolist())) < 2:
        return BoostedTrees(np.zeros((1, 2**DEPTH - 1), np.int64), np.full((1, 2**DEPTH - 1), np.inf), np.zeros((1, 2**DEPTH)), start)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:], axis=0).T
    binned = np.column_stack([np.searchsorted(c[:-1], column) for c, column in zip(cuts, x.T)])
    total, trees = np.full(len(x), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        *tree, leaf = _grow(binned, cuts, weight * (p - label), weight * p * (1 - p))
        trees.append(tree)
        total = total + tree[2][leaf]
    return BoostedTrees(*(np.array(part) for part in zip(*trees)), start)


def quality(text: Column | str, model: BoostedTrees) -> Column:
    """Probability that a text is of good quality, from statistics of the whole text."""
    return text_udf(lambda texts: pa.array(model.score(statistics(texts))), "double")(text)
