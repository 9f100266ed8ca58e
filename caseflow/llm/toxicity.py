"""Toxicity by compression distance.

A text compresses better with a dictionary of its own kind.  Two zstandard dictionaries hold
the same ordinary text; the toxic one holds passages that are typical of toxic documents as
well.  Each window of a document is compressed with both, and the bytes saved by the toxic
dictionary say how much toxic wording the window has.  Ordinary wording compresses alike with
both, so it cancels out.

A passage is typical when its six-byte pieces occur in at least ``LEAST_CONTEXTS`` different
surroundings in toxic documents and hardly ever in ordinary ones; counting surroundings keeps
copies of one document from making its wording typical.  The savings of a document's windows
become a probability through thresholds that are calibrated on documents the dictionaries
have not seen.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.llm.text import span_hashes, text_udf

#: Most documents of one label to fit on; finding typical passages takes some 60 bytes of memory per character.
DOCS_PER_LABEL = 1500
PIECE = 6
AROUND = 6
LEAST_CONTEXTS = 12
LEAST_ODDS = 5.0
#: The ordinary dictionary: its size, and the most texts that it takes a passage from.
COMMON_BYTES = 64_000
COMMON_TEXTS = 200
TOXIC_BYTES = 24_000
WINDOW, STEP = 64, 56


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights that turn window savings into a probability."""

    common: bytes
    toxic: bytes
    weights: tuple[float, ...]

    @functools.cached_property
    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(window_log=17, strategy=1, min_match=PIECE, hash_log=16, write_content_size=0, write_dict_id=0)
        both = (zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (self.common, self.common + self.toxic))
        return tuple(zstandard.ZstdCompressor(compression_params=settings, dict_data=d) for d in both)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def savings(self, text: str) -> np.ndarray:
        """Figures of one text: largest saving, mean of the top three, shares and number of windows with savings."""
        raw = text.lower().encode("utf-8", "replace")
        plain, toxic = (c.compress for c in self.compressors)
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in (raw[i : i + WINDOW] for i in range(0, max(1, len(raw) - WINDOW + STEP), STEP))])
        top = np.partition(saved, -3)[-3:] if len(saved) > 3 else saved
        marked = saved >= 3
        return np.array([saved.max(), top.mean(), marked.mean(), (saved >= 5).mean(), np.log1p(marked.sum()), np.log1p(len(saved))])

    def score(self, texts: pa.Array) -> np.ndarray:
        figures = [self.savings(t or "") for t in texts.to_pylist()]
        return _probability(np.array(figures).reshape(len(figures), -1), np.array(self.weights)) if figures else np.zeros(0)


def _terms(figures: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(figures), 1)), figures, np.sqrt(figures[:, 2:4])])


def _probability(figures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_terms(figures) @ weights, -30, 30)))


def _calibrated(figures: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weights of a ridge logistic regression."""
    terms = _terms(figures)
    w = np.zeros(terms.shape[1])
    for _ in range(50):
        p = _probability(figures, w)
        slope = terms.T @ (weight * (p - label)) + 0.1 * w
        curve = (terms * (weight * p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    return tuple(w.tolist())


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every six-byte piece of the texts: its hash, and that of its surroundings; start and text."""
    parts = []
    for i, text in enumerate(texts):
        at = np.arange(AROUND, len(text) - PIECE - AROUND)
        if len(at) > 0:
            data = np.frombuffer(text, np.uint8)
            parts.append((span_hashes(data, at, at + PIECE), span_hashes(data, at - AROUND, at + PIECE + AROUND), at, np.full(len(at), i)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _typical(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Passages typical of toxic texts, the most frequent last, where a dictionary is cheapest to refer to."""
    own, around, at, text = _pieces(toxic)
    _, first = np.unique(around, return_index=True)
    pieces, counts = np.unique(own[first], return_counts=True)
    pieces, counts = pieces[counts >= LEAST_CONTEXTS], counts[counts >= LEAST_CONTEXTS]
    others = np.zeros(len(pieces), np.int64)
    for i in range(0, len(ordinary), 200):
        seen = _pieces(ordinary[i : i + 200])[0]
        place = np.searchsorted(pieces, seen)
        place = place[(place < len(pieces)) & (pieces[np.minimum(place, len(pieces) - 1)] == seen)] if len(pieces) else place[:0]
        others += np.bincount(place, minlength=len(pieces))
    odds = np.log((counts + 0.5) / max(1, sum(map(len, toxic)))) - np.log((others + 0.5) / max(1, sum(map(len, ordinary))))
    marked = np.isin(own, pieces[odds > LEAST_ODDS])
    begins = np.flatnonzero(marked & ~np.concatenate([[False], marked[:-1] & (np.diff(at) == 1)])) if len(at) else []
    ends = np.flatnonzero(marked & ~np.concatenate([marked[1:] & (np.diff(at) == 1), [False]])) if len(at) else []
    passages = Counter(toxic[text[a]][at[a] : at[b] + PIECE] for a, b in zip(begins, ends))
    chosen, known = [], set()
    for passage, _ in passages.most_common():
        inside = {passage[i : i + PIECE] for i in range(len(passage) - PIECE + 1)}
        if not inside <= known:  # adds wording that the dictionary lacks
            known |= inside
            chosen.append(passage)
    return b"".join(reversed(chosen))[-TOXIC_BYTES:]


def _ordinary(texts: list[bytes]) -> bytes:
    """Passages of ordinary texts, each from another depth, so that openings and endings count no more than the rest."""
    texts = texts[:COMMON_TEXTS]
    size = COMMON_BYTES // max(1, len(texts))
    # Multiples of the golden ratio spread evenly over 0 to 1, however many there are.
    starts = (int(i * 0.618034 % 1 * max(0, len(t) - size)) for i, t in enumerate(texts))
    return b"".join(t[at : at + size] for at, t in zip(starts, texts))


def fit(texts: pa.Array, label: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """A model from labelled texts (1: toxic).  Two thirds of them fill the dictionaries, the rest calibrate.

    Without texts of both labels every text scores the share of toxic texts, or 0.
    """
    raw = [t.lower().encode("utf-8", "replace") for t in texts.to_pylist()]
    learn = np.arange(len(raw)) % 3 > 0
    toxic = [t for t, y, own in zip(raw, label, learn) if own and y == 1]
    ordinary = [t for t, y, own in zip(raw, label, learn) if own and y == 0]
    common = _ordinary(ordinary)
    model = ToxicityModel(common, _typical(toxic, ordinary), ())
    rest = np.flatnonzero(~learn)
    if len(set(label[rest].tolist())) < 2:
        prior = np.clip(label.mean() if len(label) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(common, model.toxic, (float(np.log(prior / (1 - prior))), *[0.0] * 8))
    figures = np.array([model.savings(texts[int(i)].as_py()) for i in rest])
    return ToxicityModel(common, model.toxic, _calibrated(figures, label[rest], weight[rest]))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, over all its windows; NULL is an empty text."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(texts.slice(i, 500)) for i in range(0, len(texts), 500))]))

    return text_udf(score, "double")(text)
