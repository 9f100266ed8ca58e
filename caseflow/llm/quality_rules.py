"""Quality rules for documents: repetition counts and tokeniser fertility.

A vocabulary trained on ordinary text spells ordinary text with few tokens.  Text that
is encoded, shouted, padded with symbols or in the wrong encoding needs more tokens per
character, more raw-byte tokens, or draws on few different tokens.  Three figures
describe this for each document:

* characters per token, over all words;
* the share of tokens that are single raw bytes, used where the vocabulary has no piece;
* the entropy of the document's tokens in bits, against what its length allows.

What is normal depends on the script, so each script has its own bands, and a document
is rejected when a figure leaves its band.  Words are tokenised one by one, so a word is
encoded once for many documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import (
    Chunk, byte_table, chunks, covered, distinct_counts, gram_hashes, mix, runs, span_hashes, sums, text_udf, whole_grams, worker_cache,
)

#: Everything but ASCII white space.
WORD_BYTES = byte_table((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Not the second or a later byte of a character.
LEADING = byte_table((0x00, 0x7F), (0xC0, 0xFF))
REPEAT_WORDS = 8
CACHED_WORDS = 250_000

SCRIPTS = ("latin", "greek", "cyrillic", "semitic", "indic", "east_asian")
#: The first UTF-8 bytes of each script's letters.
_SCRIPT_BYTES = (
    byte_table((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)), byte_table((0xCE, 0xCF)), byte_table((0xD0, 0xD4)),
    byte_table((0xD6, 0xDD)), byte_table((0xE0, 0xE0)), byte_table((0xE3, 0xED)),
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, byte_share double, token_entropy double, script string"
)


#: Binary logarithms of the document lengths in tokens at which ``Band.entropy`` is given.
LENGTHS = (0, 4, 6, 7, 8, 9, 10, 11, 12)


@dataclass(frozen=True)
class Band:
    """What a script's documents may measure.

    ``entropy`` is the least token entropy in bits of documents with ``2 ** LENGTHS`` tokens;
    between two lengths it follows the logarithm, and beyond the last it stays.  ``spelled``
    takes its place where the vocabulary spells a text in pieces of under ``SHORT_PIECES``
    characters on average.
    """

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: tuple[float, ...]
    spelled: tuple[float, ...] | None = None


#: Ordinary prose in the four Latin languages takes 2.5 to 4.5 characters per token.  A text with fewer is
#: spelled from fragments, as names, rare words and junk are, and must vary them more to pass.
SHORT_PIECES = 2.4


def _share(share: float) -> tuple[float, ...]:
    """A share of the most entropy that a length and the vocabulary's common tokens allow."""
    return tuple(share * min(length, 10) for length in LENGTHS)


#: Latin bands hold for English, French, German and Spanish.
#: Scripts that the vocabulary covers thinly use about a token per character and many raw bytes.
BANDS = {
    "latin": Band((1.6, 7.0), 0.05, _share(0.55), spelled=(0.0, 3.4, 4.9, 5.4, 5.8, 6.1, 6.3, 6.45, 6.55)),
    "greek": Band((0.5, 8.0), 0.30, _share(0.4)),
    "cyrillic": Band((0.8, 10.0), 0.20, _share(0.4)),
    "semitic": Band((0.4, 8.0), 0.50, _share(0.3)),
    "indic": Band((0.25, 8.0), 0.95, _share(0.2)),
    "east_asian": Band((0.25, 8.0), 0.95, _share(0.2)),
}


class _Vocabulary:
    """Token ids of single words, kept for the words seen since the last clearing."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self._clear()

    def _clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def places_of(self, hashes: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """Where each distinct word's ids are: ``ids[ends[place]:ends[place + 1]]``."""
        if len(self.places) + len(hashes) > CACHED_WORDS:
            self._clear()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if new:
            encoded = self.model.encode([word(i).decode("utf-8", "replace") for i in new], num_threads=1)
            self.places.update(zip([keys[i] for i in new], range(len(self.places), len(self.places) + len(new))))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(new))))
            self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(encoded), np.int32))
        return np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))


@worker_cache
def _vocabulary(model: bytes) -> _Vocabulary:
    return _Vocabulary(model)


def _repetition(chunk: Chunk, words, hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated lines and words in repeated windows of each text."""
    lines = runs(chunk.data != 0x0A, chunk.offsets)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_hashes = span_hashes(chunk.data, lines.starts, lines.ends)[worded]
    line_text = lines.text_of()[worded]
    dup_lines = np.bincount(line_text, minlength=len(chunk)) - distinct_counts(line_hashes, line_text, len(chunk))

    grams = gram_hashes(hashes, REPEAT_WORDS)
    whole = whole_grams(text_of, REPEAT_WORDS)
    at = np.flatnonzero(whole)
    keys = mix(grams[at] + text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return dup_lines, np.zeros(len(chunk), np.int64)
    again = at[np.isin(keys, twice)]
    return dup_lines, sums(covered(again, REPEAT_WORDS, len(hashes)), words.offsets)


def _fertility(vocabulary: _Vocabulary, chunk: Chunk, words, hashes, text_of) -> tuple[np.ndarray, ...]:
    """Tokens, share of raw-byte tokens and token entropy of each text."""
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = chunk.data.tobytes()
    begins, ends = words.starts[first].tolist(), words.ends[first].tolist()
    places = vocabulary.places_of(distinct, lambda i: raw[begins[i] : ends[i]])[which]
    starts = vocabulary.ends[places]
    each = vocabulary.ends[places + 1] - starts
    tokens = vocabulary.ids[np.repeat(starts - np.cumsum(each) + each, each) + np.arange(each.sum())]
    token_text = np.repeat(text_of, each)
    total = np.bincount(token_text, minlength=len(chunk))
    single = np.bincount(token_text[vocabulary.is_byte[tokens]], minlength=len(chunk))
    keys = np.sort(token_text * len(vocabulary.is_byte) + tokens)
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(begins, len(keys)))
    weights = np.bincount(keys[begins] // len(vocabulary.is_byte), counts * np.log2(counts), minlength=len(chunk))
    some = np.maximum(total, 1)
    return total, single / some, np.log2(some) - weights / some


def _measure(texts: pa.Array, model: bytes) -> pa.Array:
    vocabulary = _vocabulary(model)
    columns: list[list[np.ndarray]] = []
    for chunk in chunks(texts):
        words = runs(WORD_BYTES[chunk.data], chunk.offsets)
        hashes = span_hashes(chunk.data, words.starts, words.ends)
        text_of = words.text_of()
        dup_lines, repeat_words = _repetition(chunk, words, hashes, text_of)
        counts = np.array([sums(t[chunk.data], chunk.offsets) for t in _SCRIPT_BYTES])
        columns.append([
            np.diff(words.offsets),
            sums(WORD_BYTES[chunk.data] & LEADING[chunk.data], chunk.offsets),
            sums(SYMBOLS[chunk.data], chunk.offsets),
            dup_lines, repeat_words,
            *_fertility(vocabulary, chunk, words, hashes, text_of),
            np.array(SCRIPTS)[counts.argmax(0)],
        ])
    schema = [part.strip().split(" ") for part in MEASURES.split(",")]
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    parts = zip(*columns) if columns else [[np.zeros(0)]] * len(schema)
    arrays = [pa.array(np.concatenate(p)).cast(kinds[kind]) for p, (_, kind) in zip(parts, schema)]
    return pa.StructArray.from_arrays(arrays, names=[name for name, _ in schema])


def measures(text: Column | str, vocabulary_path: str) -> Column:
    """A struct of a text's counts, token figures and script; NULL and empty texts measure 0.

    ``vocabulary_path`` names a SentencePiece model with byte fallback, read here and
    sent to the executors.
    """
    with open(vocabulary_path, "rb") as file:
        model = file.read()

    def measure(texts: pa.Array) -> pa.Array:
        return _measure(texts, model)

    return text_udf(measure, MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or over 30 % of words in windows of eight that repeat."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _least_entropy(n_tokens: Column, entropy: tuple[float, ...]) -> Column:
    length = F.log2(F.greatest(n_tokens, F.lit(2)))
    least = F.lit(entropy[-1])
    for k in reversed(range(len(LENGTHS) - 1)):
        slope = (entropy[k + 1] - entropy[k]) / (LENGTHS[k + 1] - LENGTHS[k])
        least = F.when(length < LENGTHS[k + 1], entropy[k] + slope * (length - LENGTHS[k])).otherwise(least)
    return least


def within_bands(m: Column, bands: dict[str, Band] = BANDS) -> Column:
    """Whether all token figures lie within the bands of the document's script."""
    fits = F.lit(False)
    per_token = m["word_chars"] / F.greatest(m["n_tokens"], F.lit(1))
    for script, band in bands.items():
        least = _least_entropy(m["n_tokens"], band.entropy)
        if band.spelled:
            least = F.when(per_token < SHORT_PIECES, _least_entropy(m["n_tokens"], band.spelled)).otherwise(least)
        fits = fits | (
            (m["script"] == script)
            & per_token.between(*band.chars_per_token)
            & (m["byte_share"] <= band.byte_share)
            & (m["token_entropy"] >= least)
        )
    return fits


def quality_report(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, measures, ``base_failed`` and ``kept``.

    One row per input row, repeated rows included; NULL and empty texts have no words and
    fail.  Other input columns are not read and cannot clash.
    """
    measured = docs.select(F.col(id_col), measures(text_col, vocabulary_path).alias("m"))
    m = F.col("m")
    return measured.select(id_col, "m.*", base_failed(m).alias("base_failed"), (~base_failed(m) & within_bands(m)).alias("kept"))


def keep_good(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """The rows that pass all rules, with their columns unchanged."""
    m = measures(text_col, vocabulary_path)
    return docs.where(F.transform(F.array(m), lambda x: ~base_failed(x) & within_bands(x))[0])
