"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The vocabulary file is the JSON form of a word-level BPE tokenizer: texts are composed (NFC) and
lower-cased, white space is dropped, and each piece (a run of letters, one digit, a run of other
characters, or a contraction such as ``'s``) is encoded by itself, its last symbol marked with the
suffix ``</w>``.  Special tokens written out in a text are encoded as such.

A piece is encoded on one contiguous array: the boundaries of its parts and, for each part, the
rank of merging it with the next.  The smallest rank is searched again and again, its boundary
deleted and the two neighbouring ranks refreshed.  That is fast for short pieces; long ones use a
heap instead of the search.  Pieces repeat, so their tokens are kept.
"""

from __future__ import annotations

import array
import heapq
import itertools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.llm.text import text_udf, worker_cache

LONG_PIECE = 200
CACHED_PIECES = 250_000
_NO_RANK = 1 << 60
#: The pieces of lower-case text, and the same for text of basic and extended Latin characters only.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^\x20\t-\ra-zß-öø-ſ0-9]+")
_UNUSUAL = re.compile(r"[^\x00-\x7Fß-öø-ſ]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = itertools.count(256)
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = _byte_symbols()
        self.first = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + suffix] for s in symbols]
        size = self.size = len(vocabulary) + len(special)
        #: Key of a pair of tokens to its merge: the rank, then the merged token.
        self.merges = {vocabulary[a] * size + vocabulary[b]: rank * size + vocabulary[a + b] for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.tokens = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in [*vocabulary.items(), *special.items()]:
            self.tokens[i] = token
        self.special = special
        self.any_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        #: Token ids of pieces, four bytes each.
        self.known: dict[str, bytes] = {}

    def piece(self, text: str) -> list[int]:
        """Tokens of one piece."""
        raw = text.encode("utf-8", "replace")
        parts = [self.first[b] for b in raw]
        parts[-1] = self.last[raw[-1]]
        if len(parts) > LONG_PIECE:
            return self._long_piece(parts)
        merge, size = self.merges.get, self.size
        ranks = [merge(a * size + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != _NO_RANK:
            i = ranks.index(least)
            parts[i] = least % size
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merge(parts[i - 1] * size + parts[i], _NO_RANK)
            if i < len(ranks):
                ranks[i] = merge(parts[i] * size + parts[i + 1], _NO_RANK)
        return parts

    def _long_piece(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with a heap of ranks and links between parts."""
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts):
                rank = self.merges.get(parts[i] * self.size + parts[j])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has merged with another part since
            parts[i], parts[j], after[i] = rank % self.size, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p >= 0]

    def _ordinary(self, text: str) -> list[bytes]:
        # Each letter is lowered by itself, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = (_PIECES if _UNUSUAL.search(text) else _LATIN_PIECES).findall(text)
        known = self.known
        if new := set(pieces).difference(known):
            if len(known) + len(new) > CACHED_PIECES:
                known.clear()
                new = set(pieces)
            for piece in new:
                known[piece] = array.array("I", self.piece(piece)).tobytes()
        return list(map(known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without added ones."""
        parts, at = [], 0
        for m in self.any_special.finditer(text) if self.any_special else ():
            parts += [*self._ordinary(text[at : m.start()]), array.array("I", [self.special[m.group()]]).tobytes()]
            at = m.end()
        parts += self._ordinary(text[at:] if at else text)
        return np.frombuffer(b"".join(parts), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with a space between them; word ends keep their suffix, so words can be restored."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@worker_cache
def codec(definition: bytes) -> Codec:
    return Codec(definition)


def read_vocabulary(path: str) -> bytes:
    """The definition at ``path``, read where the job starts and sent to the executors with it."""
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column | str, definition: bytes) -> Column:
    """Token ids of whole texts as an array; NULL and empty texts have none."""
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([codec(definition).encode(t.as_py() or "").astype(np.int32) for t in texts], pa.list_(pa.int32()))

    return text_udf(encode, "array<int>")(text)


def decoded(ids: Column | str, definition: bytes) -> Column:
    """The text that token ids stand for; NULL for NULL."""
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array([codec(definition).decode(ids.values.to_numpy()) if ids.is_valid else None for ids in arrays], pa.string())

    return text_udf(decode, "string")(ids)
