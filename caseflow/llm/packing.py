"""Packing tokenised documents into training sequences of bounded size.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
lengths, which is what attention within documents costs).  Pieces are placed from the longest
to the shortest.  Each goes to the open sequence that has room in every capacity and whose
weighted residual norm is smallest afterwards; a new sequence is opened only when none has room.

What a piece needs depends on its length alone, so equal lengths are placed together and
sequences filled alike are one class.  The plan is made from the number of pieces of each length,
which is a table as long as the token capacity however many documents there are, and no more than
three classes arise for each length.  Spark numbers the pieces by length, and every piece finds its
place in the plan by its number.  So all documents share one packing, without blocks or leftovers.
"""

from __future__ import annotations

import base64
import re
import zlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.text import stored, text_udf, worker_cache
from caseflow.operators.keys import number_rows

#: How the vocabulary's pre-tokeniser splits text.  The look-ahead concerns white space of several
#: characters only; texts without any are split quicker by the pattern without it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
QUICK_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
WIDE_SPACE = re.compile(r"\s\s")
SPECIAL = {"<|endoftext|>": 50256}


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each residual share counts when one is chosen."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


@worker_cache
def _encoder(ranked: bytes, definition: bytes):
    """A function from text to token ids, equal to the ``tokenizers`` library's."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
    quick, general = (tiktoken.Encoding("byte_bpe", pat_str=p, mergeable_ranks=ranks, special_tokens=SPECIAL) for p in (QUICK_SPLIT, SPLIT))
    thorough = Tokenizer.from_buffer(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return (general if WIDE_SPACE.search(text) else quick).encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for a pattern search with look-ahead
            return np.array(thorough.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def document_pieces(docs: DataFrame, tokenizers: str, tokens: int = 1024, end_id: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``tokens``.

    Returns the id, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, on request,
    ``ids``.  Only the first piece of a document can be shorter than ``tokens``.  NULL counts as
    the empty text, which is one piece of one id; repeated rows are documents of their own.
    ``tokenizers`` is the folder with the vocabulary files, read here and sent to the executors.
    """
    vocabulary = [Path(tokenizers, f"byte_bpe_50k.{kind}").read_bytes() for kind in ("tiktoken", "json")]
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int32())} if with_ids else {}

    def split(texts: pa.Array) -> pa.Array:
        encode, rows, ends = _encoder(*vocabulary), [], [0]
        for text in texts:
            ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
            bounds = [0, *range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)]
            for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b].astype(np.int32))[: len(kinds)])
            ends.append(len(rows))
        columns = list(zip(*rows)) or [[]] * len(kinds)
        pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    fields = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + (", ids: array<int>" if with_ids else "")
    cut = text_udf(split, f"array<struct<{fields}>>")(text_col)
    return docs.select(F.col(id_col), cut.alias("_pieces")).select(id_col, F.inline("_pieces"))


def packing_plan(counts: np.ndarray, capacity: Capacity) -> np.ndarray:
    """How to pack ``counts[n]`` pieces of each length n, placed from the longest to the shortest.

    A row (begin, sequence, each, offset, length) says that the pieces numbered from ``begin``
    on go to sequences numbered from ``sequence`` on, ``each`` into one, from ``offset`` on.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    room = np.zeros((64, 3))  # what is left in one sequence of each class
    first, members = np.zeros(64, np.int64), np.zeros(64, np.int64)
    classes = opened = begin = 0
    plan = []
    for length in range(len(counts) - 1, 0, -1):
        left, need = int(counts[length]), np.array([length, 1, length * length], np.float64)
        if left and (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while left:
            after = (room[:classes] - need) / limits
            norm = np.where((after >= 0).all(1), (np.array(capacity.weights) * after**2).sum(1), np.inf)
            best = int(norm.argmin()) if classes else 0
            fresh = not classes or norm[best] == np.inf
            free = limits if fresh else room[best]
            each = min(int((free // need).min()), left)
            taken = left // each if fresh else min(left // each, int(members[best]))
            source = opened if fresh else int(first[best])
            plan.append((begin, source, each, capacity.tokens - int(free[0]), length))
            begin, left = begin + taken * each, left - taken * each
            if fresh:
                opened += taken
            elif taken < members[best]:
                first[best], members[best] = source + taken, members[best] - taken
            else:
                room[best] -= each * need
                continue
            if classes == len(first):
                room, first, members = np.concatenate([room, room]), np.tile(first, 2), np.tile(members, 2)
            room[classes], first[classes], members[classes] = free - each * need, source, taken
            classes += 1
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length") -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``, the place of each in its sequence, gapless from 0.

    A row without a length, or with one outside 1 to ``capacity.tokens``, gets NULL for both.  Rows
    pass through one sort and may be equal.  Existing columns of these two names are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fits = F.col(length_col).between(1, capacity.tokens)
    rows = stored(pieces.select(F.when(fits, F.col(length_col)).cast("int").alias("size"), F.struct(*kept).alias("row")))
    counts = np.zeros(capacity.tokens + 1, np.int64)
    for size, count in rows.where("size is not null").groupBy("size").count().collect():  # one row for each length
        counts[size] = count
    plan, total = packing_plan(counts, capacity), int(counts.sum())

    def place(numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy()
        begin, sequence, each, offset, length = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T if total else np.ones((5, len(number)), np.int64)
        nth, unfit = number - begin, number >= total
        values = (sequence + nth // each, offset + nth % each * length)
        return pa.StructArray.from_arrays([pa.array(v, mask=unfit) for v in values], names=["sequence_id", "offset"])

    numbered = number_rows(rows, [F.col("size").desc_nulls_last()], "number", start=0)
    return numbered.select("row", F.arrow_udf(place, "sequence_id long, offset long")("number").alias("at")).select("row.*", "at.*")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids, and the length of each piece in it, in order.

    ``packed`` is what ``pack`` returns for pieces with ``ids``.
    """
    part = F.struct("offset", "ids")
    parts = packed.where("sequence_id is not null").groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("token_ids"), F.transform("parts.ids", F.size).alias("lengths"))
