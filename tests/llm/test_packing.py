"""Training sequences: every token placed once, capacities kept, hardly more sequences than needed."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from caseflow.llm import packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR")


def placed(spark, lengths, capacity):
    table = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    return packing.pack(table, capacity).collect()


def filled(rows):
    """The lengths in each sequence, in order; checks that no place is free or taken twice."""
    found = defaultdict(list)
    for r in sorted((r for r in rows if r.sequence_id is not None), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(found[r.sequence_id])
        found[r.sequence_id].append(r.length)
    return found


# Where another capacity than tokens binds, long pieces take each other's room and short ones are left together.
@pytest.mark.parametrize("capacity, surplus", [(packing.Capacity(100), 1.01), (packing.Capacity(100, documents=4), 1.2), (packing.Capacity(100, attention=3000), 1.2)])
def test_every_capacity_holds(spark, capacity, surplus):
    rng = np.random.default_rng(5)
    top = min(100, int(capacity.attention**0.5))
    lengths = [int(n) for n in rng.integers(1, top + 1, 3000)] + [7] * 1500
    rows = placed(spark, lengths, capacity)
    assert sorted(r.id for r in rows) == list(range(len(lengths)))
    sequences = filled(rows).values()
    for held in sequences:
        assert sum(held) <= 100 and len(held) <= capacity.documents and sum(n * n for n in held) <= capacity.attention
    needed = max(sum(lengths) / 100, len(lengths) / capacity.documents, sum(n * n for n in lengths) / capacity.attention)
    assert len(sequences) <= surplus * needed + 1


def test_rows_that_fit_nowhere_have_no_place(spark):
    rows = placed(spark, [None, 0, -3, 11, 10, 5, 5, 5], packing.Capacity(10))
    assert sorted(r.id for r in rows if r.sequence_id is None and r.offset is None) == [0, 1, 2, 3]
    assert sorted(map(sum, filled(rows).values())) == [5, 10, 10]
    assert placed(spark, [], packing.Capacity(10)) == []
    with pytest.raises(ValueError):
        packing.packing_plan(np.array([0, 0, 1]), packing.Capacity(10, attention=3))


@pytest.mark.skipif(TOKENIZERS is None, reason="TOKENIZER_DIR is not set")
def test_sequences_hold_the_documents_tokens(spark):
    texts = [None, "", "a", "It's 12 o'clock<|endoftext|> Ünï  \n\n code", " " * 3_000_000, "word " * 700, "x1 " * 64, "x1 " * 64]
    docs = spark.createDataFrame([(i % 7, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packing.pack(packing.document_pieces(docs, TOKENIZERS, 256, with_ids=True), packing.Capacity(256))
    reference = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = []
    for i, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        pieces += [(i % 7, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = rows.select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == sorted(pieces)
    whole = packing.sequences(rows).collect()
    assert all(len(r.token_ids) == sum(r.lengths) <= 256 for r in whole)
    assert sum(len(r.token_ids) for r in whole) == sum(p[3] for p in pieces)
