"""The corpus pipeline over small tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_drop_what_they_should(spark, scratch):
    # All texts are made up for the test.
    good = "number {} of the stories tells how the river ran past the old mill while {} children watched boats in the long evenings of {}"
    docs = [(i, good.format(*["one two three four five six seven eight nine ten eleven twelve".split()[(i * k + k) % 12] for k in (1, 5, 7)]) + f" and then {i} {i * 7} {i * 13} birds came to {i * 17} houses by {i * 3} roads near {i * 19} fields", "en", "s", 1) for i in range(12)]
    leaked = "which of these seven answers is the one that nobody in the room expected to hear"
    docs += [(50, docs[0][1], "en", "s", 1), (51, "too short", "en", None, None), (52, None, None, None, None), (53, docs[3][1] + " " + leaked + " " + leaked[:30], "en", "t", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in rows.collect()} == set(range(12))
    assert all(r.token_ids for r in rows.collect())
