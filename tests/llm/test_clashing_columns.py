"""Input columns named like those that operators add inside come back unchanged."""

import os

from caseflow.llm.jaccard_join import one_of_each_class
from caseflow.llm.labelled import labelled_sample
from caseflow.llm.line_dedup import without_boilerplate
from caseflow.llm.sharding import interleaved_shards, write_shards

CLASHING = ("label", "_lines", "_site", "_salt", "_part", "_key", "_row", "_stratum", "site", "line", "row", "stratum", "order", "place", "first", "size", "one", "two", "set_key")


def clashing(spark):
    rows = [(i, "menu\nown " + " ".join(f"w{i}x{k}" for k in range(9)), "s", *[f"{c}{i}" for c in CLASHING]) for i in range(12)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])


def unchanged(rows, but=()):
    return all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING if c not in but)


def test_other_columns_stay_as_they_are(spark, scratch):
    table = clashing(spark)
    cleaned = without_boilerplate(table).collect()
    assert unchanged(cleaned) and all(r.text.startswith("own") for r in cleaned)
    kept = one_of_each_class(table.union(table))
    assert kept.columns == table.columns and unchanged(kept.collect()) and kept.count() == 12
    assert unchanged(interleaved_shards(table, "source", 3).collect())
    write_shards(table.withColumn("shard", table["doc_id"]), os.path.join(scratch, "shards"), 3)
    stored = spark.read.parquet(os.path.join(scratch, "shards")).collect()
    assert unchanged(stored) and {r.shard for r in stored} == {0, 1, 2}


def test_samples_read_only_ids_and_texts(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    texts, label, _ = labelled_sample(clashing(spark), labels, "toxic")
    assert len(texts) == len(label) == 12
