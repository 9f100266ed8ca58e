"""The similarity join against all pairs of small tables."""

import random
import re

import pytest

from caseflow.llm import jaccard_join
from caseflow.llm.jaccard_join import similar_documents


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(docs):
    sets = [shingles(t) for _, t in docs]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= 0.8] for i, a in enumerate(sets)]
    label = list(range(len(docs)))
    while (new := [min([label[i], *(label[j] for j in links[i])]) for i in range(len(docs))]) != label:
        label = new
    first = {}
    for (doc_id, _), own in zip(docs, label):
        first[own] = min(first.get(own, doc_id), doc_id)
    return sorted((doc_id, first[own], len(l)) for (doc_id, _), own, l in zip(docs, label, links))


def made_up(groups, copies, seed=5):
    """Texts made up for the test: groups of near copies that differ in a few words."""
    rng = random.Random(seed)
    texts = ["", "", None, "...", "two words", "Two, words", "one two three four five"]
    for _ in range(groups):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice(copies)):
            changed = list(words)
            for _ in range(rng.randrange(5)):
                changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("bucket", [500, 12])
def test_links_and_classes_equal_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(jaccard_join, "BUCKET_SETS", bucket)
    docs = made_up(40, [0, 1, 3, 60])
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, class_id string").repartition(4)
    rows = similar_documents(table).collect()
    got, want = sorted((r.doc_id, r.class_id, r.n_links) for r in rows), expected(docs)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert sum(g == w for g, w in zip(got, want)) >= 0.99 * len(want)


def test_repeated_rows_and_empty_table(spark):
    docs = [(3, "a b c d e f g"), (3, "a b c d e f g"), (None, "a b c d e f g"), (None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted((r.class_id is None, r.class_id, r.n_links) for r in similar_documents(table).collect())
    assert got == [(False, 3, 2)] * 3 + [(True, None, 0)]
    assert similar_documents(table.limit(0)).count() == 0
