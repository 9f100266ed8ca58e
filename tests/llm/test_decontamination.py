"""Contamination against a search for every window of every item."""

import random
import re

from caseflow.llm.decontamination import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), ",".join(sorted(found))


def made_up(seed=3):
    """Texts made up for the test from few words, so that short spans repeat by chance."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "be", "Cé", "do", "42", "über"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 3, 4, 7, 9, 10, 14, 40])))) for i in range(25)] + [(99, None)]
    items = [(i, t) for i, t in items if len(words(t)) != 1]
    docs = []
    for i in range(60):
        parts = [word() for _ in range(rng.choice([0, 5, 30, 200]))]
        for _ in range(rng.choice([0, 0, 1, 3])):
            theirs = words(rng.choice(items)[1])
            a = rng.randrange(len(theirs) + 1)
            parts[len(parts) // 2 : len(parts) // 2] = theirs[a : a + rng.choice([9, 10, 11, 30])]
        docs.append((i, rng.choice([" ", "-", "\n"]).join(parts)))
    return docs + [(None, None), (7, ""), (7, ""), (8, docs[8][1])], items


def test_report_equals_window_search(spark):
    docs, items = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, row int").repartition(3)
    rows = contamination_report(table, benchmark).collect()
    got = sorted((r.doc_id is None, r.doc_id, r.n_words, r.n_hit, r.items) for r in rows)
    assert got == sorted((i is None, i, *expected(t, items)) for i, t in docs)
    assert any(r.n_hit for r in rows) and all(r.contaminated == (r.n_hit > 0) for r in rows)
    clean = drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    left = sorted((r.doc_id is None, r.doc_id) for r in clean.collect())
    assert left == sorted((i is None, i) for i, t in docs if not expected(t, items)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination_report(docs, none).collect()] == [False]
    assert contamination_report(docs.limit(0), none).count() == 0
