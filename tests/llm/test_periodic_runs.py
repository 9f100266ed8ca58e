"""Repeating passages against a plain search for every period."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm import periodic_runs
from caseflow.llm.queries import repetition_digests


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_a_search_for_every_period():
    rng = random.Random(3)
    for _ in range(600):
        letters, words = rng.choice([1, 2, 3, 5]), []
        while len(words) < rng.choice([0, 1, 30, 80, 150]):
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
            words += (part * rng.randrange(1, 30))[: rng.randrange(1, 90)]
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_texts_without_runs_and_of_one_word_stay_fast():
    no_cube = [0, 1]
    while len(no_cube) < 1 << 15:
        no_cube += [1 - x for x in no_cube]
    assert len(periodic_runs.find_runs(np.array(no_cube))) == 0
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_report_over_odd_texts(spark):
    # All texts are made up for the test.
    loop = "the same three words " * 9
    texts = [None, "", " \n\t ", "one", loop, f"begin {loop}\n\n{loop}end ", " é x " * 30, "a b " * 11 + "a b", "w " * 23, "x " * 40_000, loop]
    table = spark.createDataFrame([(i % 10, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.repetition_report(table).collect()]
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        expected.append((i % 10, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert sorted(rows) == sorted(expected)


def test_strongest_run_and_digests(spark):
    # 8 periods of 3 beat 7.5 of 4; of two runs with 30 periods of 1 the first counts.
    text = " ".join(["a b c"] * 8 + ["d e f g"] * 7 + ["d e"] + ["h"] * 30 + ["i"] * 30)
    row, empty = repetition_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (4, 54, 30, 1, 30000)
    lines = "0,24,3\n24,30,4\n54,30,1\n84,30,1\n"
    sha = spark.range(1).select(F.sha2(F.lit(lines), 256), F.sha2(F.lit("a b c d e f g h i"), 256), F.sha2(F.lit(""), 256)).first()
    assert (row.runs_sha256, row.collapsed_sha256) == (sha[0], sha[1])
    assert (empty.n_runs, empty.start, empty.period, empty.runs_sha256, empty.collapsed_sha256) == (0, None, None, sha[2], sha[2])
