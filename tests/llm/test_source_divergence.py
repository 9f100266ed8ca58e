"""Divergence of sources against sums over all terms in plain integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from caseflow.llm import source_divergence


def plain_report(docs, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        groups.add((lang, source))
        counts[lang, source].update(words)
        holders[lang].update(set(words))
    rows = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        sources = [s for own, s in groups if own == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - usual[t]) ** 2 // usual[t], t) for t in kept if counts[lang, s][t] and p[s][t] > usual[t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                rows += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def test_report_equals_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 5)
    rng = random.Random(8)
    words = ["mill", "Mill", "río", "boat", "sea", "x9y", "ÉTÉ", "z"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", "é", "", None]), " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(80)]
    docs += [("en", "quiet", None), ("de", "rare", "only here"), ("de", "other", ""), ("en", "a", "mill " * 5000)] + [("en", "b", "boat sea")] * 4
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, number int")
    assert sorted(map(tuple, source_divergence.divergence_report(table).collect())) == plain_report(docs, 5)
    assert source_divergence.divergence_report(table.limit(0)).collect() == []


def test_shares_do_not_overflow():
    count, total = 99_999_999_999_999, 100_000_000_000_007
    assert source_divergence.share(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total
