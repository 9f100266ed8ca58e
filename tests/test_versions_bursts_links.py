"""Version changes, crime bursts and the ranking of employees against plain Python on small made-up tables."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from caseflow.plans import bursts, versions
from caseflow.plans.linking import case_linking_officers


def test_changed_rows_equal_a_row_by_row_comparison(spark):
    rng = random.Random(1)
    old = [(rng.choice([None, *range(0, 9000, 7)]), rng.choice([None, "a", "b"]), rng.choice([None, "a"])) for _ in range(3000)]
    new = [r if rng.random() < 0.99 else (r[0], "changed", r[2]) for r in old[20:]] + old[100:110] + [(70_000_000_000, None, None)]
    new += [(5, None, "a"), (None, "b", "new")]
    old += [(5, "a", None)]
    rng.shuffle(new)
    schema = "key long, x string, y string"
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    added, removed = Counter(new) - Counter(old), Counter(old) - Counter(new)
    changed = versions.changed_rows(a, b)
    assert Counter(map(tuple, changed.collect())) == Counter((*r, added[r], removed[r]) for r in {*added, *removed})
    by_key = {r[1]: (r[2], r[3]) for r in versions.changed_keys("t", changed).collect()}
    back = {r[1]: (r[3], r[2]) for r in versions.changed_keys("t", versions.changed_rows(b, a)).collect()}
    assert by_key == back and by_key[5] == (1, 1) and None in by_key
    assert versions.changed_rows(a, a.repartition(3)).count() == 0


def test_weights_equal_a_dense_solution(spark):
    rng = random.Random(2)
    # Employee 1 works on a third of all crimes; crimes 900 and up form a part of their own.
    work = [(c, 1) for c in range(0, 300, 3)] + [(rng.randrange(300), rng.randrange(20)) for _ in range(200)] + [(900, 77), (900, 77), (None, 3), (5, None)]
    said = [(rng.randrange(300), rng.randrange(150)) for _ in range(300)] + [(900, 1), (901, 5000), (None, None)]
    links = {(("c", c), (k, p)) for k, pairs in (("e", work), ("w", said)) for c, p in pairs if c is not None and p is not None}
    nodes = sorted({x for link in links for x in link})
    place = {x: i for i, x in enumerate(nodes)}
    a = np.zeros((len(nodes),) * 2)
    for x, y in links:
        a[place[x], place[y]] = a[place[y], place[x]] = 1
    weight = np.linalg.solve(np.eye(len(nodes)) - 0.85 * a / a.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    said, work = spark.createDataFrame(said, "s_reported_crime_id long, d_witness_id long"), spark.createDataFrame(work, "s_reported_crime_id long, d_emp_id long")
    found = {r.emp_id: r for r in case_linking_officers(said, work).collect()}
    assert set(found) == {x[1] for x in nodes if x[0] == "e"}
    for emp, r in found.items():
        assert r.crimes == a[place["e", emp]].sum()
        assert math.isclose(r.weight, weight[place["e", emp]], rel_tol=5e-4)
    assert case_linking_officers(said.limit(0), work.limit(0)).count() == 0


def plain_bursts(crimes):
    """Each location's best (score, first day, last day, crimes, expected)."""
    every = Counter(day for _, _, day in crimes)
    best = {}
    for place in {p for _, p, _ in crimes}:
        own = Counter(day for _, p, day in crimes if p == place)
        total = sum(own.values())
        for first in sorted(own):
            for last in sorted(d for d in own if 0 <= (d - first).days < 28):
                c = sum(n for d, n in own.items() if first <= d <= last)
                e = total * sum(n for d, n in every.items() if first <= d <= last) / len(crimes)
                score = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0) if c > e else 0
                if score > best.get(place, (1e-12,))[0] + 1e-12:
                    best[place] = (score, first, last, c, e)
    return best


def test_bursts_equal_a_search_and_planted_ones_stand_out(spark):
    rng = random.Random(3)
    start = dt.date(2020, 1, 1)
    crimes = {(i, i % 7 if i % 3 else 100, start + dt.timedelta(rng.randrange(300))) for i in range(1500)}
    crimes |= {(5000 + i, 3, start + dt.timedelta(200 + i % 5)) for i in range(25)} | {(9000, 55, start)}
    table = [(c, p, dt.datetime.combine(d, dt.time(c % 24))) for c, p, d in sorted(crimes)]
    table += table[:50] + [(1, None, table[0][2]), (2, 3, None)]
    schema = "crime_id long, location_id long, reported_date timestamp_ntz"
    found = {r.location_id: r for r in bursts.crime_bursts(spark.createDataFrame(table, schema)).collect()}
    want = plain_bursts(crimes)
    assert {p: (r.first_day, r.last_day, r.crimes) for p, r in found.items()} == {p: w[1:4] for p, w in want.items()}
    assert all(math.isclose(found[p].expected, want[p][4]) for p in want)
    assert found[3].p_value < 0.01 and min(r.p_value for p, r in found.items() if p != 3) > 0.01
    assert bursts.crime_bursts(spark.createDataFrame([], schema)).count() == 0


def test_simulations_by_crime_and_by_day_agree():
    rng = np.random.default_rng(4)
    days = np.cumsum(rng.integers(1, 3, 200))
    crimes = rng.integers(1, 30, 200)
    one = bursts.best_scores(200, days, crimes, 4000, rng)
    other = bursts.best_scores(201, days, crimes, 4000, rng)
    assert np.abs(np.quantile(one, [0.1, 0.5, 0.9]) - np.quantile(other, [0.1, 0.5, 0.9])).max() < 0.3
    # A single crime scores by how rare crimes are on its day.
    single = bursts.best_scores(1, days, crimes, 4000, rng)
    assert abs((single >= math.log(crimes.sum() / 5) - 1e-9).mean() - crimes[crimes <= 5].sum() / crimes.sum()) < 0.02


def test_scores_between_simulated_numbers_follow_their_neighbours(spark):
    bursts.work_root(spark)
    totals = spark.range(1, 20_001).toDF("total")
    near = bursts.simulated_neighbours(totals)
    assert near.where("total < low or total > high or way < 0 or way > 1 or total <= 50 and low < high").count() == 0
    assert near.select("low").union(near.select("high")).distinct().count() < 120

    rng = np.random.default_rng(5)
    days, crimes = np.arange(1500), rng.integers(60, 140, 1500)
    found = {r.total: np.array(r.chance) for r in bursts.simulated_chance(totals.where("total in (20, 52, 171, 800)"), days, crimes).collect()}
    for total, chance in found.items():
        drawn = bursts.best_scores(total, days, crimes, 5000, rng)
        for least in np.quantile(drawn, [0.2, 0.5, 0.9, 0.99]):
            want = np.mean(drawn >= least)
            assert abs(np.mean(chance >= least) - want) < 0.01 + 0.1 * want + 0.01  # the last part is the error of drawing
