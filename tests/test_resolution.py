"""Reporter entity resolution against a plain union-find over small tables."""

import os

from caseflow.operators.components import connected_components
from caseflow.plans.resolution import reporter_entity_resolution
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import conform, read_table


def brute_force(rows):
    def key(x):
        if x is None:
            return None
        x = x.strip(" ").upper()
        return x or None

    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of = {}
    for rid, name, addr in rows:
        if rid is None:
            continue
        parent.setdefault(rid, rid)
        k = (key(name), key(addr))
        if k[0] is None or k[1] is None:
            continue
        if k in first_of:
            union(first_of[k], rid)
        else:
            first_of[k] = rid
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), []).append(rid)
    return {rid: (min(g), len(g)) for g in groups.values() for rid in g}


def test_chains_join_transitively(spark):
    # made-up people for the test
    rows = [
        (1, "Ann Lee", "1 High St"),
        (2, " ANN LEE ", "1 high st"),
        (2, "Ann Lee", "9 Low Rd"),
        (3, "ann lee", "9 LOW RD"),
        (4, "Bob", None),
        (5, "Bob", None),
        (None, "Ann Lee", "1 High St"),
        (6, "", "1 High St"),
    ]
    df = conform(spark.createDataFrame(rows, SCHEMAS["src_crime_reporter"]), SCHEMAS["src_crime_reporter"])
    got = {r.reporter_id: (r.person_id, r.group_size) for r in reporter_entity_resolution(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_matches_union_find_on_tables(spark, data_dir):
    for part in ("sf0.001", "odd"):
        root = os.path.join(data_dir, part)
        if not os.path.isdir(root):
            continue
        df = read_table(spark, root, "src_crime_reporter")
        expected = brute_force([tuple(r) for r in df.collect()])
        got = {r.reporter_id: (r.person_id, r.group_size) for r in reporter_entity_resolution(df).collect()}
        assert got == expected


def test_long_chains_are_one_component(spark):
    order = [0, *range(300, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in order} | {900: 900, 901: 900}
