"""Similar texts, paper statements, and keys found by search, against plain versions on small tables."""

import random

import numpy as np
from caseflow.plans import discovery


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slip(rng, text):
    """The text with one or two invented slips of the pen."""
    for _ in range(rng.choice([1, 2])):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_keys_and_references_of_small_tables(spark):
    orders = [(i, i % 50, i // 50, None if i % 10 == 0 else f"n{i}") for i in range(100)]
    tables = {
        "orders": spark.createDataFrame(orders + orders[:7], "id long, place long, week long, note string"),
        "places": spark.createDataFrame([(i, "x") for i in range(49)], "place_id long, kind string"),
        "empty": spark.createDataFrame([], "id long, note string"),
        "blank": spark.createDataFrame([(None,)], "id long"),
    }
    rows = {tuple(r)[:5]: round(r.coverage, 4) for r in discovery.keys_and_references(tables).collect()}
    assert rows == {
        ("key", "orders", "id", None, None): 1.0, ("key", "orders", "place,week", None, None): 1.0, ("key", "places", "place_id", None, None): 1.0,
        ("reference", "orders", "place", "orders", "id"): 1.0, ("reference", "orders", "place", "places", "place_id"): round(105 / 107, 4),
        ("reference", "orders", "week", "orders", "id"): 1.0, ("reference", "orders", "week", "orders", "place"): 1.0,
        ("reference", "orders", "week", "places", "place_id"): 1.0, ("reference", "places", "place_id", "orders", "id"): 1.0,
        ("reference", "places", "place_id", "orders", "place"): 1.0,
    }


def test_keys_of_a_wide_table(spark):
    # Twelve columns have 4095 sets, of which only the single columns need a look here.
    columns = [f"c{i}" for i in range(12)]
    table = spark.range(200).selectExpr(*[f"id * {i + 1} AS {c}" for i, c in enumerate(columns)])
    assert discovery.table_keys(table) == {(c,): 1.0 for c in columns}
