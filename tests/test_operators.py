import random

from pyspark.sql import functions as F

from caseflow.operators.keys import first_per_key, number_rows
from caseflow.operators.matching import lookup, new_rows, not_in
from caseflow.operators.quality import key_violations, orphans, split, with_verdict


def test_number_rows_matches_a_sort_and_has_no_gaps(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, rng.randint(0, 50)]), rng.randint(0, 5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long")
    numbered = number_rows(df, [F.col("a").asc_nulls_last(), "b"], "n").collect()
    assert sorted(r["n"] for r in numbered) == list(range(1, len(rows) + 1))
    in_order = sorted(numbered, key=lambda r: r["n"])
    keys = [(r["a"] is None, r["a"] or 0, r["b"]) for r in in_order]
    assert keys == sorted(keys)


def test_number_rows_does_not_depend_on_input_split(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "k long, v long")
    a = {(r["k"], r["v"], r["n"]) for r in number_rows(df, ["k", "v"], "n").collect()}
    b = {(r["k"], r["v"], r["n"]) for r in number_rows(df.repartition(5), ["k", "v"], "n", partitions=3).collect()}
    assert a == b


def test_number_rows_spreads_a_hot_value(spark):
    # One order value holds almost every row; the numbering still spreads it.
    df = spark.createDataFrame([(1, i) for i in range(2000)] + [(2, 0)], "k long, v long")
    out = number_rows(df, ["k"], "n", partitions=4)
    assert out.where(F.col("k") == 2).first()["n"] == 2001
    assert out.select(F.max("n"), F.countDistinct("n")).first() == (2001, 2001)


def test_number_rows_start_offset(spark):
    df = spark.createDataFrame([(x,) for x in "cab"], "s string")
    got = {r["s"]: r["n"] for r in number_rows(df, ["s"], "n", start=501).collect()}
    assert got == {"a": 501, "b": 502, "c": 503}


def test_first_per_key_nulls_last_and_partial_aggregation(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, 5, "y"), (1, 3, "z"), (2, None, "a"), (2, None, "b")], "k long, o long, v string"
    )
    got = {r["k"]: (r["o"], r["v"]) for r in first_per_key(df, ["k"], ["o"], ["o", "v"]).collect()}
    assert got == {1: (3, "z"), 2: (None, "a")}
    plan = first_per_key(df, ["k"], ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_not_in_three_valued_logic(spark):
    src = spark.createDataFrame([(7,), (None,), (1,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "s long")
    plain = spark.createDataFrame([(1,)], "s long")
    empty = spark.createDataFrame([], "s long")
    assert not_in(src, "k", with_null, "s").count() == 0
    assert sorted(r[0] for r in not_in(src, "k", plain, "s").collect()) == [7]
    assert sorted((r[0] is None, r[0]) for r in not_in(src, "k", empty, "s").collect()) == [(False, 1), (False, 7), (True, None)]


def test_not_in_avoids_nested_loop_join(spark):
    src = spark.range(100).withColumnRenamed("id", "k")
    target = spark.range(50).withColumnRenamed("id", "s")
    plan = not_in(src, "k", target, "s")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_new_rows_null_handling(spark):
    src = spark.createDataFrame([("a", None), ("b", "x"), ("c", "y")], "n string, a string")
    tgt = spark.createDataFrame([("a", None), ("b", "x")], "n string, a string")
    on = [(F.col("n"), F.col("n")), (F.col("a"), F.col("a"))]
    assert sorted(r["n"] for r in new_rows(src, tgt, on).collect()) == ["a", "c"]
    assert sorted(r["n"] for r in new_rows(src, tgt, on, null_safe=True).collect()) == ["c"]


def test_lookup_takes_lowest_value_and_default(spark):
    df = spark.createDataFrame([("Red",), ("Blue",), (None,)], "city string")
    dim = spark.createDataFrame([(4, "Red"), (3, "Red")], "id long, name string")
    got = {r["city"]: r["sid"] for r in lookup(df, "city", dim, "name", "id", "sid", 22).collect()}
    assert got == {"Red": 3, "Blue": 22, None: 22}


def test_split_leaves_unknown_out_unless_asked(spark):
    df = spark.createDataFrame([(1, "OPEN"), (2, "open"), (3, None), (None, "OPEN")], "id long, s string")
    rule = F.col("id").isNotNull() & F.col("s").isin("OPEN", "CLOSED")
    good, bad = split(df, rule)
    assert [r.id for r in good.collect()] == [1]
    assert sorted((r.id is None, r.id) for r in bad.collect()) == [(False, 2), (True, None)]
    _, bad_all = split(df, rule, keep_unknown=True)
    assert bad_all.count() == 3
    assert with_verdict(df, rule).count() == 3
    assert with_verdict(df, rule, keep_unknown=True).count() == 4


def test_key_violations_and_orphans(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = {(r.k, r.row_count) for r in key_violations(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 1)}
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "fk long")
    parent = spark.createDataFrame([(1,)], "pk long")
    assert [(r.value, r.row_count) for r in orphans(child, "fk", parent, "pk").collect()] == [(5, 2)]
