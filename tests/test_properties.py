"""Property tests over generated rows, each checked against a plain-Python model."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.config import MartConfig
from caseflow.functions.text import title_case
from caseflow.operators.keys import first_per_key, number_rows
from caseflow.plans import mart as M
from caseflow.plans import star as S
from caseflow.sources.tables import load_master

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

small_ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
texts = st.one_of(st.none(), st.text(alphabet="aB c-'ÉzZ9", max_size=8))


@SETTINGS
@given(rows=st.lists(st.tuples(small_ints, texts), min_size=1, max_size=60), parts=st.integers(1, 5))
def test_numbering_is_dense_ordered_and_split_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, s string").repartition(parts)
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last()], "n", partitions=parts).collect()
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.k is None, r.k or 0, r.s is None, r.s or "") for r in sorted(out, key=lambda r: r.n)]
    assert ordered == sorted(ordered)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), small_ints, texts), min_size=1, max_size=60))
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g long, o long, v string")
    got = {r.g: (r.o, r.v) for r in first_per_key(df, ["g"], ["o"], ["o", "v"]).collect()}
    expected = {}
    for g, o, v in rows:
        rank = (o is None, o or 0, v is None, v or "")
        if g not in expected or rank < expected[g][0]:
            expected[g] = (rank, (o, v))
    assert got == {g: pair for g, (_, pair) in expected.items()}


@SETTINGS
@given(rows=st.lists(st.tuples(small_ints, st.sampled_from([None, "OPEN", "CLOSED", "open", " OPEN", ""])), max_size=40))
def test_status_verdicts_are_disjoint_and_cover_with_keep_unknown(spark, rows):
    df = spark.createDataFrame(rows, "crime_id long, crime_status string")
    strict = M.validate_statuses(df).collect()
    full = M.validate_statuses(df, MartConfig(keep_unknown=True)).collect()
    assert len(full) == len(rows)
    unknown = [r for r in rows if r[0] is not None and r[1] is None]
    assert len(strict) == len(rows) - len(unknown)
    good = sum(1 for r in full if r.verdict == "good")
    assert good == sum(1 for r in strict if r.verdict == "good")


@SETTINGS
@given(values=st.lists(st.text(alphabet="abcXYZ -'.éÅ1", max_size=12), min_size=1, max_size=20))
def test_title_case_is_idempotent_and_keeps_length(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = [r[0] for r in df.select(title_case("s")).collect()]
    twice = [r[0] for r in spark.createDataFrame([(v,) for v in once], "s string").select(title_case("s")).collect()]
    assert once == twice
    assert [len(v) for v in once] == [len(v) for v in values]


def test_facts_and_rejects_cover_every_crime_id(spark, data_dir):
    for part in ("sf0.001", "odd"):
        root = os.path.join(data_dir, part)
        if not os.path.isdir(root):
            continue
        star = S.build_star(load_master(spark, root, ("pl_reported_crime", "pl_station", "pl_area", "pl_crime_type")))
        fact = {r.crime_id for r in star.tables["fact_crime"].select("crime_id").collect()}
        rejects = {r.crime_id for r in star.rejects.select("crime_id").collect()}
        ids = {
            r.reported_crime_id
            for r in load_master(spark, root, ("pl_reported_crime",))["pl_reported_crime"]
            .where(F.col("reported_crime_id").isNotNull())
            .select("reported_crime_id")
            .distinct()
            .collect()
        }
        assert not fact & rejects
        assert fact | rejects == ids
