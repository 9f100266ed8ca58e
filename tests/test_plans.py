"""Physical-plan checks: built-in operators only, no all-pairs joins, pruned scans."""

import contextlib
import io
import os

import pytest

from caseflow import queries

JOBS = [
    name
    for name in dir(queries)
    if not name.startswith("_")
    and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_has_no_python_operator_or_all_pairs_join(spark, data_dir, name):
    plan = plan_text(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [op for op in ALL_PAIRS if op in plan]
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_crime_step_prunes_and_pushes_down(spark, data_dir):
    plan = plan_text(queries.integrate_crimes(spark, os.path.join(data_dir, "sf0.01")))
    register_scan = [
        block for block in plan.split("\n\n") if "Scan parquet" in block and "src_crime_register" in block
    ][0]
    assert "IsNotNull(location_id)" in register_scan
    assert "reporter_id" not in register_scan and "police_id" not in register_scan


def test_crime_trace_counts_stages_apart_from_the_joins_of_the_star(spark, data_dir):
    plan = plan_text(queries.crime_trace(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" in plan and "Join" not in plan
