"""Jobs that continue from their last complete run: stops, restarts, and equality with full rebuilds."""

import re

import pandas as pd
import pytest

from caseflow import standing_jobs as J
from caseflow.plans import case_report as P
from caseflow.sources.schemas import SCHEMAS


def stop_at(monkeypatch, module, name, call):
    """Let one call of a function fail, as if the cluster had gone; returns the list of calls."""
    real, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise InterruptedError
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)
    return calls


def test_deliveries_continue_after_a_stop(spark, folder, monkeypatch):
    runs = stop_at(monkeypatch, J.I, "integrate", 2)
    with pytest.raises(InterruptedError):
        J.master_deliveries(spark, folder)
    report = J.master_deliveries(spark, folder).toPandas().set_index(["delivery", "table_name"]).sort_index()
    assert len(runs) == 4 and len(report) == 24  # the first delivery is not repeated
    for number in (2, 3):
        pd.testing.assert_series_equal(report.loc[number].rows_before, report.loc[number - 1].rows_after, check_names=False)


def groups(df, *columns):
    return sorted((tuple(r[c] for c in ("year", "region", "status_name", *columns)) for r in df.collect()), key=str)


def crimes(spark, rows):
    return spark.createDataFrame([(i, pd.Timestamp(f"{year}-05-01").to_pydatetime() if year else None, status, None, kind, station) for i, year, status, kind, station in rows], SCHEMAS["pl_reported_crime"])


def test_moves_between_groups_by_hand(spark, scratch):
    def lookups(stations, types):
        return P.ReportLookups(spark.createDataFrame(stations, "station long, region string"), spark.createDataFrame(types, "type long"))

    old, new = lookups([(1, "A"), (2, None)], [(101,)]), lookups([(1, "A"), (2, "B"), (3, "B")], [(101,), (102,)])
    first = crimes(spark, [(1, 2020, "OPEN", 101, 1), (2, 2020, "OPEN", 101, 2), (3, 2020, "OPEN", 102, 1), (4, 2020, "OPEN", 101, 1), (5_000_000, 2020, "OPEN", 101, 1)])
    P.chosen_rows(first).select("*", P.id_range()).write.partitionBy("id_range").parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    # Crime 1 gets an earlier row of another status, 4 a later one that changes nothing, 6 is new, 7 has no time.
    delivered = P.chosen_rows(crimes(spark, [(1, 2019, "CLOSED", 101, 1), (4, 2021, "OPEN", 101, 1), (6, 2021, "OPEN", 101, 3), (7, None, "OPEN", 101, 1)]))
    known = P.touched_crimes(log, delivered, old, new)
    assert sorted(r.reported_crime_id for r in known.collect()) == [1, 2, 3, 4]
    changes = {tuple(r.group): (r.added, r.removed) for r in P.group_changes(known, delivered, old, new).collect()}
    assert changes == {
        (2019, "A", "CLOSED"): (1, 0), (2020, "A", "OPEN"): (1, 1), (2020, None, "OPEN"): (0, 1), (2020, "B", "OPEN"): (1, 0), (2021, "B", "OPEN"): (1, 0),
    }
    steady = P.touched_crimes(log, delivered, new, new)
    assert re.search(r"PartitionFilters: \[[^\]]*id_range", steady._jdf.queryExecution().toString())  # other ranges are not read
    assert sorted(r.reported_crime_id for r in steady.collect()) == [1, 4]


delete = J.delete_own_folder
