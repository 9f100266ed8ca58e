"""What integration changes, and figures over time, on small made-up tables."""

import datetime as dt

import pandas as pd
import pytest

from caseflow import queries
from caseflow.plans import changes, trends
from tests.test_expected_rows import rows
from tests.test_integration_cases import table

D = dt.datetime


def star(spark, facts):
    """Star tables with the given (crime id, report time, station key, status) facts; stations 1 and 2 lie in A and nowhere."""
    times = sorted({f[1] for f in facts})
    return {
        "fact_crime": spark.createDataFrame(
            [(c, s, times.index(t) + 1, 1 if status == "CLOSED" else 2, 1) for c, t, s, status in facts],
            "crime_id long, station_key long, time_key long, status_key long, number_of_cases long",
        ),
        "dim_time": spark.createDataFrame([(i + 1, t, t.year) for i, t in enumerate(times)], "time_key long, full_date timestamp_ntz, year long"),
        "dim_station": spark.createDataFrame([(1, "A"), (2, None)], "station_key long, region string"),
        "dim_status": spark.createDataFrame([(1, "CLOSED"), (2, "OPEN")], "status_key long, status_name string"),
    }


def test_case_report_tells_new_moved_and_lost_crimes(spark):
    day = D(2020, 5, 1)
    before = star(spark, [(1, day, 1, "OPEN"), (2, day, 2, "OPEN"), (3, day, 2, "OPEN"), (5, day, 1, "CLOSED")])
    after = star(spark, [(1, day, 1, "OPEN"), (2, day, 1, "OPEN"), (3, day, 2, "OPEN"), (4, day, 2, "OPEN")])
    assert rows(changes.case_report_changes(before, after)) == [
        (2020, "A", "CLOSED", 1, 0, 0, 0, 1),
        (2020, "A", "OPEN", 1, 2, 0, 1, 0),
        (2020, None, "OPEN", 2, 2, 1, 0, 1),
    ]


def test_crime_trace_keeps_present_and_inserted_apart(spark):
    crimes = lambda *ids: table(spark, "pl_reported_crime", [(i, None, None, None, None, None) for i in ids])
    register = table(spark, "src_crime_register", [(c, None, None, None, None, None, None) for c in (1, 1, 2, 3, 4)])
    merged = {
        "pl_reported_crime": crimes(1001, 1002, 1002, 1003, None),
        "pl_statement": table(spark, "pl_statement", [(1002, 1, None, None)]),
        "pl_work_allocation": table(spark, "pl_work_allocation", [(1001, 1, None, None, None, None)]),
    }
    fact = spark.createDataFrame([(1003,), (1001,)], "crime_id long")
    assert rows(changes.crime_trace(register, {"pl_reported_crime": crimes(1001, 1002)}, merged, fact)) == [
        (1, True, False, False, True, True),
        (2, True, True, True, False, False),
        (3, False, True, False, False, True),
        (4, False, False, False, False, False),
    ]


def test_crime_updates_are_complete_once_applied(spark):
    early, late = D(2020, 1, 1), D(2020, 2, 1)
    register = table(
        spark,
        "src_crime_register",
        [(1, None, early, " closed", 1, 1, 1), (1, None, late, "CLOSED", 1, 1, 1), (1, None, None, "open", 1, 1, 1), (2, None, late, None, 1, 1, 1)],
    )
    master = table(
        spark,
        "pl_reported_crime",
        [(1001, early, "OPEN", None, 7, 1), (1001, early, "OPEN", None, 8, 1), (1002, early, "OPEN", None, 7, 1), (9, early, "odd", late, 7, 1)],
    )
    updates, updated = changes.crime_updates(register, master)
    assert rows(updates) == [(1001, "OPEN", None, "CLOSED", late)]
    assert rows(updated) == [
        (9, early, "odd", late, 7, 1), (1001, early, "CLOSED", late, 7, 1), (1001, early, "CLOSED", late, 8, 1), (1002, early, "OPEN", None, 7, 1),
    ]
    assert changes.crime_updates(register, updated)[0].count() == 0


def test_links_of_people_known_under_another_id_are_recovered(spark):
    source = {
        "src_crime_register": table(spark, "src_crime_register", [(1, None, None, None, 1, 5, 6), (1, None, None, None, 1, 5, 6), (2, None, None, None, 1, 5, 99), (3, None, None, None, 1, 4, 7)]),
        "src_officer": table(spark, "src_officer", [(6, "ann", "b", "lee", 1), (7, "new", "x", "man", 1)]),
        "src_crime_reporter": table(spark, "src_crime_reporter", [(5, "jo", "Road 1"), (4, "jo", None)]),
    }
    employees = table(spark, "pl_police_employee", [(12, "Ann B Lee", 1), (11, "Ann B Lee", 1)])
    witnesses = table(spark, "pl_witness", [(21, "Jo", "Road 1", 800), (20, "Jo", None, 800)])
    merged = {
        "pl_police_employee": employees.unionByName(table(spark, "pl_police_employee", [(2007, "New X Man", 1)])),
        "pl_witness": witnesses.unionByName(table(spark, "pl_witness", [(504, "Jo", None, 800)])),
        "pl_reported_crime": table(spark, "pl_reported_crime", [(1001, None, None, None, 1, 1), (1003, None, None, None, 1, 1)]),
    }
    links = changes.recovered_crime_links(source, {"pl_police_employee": employees, "pl_witness": witnesses}, merged)
    assert rows(links) == [("officer", 1001, 6, 11), ("witness", 1001, 5, 21)]


def test_station_history_keeps_keys_and_adds_versions(spark):
    schema = "station_key long, station_id long, station_name string, region string"
    existing = spark.createDataFrame([(1, 10, "A", None), (2, 11, "B", "North")], schema)
    refreshed = spark.createDataFrame([(1, 9, "C", None), (2, 10, "A", None), (3, 11, "B", "South"), (4, 9, "C", "East")], schema)
    assert rows(changes.station_history(existing, refreshed)) == [
        (1, 10, "A", None, True), (2, 11, "B", "North", False), (3, 9, "C", "East", True), (4, 9, "C", None, True), (5, 11, "B", "South", True),
    ]


def test_caseload_peaks_match_a_sweep(spark):
    """Random allocations against a plain sweep over all starts and ends of an officer."""
    at = lambda hours: None if hours is None else D(2021, 1, 1) + dt.timedelta(hours=hours)
    made = [(c, 1 + c % 3, at(c * 7 % 90), at(c * 7 % 90 + c * 5 % 60 - 4)) for c in range(120)] + [(900, 4, None, at(3)), (901, 4, at(5), at(5))]
    schema = "s_reported_crime_id long, d_emp_id long, work_start_date timestamp_ntz, work_end_date timestamp_ntz"
    expected = []
    for officer in (1, 2, 3):
        own = [(a, b) for _, o, a, b in made if o == officer]
        is_open = lambda t: sum(a <= t < b for a, b in own)
        peak = max(is_open(a) for a, _ in own)
        expected.append((officer, len(own), peak, min(a for a, _ in own if is_open(a) == peak)))
    expected.append((4, 2, 0, None))
    assert rows(trends.officer_caseload_peaks(spark.createDataFrame(made + made[:9], schema))) == expected


def test_region_trend_has_every_month(spark):
    facts = [(1, D(2020, 1, 31), 1, "OPEN"), (2, D(2021, 1, 1), 1, "OPEN"), (3, D(2021, 2, 2), 2, "OPEN")]
    trend = trends.region_month_trend(star(spark, facts))
    assert trend.count() == 28
    day = dt.date
    assert rows(trend.where("month >= '2020-12-01'")) == [
        ("A", day(2020, 12, 1), 0, None, 1), ("A", day(2021, 1, 1), 1, 1, 1), ("A", day(2021, 2, 1), 0, 0, 1),
        (None, day(2020, 12, 1), 0, None, 0), (None, day(2021, 1, 1), 0, 0, 0), (None, day(2021, 2, 1), 1, 0, 1),
    ]
    assert trends.region_month_trend(star(spark, facts[:1]) | {"fact_crime": star(spark, facts)["fact_crime"].limit(0)}).count() == 0
