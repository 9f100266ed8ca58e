"""Jobs on small made-up tables against rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caseflow import queries
from caseflow.config import IntegrationConfig
from caseflow.functions.text import match_key
from caseflow.operators.matching import lookup_table, stored_lookup
from caseflow.plans import integration as I
from caseflow.plans import reports as R
from caseflow.plans import star as S
from tests.test_integration_cases import table

D = dt.datetime


def rows(df):
    """All rows, in an order in which NULL comes last."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, v if v is not None else 0) for v in r])


@pytest.fixture(scope="module")
def master(spark):
    return {
        "pl_reported_crime": table(
            spark,
            "pl_reported_crime",
            [
                (1, D(2020, 1, 5, 10), "OPEN", None, 102, 1),
                (1, D(2020, 1, 5, 10), "OPEN", None, 101, 1),  # the lowest type is kept
                (2, D(2020, 4, 1), "CLOSED", None, 101, 2),
                (3, None, "open", None, 999, None),
                (4, D(2021, 12, 31), "OPEN", None, 102, 9),
                (None, D(2022, 1, 1), "OPEN", None, 101, 1),  # only its report time counts
            ],
        ),
        "pl_station": table(spark, "pl_station", [(2, "east side", 7), (1, "north gate", 7), (3, None, 7)]),
        "pl_area": table(spark, "pl_area", [(7, "Zone B"), (7, "Zone A")]),
        "pl_crime_type": table(spark, "pl_crime_type", [(102, " Arson "), (101, "Theft"), (103, None)]),
    }


def test_star_tables(master):
    star = S.build_star(master)
    assert rows(star.tables["dim_time"]) == [
        (1, D(2020, 1, 5, 10), 2020, 1, 5, 1),
        (2, D(2020, 4, 1), 2020, 4, 1, 2),
        (3, D(2021, 12, 31), 2021, 12, 31, 4),
        (4, D(2022, 1, 1), 2022, 1, 1, 1),
    ]
    assert rows(star.tables["dim_station"]) == [(1, 1, "North Gate", "Zone A"), (2, 2, "East Side", "Zone A")]
    assert rows(star.tables["dim_status"]) == [(1, "CLOSED"), (2, "OPEN")]
    assert rows(star.tables["dim_crimetype"]) == [(1, "Theft"), (2, "Arson")]
    fact = star.tables["fact_crime"].select("crime_id", "station_key", "time_key", "status_key", "crime_type_key", "number_of_cases")
    assert rows(fact) == [(1, 1, 1, 2, 1, 1), (2, 2, 2, 1, 1, 1)]
    rejects = star.rejects.select("crime_id", "no_time", "no_station", "no_status", "no_type")
    assert rows(rejects) == [(3, True, True, True, True), (4, False, True, False, False)]
    assert rows(S.case_report(star.tables)) == [(2020, "Zone A", "CLOSED", 1), (2020, "Zone A", "OPEN", 1)]
    assert rows(S.case_rollup_by_time(star.tables)) == [
        (2020, 1, 1, "month", 1), (2020, 1, None, "quarter", 1), (2020, 2, 4, "month", 1), (2020, 2, None, "quarter", 1),
        (2020, None, None, "year", 2), (None, None, None, "all", 2),
    ]


def test_star_constraint_violations(spark):
    tables = {
        "dim_time": spark.createDataFrame([(1,)], "time_key long"),
        "dim_station": spark.createDataFrame([(1, "x" * 21, None), (2, "x" * 20, "y")], "station_key long, station_name string, region string"),
        "dim_status": spark.createDataFrame([(1, "OPEN")], "status_key long, status_name string"),
        "dim_crimetype": spark.createDataFrame([], "crime_type_key long, crime_type_name string"),
        "fact_crime": spark.createDataFrame(
            [(5, 1, 1, 1, 1), (5, None, 99, 1, None)],
            "crime_id long, station_key long, time_key long, status_key long, crime_type_key long",
        ),
    }
    found = S.star_constraint_violations(tables)
    assert found.count() == 22
    assert rows(found.where("violations > 0").select("table_name", "column_name", "kind", "violations")) == [
        ("dim_station", "station_name", "max_length", 1),
        ("fact_crime", "crime_id", "primary_key", 2),
        ("fact_crime", "crime_type_key", "foreign_key", 1),
        ("fact_crime", "crime_type_key", "not_null", 1),
        ("fact_crime", "station_key", "not_null", 1),
        ("fact_crime", "time_key", "foreign_key", 1),
    ]


def test_crimes_matched_by_id_and_one_row_per_crime(spark):
    day = D(2020, 1, 1)
    register = table(spark, "src_crime_register", [(1, day, None, "OPEN", 10, 1, 1), (2, day, None, "OPEN", 10, 1, 1)])
    location = table(spark, "src_location", [(10, "red town", 1)])
    offence = table(spark, "src_offence", [(2, "arson"), (2, "theft")])
    types = table(spark, "pl_crime_type", [(101, "Theft"), (102, "Arson")])
    stations = table(spark, "pl_station", [(4, "Red Town", 1)])
    held = table(spark, "pl_reported_crime", [(1001, D(1999, 1, 1), "OPEN", None, 101, 4), (7, day, "OPEN", None, 101, 4)])
    by_id = I.integrate_crimes(register, location, offence, types, stations, held, IntegrationConfig(crime_match="id"))
    assert rows(by_id) == [(1002, day, "OPEN", None, 101, 4), (1002, day, "OPEN", None, 102, 4)]
    one = IntegrationConfig(crime_match="id", one_per_crime=True)
    assert rows(I.integrate_crimes(register, location, offence, types, stations, held, one)) == [(1002, day, "OPEN", None, 101, 4)]
    assert rows(R.skipped_crimes(register.unionByName(table(spark, "src_crime_register", [(3, None, None, None, None, 1, 1)])), location, held)) == [
        (1, day, "date_present"), (2, day, "date_present"), (3, None, "no_location"),
    ]


def test_statements_link_known_crimes_and_witnesses_once(spark):
    register = table(spark, "src_crime_register", [(c, None, None, None, 1, r, 1) for c, r in ((1, 1), (2, None), (3, 9), (4, 1))])
    crimes = table(spark, "pl_reported_crime", [(c, None, None, None, None, None) for c in (1001, 1001, 1002, 1003)])
    witnesses = table(spark, "pl_witness", [(501, "A", "b", 800), (501, "A", "b", 800)])
    made = I.integrate_statements(register, crimes, witnesses, table(spark, "pl_statement", []))
    assert rows(made) == [(1001, 501, "Initial Report", "Wales")]
    assert I.integrate_statements(register, crimes, witnesses, made).count() == 0


def test_review_reports(spark):
    regions = table(spark, "src_region", [(1, "north"), (2, "South"), (2, "South"), (3, "new")])
    areas = table(spark, "pl_area", [(1, " NORTH "), (2, "East"), (2, "Coast")])
    assert rows(R.region_area_conflicts(regions, areas)) == [(2, "South", "Coast")]

    officers = table(spark, "src_officer", [(5, "ann", None, "lee", 1), (2, "Ann", None, "LEE", 1), (7, None, None, None, 1)])
    reporters = table(spark, "src_crime_reporter", [(1, "jo", "a")])
    employees = table(spark, "pl_police_employee", [(2005, "Bob", 1), (2002, "Ann  Lee", 1)])
    witnesses = table(spark, "pl_witness", [(501, "Jo", None, 800), (501, None, None, 800)])
    assert rows(R.offset_id_collisions(officers, reporters, employees, witnesses)) == [
        ("officer", 5, "Ann  Lee", "Bob"), ("reporter", 1, "Jo", None),
    ]
    assert rows(R.officer_entity_resolution(officers)) == [(2, 2, 2), (5, 2, 2), (7, 7, 1)]


def test_new_report_times_get_the_next_keys(spark, master):
    new = spark.createDataFrame([(D(2019, 12, 31),), (D(2022, 1, 1),), (None,)], "date_reported timestamp_ntz")
    times = R.extend_dim_time(master["pl_reported_crime"], new)
    assert times.where(~F.col("is_new")).count() == 4
    assert rows(times.where("is_new")) == [(5, D(2019, 12, 31), 2019, 12, 31, 4, True)]


def test_offences_are_not_shuffled_for_small_type_tables(spark):
    offence = table(spark, "src_offence", [(1, "theft"), (2, "?")])
    types = table(spark, "pl_crime_type", [(101, "Theft"), (90, "THEFT ")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mapped = I.crime_type_map(offence, types)
        plan = mapped._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert rows(mapped) == [(1, "theft", 90), (2, "?", 110)]
        large = stored_lookup(lookup_table(types, match_key("crime_type_desc"), "crime_type_id"), limit=1)
        joined = offence.join(large, match_key("offence_type") == F.col("_match"), "left").select("crime_id", "_value")
        assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
        assert rows(joined) == [(1, 90), (2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
