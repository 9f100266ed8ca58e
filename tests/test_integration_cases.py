"""Hand-built cases for the integration steps' edge behaviour."""

import datetime as dt


from caseflow.config import IntegrationConfig
from caseflow.plans import integration as I
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import conform


def table(spark, name, rows):
    return conform(spark.createDataFrame(rows, SCHEMAS[name]), SCHEMAS[name])


def test_spelling_variants_get_separate_ids_and_reuse_on_rerun(spark):
    offence = table(spark, "src_offence", [(1, "theft"), (2, " THEFT"), (3, "theft"), (4, None), (5, "   ")])
    types = table(spark, "pl_crime_type", [(101, "Burglary"), (102, None)])
    got = sorted(tuple(r) for r in I.integrate_crime_types(offence, types).collect())
    # code-point order: "   " < " THEFT" < "theft"; only spaces tidies to NULL
    assert got == [(501, None), (502, "Theft"), (503, "Theft")]
    second = table(spark, "src_offence", [(9, "arson")])
    assert [tuple(r) for r in I.integrate_crime_types(second, types).collect()] == [(501, "Arson")]


def test_null_station_id_in_master_blocks_every_insert(spark):
    loc = table(spark, "src_location", [(7, "cardiff", 1), (None, "x", 1)])
    with_null = table(spark, "pl_station", [(1, "A", 1), (None, "B", 1)])
    assert I.integrate_stations(loc, with_null).count() == 0
    plain = table(spark, "pl_station", [(1, "A", 1)])
    assert [tuple(r) for r in I.integrate_stations(loc, plain).collect()] == [(1007, "Cardiff", 1)]
    empty = table(spark, "pl_station", [])
    assert I.integrate_stations(loc, empty).count() == 2


def test_officer_names_and_known_officers(spark):
    officers = table(spark, "src_officer", [(1, "john", None, "SMITH", 3), (2, "ann", "", "lee", None)])
    employees = table(spark, "pl_police_employee", [(9, "John  Smith", 1)])
    got = [tuple(r) for r in I.integrate_officers(officers, employees).collect()]
    assert got == [(2002, "Ann  Lee", 5)]


def test_witness_with_null_address_is_offered_again(spark):
    reporters = table(spark, "src_crime_reporter", [(1, "JO BLOGGS", None), (2, "amy", " 1 high st "), (None, "x", "y")])
    witnesses = table(spark, "pl_witness", [(501, "Jo Bloggs", None, 800), (502, "Amy", "1 high st", 800)])
    assert [r.witness_id for r in I.integrate_witnesses(reporters, witnesses).collect()] == [501]
    safe = I.integrate_witnesses(reporters, witnesses, cfg=IntegrationConfig(null_safe=True))
    assert safe.count() == 0


def test_crime_step_edge_cases(spark):
    t0 = dt.datetime(2020, 1, 1, 0, 0)
    register = table(
        spark,
        "src_crime_register",
        [
            (1, t0, None, "CLOSED", 10, 1, 1),  # report time already in the master: skipped
            (2, dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 2, 1), "Open", 10, 1, 1),
            (3, None, dt.datetime(2020, 3, 1), " closed ", 11, 1, 1),
            (5, dt.datetime(2020, 5, 5), None, None, 10, 1, 1),  # two offences
            (6, dt.datetime(2020, 6, 6), None, "x", 99, 1, 1),  # unknown location: dropped
        ],
    )
    location = table(spark, "src_location", [(10, "red town", 1), (11, None, 1)])
    offence = table(spark, "src_offence", [(5, "theft"), (5, "arson"), (2, "unknown thing")])
    types = table(spark, "pl_crime_type", [(101, " THEFT "), (102, "Arson")])
    stations = table(spark, "pl_station", [(4, "Red Town", 1), (3, "Red Town", 1)])
    master = table(spark, "pl_reported_crime", [(1, t0, "OPEN", None, 101, 1)])
    rows = sorted(
        (tuple(r) for r in I.integrate_crimes(register, location, offence, types, stations, master).collect()),
        key=lambda r: (r[0], r[4]),
    )
    assert rows == [
        (1002, dt.datetime(2020, 1, 1, 9), "OPEN", None, 110, 3),
        (1003, None, "CLOSED", dt.datetime(2020, 3, 1), 110, 22),
        (1005, dt.datetime(2020, 5, 5), "OPEN", None, 101, 3),
        (1005, dt.datetime(2020, 5, 5), "OPEN", None, 102, 3),
    ]


def test_work_allocation_end_dates(spark):
    register = table(
        spark,
        "src_crime_register",
        [
            (1, dt.datetime(2020, 1, 31, 10, 30), None, "OPEN", 1, None, 4),
            (2, dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), "Open", 1, None, 4),
            (3, dt.datetime(2020, 1, 1), None, "OPEN", 1, None, 5),  # officer not integrated
        ],
    )
    crimes = table(spark, "pl_reported_crime", [(1001, None, None, None, None, None), (1002, None, None, None, None, None), (1003, None, None, None, None, None)])
    employees = table(spark, "pl_police_employee", [(2004, "A", 1), (2004, "A", 1)])
    empty = table(spark, "pl_work_allocation", [])
    got = sorted((r.s_reported_crime_id, r.work_end_date) for r in I.integrate_work_allocations(register, crimes, employees, empty).collect())
    assert got == [(1001, dt.datetime(2020, 3, 1, 10, 30)), (1002, dt.datetime(2020, 2, 1))]


def test_second_run_adds_only_rows_with_null_match_keys(spark, scratch):
    source = {
        "src_region": table(spark, "src_region", [(1, "north"), (2, "south")]),
        "src_location": table(spark, "src_location", [(10, "town", 1)]),
        "src_officer": table(spark, "src_officer", [(1, "a", None, "b", 1), (2, None, None, None, 2)]),
        "src_crime_reporter": table(spark, "src_crime_reporter", [(1, "r", "addr"), (2, "q", None)]),
        "src_crime_register": table(
            spark,
            "src_crime_register",
            [(1, dt.datetime(2021, 1, 1), None, "OPEN", 10, 1, 1), (2, None, None, "OPEN", 10, 2, 1)],
        ),
        "src_offence": table(spark, "src_offence", [(1, "theft"), (2, "   ")]),
    }
    master = {
        "pl_area": table(spark, "pl_area", [(1, "North")]),
        "pl_crime_type": table(spark, "pl_crime_type", [(101, "Theft")]),
        "pl_station": table(spark, "pl_station", [(1, "Old", 1)]),
        "pl_police_employee": table(spark, "pl_police_employee", []),
        "pl_witness": table(spark, "pl_witness", []),
        "pl_reported_crime": table(spark, "pl_reported_crime", []),
        "pl_statement": table(spark, "pl_statement", []),
        "pl_work_allocation": table(spark, "pl_work_allocation", []),
    }
    merged, first = I.integrate(spark, source, master, f"{scratch}/first")
    _, second = I.integrate(spark, source, merged, f"{scratch}/second")
    added = {r.table_name: r.rows_after - r.rows_before for r in second.collect()}
    assert added == {
        "pl_area": 0,
        "pl_crime_type": 1,  # text of only spaces has a NULL key
        "pl_station": 0,
        "pl_police_employee": 1,  # officer without any name part
        "pl_witness": 1,  # reporter without an address
        "pl_reported_crime": 1,  # crime without a report time
        "pl_statement": 0,
        "pl_work_allocation": 0,
    }
    grew = {r.table_name: (r.rows_before, r.rows_after) for r in first.collect()}
    assert grew["pl_reported_crime"] == (0, 2)
