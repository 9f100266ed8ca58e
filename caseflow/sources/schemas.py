"""Declared layouts of the source and master tables.

The source system's tables carry a ``src_`` prefix; the master system's carry
``pl_``.  Every column is nullable.  Ids are 64-bit integers and report times are
``TIMESTAMP_NTZ`` at whole seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # source system
    "src_region": _schema(("region_id", L), ("region_name", S)),
    "src_location": _schema(("location_id", L), ("city_name", S), ("region_id", L)),
    "src_officer": _schema(
        ("officer_id", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("rank", L)
    ),
    "src_crime_reporter": _schema(("reporter_id", L), ("reporter_name", S), ("address", S)),
    "src_crime_register": _schema(
        ("crime_id", L),
        ("reported_date", TS),
        ("closed_date", TS),
        ("crime_status", S),
        ("location_id", L),
        ("reporter_id", L),
        ("police_id", L),
    ),
    "src_offence": _schema(("crime_id", L), ("offence_type", S)),
    "src_status_log": _schema(("crime_id", L), ("recorded_at", TS), ("crime_status", S), ("status_since", TS)),
    "src_paper_statement": _schema(
        ("paper_id", L), ("crime_id", L), ("witness_name", S), ("witness_address", S), ("city_name", S)
    ),
    # master system
    "pl_area": _schema(("area_id", L), ("area_name", S)),
    "pl_crime_type": _schema(("crime_type_id", L), ("crime_type_desc", S)),
    "pl_station": _schema(("station_id", L), ("station_name", S), ("fk1_area_id", L)),
    "pl_police_employee": _schema(("emp_id", L), ("emp_name", S), ("emp_grade", L)),
    "pl_witness": _schema(
        ("witness_id", L), ("witness_name", S), ("witness_address", S), ("witness_type_id", L)
    ),
    "pl_reported_crime": _schema(
        ("reported_crime_id", L),
        ("date_reported", TS),
        ("crime_status", S),
        ("date_closed", TS),
        ("fk1_crime_type_id", L),
        ("fk2_station_id", L),
    ),
    "pl_statement": _schema(
        ("s_reported_crime_id", L), ("d_witness_id", L), ("statement_type", S), ("statement_location", S)
    ),
    "pl_work_allocation": _schema(
        ("s_reported_crime_id", L),
        ("d_emp_id", L),
        ("work_desc", S),
        ("lead_police_officer", L),
        ("work_start_date", TS),
        ("work_end_date", TS),
    ),
}

SOURCE_TABLES = (
    "src_region",
    "src_location",
    "src_officer",
    "src_crime_reporter",
    "src_crime_register",
    "src_offence",
)

# Parents first: the order in which the integration appends to them.
MASTER_TABLES = (
    "pl_area",
    "pl_crime_type",
    "pl_station",
    "pl_police_employee",
    "pl_witness",
    "pl_reported_crime",
    "pl_statement",
    "pl_work_allocation",
)

# Master tables that may be absent from a delivery; they then start empty.
OPTIONAL_MASTER_TABLES = ("pl_statement", "pl_work_allocation")
