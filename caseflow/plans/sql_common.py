"""Shared pieces of the reference SQL (DuckDB dialect) that the tests compare jobs with.

Inputs are registered as views under their table names.  ``CLEAN_INPUTS`` defines
one CTE per table, ``<name>_c``, in which empty text is NULL, as the jobs read it.
"""

from __future__ import annotations


def title(x: str) -> str:
    """Title case: first character of each letter/digit run upper-cased, rest lower-cased."""
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '') END"
    )


def clean(x: str) -> str:
    """Trim U+0020 spaces; blank becomes NULL."""
    return f"nullif(trim({x}, ' '), '')"


def key(x: str) -> str:
    """Upper-cased trimmed text used as a match key."""
    return f"upper({clean(x)})"


def tidy(x: str) -> str:
    return title(clean(x))


def full_name(first: str, middle: str, last: str) -> str:
    return f"coalesce({first}, '') || ' ' || coalesce({middle}, '') || ' ' || coalesce({last}, '')"


CLEAN_INPUTS = """
src_region_c AS (SELECT region_id, nullif(region_name, '') AS region_name FROM src_region),
src_location_c AS (SELECT location_id, nullif(city_name, '') AS city_name, region_id FROM src_location),
src_officer_c AS (SELECT officer_id, nullif(first_name, '') AS first_name, nullif(middle_name, '') AS middle_name,
                         nullif(last_name, '') AS last_name, rank FROM src_officer),
src_crime_reporter_c AS (SELECT reporter_id, nullif(reporter_name, '') AS reporter_name,
                                nullif(address, '') AS address FROM src_crime_reporter),
src_crime_register_c AS (SELECT crime_id, reported_date, closed_date, nullif(crime_status, '') AS crime_status,
                                location_id, reporter_id, police_id FROM src_crime_register),
src_offence_c AS (SELECT crime_id, nullif(offence_type, '') AS offence_type FROM src_offence),
pl_area_c AS (SELECT area_id, nullif(area_name, '') AS area_name FROM pl_area),
pl_crime_type_c AS (SELECT crime_type_id, nullif(crime_type_desc, '') AS crime_type_desc FROM pl_crime_type),
pl_station_c AS (SELECT station_id, nullif(station_name, '') AS station_name, fk1_area_id FROM pl_station),
pl_police_employee_c AS (SELECT emp_id, nullif(emp_name, '') AS emp_name, emp_grade FROM pl_police_employee),
pl_witness_c AS (SELECT witness_id, nullif(witness_name, '') AS witness_name,
                        nullif(witness_address, '') AS witness_address, witness_type_id FROM pl_witness),
pl_reported_crime_c AS (SELECT reported_crime_id, date_reported, nullif(crime_status, '') AS crime_status,
                               date_closed, fk1_crime_type_id, fk2_station_id FROM pl_reported_crime)
"""
