"""Reference SQL (DuckDB) for the review and lookup reports, used by the tests."""

from __future__ import annotations

from caseflow.plans.sql_common import CLEAN_INPUTS, full_name, key, tidy, title

_PROFILE = """
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}_c)) AS BIGINT) AS repeated_rows,
       CAST(coalesce((SELECT sum(n) FROM (SELECT {k}, count(*) AS n FROM {t}_c WHERE {k} IS NOT NULL GROUP BY 1)
                      WHERE n > 1), 0) AS BIGINT) AS shared_keys
FROM {t}_c
"""

SOURCE_INTAKE_SQL = f"WITH {CLEAN_INPUTS} " + " UNION ALL ".join(
    _PROFILE.format(t=t, k=k)
    for t, k in [
        ("src_region", "region_id"),
        ("src_location", "location_id"),
        ("src_officer", "officer_id"),
        ("src_crime_reporter", "reporter_id"),
        ("src_crime_register", "crime_id"),
        ("src_offence", "crime_id"),
    ]
)

SHARED_STATION_NAMES_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT station_name, CAST(count(DISTINCT station_id) AS BIGINT) AS station_count, min(station_id) AS lowest_id
FROM pl_station_c WHERE station_name IS NOT NULL AND station_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT station_id) >= 2
"""

REGION_AREA_CONFLICTS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT DISTINCT r.region_id, r.region_name,
       (SELECT min(a.area_name) FROM pl_area_c a WHERE a.area_id = r.region_id) AS area_name
FROM src_region_c r
WHERE EXISTS (SELECT 1 FROM pl_area_c a WHERE a.area_id = r.region_id)
  AND NOT EXISTS (SELECT 1 FROM pl_area_c a WHERE a.area_id = r.region_id AND {key('a.area_name')} = {key('r.region_name')})
"""

OFFSET_ID_COLLISIONS_SQL = f"""
WITH {CLEAN_INPUTS},
rows AS (
  SELECT 'officer' AS entity, officer_id AS source_id, officer_id + 2000 AS new_id,
         {tidy(full_name('first_name', 'middle_name', 'last_name'))} AS new_name
  FROM src_officer_c
  UNION ALL
  SELECT 'reporter', reporter_id, reporter_id + 500, {tidy('reporter_name')}
  FROM src_crime_reporter_c WHERE reporter_id IS NOT NULL),
masters AS (
  SELECT 'officer' AS entity, emp_id AS id, emp_name AS master_name FROM pl_police_employee_c
  UNION ALL
  SELECT 'reporter', witness_id, witness_name FROM pl_witness_c)
SELECT DISTINCT r.entity, r.source_id, r.new_name, m.master_name
FROM rows r JOIN masters m ON m.entity = r.entity AND m.id = r.new_id
WHERE NOT coalesce(m.master_name = r.new_name, false)
"""

OFFICER_DUPLICATE_NAMES_SQL = f"""
WITH {CLEAN_INPUTS},
named AS (
  SELECT DISTINCT officer_id, {tidy(full_name('first_name', 'middle_name', 'last_name'))} AS emp_name
  FROM src_officer_c WHERE officer_id IS NOT NULL)
SELECT a.officer_id, b.officer_id AS other_id, min(a.emp_name) AS emp_name
FROM named a JOIN named b ON a.emp_name = b.emp_name AND a.officer_id < b.officer_id
GROUP BY 1, 2
"""

CRIME_TYPE_LOOKUP_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT o.offence_type,
       CAST(coalesce((SELECT min(crime_type_id) FROM pl_crime_type_c t
                      WHERE {key('t.crime_type_desc')} = {key('o.offence_type')}), 110) AS BIGINT) AS crime_type_id
FROM (SELECT DISTINCT offence_type FROM src_offence_c) o
"""

STATION_LOOKUP_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT l.city_name,
       CAST(coalesce((SELECT min(station_id) FROM pl_station_c s WHERE s.station_name = {tidy('l.city_name')}), 22)
            AS BIGINT) AS station_id
FROM (SELECT DISTINCT city_name FROM src_location_c) l
"""

TITLE_CASE_PLACES_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT location_id, city_name, {title('city_name')} AS title FROM src_location_c
"""

NUMBER_CRIMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reported_date NULLS LAST, crime_id NULLS LAST) AS BIGINT) AS row_num,
       crime_id, reported_date
FROM src_crime_register
"""

FIRST_OFFENCE_PER_CRIME_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT crime_id, min(offence_type) AS offence_type, CAST(count(*) AS BIGINT) AS offence_rows
FROM src_offence_c GROUP BY 1
"""

OFFENCE_TYPE_VARIANTS_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT {key('offence_type')} AS offence_key, CAST(count(DISTINCT offence_type) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM src_offence_c WHERE offence_type IS NOT NULL GROUP BY 1
"""

INTEGRATION_SKIPPED_CRIMES_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT crime_id, reported_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM src_location_c l WHERE l.location_id = c.location_id) THEN 'no_location'
            ELSE 'date_present' END AS reason
FROM src_crime_register_c c
WHERE NOT EXISTS (SELECT 1 FROM src_location_c l WHERE l.location_id = c.location_id)
   OR EXISTS (SELECT 1 FROM pl_reported_crime_c p WHERE p.date_reported = c.reported_date)
"""

DAILY_STATUS_COUNTS_STREAM_SQL = f"""
WITH {CLEAN_INPUTS}
SELECT CAST(reported_date AS DATE) AS report_day,
       CASE WHEN {key('crime_status')} = 'CLOSED' THEN 'CLOSED' ELSE 'OPEN' END AS status,
       CAST(count(*) AS BIGINT) AS crimes
FROM src_crime_register_c GROUP BY ALL
"""

TABLE_SCAN_SQL = f"WITH {CLEAN_INPUTS} SELECT * FROM src_crime_register_c"

LATE_CRIME_ENTRIES_SQL = """
WITH rows AS (
  SELECT crime_id, reported_date, floor(crime_id / 1000) AS block, epoch(reported_date) AS s
  FROM src_crime_register WHERE crime_id IS NOT NULL AND reported_date IS NOT NULL),
medians AS (SELECT block, quantile_cont(s, 0.5) AS m FROM rows GROUP BY block)
SELECT crime_id, reported_date,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(m) AS BIGINT)) AS block_median_date,
       (m - s) / 86400.0 AS days_before
FROM rows JOIN medians USING (block)
WHERE (m - s) / 86400.0 > 30
"""

OFFICER_ENTITY_RESOLUTION_SQL = f"""
WITH {CLEAN_INPUTS},
named AS (
  SELECT officer_id, {tidy(full_name('first_name', 'middle_name', 'last_name'))} AS emp_name
  FROM src_officer_c WHERE officer_id IS NOT NULL),
groups AS (
  SELECT emp_name, min(officer_id) AS person, count(DISTINCT officer_id) AS size
  FROM named WHERE emp_name IS NOT NULL GROUP BY emp_name)
SELECT DISTINCT n.officer_id, coalesce(g.person, n.officer_id) AS person_id,
       CAST(coalesce(g.size, 1) AS BIGINT) AS group_size
FROM named n LEFT JOIN groups g ON g.emp_name = n.emp_name
"""
