"""Reference SQL (DuckDB) for the star jobs, used by the tests as a second opinion."""

from __future__ import annotations

from caseflow.plans.sql_common import CLEAN_INPUTS, clean, title

STAR_TABLES = f"""
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY date_reported) AS BIGINT) AS time_key, date_reported AS full_date,
         CAST(year(date_reported) AS BIGINT) AS year, CAST(month(date_reported) AS BIGINT) AS month,
         CAST(day(date_reported) AS BIGINT) AS day, CAST(ceil(month(date_reported) / 3) AS BIGINT) AS quarter
  FROM (SELECT DISTINCT date_reported FROM pl_reported_crime_c WHERE date_reported IS NOT NULL)),
area_names AS (SELECT area_id, min(area_name) AS area_name FROM pl_area_c WHERE area_id IS NOT NULL GROUP BY 1),
dim_station AS (
  SELECT CAST(row_number() OVER (ORDER BY s.station_id, s.station_name) AS BIGINT) AS station_key, s.station_id,
         {title('s.station_name')} AS station_name, a.area_name AS region
  FROM pl_station_c s LEFT JOIN area_names a ON a.area_id = s.fk1_area_id
  WHERE s.station_id IS NOT NULL AND s.station_name IS NOT NULL),
dim_status AS (
  SELECT CAST(row_number() OVER (ORDER BY crime_status) AS BIGINT) AS status_key, crime_status AS status_name
  FROM (SELECT DISTINCT crime_status FROM pl_reported_crime_c
        WHERE reported_crime_id IS NOT NULL AND crime_status IN ('OPEN', 'CLOSED'))),
keyed_types AS (
  SELECT CAST(row_number() OVER (ORDER BY crime_type_id, crime_type_desc) AS BIGINT) AS crime_type_key, crime_type_id,
         {clean('crime_type_desc')} AS crime_type_name
  FROM pl_crime_type_c WHERE crime_type_id IS NOT NULL AND crime_type_desc IS NOT NULL),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reported_crime_id
                                 ORDER BY fk1_crime_type_id NULLS LAST, date_reported NULLS LAST,
                                          crime_status NULLS LAST, fk2_station_id NULLS LAST) AS rn
    FROM pl_reported_crime_c WHERE reported_crime_id IS NOT NULL) WHERE rn = 1),
resolved AS (
  SELECT c.reported_crime_id AS crime_id,
         (SELECT min(station_key) FROM dim_station d WHERE d.station_id = c.fk2_station_id) AS station_key,
         (SELECT min(time_key) FROM dim_time d WHERE d.full_date = c.date_reported) AS time_key,
         (SELECT min(status_key) FROM dim_status d WHERE d.status_name = c.crime_status) AS status_key,
         (SELECT min(crime_type_key) FROM keyed_types d WHERE d.crime_type_id = c.fk1_crime_type_id) AS crime_type_key
  FROM chosen c),
fact_crime AS (
  SELECT crime_id, station_key, time_key, status_key, crime_type_key, CAST(1 AS BIGINT) AS number_of_cases
  FROM resolved
  WHERE station_key IS NOT NULL AND time_key IS NOT NULL AND status_key IS NOT NULL AND crime_type_key IS NOT NULL)
"""

STAR_DIMS = f"{CLEAN_INPUTS}, {STAR_TABLES}"

STAR_DIM_TIME_SQL = f"WITH {STAR_DIMS} SELECT * FROM dim_time"
STAR_DIM_STATION_SQL = f"WITH {STAR_DIMS} SELECT * FROM dim_station"
STAR_DIM_STATUS_SQL = f"WITH {STAR_DIMS} SELECT * FROM dim_status"
STAR_DIM_CRIME_TYPE_SQL = f"WITH {STAR_DIMS} SELECT crime_type_key, crime_type_name FROM keyed_types"
STAR_FACT_CRIME_SQL = f"WITH {STAR_DIMS} SELECT * FROM fact_crime"

STAR_FACT_REJECTS_SQL = f"""
WITH {STAR_DIMS}
SELECT crime_id, time_key IS NULL AS no_time, station_key IS NULL AS no_station,
       status_key IS NULL AS no_status, crime_type_key IS NULL AS no_type
FROM resolved
WHERE station_key IS NULL OR time_key IS NULL OR status_key IS NULL OR crime_type_key IS NULL
"""

STAR_CASE_REPORT_SQL = f"""
WITH {STAR_DIMS}
SELECT t.year, s.region, st.status_name, CAST(sum(f.number_of_cases) AS BIGINT) AS cases
FROM fact_crime f
JOIN dim_time t ON t.time_key = f.time_key
JOIN dim_station s ON s.station_key = f.station_key
JOIN dim_status st ON st.status_key = f.status_key
GROUP BY ALL
"""

CASE_ROLLUP_BY_TIME_SQL = f"""
WITH {STAR_DIMS}
SELECT t.year, t.quarter, t.month,
       CASE grouping(t.year, t.quarter, t.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS level,
       CAST(sum(f.number_of_cases) AS BIGINT) AS cases
FROM fact_crime f JOIN dim_time t ON t.time_key = f.time_key
GROUP BY ROLLUP (t.year, t.quarter, t.month)
"""

STAR_BUILD_SQL = f"""
WITH {STAR_DIMS},
too_long AS (
  SELECT count(*) AS n FROM (
    SELECT station_name AS v FROM dim_station WHERE length(station_name) > 20
    UNION ALL SELECT region FROM dim_station WHERE length(region) > 20
    UNION ALL SELECT status_name FROM dim_status WHERE length(status_name) > 20
    UNION ALL SELECT crime_type_name FROM keyed_types WHERE length(crime_type_name) > 20))
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, (SELECT n = 0 FROM too_long) AS published
FROM (VALUES
  ('dim_time', (SELECT count(*) FROM dim_time)),
  ('dim_station', (SELECT count(*) FROM dim_station)),
  ('dim_status', (SELECT count(*) FROM dim_status)),
  ('dim_crimetype', (SELECT count(*) FROM keyed_types)),
  ('fact_crime', (SELECT count(*) FROM fact_crime))
) AS t(table_name, row_count)
"""

CHECK_MAX_LENGTH_SQL = f"""
WITH {STAR_DIMS}
SELECT 'dim_station' AS table_name, 'station_name' AS column_name, station_name AS value FROM dim_station
WHERE length(station_name) > 20
UNION ALL SELECT 'dim_station', 'region', region FROM dim_station WHERE length(region) > 20
UNION ALL SELECT 'dim_status', 'status_name', status_name FROM dim_status WHERE length(status_name) > 20
UNION ALL SELECT 'dim_crimetype', 'crime_type_name', crime_type_name FROM keyed_types WHERE length(crime_type_name) > 20
"""


def _pk(layout: str, table: str, cte: str, col: str) -> str:
    return f"""
SELECT '{layout}' AS layout, '{table}' AS table_name, '{col}' AS column_name, 'primary_key' AS kind,
       CAST(coalesce((SELECT sum(n) FROM (SELECT {col}, count(*) AS n FROM {cte} GROUP BY {col})
                      WHERE {col} IS NULL OR n > 1), 0) AS BIGINT) AS violations"""


def _max_len(layout: str, table: str, cte: str, col: str, n: int) -> str:
    return f"""
SELECT '{layout}', '{table}', '{col}', 'max_length', CAST((SELECT count(*) FROM {cte} WHERE length({col}) > {n}) AS BIGINT)"""


def _not_null(table: str, cte: str, col: str) -> str:
    return f"""
SELECT 'star', '{table}', '{col}', 'not_null', CAST((SELECT count(*) FROM {cte} WHERE {col} IS NULL) AS BIGINT)"""


def _fk(col: str, parent: str, key: str) -> str:
    return f"""
SELECT 'star', 'fact_crime', '{col}', 'foreign_key',
       CAST((SELECT count(*) FROM fact_crime f WHERE {col} IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = f.{col})) AS BIGINT)"""


MART_TABLES = f"""
m_station AS (
  SELECT station_id, {title('station_name')} AS station_name FROM pl_station_c
  WHERE station_id IS NOT NULL AND station_name IS NOT NULL),
m_status AS (
  SELECT row_number() OVER (ORDER BY reported_crime_id, upper(crime_status)) AS status_id,
         upper(crime_status) AS status_desc
  FROM pl_reported_crime_c WHERE reported_crime_id IS NOT NULL AND crime_status IN ('OPEN', 'CLOSED')),
m_crimetype AS (
  SELECT crime_type_id, {clean('crime_type_desc')} AS crime_type_desc FROM pl_crime_type_c
  WHERE crime_type_id IS NOT NULL AND crime_type_desc IS NOT NULL),
m_fact AS (
  SELECT i AS reported_crime_id, CASE WHEN i % 2 = 0 THEN 'OPEN' ELSE 'CLOSED' END AS fk_status
  FROM range(1, (SELECT count(*) FROM pl_reported_crime_c) + 1) r(i)),
dim_crimetype AS (SELECT crime_type_key, crime_type_name FROM keyed_types)
"""

AUDIT_ROWS = " UNION ALL ".join(
    [
        _pk("mart", "dim_station", "m_station", "station_id"),
        _pk("mart", "dim_status", "m_status", "status_id"),
        _pk("mart", "dim_crimetype", "m_crimetype", "crime_type_id"),
        _pk("mart", "dim_time", "dim_time", "time_key"),
        _pk("mart", "fact_crime", "m_fact", "reported_crime_id"),
        _max_len("mart", "dim_station", "m_station", "station_name", 100),
        _max_len("mart", "dim_status", "m_status", "status_desc", 20),
        _max_len("mart", "dim_crimetype", "m_crimetype", "crime_type_desc", 50),
        _max_len("mart", "fact_crime", "m_fact", "fk_status", 20),
        _pk("star", "dim_time", "dim_time", "time_key"),
        _pk("star", "dim_station", "dim_station", "station_key"),
        _pk("star", "dim_status", "dim_status", "status_key"),
        _pk("star", "dim_crimetype", "dim_crimetype", "crime_type_key"),
        _pk("star", "fact_crime", "fact_crime", "crime_id"),
        _not_null("dim_time", "dim_time", "time_key"),
        _not_null("dim_station", "dim_station", "station_key"),
        _not_null("dim_status", "dim_status", "status_key"),
        _not_null("dim_crimetype", "dim_crimetype", "crime_type_key"),
        _not_null("fact_crime", "fact_crime", "crime_id"),
        _not_null("fact_crime", "fact_crime", "station_key"),
        _not_null("fact_crime", "fact_crime", "time_key"),
        _not_null("fact_crime", "fact_crime", "status_key"),
        _not_null("fact_crime", "fact_crime", "crime_type_key"),
        _fk("station_key", "dim_station", "station_key"),
        _fk("time_key", "dim_time", "time_key"),
        _fk("status_key", "dim_status", "status_key"),
        _fk("crime_type_key", "dim_crimetype", "crime_type_key"),
        _max_len("star", "dim_station", "dim_station", "station_name", 20),
        _max_len("star", "dim_station", "dim_station", "region", 20),
        _max_len("star", "dim_status", "dim_status", "status_name", 20),
        _max_len("star", "dim_crimetype", "dim_crimetype", "crime_type_name", 20),
    ]
)

WAREHOUSE_CONSTRAINT_AUDIT_SQL = f"WITH {STAR_DIMS}, {MART_TABLES} {AUDIT_ROWS}"

CHECK_PRIMARY_KEY_SQL = f"WITH {STAR_DIMS}, dim_crimetype AS (SELECT * FROM keyed_types) " + " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, {k} AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in [
        ("dim_time", "time_key"),
        ("dim_station", "station_key"),
        ("dim_status", "status_key"),
        ("dim_crimetype", "crime_type_key"),
        ("fact_crime", "crime_id"),
    ]
)

CHECK_NOT_NULL_SQL = f"WITH {STAR_DIMS} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM fact_crime"
    for c in ("crime_id", "station_key", "time_key", "status_key", "crime_type_key")
)

CHECK_FOREIGN_KEY_SQL = f"WITH {STAR_DIMS}, dim_crimetype AS (SELECT * FROM keyed_types) " + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS row_count
FROM fact_crime f WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{c} = f.{c})
GROUP BY {c}"""
    for c, dim in [
        ("station_key", "dim_station"),
        ("time_key", "dim_time"),
        ("status_key", "dim_status"),
        ("crime_type_key", "dim_crimetype"),
    ]
)
