"""A location holding a third of all crimes: the crime step stays exact and splits the hot key."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from caseflow.operators.matching import with_parent
from caseflow.operators.quality import constraint_counts, orphans
from caseflow.plans import changes
from caseflow.plans import integration as I
from caseflow.plans.reports import master_orphan_keys
from caseflow.sources.schemas import MASTER_TABLES, SCHEMAS
from caseflow.sources.tables import conform


@contextlib.contextmanager
def session_conf(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def table(spark, name, df):
    return conform(df, SCHEMAS[name])


def test_hot_location_is_split_and_exact(spark):
    n = 30000
    # made-up register: every third crime is at location 1 (the city centre)
    register = spark.range(n).selectExpr(
        "id AS crime_id",
        "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS reported_date",
        "CAST(NULL AS timestamp_ntz) AS closed_date",
        "concat('open ', sha2(CAST(id AS string), 256)) AS crime_status",
        "CASE WHEN id % 3 = 0 THEN 1 ELSE 2 + id % 500 END AS location_id",
        "CAST(NULL AS bigint) AS reporter_id",
        "CAST(NULL AS bigint) AS police_id",
    )
    locations = spark.range(1, 502).selectExpr("id AS location_id", "concat('town ', id) AS city_name", "1L AS region_id")
    offences = spark.range(n).selectExpr("id AS crime_id", "CASE WHEN id % 2 = 0 THEN 'theft' ELSE ' THEFT' END AS offence_type")
    types = spark.createDataFrame([(101, "Theft")], SCHEMAS["pl_crime_type"])
    stations = spark.createDataFrame([(5, "Town 1", 1)], SCHEMAS["pl_station"])
    master = spark.createDataFrame([(1, dt.datetime(1999, 1, 1), "OPEN", None, 101, 5)], SCHEMAS["pl_reported_crime"])
    args = (
        table(spark, "src_crime_register", register),
        table(spark, "src_location", locations),
        table(spark, "src_offence", offences),
        types,
        stations,
        master,
    )
    with session_conf(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        out = I.integrate_crimes(*args)
        rows = out.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            out.explain()
    per_station = {}
    for r in rows:
        per_station[r.fk2_station_id] = per_station.get(r.fk2_station_id, 0) + 1
    assert per_station == {5: n // 3, 22: n - n // 3}
    final_plan = buf.getvalue()
    assert "isFinalPlan=true" in final_plan
    assert "skew=true" in final_plan


def test_a_hot_value_is_counted_before_the_orphan_check_deals_it_out(spark):
    # Made-up statements: half of them name witness 1, and witness 7 is unknown.
    statements = spark.range(9000).selectExpr("CASE WHEN id % 2 = 0 THEN 1L WHEN id % 3 = 0 THEN 7L WHEN id % 5 > 0 THEN 2L END AS d_witness_id")
    witnesses = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "witness_id long")
    found = orphans(statements, "d_witness_id", witnesses, "witness_id")
    assert [tuple(r) for r in found.collect()] == [(7, 1500)]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        found.explain()
    assert "partial_count" in buf.getvalue() and "Join" not in buf.getvalue()


def test_rows_of_a_hot_parent_are_not_sorted(spark):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 1L ELSE id END AS key")
    parents = spark.createDataFrame([(1,), (1,), (5,), (None,)], "parent long")
    found = with_parent(rows, "key", parents, "parent", hot_keys=True)
    assert found.count() == 1502
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        found.explain()
    assert "ShuffledHashJoin" in buf.getvalue() and "Sort " not in buf.getvalue()


def test_statements_of_a_frequent_witness_are_spread_over_all_tasks(spark):
    # Made-up register: one reporter, known as witness 507, reports nearly every crime.
    register = spark.range(4000).selectExpr("id AS crime_id", "CASE WHEN id % 50 = 0 THEN id ELSE 7L END AS reporter_id")
    crimes = spark.range(1000, 5000).toDF("reported_crime_id")
    witnesses = spark.range(500, 4500).toDF("witness_id")
    stored = spark.createDataFrame([], SCHEMAS["pl_statement"])
    conf = {"spark.sql.autoBroadcastJoinThreshold": "1k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(spark, **conf):
        made = I.integrate_statements(register, crimes, witnesses, stored)
        rows = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 4000 and max(rows) < 1000


def test_each_reference_is_checked_in_a_job_of_its_own(spark):
    # A made-up master: statement 3 names witness 8, whom nobody knows, and crime 2 has no station 6.
    tables = {
        "pl_witness": [(1, None, None, None), (2, None, None, None)], "pl_statement": [(2, 1, None, None), (2, 8, None, None), (2, 8, None, None)],
        "pl_reported_crime": [(2, None, None, None, None, 6)],
    }
    master = {t: spark.createDataFrame(tables.get(t, []), SCHEMAS[t]) for t in MASTER_TABLES}
    found = master_orphan_keys(master)
    assert {tuple(r) for r in found.collect()} == {("pl_statement", "d_witness_id", 8, 2), ("pl_reported_crime", "fk2_station_id", 6, 1)}
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        found.explain()
    assert "Aggregate" not in buf.getvalue()


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_references_to_a_frequent_station_are_counted_without_a_join(spark):
    # Made-up facts: half of them are at station 1, and station 7 is unknown.
    facts = spark.range(9000).selectExpr("id AS crime_id", "CASE WHEN id % 2 = 0 THEN 1L WHEN id % 3 = 0 THEN 7L WHEN id % 5 > 0 THEN 2L END AS station_key")
    stations = spark.createDataFrame([(1,), (2,), (2,), (None,)], "station_key long")
    found = constraint_counts(facts, "crime_id", references={"station_key": (stations, "station_key")})
    assert {tuple(r) for r in found.collect()} == {("crime_id", "primary_key", 0), ("station_key", "foreign_key", 1500)}
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        found.explain()
    assert "Join" not in buf.getvalue()


def test_crimes_of_a_frequent_reporter_are_not_gathered_to_recover_links(spark):
    # Made-up register: reporter 5, whom the master knows as witness 21, reports every crime.
    register = spark.range(3000).selectExpr("id AS crime_id", "IF(id < 0, id, 5L) AS reporter_id", "CAST(NULL AS bigint) AS police_id")
    witnesses = spark.createDataFrame([(21, "Jo", "Road 1", 800)], SCHEMAS["pl_witness"])
    source = {
        "src_crime_register": register, "src_officer": spark.createDataFrame([], SCHEMAS["src_officer"]),
        "src_crime_reporter": spark.createDataFrame([(5, "jo", "Road 1")], SCHEMAS["src_crime_reporter"]),
    }
    master = {"pl_witness": witnesses, "pl_police_employee": spark.createDataFrame([], SCHEMAS["pl_police_employee"])}
    merged = {**master, "pl_reported_crime": spark.range(1000, 4000).toDF("reported_crime_id")}
    with session_conf(spark, **NO_BROADCAST):
        links = changes.recovered_crime_links(source, master, merged)
        assert links.where("role = 'witness' and master_id = 21").count() == 3000
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            links.explain()
    assert "BroadcastHashJoin [(source_id" in buf.getvalue() and "SortMergeJoin [(source_id" not in buf.getvalue()


def test_facts_of_one_status_are_not_gathered_to_compare_reports(spark):
    # Made-up facts: all are open cases at station 1.
    star = {
        "fact_crime": spark.range(3000).selectExpr("id AS crime_id", "IF(id < 0, id, 1L) AS station_key", "id AS time_key", "IF(id < 0, id, 1L) AS status_key"),
        "dim_time": spark.range(3000).selectExpr("id AS time_key", "2020L AS year"),
        "dim_station": spark.createDataFrame([(1, "A")], "station_key long, region string"),
        "dim_status": spark.createDataFrame([(1, "OPEN")], "status_key long, status_name string"),
    }
    with session_conf(spark, **NO_BROADCAST):
        found = changes.case_report_changes(star, star)
        assert [tuple(r) for r in found.collect()] == [(2020, "A", "OPEN", 3000, 3000, 0, 0, 0)]
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            found.explain()
    assert "SortMergeJoin [status_key" not in buf.getvalue() and "SortMergeJoin [station_key" not in buf.getvalue()
