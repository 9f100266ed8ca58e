"""The streaming jobs equal their batch counterparts and resume without loss."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caseflow import queries
from caseflow.plans import integration as I
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import read_table
from caseflow.streaming import crimes as C

from tests.helpers import assert_same_rows


def _landing_batches(spark, data_dir, scratch, parts=3):
    """Split the register into files in a landing folder, delivered one at a time."""
    register = read_table(spark, os.path.join(data_dir, "sf0.001"), "src_crime_register")
    pieces = register.randomSplit([1.0] * parts, seed=3)
    return register, [p.coalesce(1) for p in pieces]


def test_crime_stream_resumes_and_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    src = {n: read_table(spark, root, n) for n in ("src_location", "src_offence")}
    master = {n: read_table(spark, root, n) for n in ("pl_crime_type", "pl_station", "pl_reported_crime")}
    types = I.merge_new(master["pl_crime_type"], I.integrate_crime_types(src["src_offence"], master["pl_crime_type"]))
    stations = I.merge_new(master["pl_station"], I.integrate_stations(src["src_location"], master["pl_station"]))
    lookups = I.crime_lookups(src["src_location"], src["src_offence"], types, stations, master["pl_reported_crime"])
    register, pieces = _landing_batches(spark, data_dir, scratch)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    pieces[0].write.parquet(f"{landing}/b0")
    C.stream_integrate_crimes(C.read_register_stream(spark, f"{landing}/*"), lookups, out, ckpt, f"{scratch}/s1")
    # the job stops; more files land; the restarted job picks up only the new ones
    for i, p in enumerate(pieces[1:], 1):
        p.write.parquet(f"{landing}/b{i}")
    streamed = C.stream_integrate_crimes(
        C.read_register_stream(spark, f"{landing}/*"), lookups, out, ckpt, f"{scratch}/s2"
    )
    batch = I.crimes_from(register, lookups)
    assert_same_rows(streamed.toPandas(), batch.toPandas())


def test_daily_counts_count_late_rows_once(spark, scratch):
    schema = SCHEMAS["src_crime_register"]
    t = dt.datetime
    first = [(1, t(2024, 5, 1, 9), None, "closed ", 1, 1, 1), (2, t(2024, 5, 1, 10), None, "Open", 1, 1, 1),
             (3, None, None, None, 1, 1, 1)]
    late = [(4, t(2019, 1, 1, 8), None, "CLOSED", 1, 1, 1), (5, t(2024, 5, 1, 11), None, "", 1, 1, 1)]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{landing}/a")
    C.stream_daily_status_counts(C.read_register_stream(spark, f"{landing}/*"), out, ckpt)
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{landing}/b")
    got = C.stream_daily_status_counts(C.read_register_stream(spark, f"{landing}/*"), out, ckpt)
    rows = {(r.report_day, r.status): r.crimes for r in got.collect()}
    assert rows == {
        (dt.date(2024, 5, 1), "CLOSED"): 1,
        (dt.date(2024, 5, 1), "OPEN"): 2,
        (None, "OPEN"): 1,
        (dt.date(2019, 1, 1), "CLOSED"): 1,
    }


def test_daily_counts_equal_batch_counts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    got = C.stream_daily_status_counts(
        C.read_register_stream(spark, f"{root}/src_crime_register.parquet"), f"{scratch}/o", f"{scratch}/c"
    )
    register = read_table(spark, root, "src_crime_register")
    from pyspark.sql import functions as F

    batch = register.groupBy(F.to_date("reported_date").alias("report_day"), C.normalised_status().alias("status")).agg(
        F.count(F.lit(1)).alias("crimes")
    )
    assert_same_rows(got.toPandas(), batch.toPandas())
