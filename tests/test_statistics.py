"""Approximate statistics stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from caseflow.plans import reports as R
from caseflow.sources.tables import read_table


def test_distinct_reporters_within_five_percent(spark, data_dir):
    reg = read_table(spark, os.path.join(data_dir, "sf0.01"), "src_crime_register")
    got = R.approx_distinct_reporters_by_location(reg)
    exact = reg.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("reporter_id").alias("d"))
    joined = got.join(exact, got["location_id"].eqNullSafe(exact["location_id"])).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.crimes == r.n
        assert abs(r.reporters_est - r.d) <= 0.05 * r.d


def test_quantiles_within_one_percent_of_positions(spark, data_dir):
    crimes = read_table(spark, os.path.join(data_dir, "sf0.01"), "pl_reported_crime")
    got = {r.fk1_crime_type_id: r for r in R.days_to_close_quantiles(crimes).collect()}
    rows = crimes.where(
        (F.col("crime_status") == "CLOSED") & F.col("date_closed").isNotNull() & F.col("date_reported").isNotNull()
        & (F.col("date_closed") >= F.col("date_reported"))
    ).select("fk1_crime_type_id", F.expr("timestampdiff(SECOND, date_reported, date_closed)").alias("s")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.fk1_crime_type_id, []).append(r.s / 86400.0)
    assert set(groups) == set(got)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].closed == n
        tol = math.ceil(0.01 * n)
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - exact_pos) for p in positions) <= tol
