"""Whole-job behaviour: schema checks, review tables, publishing and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from caseflow import queries
from caseflow.plans import integration as I
from caseflow.plans import mart as M
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import SchemaError, conform, load_master, load_source


def test_declared_schema_rejects_missing_and_unreadable_columns(spark):
    missing = spark.createDataFrame([(1, "x")], "region_id long, name string")
    with pytest.raises(SchemaError):
        conform(missing, SCHEMAS["src_region"])
    # made-up ids that are no whole numbers
    for value, kind in (("seven", "string"), (1.7, "double")):
        wrong = spark.createDataFrame([(value, "x")], f"region_id {kind}, region_name string")
        with pytest.raises(SchemaError):
            conform(wrong, SCHEMAS["src_region"])


def test_empty_text_reads_as_null(spark):
    df = conform(spark.createDataFrame([(1, ""), (2, " ")], "region_id long, region_name string"), SCHEMAS["src_region"])
    assert [r.region_name for r in df.orderBy("region_id").collect()] == [None, " "]


def test_validation_writes_bad_rows_for_review(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    verdicts = queries.validate_statuses(spark, root)
    bad = verdicts.where(F.col("verdict") == "bad").count()
    folder = verdicts.inputFiles()[0].split("/verdicts.parquet")[0].removeprefix("file:")
    review = spark.read.parquet(f"{folder}/review/bd_status.parquet")
    assert review.count() == bad and "verdict" not in review.columns


def test_integration_reports_master_violations_without_failing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    merged, report = I.integrate(spark, load_source(spark, root), load_master(spark, root), f"{scratch}/m")
    assert report.count() == 8
    keys = spark.read.parquet(f"{scratch}/m/review/master_key_violations.parquet")
    orphans = spark.read.parquet(f"{scratch}/m/review/master_orphan_keys.parquet")
    assert keys.count() > 0 and orphans.count() >= 0


def test_mart_rebuild_gives_identical_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    master = load_master(spark, root, ("pl_station", "pl_reported_crime", "pl_crime_type"))
    first, second = M.build_mart(master), M.build_mart(master)
    for name in M.MART_TABLES:
        assert first[name].exceptAll(second[name]).count() == 0, name
        assert second[name].exceptAll(first[name]).count() == 0, name
