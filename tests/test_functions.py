import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow.functions import add_days, band, clean, cycle, date_parts, full_name, full_name_single_space, match_key, tidy, title_case


def one_col(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_title_case_splits_on_any_non_alphanumeric(spark):
    got = one_col(spark, ["o'neil-SMITH", "4-NOT SPECIFIED", "st. gwyn's well", "o'bryth-CAEL", None, "  padded  "], title_case)
    assert got == ["O'Neil-Smith", "4-Not Specified", "St. Gwyn'S Well", "O'Bryth-Cael", None, "  Padded  "]


def test_title_case_accents_and_nbsp(spark):
    got = one_col(spark, ["éCOLE ÇA", "ÅSA-öl"], title_case)
    assert got == ["École Ça", "Åsa-Öl"]


def test_title_case_laws(spark):
    values = ["abc def", "X-ray o'hara", "mIxEd  CaSe", "123abc 4ever"]
    once = one_col(spark, values, title_case)
    twice = one_col(spark, once, title_case)
    upper_first = one_col(spark, [v.upper() for v in values], title_case)
    assert once == twice == upper_first
    assert [len(v) for v in once] == [len(v) for v in values]


def test_clean_and_match_key(spark):
    assert one_col(spark, ["  a b ", "   ", " x ", None], clean) == ["a b", None, " x ", None]
    assert one_col(spark, [" theft ", "THEFT", "   "], match_key) == ["THEFT", "THEFT", None]
    assert one_col(spark, ["  burglary DWELLING ", "   "], tidy) == ["Burglary Dwelling", None]


def test_full_name_keeps_two_spaces_without_middle(spark):
    df = spark.createDataFrame([("john", None, "SMITH"), ("ann", "mary-jo", "lee"), (None, None, None)], "f string, m string, l string")
    got = [r[0] for r in df.select(tidy(full_name("f", "m", "l"))).collect()]
    assert got == ["John  Smith", "Ann Mary-Jo Lee", None]
    single = [r[0] for r in df.select(title_case(full_name_single_space("f", "m", "l"))).collect()]
    assert single == ["John Smith", "Ann Mary-Jo Lee", None]


def test_grade_bands(spark):
    got = one_col(spark, [2, 3, 4, 5, None], lambda c: band(c, ((2, 1), (4, 3)), 5), "r long")
    assert got == [1, 3, 3, 5, 5]


def test_add_days_keeps_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 31, 10, 30),)], "t timestamp_ntz")
    assert df.select(add_days("t", 30)).first()[0] == dt.datetime(2020, 3, 1, 10, 30)


def test_quarters(spark):
    df = spark.createDataFrame([(dt.datetime(2021, m, 2, 5, 0),) for m in (3, 4, 12)], "t timestamp_ntz")
    parts = df.select(*date_parts("t")).collect()
    assert [r["quarter"] for r in parts] == [1, 2, 4]
    assert [r["month"] for r in parts] == [3, 4, 12]


@pytest.mark.parametrize("n,expected", [(4, [1, 2, 3, 4, 1, 2]), (0, [1, 2, 3, 4, 5, 6])])
def test_cycle_guards_a_zero_modulus(spark, n, expected):
    got = [r[0] for r in spark.range(1, 7).orderBy("id").select(cycle("id", n, 1)).collect()]
    assert got == expected
