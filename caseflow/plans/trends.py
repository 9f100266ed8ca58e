"""Workload and case figures over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.tables import Tables
from caseflow.sources.workspace import work_root


def officer_caseload_peaks(allocations: DataFrame) -> DataFrame:
    """Each officer's number of allocations and the most that were open at one moment.

    An allocation is open from its start up to, not including, its end.  Starts and ends
    are netted for each moment, then summed within each day and over the days, so that an
    officer with very many allocations is spread over tasks by day.
    """
    start, end = F.col("work_start_date"), F.col("work_end_date")

    def event(at, change: int, rows: int):
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(rows).alias("rows"))

    never = F.array(event(F.lit(None).cast("timestamp_ntz"), 0, 1))
    events = F.when(start < end, F.array(event(start, 1, 1), event(end, -1, 0))).otherwise(never)
    netted = (
        allocations.distinct()
        .select(F.col("d_emp_id").alias("emp_id"), F.explode(events).alias("e"))
        .groupBy("emp_id", "e.at")
        .agg(F.sum("e.change").alias("change"), F.sum("e.rows").alias("rows"))
        .withColumn("day", F.to_date("at"))
    )
    within = Window.partitionBy("emp_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        netted.withColumn("open", F.sum("change").over(within))
        .groupBy("emp_id", "day")
        .agg(F.min(F.struct((-F.col("open")).alias("fewer"), "at")).alias("top"), F.sum("change").alias("change"), F.sum("rows").alias("rows"))
    )
    earlier = Window.partitionBy("emp_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = (
        days.withColumn("peak", F.struct((F.col("top.fewer") - carried).alias("fewer"), F.col("top.at").alias("at")))
        .groupBy("emp_id")
        .agg(F.sum("rows").alias("allocations"), F.min("peak").alias("peak"))
    )
    most = -F.col("peak.fewer")
    return peaks.select("emp_id", "allocations", most.alias("peak_open"), F.when(most > 0, F.col("peak.at")).alias("peak_start"))


def region_month_trend(star: Tables) -> DataFrame:
    """Cases by region and month, with the same month a year before and the last twelve months.

    Every region has a row for each month between the first and the last of any case.
    Figures that reach back before the first month are NULL.
    """
    work_root(star["fact_crime"].sparkSession)
    month = F.trunc("full_date", "month").alias("month")
    fact = star["fact_crime"].join(star["dim_time"], "time_key").join(star["dim_station"], "station_key")
    counted = fact.groupBy("region", month).agg(F.sum("number_of_cases").alias("cases")).checkpoint(eager=True)
    first, last = counted.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    empty = counted.select("region").distinct().select("region", F.explode(months).alias("month"), F.lit(0).cast("long").alias("cases"))
    filled = counted.unionByName(empty).groupBy("region", "month").agg(F.sum("cases").alias("cases"))
    by_month = Window.partitionBy("region").orderBy("month")
    year = F.sum("cases").over(by_month.rowsBetween(-11, Window.currentRow))
    return filled.select(
        "region", "month", "cases",
        F.lag("cases", 12).over(by_month).alias("cases_year_before"),
        F.when(F.row_number().over(by_month) >= 12, year).alias("cases_12_months"),
    )
