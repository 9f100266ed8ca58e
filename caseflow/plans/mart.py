"""The crime data mart: stage, split good from bad, transform, load dimensions and fact.

Stage, validate and transform are narrow projections and filters that Spark fuses
into one stage per entity; only numbering, ``distinct`` and the checks shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_MART, MartConfig
from caseflow.functions.codes import cycle, date_parts
from caseflow.functions.text import clean, title_case
from caseflow.operators.keys import distinct_values, number_rows
from caseflow.operators.quality import allowed, constraint_counts, required, split, with_verdict
from caseflow.sources.tables import Tables

MART_TABLES = (
    "stg_station",
    "stg_status",
    "stg_crimetype",
    "gd_station",
    "gd_status",
    "gd_crimetype",
    "bd_station",
    "bd_status",
    "bd_crimetype",
    "tr_station",
    "tr_status",
    "tr_crimetype",
    "dim_station",
    "dim_status",
    "dim_crimetype",
    "dim_time",
    "fact_crime",
)

MART_DIM_STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("fk_area_id", T.LongType(), True),
    ]
)

MART_KEYS = {
    "dim_station": "station_id",
    "dim_status": "status_id",
    "dim_crimetype": "crime_type_id",
    "dim_time": "time_key",
    "fact_crime": "reported_crime_id",
}


# ------------------------------------------------------------------- stage


def stage_stations(pl_station: DataFrame) -> DataFrame:
    return pl_station.select("station_id", "station_name", "fk1_area_id")


def stage_statuses(pl_reported_crime: DataFrame) -> DataFrame:
    return pl_reported_crime.select(F.col("reported_crime_id").alias("crime_id"), "crime_status")


def stage_crime_types(pl_crime_type: DataFrame) -> DataFrame:
    return pl_crime_type.select("crime_type_id", "crime_type_desc")


# ---------------------------------------------------------------- validate

def station_rule():
    """Station id and name both present."""
    return required("station_id", "station_name")


def crime_type_rule():
    """Crime type id and description both present."""
    return required("crime_type_id", "crime_type_desc")



def status_rule(cfg: MartConfig = DEFAULT_MART):
    """Id present and status exactly one of the valid codes (case and spaces count)."""
    return required("crime_id") & allowed("crime_status", cfg.valid_statuses)


def validate_stations(stg: DataFrame) -> DataFrame:
    """Every staged station once, with verdict 'good' or 'bad'."""
    return with_verdict(stg, station_rule())


def validate_statuses(stg: DataFrame, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """Good and bad statuses; an id with a NULL status is neither unless ``keep_unknown``."""
    return with_verdict(stg, status_rule(cfg), keep_unknown=cfg.keep_unknown)


def validate_crime_types(stg: DataFrame) -> DataFrame:
    return with_verdict(stg, crime_type_rule())


# --------------------------------------------------------------- transform


def transform_stations(good: DataFrame) -> DataFrame:
    """Station names title-cased, without trimming."""
    return good.select("station_id", title_case("station_name").alias("station_name"), "fk1_area_id")


def transform_statuses(good: DataFrame) -> DataFrame:
    return good.select("crime_id", F.upper("crime_status").alias("status_desc"))


def transform_crime_types(good: DataFrame) -> DataFrame:
    """Descriptions trimmed; one of only spaces becomes NULL after passing validation."""
    return good.select("crime_type_id", clean("crime_type_desc").alias("crime_type_desc"))


# -------------------------------------------------------------- dimensions


def mart_dim_station(tr_station: DataFrame) -> DataFrame:
    return tr_station.select("station_id", "station_name", F.col("fk1_area_id").alias("fk_area_id"))


def mart_dim_status(tr_status: DataFrame) -> DataFrame:
    """One numbered row per valid status row, in crime id then status order (no de-duplication)."""
    numbered = number_rows(tr_status, ["crime_id", "status_desc"], "status_id")
    return numbered.select("status_id", "status_desc")


def mart_dim_crime_type(tr_crimetype: DataFrame) -> DataFrame:
    return tr_crimetype.select("crime_type_id", "crime_type_desc")


def report_times(pl_reported_crime: DataFrame) -> DataFrame:
    """Distinct non-NULL report times (the time of day counts)."""
    return distinct_values(pl_reported_crime, "date_reported")


def mart_dim_time(pl_reported_crime: DataFrame) -> DataFrame:
    """One row per distinct report time, keyed 1..n in time order, with calendar parts."""
    numbered = number_rows(report_times(pl_reported_crime), ["date_reported"], "time_key")
    return numbered.select(
        "time_key",
        F.col("date_reported").alias("date_value"),
        *date_parts("date_reported", ("year_val", "month_val", "day_val", "quarter_val")),
    )


def dimension_rows(master: Tables) -> Tables:
    """The rows that enter the time, station and crime-type dimensions, before keys and clean-up.

    Each dimension has exactly as many rows, so counts need no numbering.
    """
    return {
        "dim_time": report_times(master["pl_reported_crime"]),
        "dim_station": stage_stations(master["pl_station"]).where(station_rule()),
        "dim_crimetype": stage_crime_types(master["pl_crime_type"]).where(crime_type_rule()),
    }


ROWS_PER_SLICE = 5_000_000


def mart_fact_round_robin(
    crimes: DataFrame,
    dim_time: DataFrame,
    dim_station: DataFrame,
    dim_crimetype: DataFrame,
    cfg: MartConfig = DEFAULT_MART,
) -> DataFrame:
    """One fact row per crime row, keys cycled evenly over the dimensions.

    Row i (1..n, n the number of crime rows) gets id i, time key
    ``(i-1) mod T + 1``, station ``(i-1) mod S + 1``, type ``(i-1) mod C + 101``,
    status OPEN when i is even else CLOSED, and one case.  Only the counts matter,
    so the ids are generated by ``spark.range`` across the cluster.
    """
    spark = crimes.sparkSession
    n = crimes.count()
    t, s, c = dim_time.count(), dim_station.count(), dim_crimetype.count()
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // ROWS_PER_SLICE), 1)
    i = F.col("id")
    return spark.range(1, n + 1, numPartitions=slices).select(
        i.alias("reported_crime_id"),
        cycle(i, t, cfg.time_base).alias("time_key"),
        cycle(i, s, cfg.station_base).alias("fk_station_id"),
        cycle(i, c, cfg.crime_type_base).alias("fk_crime_type_id"),
        F.when(i % 2 == 0, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("fk_status"),
        F.lit(1).cast("long").alias("number_of_cases"),
    )


# ------------------------------------------------------------------- build


def build_mart(master: Tables, cfg: MartConfig = DEFAULT_MART) -> Tables:
    """All 17 mart tables from the master's stations, crimes and crime types."""
    stg_station = stage_stations(master["pl_station"])
    stg_status = stage_statuses(master["pl_reported_crime"])
    stg_crimetype = stage_crime_types(master["pl_crime_type"])
    gd_station, bd_station = split(stg_station, station_rule())
    gd_status, bd_status = split(stg_status, status_rule(cfg), keep_unknown=cfg.keep_unknown)
    gd_crimetype, bd_crimetype = split(stg_crimetype, crime_type_rule())
    tr_station = transform_stations(gd_station)
    tr_status = transform_statuses(gd_status)
    tr_crimetype = transform_crime_types(gd_crimetype)
    dim_station = mart_dim_station(tr_station)
    dim_status = mart_dim_status(tr_status)
    dim_crimetype = mart_dim_crime_type(tr_crimetype)
    dim_time = mart_dim_time(master["pl_reported_crime"])
    fact = mart_fact_round_robin(master["pl_reported_crime"], dim_time, dim_station, dim_crimetype, cfg)
    return {
        "stg_station": stg_station,
        "stg_status": stg_status,
        "stg_crimetype": stg_crimetype,
        "gd_station": gd_station,
        "gd_status": gd_status,
        "gd_crimetype": gd_crimetype,
        "bd_station": bd_station,
        "bd_status": bd_status,
        "bd_crimetype": bd_crimetype,
        "tr_station": tr_station,
        "tr_status": tr_status,
        "tr_crimetype": tr_crimetype,
        "dim_station": dim_station,
        "dim_status": dim_status,
        "dim_crimetype": dim_crimetype,
        "dim_time": dim_time,
        "fact_crime": fact,
    }


def mart_constraint_violations(tables: Tables, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """One row per declared mart constraint with its violation count."""
    out = None
    for t, key in MART_KEYS.items():
        counts = constraint_counts(tables[t], key, limits=cfg.mart_lengths.get(t))
        part = counts.select(F.lit("mart").alias("layout"), F.lit(t).alias("table_name"), "column_name", "kind", "violations")
        out = part if out is None else out.unionByName(part)
    return out


def review_rows(pl_station: DataFrame, pl_reported_crime: DataFrame, pl_crime_type: DataFrame, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """All rows the mart validation rejects, from the three entities, in one table."""
    _, bad_station = split(stage_stations(pl_station), station_rule())
    _, bad_status = split(stage_statuses(pl_reported_crime), status_rule(cfg), keep_unknown=cfg.keep_unknown)
    _, bad_type = split(stage_crime_types(pl_crime_type), crime_type_rule())
    return (
        bad_station.select(F.lit("station").alias("entity"), F.col("station_id").alias("record_id"),
                           F.col("station_name").alias("record_text"))
        .unionByName(bad_status.select(F.lit("status").alias("entity"), F.col("crime_id").alias("record_id"),
                                       F.col("crime_status").alias("record_text")))
        .unionByName(bad_type.select(F.lit("crimetype").alias("entity"), F.col("crime_type_id").alias("record_id"),
                                     F.col("crime_type_desc").alias("record_text")))
    )
