"""The star schema: four keyed dimensions and a crime fact with resolved foreign keys.

Dimension keys are gap-free and follow a stated order, so a rebuild on the same
input gives the same keys.  The fact takes one row per master crime id and
resolves its four keys with left joins against one-row-per-value key maps; crimes
with an unresolved key are returned as rejects instead of entering the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_MART, MartConfig
from caseflow.functions.codes import date_parts
from caseflow.functions.text import clean, title_case
from caseflow.operators.keys import first_per_key, number_rows
from caseflow.operators.matching import lookup_table, stored_lookup
from caseflow.operators.parallel import run_all
from caseflow.operators.quality import constraint_counts
from caseflow.plans.mart import (
    crime_type_rule,
    station_rule,
    report_times,
    stage_crime_types,
    stage_stations,
    stage_statuses,
    status_rule,
)
from caseflow.sources.tables import Tables

STAR_TABLES = ("dim_time", "dim_station", "dim_status", "dim_crimetype", "fact_crime")

STAR_KEYS = {
    "dim_time": "time_key",
    "dim_station": "station_key",
    "dim_status": "status_key",
    "dim_crimetype": "crime_type_key",
    "fact_crime": "crime_id",
}

# Fact column -> (dimension, dimension key)
STAR_FOREIGN_KEYS = {
    "station_key": ("dim_station", "station_key"),
    "time_key": ("dim_time", "time_key"),
    "status_key": ("dim_status", "status_key"),
    "crime_type_key": ("dim_crimetype", "crime_type_key"),
}

# Order in which one row is chosen per crime id (ascending, NULLs last).
FACT_ROW_ORDER = ["fk1_crime_type_id", "date_reported", "crime_status", "fk2_station_id"]


def star_dim_time(pl_reported_crime: DataFrame) -> DataFrame:
    numbered = number_rows(report_times(pl_reported_crime), ["date_reported"], "time_key")
    return numbered.select(
        "time_key",
        F.col("date_reported").alias("full_date"),
        *date_parts("date_reported", ("year", "month", "day", "quarter")),
    )


def star_dim_station(pl_station: DataFrame, pl_area: DataFrame) -> DataFrame:
    """Good stations keyed in (id, name) order, then by area id; region is the lowest area name of the area id."""
    good = stage_stations(pl_station).where(station_rule())
    regions = lookup_table(pl_area, F.col("area_id"), "area_name", "_area")
    with_region = good.join(regions, good["fk1_area_id"] == regions["_area"], "left")
    numbered = number_rows(with_region, ["station_id", "station_name", F.col("fk1_area_id").asc_nulls_last()], "station_key")
    return numbered.select(
        "station_key", "station_id", title_case("station_name").alias("station_name"), F.col("_value").alias("region")
    )


def star_dim_status(pl_reported_crime: DataFrame, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """One row per distinct valid status, keyed in name order."""
    names = stage_statuses(pl_reported_crime).where(status_rule(cfg)).select(F.col("crime_status").alias("status_name")).distinct()
    return number_rows(names, ["status_name"], "status_key").select("status_key", "status_name")


def star_crime_types(pl_crime_type: DataFrame) -> DataFrame:
    """Good crime types keyed in (id, description) order, with the id kept for the fact load."""
    good = stage_crime_types(pl_crime_type).where(crime_type_rule())
    return number_rows(good, ["crime_type_id", "crime_type_desc"], "crime_type_key").select(
        "crime_type_key", "crime_type_id", clean("crime_type_desc").alias("crime_type_name")
    )


def star_dim_crime_type(keyed_types: DataFrame) -> DataFrame:
    return keyed_types.select("crime_type_key", "crime_type_name")


@dataclass
class Star:
    tables: Tables
    rejects: DataFrame
    resolved: DataFrame  # one row per crime id with its four keys, NULL when unresolved


def resolve_fact(
    pl_reported_crime: DataFrame,
    dim_time: DataFrame,
    dim_station: DataFrame,
    dim_status: DataFrame,
    keyed_types: DataFrame,
) -> DataFrame:
    """One chosen row per crime id with its four dimension keys (NULL when unresolved).

    The status map has at most one row per valid status, so it is always broadcast; types and
    stations are while their measured size allows.  Only the report times, of which
    there are nearly as many as crimes, need a shuffle of the fact.
    """
    chosen = first_per_key(
        pl_reported_crime.where(F.col("reported_crime_id").isNotNull()),
        ["reported_crime_id"],
        FACT_ROW_ORDER,
        FACT_ROW_ORDER,
    )
    small = run_all(
        {
            "station_key": lambda: stored_lookup(lookup_table(dim_station, "station_id", "station_key")),
            "crime_type_key": lambda: stored_lookup(lookup_table(keyed_types, "crime_type_id", "crime_type_key")),
        }
    )
    maps = [
        ("crime_status", "status_key", F.broadcast(lookup_table(dim_status, "status_name", "status_key"))),
        ("fk1_crime_type_id", "crime_type_key", small["crime_type_key"]),
        ("fk2_station_id", "station_key", small["station_key"]),
        ("date_reported", "time_key", lookup_table(dim_time, "full_date", "time_key")),
    ]
    out = chosen
    for value, key, table in maps:
        out = out.join(table, F.col(value) == F.col("_match"), "left").withColumnRenamed("_value", key).drop("_match")
    return out.select(F.col("reported_crime_id").alias("crime_id"), "station_key", "time_key", "status_key", "crime_type_key")


def split_fact(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts (all four keys resolved, one case each) and rejects with the failed keys flagged."""
    keys = ["station_key", "time_key", "status_key", "crime_type_key"]
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    fact = resolved.where(complete).select(
        "crime_id", *keys, F.lit(1).cast("long").alias("number_of_cases")
    )
    rejects = resolved.where(~complete).select(
        "crime_id",
        F.col("time_key").isNull().alias("no_time"),
        F.col("station_key").isNull().alias("no_station"),
        F.col("status_key").isNull().alias("no_status"),
        F.col("crime_type_key").isNull().alias("no_type"),
    )
    return fact, rejects


def build_star(master: Tables, cfg: MartConfig = DEFAULT_MART, mart_time: DataFrame | None = None) -> Star:
    """The five star tables and the rejected crimes, from the master tables.

    ``mart_time`` may pass the mart's time dimension built from the same crimes,
    whose keys are the same, so the report times are numbered only once.  The
    resolved crimes feed both the fact and the rejects; a caller that needs both
    stores ``Star.resolved`` once and splits it again with ``split_fact``.
    """
    crimes = master["pl_reported_crime"]
    if mart_time is not None:
        dim_time = mart_time.select(
            "time_key", F.col("date_value").alias("full_date"), F.col("year_val").alias("year"),
            F.col("month_val").alias("month"), F.col("day_val").alias("day"), F.col("quarter_val").alias("quarter"),
        )
    else:
        dim_time = star_dim_time(crimes)
    dim_station = star_dim_station(master["pl_station"], master["pl_area"])
    dim_status = star_dim_status(crimes, cfg)
    keyed_types = star_crime_types(master["pl_crime_type"])
    resolved = resolve_fact(crimes, dim_time, dim_station, dim_status, keyed_types)
    fact, rejects = split_fact(resolved)
    tables = {
        "dim_time": dim_time,
        "dim_station": dim_station,
        "dim_status": dim_status,
        "dim_crimetype": star_dim_crime_type(keyed_types),
        "fact_crime": fact,
    }
    return Star(tables, rejects, resolved)


def star_constraint_violations(tables: Tables, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """One row per declared star constraint with its violation count."""
    references = {c: (tables[dim], key) for c, (dim, key) in STAR_FOREIGN_KEYS.items()}
    out = None
    for t, key in STAR_KEYS.items():
        own = references if t == "fact_crime" else {}
        counts = constraint_counts(tables[t], key, [key, *own], cfg.star_lengths.get(t), own)
        part = counts.select(F.lit("star").alias("layout"), F.lit(t).alias("table_name"), "column_name", "kind", "violations")
        out = part if out is None else out.unionByName(part)
    return out


def case_report(tables: Tables, by: tuple[str, ...] = ("year", "region", "status_name")) -> DataFrame:
    """Total cases from the fact by dimension attributes (a NULL attribute forms its own group)."""
    fact = tables["fact_crime"]
    joined = (
        fact.join(tables["dim_time"], "time_key")
        .join(tables["dim_station"], "station_key")
        .join(tables["dim_status"], "status_key")
    )
    return joined.groupBy(*by).agg(F.sum("number_of_cases").cast("long").alias("cases"))


def case_rollup_by_time(tables: Tables) -> DataFrame:
    """Cases by year, quarter and month with quarter, year and grand-total subtotals."""
    joined = tables["fact_crime"].join(tables["dim_time"], "time_key")
    level = (
        F.when(F.grouping_id() == 0, "month")
        .when(F.grouping_id() == 1, "quarter")
        .when(F.grouping_id() == 3, "year")
        .otherwise("all")
    )
    return (
        joined.rollup("year", "quarter", "month")
        .agg(F.sum("number_of_cases").cast("long").alias("cases"), level.alias("level"))
        .select("year", "quarter", "month", "level", "cases")
    )
