"""The star's case report straight from the master, and its upkeep from what a delivery changes.

A crime's group in the report depends on its chosen row and on two small tables: the region of
each station and the known crime types.  The report time gives the year by itself, so report
times are neither numbered nor joined.

The chosen row of a crime is the least of its rows in a fixed order.  It can therefore be kept as
a log: each delivery appends the least of its own rows for each crime, and the least of a crime's
log rows is the chosen one.  The log is stored by ranges of crime ids, so a delivery reads only the
ranges that its crimes fall into.  Crimes outside the delivery can change group only when
their station or type did; they are looked up by it, and only then.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_MART, MartConfig
from caseflow.operators.keys import first_per_key
from caseflow.operators.matching import lookup_table, stored_lookup
from caseflow.plans.mart import crime_type_rule, stage_crime_types, stage_stations, station_rule
from caseflow.plans.star import FACT_ROW_ORDER

GROUP = ("year", "region", "status_name")
#: Crime ids in one range of the log.
RANGE_IDS = 1_000_000


@dataclass
class ReportLookups:
    """``stations``: region of each good station (``station``, ``region``); ``types``: good crime types (``type``)."""

    stations: DataFrame
    types: DataFrame


def report_lookups(pl_station: DataFrame, pl_area: DataFrame, pl_crime_type: DataFrame) -> ReportLookups:
    """The two small tables that place a crime, one row per id.

    Of several stations with one id the first by name, then by area id (NULL last) counts, as it
    has the lowest key in the star's station dimension.
    """
    first = F.min(F.struct("station_name", F.col("fk1_area_id").isNull().alias("no_area"), "fk1_area_id"))
    stations = stage_stations(pl_station).where(station_rule()).groupBy("station_id").agg(first.alias("first"))
    regions = lookup_table(pl_area, "area_id", "area_name")
    placed = stations.join(regions, F.col("first.fk1_area_id") == F.col("_match"), "left")
    types = stage_crime_types(pl_crime_type).where(crime_type_rule()).select(F.col("crime_type_id").alias("type")).distinct()
    return ReportLookups(placed.select(F.col("station_id").alias("station"), F.col("_value").alias("region")), types)


def chosen_rows(pl_reported_crime: DataFrame) -> DataFrame:
    """One row per crime id: the one that the star's fact takes."""
    keyed = pl_reported_crime.where(F.col("reported_crime_id").isNotNull())
    return first_per_key(keyed, ["reported_crime_id"], FACT_ROW_ORDER, FACT_ROW_ORDER)


def grouped_crimes(chosen: DataFrame, lookups: ReportLookups, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """The chosen rows that enter the fact, with ``group``, their year, region and status."""
    valid = F.col("date_reported").isNotNull() & F.col("crime_status").isin(*cfg.valid_statuses)
    rows = chosen.where(valid).join(stored_lookup(lookups.types), F.col("fk1_crime_type_id") == F.col("type"))
    rows = rows.join(stored_lookup(lookups.stations), F.col("fk2_station_id") == F.col("station"))
    year = F.year("date_reported").cast("long").alias("year")
    return rows.select("reported_crime_id", F.struct(year, "region", F.col("crime_status").alias("status_name")).alias("group"))


def case_report(crimes: DataFrame) -> DataFrame:
    """Total cases by year, region and status; a NULL region forms its own group."""
    return crimes.groupBy("group").agg(F.count(F.lit(1)).alias("cases")).select("group.*", "cases")


def id_range(crime_id: str = "reported_crime_id") -> Column:
    return F.expr(f"{crime_id} div {RANGE_IDS}").alias("id_range")


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of the rows that one of two lookup tables has and the other has not."""
    key = before.columns[0]
    return before.exceptAll(after).select(key).union(after.exceptAll(before).select(key)).distinct()


def touched_crimes(log: DataFrame, delivered: DataFrame, before: ReportLookups, after: ReportLookups) -> DataFrame:
    """Logged rows of every crime whose group the delivery can change.

    ``log`` is partitioned by ``id_range``.  Only the ranges of the delivered crimes are read, unless
    stations or types changed.
    """
    ranges = [r[0] for r in delivered.select(id_range()).distinct().collect()]  # one row for a million ids
    near = log.where(F.col("id_range").isin(ranges)) if ranges else log.limit(0)
    ids = delivered.select("reported_crime_id")
    for old, new, column in ((before.stations, after.stations, "fk2_station_id"), (before.types, after.types, "fk1_crime_type_id")):
        moved = stored_lookup(_changed(old, new).toDF("_moved"))
        if not moved.isEmpty():
            ids = ids.union(log.join(moved, F.col(column) == F.col("_moved"), "left_semi").select("reported_crime_id"))
            near = log
    return near.join(ids.distinct(), "reported_crime_id", "left_semi").drop("id_range")


def group_changes(known: DataFrame, delivered: DataFrame, before: ReportLookups, after: ReportLookups, cfg: MartConfig = DEFAULT_MART) -> DataFrame:
    """Facts added to and removed from each group (``group``, ``added``, ``removed``).

    ``known`` holds the logged rows of all crimes that can change group, ``delivered`` the chosen rows
    of the delivery.  A crime has one fact at most, so its old and its new group are paired by id.
    """
    old = grouped_crimes(chosen_rows(known), before, cfg).withColumnRenamed("group", "old")
    new = grouped_crimes(chosen_rows(known.unionByName(delivered)), after, cfg).withColumnRenamed("group", "new")
    moved = old.join(new, "reported_crime_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.inline(F.array(
        F.struct(F.col("new").alias("group"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("old").alias("group"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
    ))
    return moved.select(sides).where("group is not null").groupBy("group").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))


def updated_report(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Every group before or after the delivery with its new total and what was added and removed."""
    held = report.where("cases > 0").select(F.struct(*GROUP).alias("_held"), F.col("cases").alias("_cases"))
    joined = held.join(changes, F.col("_held").eqNullSafe(F.col("group")), "full")
    added, removed = (F.coalesce(c, F.lit(0)).cast("long") for c in ("added", "removed"))
    cases = F.coalesce("_cases", F.lit(0)) + added - removed
    group = F.coalesce("group", "_held").alias("group")
    return joined.select(group, cases.alias("cases"), added.alias("added"), removed.alias("removed")).select("group.*", "cases", "added", "removed")
