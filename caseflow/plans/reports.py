"""Review, profiling and lookup reports over the source and master tables.

These jobs explain what the integration and the mart do with the data: rows they
skip, keys that collide, names that the lookups resolve in a surprising way, and
summary statistics.  All are aggregations with map-side combining, so a key held
by a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_INTEGRATION, IntegrationConfig
from caseflow.functions.codes import date_parts, offset_key
from caseflow.functions.text import full_name, match_key, tidy, title_case
from caseflow.operators.keys import assign_keys, distinct_values, number_rows
from caseflow.operators.matching import lookup_table
from caseflow.operators.parallel import run_all
from caseflow.operators.quality import key_violations, orphans
from caseflow.plans.mart import mart_dim_time
from caseflow.sources.tables import Tables
from caseflow.sources.workspace import work_root


def skipped_crimes(src_crime_register: DataFrame, src_location: DataFrame, pl_reported_crime: DataFrame) -> DataFrame:
    """Source crimes the crime step does not insert, with the reason."""
    locations = src_location.select(F.col("location_id").alias("_loc")).where(F.col("_loc").isNotNull()).distinct()
    no_location = src_crime_register.join(locations, F.col("location_id") == locations["_loc"], "left_anti").select(
        "crime_id", "reported_date", F.lit("no_location").alias("reason")
    )
    located = src_crime_register.join(locations, F.col("location_id") == locations["_loc"], "left_semi")
    dates = pl_reported_crime.select(F.col("date_reported").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    present = located.join(dates, F.col("reported_date") == dates["_d"], "left_semi").select(
        "crime_id", "reported_date", F.lit("date_present").alias("reason")
    )
    return no_location.unionByName(present)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, NULL first-column keys, repeated rows and rows sharing a key.

    One full shuffle groups identical rows (two NULLs counting as equal); the
    per-key figures are then aggregated from those groups, which are no more
    numerous than the rows.
    """
    key = df.columns[0]
    same_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = same_rows.groupBy(key).agg(F.sum("n").alias("kn"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.agg(
        F.sum("kn").alias("row_count"),
        F.sum(F.when(F.col(key).isNull(), F.col("kn")).otherwise(0)).alias("null_keys"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("kn") > 1), F.col("kn")).otherwise(0)).alias("shared_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.col("row_count") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("shared_keys"), F.lit(0)).cast("long").alias("shared_keys"),
    )


def source_intake(source: Tables) -> DataFrame:
    """One profile row per source table, read against its declared schema."""
    parts = [profile_table(n, df) for n, df in source.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MASTER_KEYS = {
    "pl_area": "area_id",
    "pl_crime_type": "crime_type_id",
    "pl_station": "station_id",
    "pl_police_employee": "emp_id",
    "pl_witness": "witness_id",
    "pl_reported_crime": "reported_crime_id",
}

# (child table, child column, parent table, parent column)
MASTER_REFERENCES = (
    ("pl_station", "fk1_area_id", "pl_area", "area_id"),
    ("pl_reported_crime", "fk1_crime_type_id", "pl_crime_type", "crime_type_id"),
    ("pl_reported_crime", "fk2_station_id", "pl_station", "station_id"),
    ("pl_statement", "s_reported_crime_id", "pl_reported_crime", "reported_crime_id"),
    ("pl_statement", "d_witness_id", "pl_witness", "witness_id"),
    ("pl_work_allocation", "s_reported_crime_id", "pl_reported_crime", "reported_crime_id"),
    ("pl_work_allocation", "d_emp_id", "pl_police_employee", "emp_id"),
)


def _found(checks: Mapping[str, DataFrame]) -> DataFrame:
    """The rows that all checks find.

    Each check runs as a job of its own.  In a common one they would share the tasks of one, each with as many more keys in memory.
    """
    for df in checks.values():
        work_root(df.sparkSession)  # checkpoints go to the shared work folder
    return reduce(DataFrame.unionByName, run_all({name: df.checkpoint for name, df in checks.items()}).values())


def master_key_violations(master: Tables, keys: Mapping[str, str] = MASTER_KEYS) -> DataFrame:
    """Presumed master keys that are NULL or held by several rows."""
    return _found({
        t: key_violations(master[t], [k]).select(
            F.lit(t).alias("table_name"), F.col(k).alias("key_value"), F.col("row_count").cast("long")
        )
        for t, k in keys.items()
    })


def master_orphan_keys(master: Tables, references=MASTER_REFERENCES) -> DataFrame:
    """Foreign references of the master that point to no parent row."""
    return _found({
        f"{child}.{col}": orphans(master[child], col, master[parent], pk).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "value",
            F.col("row_count").cast("long"),
        )
        for child, col, parent, pk in references
    })


def shared_station_names(pl_station: DataFrame) -> DataFrame:
    """Station names held by two or more station ids, with the id the name lookup picks."""
    pairs = pl_station.where(F.col("station_name").isNotNull() & F.col("station_id").isNotNull()).select(
        "station_name", "station_id"
    ).distinct()
    return (
        pairs.groupBy("station_name")
        .agg(F.count(F.lit(1)).alias("station_count"), F.min("station_id").alias("lowest_id"))
        .where(F.col("station_count") >= 2)
        .select("station_name", F.col("station_count").cast("long"), "lowest_id")
    )


def region_area_conflicts(src_region: DataFrame, pl_area: DataFrame) -> DataFrame:
    """Source regions whose id is an area of another name, which the area step skips."""
    regions = src_region.select("region_id", "region_name").distinct()
    areas = pl_area.select(F.col("area_id").alias("_a"), match_key("area_name").alias("_k"))
    held = regions.join(areas.select("_a"), F.col("region_id") == F.col("_a"), "left_semi")
    same_name = held.join(
        areas, (F.col("region_id") == areas["_a"]) & (match_key("region_name") == areas["_k"]), "left_anti"
    )
    names = lookup_table(pl_area, F.col("area_id"), "area_name", "_id")
    return same_name.join(names, F.col("region_id") == names["_id"], "left").select(
        "region_id", "region_name", F.col("_value").alias("area_name")
    )


def offset_id_collisions(
    src_officer: DataFrame,
    src_crime_reporter: DataFrame,
    pl_police_employee: DataFrame,
    pl_witness: DataFrame,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> DataFrame:
    """Officers and reporters whose offset id belongs to a master row of another name."""
    officers = src_officer.select(
        F.lit("officer").alias("entity"),
        F.col("officer_id").alias("source_id"),
        offset_key("officer_id", cfg.officer_offset).alias("new_id"),
        tidy(full_name("first_name", "middle_name", "last_name")).alias("new_name"),
    )
    reporters = src_crime_reporter.where(F.col("reporter_id").isNotNull()).select(
        F.lit("reporter").alias("entity"),
        F.col("reporter_id").alias("source_id"),
        offset_key("reporter_id", cfg.reporter_offset).alias("new_id"),
        tidy("reporter_name").alias("new_name"),
    )

    def clash(rows: DataFrame, master: DataFrame, id_col: str, name_col: str) -> DataFrame:
        m = master.select(F.col(id_col).alias("_id"), F.col(name_col).alias("master_name"))
        joined = rows.join(m, rows["new_id"] == m["_id"], "inner")
        same = F.coalesce(F.col("new_name") == F.col("master_name"), F.lit(False))
        return joined.where(~same).select("entity", "source_id", "new_name", "master_name")

    return clash(officers, pl_police_employee, "emp_id", "emp_name").unionByName(
        clash(reporters, pl_witness, "witness_id", "witness_name")
    ).distinct()


def officer_duplicate_names(src_officer: DataFrame) -> DataFrame:
    """Pairs of officer ids whose composed names coincide.

    The result has one row per pair by definition, so its size is quadratic in the
    number of ids sharing a name; the join only meets ids of one name.
    """
    named = src_officer.select(
        "officer_id", tidy(full_name("first_name", "middle_name", "last_name")).alias("emp_name")
    ).where(F.col("officer_id").isNotNull() & F.col("emp_name").isNotNull()).distinct()
    other = named.select(F.col("officer_id").alias("other_id"), F.col("emp_name").alias("_n"))
    pairs = named.join(other, (named["emp_name"] == other["_n"]) & (named["officer_id"] < other["other_id"]))
    return pairs.groupBy("officer_id", "other_id").agg(F.min("emp_name").alias("emp_name"))


def crime_type_lookup(src_offence: DataFrame, pl_crime_type: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Each distinct raw offence text (NULL included) with the crime type it resolves to."""
    texts = src_offence.select("offence_type").distinct()
    table = lookup_table(pl_crime_type, match_key("crime_type_desc"), "crime_type_id")
    return texts.join(table, match_key("offence_type") == table["_match"], "left").select(
        "offence_type", F.coalesce("_value", F.lit(cfg.default_crime_type)).cast("long").alias("crime_type_id")
    )


def station_lookup(src_location: DataFrame, pl_station: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Each distinct raw place name (NULL included) with the station its tidied form resolves to."""
    names = src_location.select("city_name").distinct()
    table = lookup_table(pl_station, F.col("station_name"), "station_id")
    return names.join(table, tidy("city_name") == table["_match"], "left").select(
        "city_name", F.coalesce("_value", F.lit(cfg.default_station)).cast("long").alias("station_id")
    )


def title_case_places(src_location: DataFrame) -> DataFrame:
    return src_location.select("location_id", "city_name", title_case("city_name").alias("title"))


def number_crimes(src_crime_register: DataFrame) -> DataFrame:
    """All crime rows numbered 1..n in report order (NULL times last), then crime id."""
    rows = src_crime_register.select("crime_id", "reported_date")
    numbered = number_rows(rows, [F.col("reported_date").asc_nulls_last(), F.col("crime_id").asc_nulls_last()])
    return numbered.select("row_num", "crime_id", "reported_date")


def first_offence_per_crime(src_offence: DataFrame) -> DataFrame:
    """The smallest offence text of each crime by code point, and its number of offence rows."""
    return src_offence.groupBy("crime_id").agg(
        F.min("offence_type").alias("offence_type"), F.count(F.lit(1)).alias("offence_rows")
    )


def offence_type_variants(src_offence: DataFrame) -> DataFrame:
    """Raw spellings and rows per upper-trimmed offence key."""
    keyed = src_offence.where(F.col("offence_type").isNotNull()).select(
        match_key("offence_type").alias("offence_key"), "offence_type"
    )
    return keyed.groupBy("offence_key").agg(
        F.count_distinct("offence_type").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_reporters_by_location(src_crime_register: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact crimes and an HLL sketch estimate of distinct reporters per location.

    The DataSketches HLL sketch keeps a list of hashed coupons while a group is
    small, so small groups are counted practically exactly, and switches to at
    most ``2 ** lg_config_k`` registers for large ones (relative standard error
    about ``1.04 / sqrt(2 ** lg_config_k)``, 0.4 % at the default).  Sketches merge
    map-side, so a location holding a third of the rows is summarised in parallel.
    Spark's ``approx_count_distinct`` has no sparse mode and can be off by one on a
    group of ten, which is why it is not used here.
    """
    return src_crime_register.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("reporter_id", lg_config_k)), F.lit(0))
        .cast("double")
        .alias("reporters_est"),
    )


def days_to_close_quantiles(pl_reported_crime: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close per crime type."""
    days = F.expr("timestampdiff(SECOND, date_reported, date_closed)") / 86400.0
    closed = pl_reported_crime.where(
        (F.col("crime_status") == "CLOSED")
        & F.col("date_reported").isNotNull()
        & F.col("date_closed").isNotNull()
        & (F.col("date_closed") >= F.col("date_reported"))
    ).select("fk1_crime_type_id", days.alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return closed.groupBy("fk1_crime_type_id").agg(F.count(F.lit(1)).alias("closed"), q.alias("_q")).select(
        "fk1_crime_type_id", "closed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def extend_dim_time(pl_reported_crime: DataFrame, new_crimes: DataFrame) -> DataFrame:
    """Keep the existing time keys and give report times new after the merge the next keys."""
    existing = mart_dim_time(pl_reported_crime)
    new_times = distinct_values(new_crimes, "date_reported")
    fresh = new_times.join(existing, new_times["date_reported"] == existing["date_value"], "left_anti")
    numbered = assign_keys(fresh, ["date_reported"], "time_key", existing)
    added = numbered.select(
        "time_key",
        F.col("date_reported").alias("date_value"),
        *date_parts("date_reported", ("year_val", "month_val", "day_val", "quarter_val")),
    )
    return existing.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))


def late_crime_entries(src_crime_register: DataFrame, block_size: int = 1000, min_days: int = 30) -> DataFrame:
    """Crimes entered late: reported well before the crimes with nearby ids.

    Crime ids rise with entry order, so crimes in one block of ``block_size``
    consecutive ids were entered at about the same time.  Each block's exact median
    report time is the yardstick (a block holds at most ``block_size`` ids plus
    their repeats, so the median's buffer is bounded whatever the table's size); a
    crime is late when its report time lies more than ``min_days`` days before the
    median of its block.
    """
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', reported_date)")
    rows = src_crime_register.where(F.col("crime_id").isNotNull() & F.col("reported_date").isNotNull()).select(
        "crime_id", "reported_date", F.floor(F.col("crime_id") / block_size).alias("block"), seconds.alias("_s")
    )
    medians = rows.groupBy("block").agg(F.median("_s").alias("_median"))
    days_before = (F.col("_median") - F.col("_s")) / 86400.0
    return (
        rows.join(medians, "block")
        .where(days_before > min_days)
        .select(
            "crime_id",
            "reported_date",
            F.expr("timestampadd(SECOND, CAST(floor(_median) AS BIGINT), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias(
                "block_median_date"
            ),
            days_before.alias("days_before"),
        )
    )


def officer_entity_resolution(src_officer: DataFrame) -> DataFrame:
    """One row per officer id with the smallest id of the same composed name.

    Officers listed again under a new id carry the same composed (tidied) name, so
    ids with one name form one person; an officer without a name stands alone.
    Linear in the officers, unlike the list of duplicate pairs: the per-name
    minimum and count are combined map-side, and a name shared by many ids never
    produces pairs.
    """
    named = src_officer.where(F.col("officer_id").isNotNull()).select(
        "officer_id", tidy(full_name("first_name", "middle_name", "last_name")).alias("emp_name")
    )
    groups = (
        named.where(F.col("emp_name").isNotNull())
        .groupBy("emp_name")
        .agg(F.min("officer_id").alias("_person"), F.count_distinct("officer_id").alias("_size"))
    )
    joined = named.join(groups, "emp_name", "left")
    return joined.select(
        "officer_id",
        F.coalesce("_person", "officer_id").alias("person_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
    ).distinct()
