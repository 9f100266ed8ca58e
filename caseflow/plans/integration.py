"""Insert-only integration of the regional source system into the master system.

Each step returns the rows to insert into one master table.  A step compares the
source with its own target as it stood before the step and sees other master
tables as earlier steps left them.  ``integrate`` runs the eight steps parents
first, writes each table's new rows to a new location and reads them back, so
later steps start from stored rows and an input is never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_INTEGRATION, IntegrationConfig
from caseflow.functions.codes import add_days, band, keep_if, offset_key, recode
from caseflow.functions.text import clean, full_name, full_name_single_space, match_key, tidy, title_case
from caseflow.operators.keys import distinct_values, first_per_key, number_rows, row_counts
from caseflow.operators.matching import lookup_table, merge_new, new_rows, not_in, stored_lookup, with_parent
from caseflow.operators.parallel import run_all
from caseflow.plans.reports import master_key_violations, master_orphan_keys
from caseflow.sources.schemas import MASTER_TABLES, SCHEMAS
from caseflow.sources.tables import Tables, snapshot

CRIME_COLUMNS = SCHEMAS["pl_reported_crime"].fieldNames()


def integrate_areas(src_region: DataFrame, pl_area: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Regions whose id is not yet an area; the name is title-cased but not trimmed."""
    fresh = new_rows(src_region, pl_area, [(F.col("region_id"), F.col("area_id"))])
    return fresh.select(
        F.col("region_id").alias("area_id"), title_case("region_name").alias("area_name")
    )


def new_offence_texts(src_offence: DataFrame, pl_crime_type: DataFrame) -> DataFrame:
    """Distinct raw offence texts whose upper-trimmed form is no master crime type's."""
    master_keys = pl_crime_type.select(match_key("crime_type_desc").alias("k"))
    return new_rows(distinct_values(src_offence, "offence_type"), master_keys, [(match_key("offence_type"), F.col("k"))])


def integrate_crime_types(
    src_offence: DataFrame, pl_crime_type: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> DataFrame:
    """Offence texts that match no master crime type by upper-trimmed text, as new types.

    By default the candidates are the distinct raw texts, so spelling variants get
    separate ids, and ids run from ``crime_type_base + 1`` in code-point order of
    the raw text.  ``dedupe_batch`` merges variants with one key into one type;
    ``continue_keys`` numbers after the largest existing id instead.
    """
    if cfg.dedupe_batch:
        master_keys = pl_crime_type.select(match_key("crime_type_desc").alias("k"))
        keyed = (
            src_offence.where(F.col("offence_type").isNotNull())
            .select(match_key("offence_type").alias("k"), "offence_type")
            .where(F.col("k").isNotNull())
            .groupBy("k")
            .agg(F.min("offence_type").alias("offence_type"))
        )
        fresh = new_rows(keyed, master_keys, [(F.col("k"), F.col("k"))])
        order = [F.col("k")]
    else:
        fresh = new_offence_texts(src_offence, pl_crime_type)
        order = [F.col("offence_type")]
    if cfg.continue_keys:
        start = pl_crime_type.agg(F.coalesce(F.max("crime_type_id"), F.lit(0)).cast("long")).scalar() + 1
    else:
        start = cfg.crime_type_base + 1
    numbered = number_rows(fresh, order, "crime_type_id", start=start)
    return numbered.select("crime_type_id", tidy("offence_type").alias("crime_type_desc"))


def integrate_stations(
    src_location: DataFrame, pl_station: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> DataFrame:
    """One station per distinct (location id + offset, tidied city, region) not in the master.

    The existence test is ``NOT IN`` with three-valued logic: a NULL station id in the
    master blocks every insert, and a NULL location id passes only into an empty master.
    """
    triples = src_location.select(
        offset_key("location_id", cfg.location_offset).alias("station_id"),
        tidy("city_name").alias("station_name"),
        F.col("region_id").alias("fk1_area_id"),
    ).distinct()
    return not_in(triples, F.col("station_id"), pl_station, F.col("station_id"))


def officer_rows(src_officer: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Source officers as employees: offset id, composed and tidied name, banded grade."""
    if cfg.single_space:
        name = title_case(full_name_single_space("first_name", "middle_name", "last_name"))
    else:
        name = tidy(full_name("first_name", "middle_name", "last_name"))
    return src_officer.select(
        offset_key("officer_id", cfg.officer_offset).alias("emp_id"),
        name.alias("emp_name"),
        band("rank", cfg.grade_bands, cfg.default_grade).alias("emp_grade"),
    )


def integrate_officers(
    src_officer: DataFrame, pl_police_employee: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> DataFrame:
    """Officers whose composed name is not already an employee name (exact match)."""
    rows = officer_rows(src_officer, cfg)
    return new_rows(rows, pl_police_employee, [(F.col("emp_name"), F.col("emp_name"))])


def witness_rows(src_crime_reporter: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Reporters with an id as witnesses: offset id, tidied name, trimmed address."""
    return src_crime_reporter.where(F.col("reporter_id").isNotNull()).select(
        offset_key("reporter_id", cfg.reporter_offset).alias("witness_id"),
        tidy("reporter_name").alias("witness_name"),
        clean("address").alias("witness_address"),
        F.lit(cfg.witness_type).cast("long").alias("witness_type_id"),
    )


def integrate_witnesses(
    src_crime_reporter: DataFrame, pl_witness: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> DataFrame:
    """Reporters not yet witnesses by name and address (``null_safe``: NULLs match)."""
    rows = witness_rows(src_crime_reporter, cfg)
    return new_rows(
        rows,
        pl_witness,
        [(F.col("witness_name"), F.col("witness_name")), (F.col("witness_address"), F.col("witness_address"))],
        null_safe=cfg.null_safe,
    )


def crime_type_map(src_offence: DataFrame, crime_types: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Offence rows with the crime type their text resolves to (lowest id, default otherwise).

    The lookup side holds one row per distinct description key.  While it is small
    enough to broadcast, the offence rows are not shuffled for this join.
    """
    table = stored_lookup(lookup_table(crime_types, match_key("crime_type_desc"), "crime_type_id"))
    return src_offence.join(table, match_key(src_offence["offence_type"]) == table["_match"], "left").select(
        "crime_id",
        "offence_type",
        F.coalesce("_value", F.lit(cfg.default_crime_type)).cast("long").alias("fk1_crime_type_id"),
    )


def station_map(src_location: DataFrame, stations: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Location rows with the station their tidied city name resolves to (lowest id, default otherwise)."""
    table = stored_lookup(lookup_table(stations, F.col("station_name"), "station_id"))
    return src_location.join(table, tidy(src_location["city_name"]) == table["_match"], "left").select(
        "location_id",
        "city_name",
        F.coalesce("_value", F.lit(cfg.default_station)).cast("long").alias("fk2_station_id"),
    )


@dataclass
class CrimeLookups:
    """Static inputs of the crime step, resolved once per run.

    ``existing`` holds the master's match keys (report times or crime ids),
    ``locations`` one row per source location row with its station, and
    ``offences`` one row per source offence row with its crime type.
    """

    existing: DataFrame
    locations: DataFrame
    offences: DataFrame

    def map(self, fn) -> "CrimeLookups":
        return CrimeLookups(fn("existing", self.existing), fn("locations", self.locations), fn("offences", self.offences))


def crime_lookups(
    src_location: DataFrame,
    src_offence: DataFrame,
    crime_types: DataFrame,
    stations: DataFrame,
    pl_reported_crime: DataFrame,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> CrimeLookups:
    """Resolve stations per location row and crime types per offence row."""
    key = "reported_crime_id" if cfg.crime_match == "id" else "date_reported"
    existing = pl_reported_crime.select(F.col(key).alias("_existing")).where(F.col("_existing").isNotNull()).distinct()
    locations = station_map(src_location, stations, cfg).select("location_id", "fk2_station_id")
    offences = crime_type_map(src_offence, crime_types, cfg).select(
        F.col("crime_id").alias("_o_crime_id"), "fk1_crime_type_id"
    )
    return CrimeLookups(existing, locations, offences)


def crimes_from(src_crime_register: DataFrame, lookups: CrimeLookups, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """The crime step's rows for a batch (or a stream) of source crimes.

    Each crime is paired with every location row of its location id (none:
    dropped) and every offence row (none: one row with no offence), after the
    existence check against the master.
    """
    probe = (
        offset_key("crime_id", cfg.crime_offset) if cfg.crime_match == "id" else F.col("reported_date")
    )
    fresh = src_crime_register.join(lookups.existing, probe == lookups.existing["_existing"], "left_anti")
    paired = fresh.join(lookups.locations, "location_id", "inner").join(
        lookups.offences, F.col("crime_id") == F.col("_o_crime_id"), "left"
    )
    status = recode(match_key("crime_status"), {"CLOSED": "CLOSED"}, "OPEN")
    out = paired.select(
        offset_key("crime_id", cfg.crime_offset).alias("reported_crime_id"),
        F.col("reported_date").alias("date_reported"),
        status.alias("crime_status"),
        keep_if("closed_date", status == "CLOSED").alias("date_closed"),
        F.coalesce("fk1_crime_type_id", F.lit(cfg.default_crime_type)).cast("long").alias("fk1_crime_type_id"),
        F.col("fk2_station_id"),
    )
    if cfg.one_per_crime:
        out = one_row_per_crime(out)
    return out


def integrate_crimes(
    src_crime_register: DataFrame,
    src_location: DataFrame,
    src_offence: DataFrame,
    crime_types: DataFrame,
    stations: DataFrame,
    pl_reported_crime: DataFrame,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> DataFrame:
    """Source crimes new to the master, re-keyed, with status, type and station.

    ``crime_types`` and ``stations`` are the master tables after the crime-type and
    station steps.  By default a crime is skipped when its report time is already
    in the master (``crime_match="id"`` matches on the re-keyed id instead); a NULL
    report time never matches.  The status is CLOSED when the trimmed, upper-cased
    source status is, else OPEN, and the close time is kept only for CLOSED.
    """
    lookups = crime_lookups(src_location, src_offence, crime_types, stations, pl_reported_crime, cfg)
    return crimes_from(src_crime_register, lookups, cfg)


def one_row_per_crime(crimes: DataFrame) -> DataFrame:
    """Keep one row per crime id (lowest type, then date, station, status, close time; NULLs last).

    Rows with a NULL id are all kept.
    """
    keyed = crimes.where(F.col("reported_crime_id").isNotNull())
    best = first_per_key(
        keyed,
        ["reported_crime_id"],
        ["fk1_crime_type_id", "date_reported", "fk2_station_id", "crime_status"],
        [c for c in CRIME_COLUMNS if c != "reported_crime_id"],
    ).select(*CRIME_COLUMNS)
    return best.unionByName(crimes.where(F.col("reported_crime_id").isNull()))


def integrate_statements(
    src_crime_register: DataFrame,
    crimes: DataFrame,
    witnesses: DataFrame,
    pl_statement: DataFrame,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> DataFrame:
    """Link each integrated crime to its integrated reporter as an initial statement.

    ``crimes`` and ``witnesses`` are the master tables after their steps.
    """
    rows = src_crime_register.where(F.col("reporter_id").isNotNull()).select(
        offset_key("crime_id", cfg.crime_offset).alias("s_reported_crime_id"),
        offset_key("reporter_id", cfg.reporter_offset).alias("d_witness_id"),
    )
    # Crimes come last: they deal out evenly the rows that a frequent witness gathers in one task.
    rows = with_parent(rows, "d_witness_id", witnesses, "witness_id", hot_keys=True)
    rows = with_parent(rows, "s_reported_crime_id", crimes, "reported_crime_id")
    rows = new_rows(
        rows,
        pl_statement,
        [(F.col("s_reported_crime_id"), F.col("s_reported_crime_id")), (F.col("d_witness_id"), F.col("d_witness_id"))],
    )
    return rows.select(
        "s_reported_crime_id",
        "d_witness_id",
        F.lit(cfg.statement_type).alias("statement_type"),
        F.lit(cfg.statement_location).alias("statement_location"),
    )


def integrate_work_allocations(
    src_crime_register: DataFrame,
    crimes: DataFrame,
    employees: DataFrame,
    pl_work_allocation: DataFrame,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> DataFrame:
    """Allocate each integrated crime to its integrated officer as lead investigator.

    Work ends on the source close date whatever the status, else a fixed number of
    days after the report, at the same time of day.
    """
    rows = src_crime_register.where(F.col("police_id").isNotNull()).select(
        offset_key("crime_id", cfg.crime_offset).alias("s_reported_crime_id"),
        offset_key("police_id", cfg.officer_offset).alias("d_emp_id"),
        F.col("reported_date").alias("work_start_date"),
        F.coalesce("closed_date", add_days("reported_date", cfg.open_days)).alias("work_end_date"),
    )
    rows = with_parent(rows, "d_emp_id", employees, "emp_id")
    rows = with_parent(rows, "s_reported_crime_id", crimes, "reported_crime_id")
    rows = new_rows(
        rows,
        pl_work_allocation,
        [(F.col("s_reported_crime_id"), F.col("s_reported_crime_id")), (F.col("d_emp_id"), F.col("d_emp_id"))],
    )
    return rows.select(
        "s_reported_crime_id",
        "d_emp_id",
        F.lit(cfg.work_desc).alias("work_desc"),
        F.col("d_emp_id").alias("lead_police_officer"),
        "work_start_date",
        "work_end_date",
    )


STEP_OF_TABLE = {
    "pl_area": "integrate_areas",
    "pl_crime_type": "integrate_crime_types",
    "pl_station": "integrate_stations",
    "pl_police_employee": "integrate_officers",
    "pl_witness": "integrate_witnesses",
    "pl_reported_crime": "integrate_crimes",
    "pl_statement": "integrate_statements",
    "pl_work_allocation": "integrate_work_allocations",
}


def step_deltas(
    source: Tables, master: Tables, cfg: IntegrationConfig = DEFAULT_INTEGRATION, store=None, tables: Sequence[str] = MASTER_TABLES
) -> tuple[Tables, Tables]:
    """The deltas of ``tables`` and the merged master, each delta computed against the
    master as the earlier steps left it.

    ``store(name, delta)`` may persist a table's new rows and return them read back; by
    default they stay lazy plans.  Steps run in waves, parents first: areas,
    crime types, officers and witnesses; stations, which belong to areas; crimes need the merged crime types and stations;
    statements and work allocations need the merged crimes, witnesses and
    employees.  Steps within a wave are stored concurrently.
    """
    store = store or (lambda name, delta: delta)
    cur = dict(master)
    deltas: Tables = {}
    register = source["src_crime_register"]

    def wave(**steps: Callable[[], DataFrame]) -> None:
        found = run_all({t: (lambda t=t, d=step(): store(t, d)) for t, step in steps.items() if t in tables})
        deltas.update(found)
        cur.update({t: merge_new(cur[t], d) for t, d in found.items()})

    wave(
        pl_area=lambda: integrate_areas(source["src_region"], cur["pl_area"], cfg),
        pl_crime_type=lambda: integrate_crime_types(source["src_offence"], cur["pl_crime_type"], cfg),
        pl_police_employee=lambda: integrate_officers(source["src_officer"], cur["pl_police_employee"], cfg),
        pl_witness=lambda: integrate_witnesses(source["src_crime_reporter"], cur["pl_witness"], cfg),
    )
    wave(pl_station=lambda: integrate_stations(source["src_location"], cur["pl_station"], cfg))
    wave(
        pl_reported_crime=lambda: integrate_crimes(
            register, source["src_location"], source["src_offence"], cur["pl_crime_type"], cur["pl_station"], cur["pl_reported_crime"], cfg
        )
    )
    wave(
        pl_statement=lambda: integrate_statements(register, cur["pl_reported_crime"], cur["pl_witness"], cur["pl_statement"], cfg),
        pl_work_allocation=lambda: integrate_work_allocations(
            register, cur["pl_reported_crime"], cur["pl_police_employee"], cur["pl_work_allocation"], cfg
        ),
    )
    return deltas, cur


def stored_deltas(
    spark: SparkSession, source: Tables, master: Tables, out_root: str, cfg: IntegrationConfig = DEFAULT_INTEGRATION,
    tables: Sequence[str] = MASTER_TABLES,
) -> tuple[Tables, Tables]:
    """``step_deltas`` with each table's new rows written to ``<out_root>/<table>.parquet`` and read back."""

    def store(name: str, delta: DataFrame) -> DataFrame:
        return snapshot(delta, f"{out_root}/{name}.parquet")

    return step_deltas(source, master, cfg, store, tables)


def with_new_rows(files: dict[str, list[str]], out_root: str, tables: Sequence[str] = MASTER_TABLES) -> dict[str, list[str]]:
    """The files of the master after a run that wrote its new rows below ``out_root``."""
    return {**files, **{t: [*files.get(t, []), f"{out_root}/{t}.parquet"] for t in tables}}


def _counts(tables: Tables) -> dict[str, int]:
    """Row counts of the master tables, computed in one job."""
    return {r["table_name"]: r["row_count"] for r in row_counts({t: tables[t] for t in MASTER_TABLES}).collect()}


def integrate(
    spark: SparkSession,
    source: Tables,
    master: Tables,
    out_root: str,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
) -> tuple[Tables, DataFrame]:
    """Run the eight steps parents first and write each table's new rows below ``out_root``.

    The rows are written once to ``<out_root>/<table>.parquet`` and read back before later
    steps use them, so every delta is computed exactly once, and existing rows are not stored
    again: a merged table is the given one and its new rows.  Presumed
    master keys that are NULL or repeated, and references without a parent, are
    written to ``<out_root>/review`` for inspection; they never stop the run.
    Returns the merged tables and a report with each table's row count before and
    after.
    """
    deltas, merged = stored_deltas(spark, source, master, out_root, cfg)
    run_all(
        {
            "keys": lambda: master_key_violations(merged).write.parquet(f"{out_root}/review/master_key_violations.parquet"),
            "orphans": lambda: master_orphan_keys(merged).write.parquet(f"{out_root}/review/master_orphan_keys.parquet"),
        }
    )
    before, added = _counts(master), _counts(deltas)
    report = spark.createDataFrame(
        [(t, before[t], before[t] + added[t]) for t in MASTER_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )
    return merged, report
