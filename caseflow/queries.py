"""Ready-to-run jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet table per name (``<root>/src_region.parquet`` ...).
Every job reads the tables it needs against their declared schemas and returns a
DataFrame; jobs that publish tables write below the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_INTEGRATION, DEFAULT_MART, IntegrationConfig
from caseflow.functions.text import tidy
from caseflow.operators.keys import row_counts
from caseflow.operators.parallel import run_all
from caseflow.operators.quality import key_violations, length_violations, null_violations, orphans, split
from caseflow.plans import bursts as B
from caseflow.plans import case_report as P
from caseflow.plans import changes as H
from caseflow.plans import discovery as D
from caseflow.plans import integration as I
from caseflow.plans import linking as N
from caseflow.plans import mart as M
from caseflow.plans import reports as R
from caseflow.plans import resolution as E
from caseflow.plans import star as S
from caseflow.plans import trends as T
from caseflow.plans import versions as V
from caseflow.sources.schemas import MASTER_TABLES, SCHEMAS
from caseflow.sources.tables import Tables, conform, load_master, load_source, master_files, read_table, snapshot
from caseflow.sources.tables import append_rows as append_to
from caseflow.sources.workspace import new_run_dir, standing_dir
from caseflow.streaming import crimes as C


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- integration steps


def integrate_areas(spark: SparkSession, root: str) -> DataFrame:
    return I.integrate_areas(*_t(spark, root, "src_region", "pl_area"))


def _crime_types(spark: SparkSession, root: str, cfg: IntegrationConfig) -> DataFrame:
    return I.integrate_crime_types(*_t(spark, root, "src_offence", "pl_crime_type"), cfg=cfg)


def integrate_crime_types(spark: SparkSession, root: str) -> DataFrame:
    return _crime_types(spark, root, DEFAULT_INTEGRATION)


def integrate_crime_types_continue_keys(spark: SparkSession, root: str) -> DataFrame:
    return _crime_types(spark, root, replace(DEFAULT_INTEGRATION, continue_keys=True))


def integrate_crime_types_dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    return _crime_types(spark, root, replace(DEFAULT_INTEGRATION, dedupe_batch=True))


def integrate_stations(spark: SparkSession, root: str) -> DataFrame:
    return I.integrate_stations(*_t(spark, root, "src_location", "pl_station"))


def integrate_officers(spark: SparkSession, root: str) -> DataFrame:
    return I.integrate_officers(*_t(spark, root, "src_officer", "pl_police_employee"))


def integrate_officers_single_space(spark: SparkSession, root: str) -> DataFrame:
    cfg = replace(DEFAULT_INTEGRATION, single_space=True)
    return I.integrate_officers(*_t(spark, root, "src_officer", "pl_police_employee"), cfg=cfg)


def integrate_witnesses(spark: SparkSession, root: str) -> DataFrame:
    return I.integrate_witnesses(*_t(spark, root, "src_crime_reporter", "pl_witness"))


def integrate_witnesses_null_safe(spark: SparkSession, root: str) -> DataFrame:
    cfg = replace(DEFAULT_INTEGRATION, null_safe=True)
    return I.integrate_witnesses(*_t(spark, root, "src_crime_reporter", "pl_witness"), cfg=cfg)


def _deltas(spark: SparkSession, root: str, cfg: IntegrationConfig = DEFAULT_INTEGRATION):
    deltas, merged = I.step_deltas(load_source(spark, root), load_master(spark, root), cfg)
    return deltas, merged


def _crimes(spark: SparkSession, root: str, cfg: IntegrationConfig) -> DataFrame:
    src = load_source(spark, root, ("src_crime_register", "src_location", "src_offence"))
    master = load_master(spark, root, ("pl_crime_type", "pl_station", "pl_reported_crime"))
    types = I.merge_new(master["pl_crime_type"], I.integrate_crime_types(src["src_offence"], master["pl_crime_type"], cfg))
    stations = I.merge_new(master["pl_station"], I.integrate_stations(src["src_location"], master["pl_station"], cfg))
    return I.integrate_crimes(
        src["src_crime_register"], src["src_location"], src["src_offence"], types, stations, master["pl_reported_crime"], cfg
    )


def integrate_crimes(spark: SparkSession, root: str) -> DataFrame:
    return _crimes(spark, root, DEFAULT_INTEGRATION)


def integrate_crimes_by_id(spark: SparkSession, root: str) -> DataFrame:
    return _crimes(spark, root, replace(DEFAULT_INTEGRATION, crime_match="id"))


def integrate_crimes_one_per_crime(spark: SparkSession, root: str) -> DataFrame:
    return _crimes(spark, root, replace(DEFAULT_INTEGRATION, one_per_crime=True))


def merged_reported_crime(spark: SparkSession, root: str) -> DataFrame:
    """The master crime table after the merge, written to a new location and read back."""
    master = read_table(spark, root, "pl_reported_crime")
    merged = I.merge_new(master, _crimes(spark, root, DEFAULT_INTEGRATION))
    path = f"{new_run_dir(spark, 'merged_reported_crime')}/pl_reported_crime.parquet"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def integrate_statements(spark: SparkSession, root: str) -> DataFrame:
    deltas, _ = _deltas(spark, root)
    return deltas["pl_statement"]


def integrate_work_allocations(spark: SparkSession, root: str) -> DataFrame:
    deltas, _ = _deltas(spark, root)
    return deltas["pl_work_allocation"]


def integration_skipped_crimes(spark: SparkSession, root: str) -> DataFrame:
    register, location, crimes = _t(spark, root, "src_crime_register", "src_location", "pl_reported_crime")
    return R.skipped_crimes(register, location, crimes)


def _integrated(spark: SparkSession, root: str, job: str):
    out = new_run_dir(spark, job)
    merged, report = I.integrate(spark, load_source(spark, root), load_master(spark, root), f"{out}/master")
    return out, merged, report


def integration_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Rows a second run adds when it starts from the first run's master tables."""
    out, merged, _ = _integrated(spark, root, "integration_rerun")
    _, report = I.integrate(spark, load_source(spark, root), merged, f"{out}/second")
    return report.select("table_name", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"))


# ------------------------------------------------------------------------- mart


def _master(spark: SparkSession, root: str, *names: str) -> Tables:
    return load_master(spark, root, names)


def _with_review(spark: SparkSession, verdicts: DataFrame, job: str, entity: str) -> DataFrame:
    """Store the verdicts once, write the bad rows as a review table, return the verdicts."""
    run = new_run_dir(spark, job)
    stored = snapshot(verdicts, f"{run}/verdicts.parquet")
    stored.where(F.col("verdict") == "bad").drop("verdict").write.parquet(f"{run}/review/bd_{entity}.parquet")
    return stored


def validate_stations(spark: SparkSession, root: str) -> DataFrame:
    verdicts = M.validate_stations(M.stage_stations(read_table(spark, root, "pl_station")))
    return _with_review(spark, verdicts, "validate_stations", "station")


def validate_statuses(spark: SparkSession, root: str) -> DataFrame:
    verdicts = M.validate_statuses(M.stage_statuses(read_table(spark, root, "pl_reported_crime")))
    return _with_review(spark, verdicts, "validate_statuses", "status")


def validate_statuses_keep_unknown(spark: SparkSession, root: str) -> DataFrame:
    cfg = replace(DEFAULT_MART, keep_unknown=True)
    return M.validate_statuses(M.stage_statuses(read_table(spark, root, "pl_reported_crime")), cfg)


def validate_crime_types(spark: SparkSession, root: str) -> DataFrame:
    verdicts = M.validate_crime_types(M.stage_crime_types(read_table(spark, root, "pl_crime_type")))
    return _with_review(spark, verdicts, "validate_crime_types", "crimetype")


def mart_dim_station(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_stations(read_table(spark, root, "pl_station")), M.station_rule())
    return M.mart_dim_station(M.transform_stations(good))


def mart_dim_status(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_statuses(read_table(spark, root, "pl_reported_crime")), M.status_rule())
    return M.mart_dim_status(M.transform_statuses(good))


def mart_dim_crime_type(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_crime_types(read_table(spark, root, "pl_crime_type")), M.crime_type_rule())
    return M.mart_dim_crime_type(M.transform_crime_types(good))


def mart_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return M.mart_dim_time(read_table(spark, root, "pl_reported_crime"))


def mart_fact_round_robin(spark: SparkSession, root: str) -> DataFrame:
    master = _master(spark, root, "pl_station", "pl_reported_crime", "pl_crime_type")
    return M.mart_fact_round_robin(master["pl_reported_crime"], **M.dimension_rows(master))


def mart_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected mart rows, written as a review table of their own and read back."""
    pl_station, pl_crime, pl_type = _t(spark, root, "pl_station", "pl_reported_crime", "pl_crime_type")
    path = f"{new_run_dir(spark, 'mart_review_rows')}/review_rows.parquet"
    return snapshot(M.review_rows(pl_station, pl_crime, pl_type), path)


# ------------------------------------------------------------------------- star


def _star_master(spark: SparkSession, root: str) -> Tables:
    return _master(spark, root, "pl_reported_crime", "pl_station", "pl_area", "pl_crime_type")


def star_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return S.star_dim_time(read_table(spark, root, "pl_reported_crime"))


def star_dim_station(spark: SparkSession, root: str) -> DataFrame:
    return S.star_dim_station(*_t(spark, root, "pl_station", "pl_area"))


def star_dim_status(spark: SparkSession, root: str) -> DataFrame:
    return S.star_dim_status(read_table(spark, root, "pl_reported_crime"))


def star_dim_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return S.star_dim_crime_type(S.star_crime_types(read_table(spark, root, "pl_crime_type")))


def star_fact_crime(spark: SparkSession, root: str) -> DataFrame:
    """The star's crime fact; crimes with an unresolved key are written for review."""
    run = new_run_dir(spark, "star_fact_crime")
    fact, rejects = S.split_fact(snapshot(S.build_star(_star_master(spark, root)).resolved, f"{run}/resolved.parquet"))
    snapshot(rejects, f"{run}/review/fact_rejects.parquet")
    return fact


def star_fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    return S.build_star(_star_master(spark, root)).rejects


def star_case_report(spark: SparkSession, root: str) -> DataFrame:
    master = _star_master(spark, root)
    return P.case_report(P.grouped_crimes(P.chosen_rows(master["pl_reported_crime"]), _report_lookups(master)))


def _report_lookups(master: Tables) -> P.ReportLookups:
    return P.report_lookups(master["pl_station"], master["pl_area"], master["pl_crime_type"])


def case_rollup_by_time(spark: SparkSession, root: str) -> DataFrame:
    return S.case_rollup_by_time(S.build_star(_star_master(spark, root)).tables)


# ---------------------------------------------------------------------- reports


def source_intake(spark: SparkSession, root: str) -> DataFrame:
    return R.source_intake(load_source(spark, root))


def master_key_violations(spark: SparkSession, root: str) -> DataFrame:
    out, _, _ = _integrated(spark, root, "master_key_violations")
    return spark.read.parquet(f"{out}/master/review/master_key_violations.parquet")


def master_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    out, _, _ = _integrated(spark, root, "master_orphan_keys")
    return spark.read.parquet(f"{out}/master/review/master_orphan_keys.parquet")


def shared_station_names(spark: SparkSession, root: str) -> DataFrame:
    return R.shared_station_names(read_table(spark, root, "pl_station"))


def region_area_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return R.region_area_conflicts(*_t(spark, root, "src_region", "pl_area"))


def offset_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return R.offset_id_collisions(*_t(spark, root, "src_officer", "src_crime_reporter", "pl_police_employee", "pl_witness"))


def officer_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return R.officer_duplicate_names(read_table(spark, root, "src_officer"))


def crime_type_lookup(spark: SparkSession, root: str) -> DataFrame:
    return R.crime_type_lookup(*_t(spark, root, "src_offence", "pl_crime_type"))


def station_lookup(spark: SparkSession, root: str) -> DataFrame:
    return R.station_lookup(*_t(spark, root, "src_location", "pl_station"))


def title_case_places(spark: SparkSession, root: str) -> DataFrame:
    return R.title_case_places(read_table(spark, root, "src_location"))


def number_crimes(spark: SparkSession, root: str) -> DataFrame:
    return R.number_crimes(read_table(spark, root, "src_crime_register"))


def first_offence_per_crime(spark: SparkSession, root: str) -> DataFrame:
    return R.first_offence_per_crime(read_table(spark, root, "src_offence"))


def offence_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return R.offence_type_variants(read_table(spark, root, "src_offence"))


def approx_distinct_reporters_by_location(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_reporters_by_location(read_table(spark, root, "src_crime_register"))


def days_to_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.days_to_close_quantiles(read_table(spark, root, "pl_reported_crime"))


def extend_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return R.extend_dim_time(read_table(spark, root, "pl_reported_crime"), integrate_crimes(spark, root))


# -------------------------------------------------------------------- streaming


def reporter_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return E.reporter_entity_resolution(read_table(spark, root, "src_crime_reporter"))


# ------------------------------------------------------------ pipeline stages


def stage_stations(spark: SparkSession, root: str) -> DataFrame:
    return M.stage_stations(read_table(spark, root, "pl_station"))


def stage_statuses(spark: SparkSession, root: str) -> DataFrame:
    return M.stage_statuses(read_table(spark, root, "pl_reported_crime"))


def stage_crime_types(spark: SparkSession, root: str) -> DataFrame:
    return M.stage_crime_types(read_table(spark, root, "pl_crime_type"))


def transform_stations(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_stations(read_table(spark, root, "pl_station")), M.station_rule())
    return M.transform_stations(good)


def transform_statuses(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_statuses(read_table(spark, root, "pl_reported_crime")), M.status_rule())
    return M.transform_statuses(good)


def transform_crime_types(spark: SparkSession, root: str) -> DataFrame:
    good, _ = split(M.stage_crime_types(read_table(spark, root, "pl_crime_type")), M.crime_type_rule())
    return M.transform_crime_types(good)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Star key values that are NULL or shared, per table, on the star as built."""
    star = S.build_star(_star_master(spark, root)).tables
    parts = [
        key_violations(star[t], [k]).select(F.lit(t).alias("table_name"), F.col(k).alias("key_value"), "row_count")
        for t, k in S.STAR_KEYS.items()
    ]
    return _union(parts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the star fact's mandatory columns."""
    star = S.build_star(_star_master(spark, root)).tables
    return null_violations(star["fact_crime"], ["crime_id", *S.STAR_FOREIGN_KEYS])


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    """Star texts longer than their declared length, with the table and column."""
    star = S.build_star(_star_master(spark, root)).tables
    parts = [
        length_violations(star[t], limits).select(F.lit(t).alias("table_name"), "column_name", "value")
        for t, limits in DEFAULT_MART.star_lengths.items()
    ]
    return _union(parts)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each mart dimension, computed in one job."""
    return row_counts(M.dimension_rows(_master(spark, root, "pl_station", "pl_reported_crime", "pl_crime_type")))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The crime register read against its declared schema (empty text as NULL)."""
    return read_table(spark, root, "src_crime_register")


def snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged statuses stored as a table of their own and read back."""
    staged = M.stage_statuses(read_table(spark, root, "pl_reported_crime"))
    return snapshot(staged, f"{new_run_dir(spark, 'snapshot_table')}/stg_status.parquet")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """The master crime table copied to a new location, then the crime step's rows appended."""
    path = f"{new_run_dir(spark, 'append_rows')}/pl_reported_crime.parquet"
    columns = read_table(spark, root, "pl_reported_crime").columns
    append_to(read_table(spark, root, "pl_reported_crime"), path, columns)
    append_to(_crimes(spark, root, DEFAULT_INTEGRATION), path, columns)
    return spark.read.parquet(path)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The mart station dimension fitted to its declared layout (names, order, types)."""
    return conform(mart_dim_station(spark, root), M.MART_DIM_STATION_SCHEMA)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_crime_entries(spark: SparkSession, root: str) -> DataFrame:
    return R.late_crime_entries(read_table(spark, root, "src_crime_register"))


def officer_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return R.officer_entity_resolution(read_table(spark, root, "src_officer"))


# ------------------------------------------------- before and after integration


def crime_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each source crime with the stages it reached on its way into the star.

    The star's crimes are stored first, so that no task holds their joins and the counts of all stages at once.
    """
    out, merged, _ = _integrated(spark, root, "crime_trace")
    register = read_table(spark, root, "src_crime_register")
    fact = snapshot(S.build_star(merged).tables["fact_crime"].select("crime_id"), f"{out}/star_crimes.parquet")
    return H.crime_trace(register, load_master(spark, root), merged, fact)


def case_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """The case report's groups before and after integration, with new and moved crimes."""
    _, merged, _ = _integrated(spark, root, "case_report_changes")
    return H.case_report_changes(S.build_star(_star_master(spark, root)).tables, S.build_star(merged).tables)


def merged_crime_updates(spark: SparkSession, root: str) -> DataFrame:
    """Master crimes that the source has since changed; the updated master table is written beside them."""
    run = new_run_dir(spark, "merged_crime_updates")
    updates, updated = H.crime_updates(*_t(spark, root, "src_crime_register", "pl_reported_crime"))
    snapshot(updated, f"{run}/pl_reported_crime.parquet")
    return snapshot(updates, f"{run}/updates.parquet")


def master_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose rows differ between the given master and the updated and integrated one.

    Writes the added and removed rows of each table.
    """
    run = new_run_dir(spark, "master_version_changes")
    source, old = load_source(spark, root), load_master(spark, root, with_links=True)
    deltas, _ = I.stored_deltas(spark, source, old, f"{run}/new_rows")
    _, updated = H.crime_updates(source["src_crime_register"], old["pl_reported_crime"])
    new = {t: I.merge_new(updated if t == "pl_reported_crime" else old[t], deltas[t]) for t in old}
    rows = run_all({t: (lambda t=t: snapshot(V.changed_rows(old[t], new[t]), f"{run}/changes/{t}.parquet")) for t in old})
    return reduce(DataFrame.unionByName, [V.changed_keys(t, changed) for t, changed in rows.items()])


def recovered_crime_links(spark: SparkSession, root: str) -> DataFrame:
    """Officer and witness links that integration drops because the master knows the person under another id."""
    _, merged, _ = _integrated(spark, root, "recovered_crime_links")
    return H.recovered_crime_links(load_source(spark, root), load_master(spark, root), merged)


def station_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The star's station dimension refreshed after integration, with kept keys and new versions."""
    regions, locations, areas, stations = _t(spark, root, "src_region", "src_location", "pl_area", "pl_station")
    new_areas = I.merge_new(areas, I.integrate_areas(regions, areas))
    new_stations = I.merge_new(stations, I.integrate_stations(locations, stations))
    return H.station_history(S.star_dim_station(stations, areas), S.star_dim_station(new_stations, new_areas))


def officer_caseload_peaks(spark: SparkSession, root: str) -> DataFrame:
    return T.officer_caseload_peaks(integrate_work_allocations(spark, root))


def crime_bursts(spark: SparkSession, root: str) -> DataFrame:
    return B.crime_bursts(read_table(spark, root, "src_crime_register"))


def case_linking_officers(spark: SparkSession, root: str) -> DataFrame:
    master = load_master(spark, root, ("pl_statement", "pl_work_allocation"), with_links=True)
    return N.case_linking_officers(master["pl_statement"], master["pl_work_allocation"])


def region_month_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.region_month_trend(S.build_star(_star_master(spark, root)).tables)


# ------------------------------------------------------------- paper statements


def key_and_reference_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Keys and references that the source and master tables obey in fact."""
    return D.keys_and_references({name: read_table(spark, root, name) for name in SCHEMAS})
