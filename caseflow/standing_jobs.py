"""Jobs that continue from what their last complete run left in one fixed place.

Each takes ``(spark, root)`` like the jobs in ``queries``.  Its place below the session's work folder
holds one current version, a list of files for each table.  A step writes its own files to a new
folder and becomes current when it is complete, in all tables at once.  A job that was stopped
therefore goes on after the last complete step, and no step counts twice.

Here a source system delivers its crime register in three growing extracts.  Once the last one is
in, the next call starts anew from the given master.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.keys import row_counts
from caseflow.operators.publish import Files, current_files, make_current, new_version, publish, read_files, read_published
from caseflow.plans import case_report as P
from caseflow.plans import integration as I
from caseflow.plans import mart as M
from caseflow.plans import star as S
from caseflow.sources.schemas import MASTER_TABLES
from caseflow.sources.tables import Tables, load_source, master_files, snapshot
from caseflow.sources.workspace import delete_own_folder, standing_dir

#: Each delivery holds the crimes reported before a date; the last holds all.
DELIVERY_ENDS = ("2021-01-01", "2023-01-01", None)
#: The master tables that the case report needs.
REPORT_TABLES = ("pl_area", "pl_crime_type", "pl_station", "pl_reported_crime")


class Progress:
    """The current files of a standing job, and the deliveries that it has still to take."""

    def __init__(self, spark: SparkSession, root: str, job: str, history: str) -> None:
        self.spark, self.history, self.place = spark, history, standing_dir(spark, job, root)
        self.files: Files = current_files(spark, self.place)
        self.done = len(self.files.get(history, []))  # each delivery adds one file to the history
        if self.done == len(DELIVERY_ENDS):
            self.files, self.done = {}, 0

    def tables(self, names: tuple[str, ...] = MASTER_TABLES) -> Tables:
        return {t: read_files(self.spark, t, self.files.get(t, [])) for t in names}

    def complete(self, version: str, files: Files) -> None:
        make_current(self.spark, self.place, version, files)
        self.files = files

    def deliveries(self, source: Tables) -> Iterator[tuple[int, Tables, str, str]]:
        """Number, source tables, version and folder of each delivery that is not complete."""
        register = source["src_crime_register"]
        for number, end in list(enumerate(DELIVERY_ENDS, start=1))[self.done :]:
            extract = register if end is None else register.where(F.col("reported_date") < F.lit(end).cast("timestamp_ntz"))
            version = new_version()
            yield number, {**source, "src_crime_register": extract}, version, f"{self.place}/versions/{version}"

    def record(self, rows: DataFrame, column: str, number: int, out: str) -> Files:
        """Write a delivery's rows of the history; returns its files with them."""
        path = f"{out}/{self.history}.parquet"
        rows.select(F.lit(number).cast("long").alias(column), "*").write.parquet(path)
        return {self.history: [*self.files.get(self.history, []), path]}


def master_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Integrate growing extracts of the crime register, each run from the master that the last one left."""
    job = Progress(spark, root, "deliveries", "deliveries")
    job.files = job.files or master_files(spark, root)
    for number, source, version, out in job.deliveries(load_source(spark, root)):
        _, report = I.integrate(spark, source, job.tables(), out)
        job.complete(version, I.with_new_rows(job.files, out) | job.record(report, "delivery", number, out))
    return read_published(spark, job.place, job.history)


def _lookups(master: Tables) -> P.ReportLookups:
    return P.report_lookups(master["pl_station"], master["pl_area"], master["pl_crime_type"])


def star_report_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The star's case report after each delivery, updated from the facts that the delivery adds and removes.

    The report of the given master is built once, with a log of each crime's chosen row.
    """
    job = Progress(spark, root, "report_upkeep", "upkeep")
    if not job.files:
        version = new_version()
        out = f"{job.place}/versions/{version}"
        job.files = {t: paths for t, paths in master_files(spark, root).items() if t in REPORT_TABLES}
        master = job.tables(REPORT_TABLES)
        log = snapshot(P.chosen_rows(master["pl_reported_crime"]).select("*", P.id_range()), f"{out}/log.parquet", "id_range")
        snapshot(P.case_report(P.grouped_crimes(log, _lookups(master))), f"{out}/report.parquet")
        job.complete(version, {**job.files, "log": [f"{out}/log.parquet"], "report": [f"{out}/report.parquet"]})
    source = load_source(spark, root, ("src_region", "src_location", "src_crime_register", "src_offence"))
    for number, source, version, out in job.deliveries(source):
        before = job.tables(REPORT_TABLES)
        deltas, after = I.stored_deltas(spark, source, before, out, tables=REPORT_TABLES)
        old, new = _lookups(before), _lookups(after)
        delivered = snapshot(P.chosen_rows(deltas["pl_reported_crime"]).select("*", P.id_range()), f"{out}/log.parquet", "id_range")
        known = P.touched_crimes(read_files(spark, "log", job.files["log"]), delivered, old, new)
        changes = P.group_changes(known, delivered.drop("id_range"), old, new)
        report = snapshot(P.updated_report(read_files(spark, "report", job.files["report"]), changes), f"{out}/report.parquet")
        files = I.with_new_rows(job.files, out, REPORT_TABLES) | job.record(report, "delivery", number, out)
        job.complete(version, {**files, "log": [*job.files["log"], f"{out}/log.parquet"], "report": [f"{out}/report.parquet"]})
    return read_published(spark, job.place, job.history)


def warehouse_nights(spark: SparkSession, root: str) -> DataFrame:
    """Each night integrate the night's extract, rebuild mart and star, and remove what they replace.

    The master stands in one place and gains the night's new rows only.  A mart or star that violates
    its constraints leaves the last published one in place and is removed once its rows are counted.
    """
    job = Progress(spark, root, "nights", "nights")
    job.files = job.files or master_files(spark, root, with_links=True)
    made: dict[str, str] = {}  # the current mart and star where this run published them
    for number, source, version, out in job.deliveries(load_source(spark, root)):
        merged, report = I.integrate(spark, source, job.tables(), out)
        rows = report.select("table_name", F.col("rows_after").alias("row_count"), F.lit(True).alias("published"))
        mart = M.build_mart(merged)
        star = S.build_star(merged, mart_time=mart["dim_time"]).tables
        replaced = []
        for layout, tables, violations in (("mart", mart, M.mart_constraint_violations), ("star", star, S.star_constraint_violations)):
            place = f"{job.place}/{layout}"
            result = publish(tables, place, lambda t: violations(t).agg(F.sum("violations")).first()[0])
            counts = row_counts({f"{layout}.{t}": df for t, df in result.tables.items()})
            rows = rows.unionByName(counts.withColumn("published", F.lit(result.published)))
            folder = f"{place}/versions/{result.version}"
            replaced += [made[layout]] if result.published and layout in made else []
            replaced += [] if result.published else [folder]
            made |= {layout: folder} if result.published else {}
        job.complete(version, I.with_new_rows(job.files, out) | job.record(rows, "night", number, out))
        for folder in replaced:
            delete_own_folder(spark, folder)
    return read_published(spark, job.place, job.history)
