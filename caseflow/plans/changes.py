"""What integration changes: crimes traced through it, moved cases, stale rows, lost links.

Every comparison is an aggregate or an equi-join on ids, so the jobs scale with the
crime register and no id's rows are gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_INTEGRATION, IntegrationConfig
from caseflow.functions.codes import keep_if, offset_key, recode
from caseflow.functions.text import match_key
from caseflow.operators.keys import assign_keys
from caseflow.operators.matching import lookup_table, new_rows, stored_lookup, with_parent
from caseflow.plans.integration import officer_rows, witness_rows
from caseflow.sources.tables import Tables


def crime_trace(
    src_crime_register: DataFrame, master: Tables, merged: Tables, fact: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> DataFrame:
    """Each source crime with the stages it reached: master before, inserted, statement, allocation, star.

    ``merged`` holds the master tables after integration, ``fact`` the star's crimes built
    from them.  Integration only inserts, so a crime was inserted when the merged
    table has more rows of its id than the master had.  All stages are counted in one aggregate.
    """
    seen = {
        "source": src_crime_register.select(offset_key("crime_id", cfg.crime_offset).alias("id")),
        "before": master["pl_reported_crime"].select(F.col("reported_crime_id").alias("id")),
        "after": merged["pl_reported_crime"].select(F.col("reported_crime_id").alias("id")),
        "statement": merged["pl_statement"].select(F.col("s_reported_crime_id").alias("id")),
        "allocation": merged["pl_work_allocation"].select(F.col("s_reported_crime_id").alias("id")),
        "star": fact.select(F.col("crime_id").alias("id")),
    }
    rows = None
    for stage, ids in seen.items():
        part = ids.where(F.col("id").isNotNull()).withColumn("stage", F.lit(stage))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("id").agg(*[F.count_if(F.col("stage") == s).alias(s) for s in seen])
    present, inserted = F.col("before") > 0, F.col("after") > F.col("before")
    kept = present | inserted
    return counts.where("source > 0").select(
        (F.col("id") - cfg.crime_offset).alias("crime_id"),
        present.alias("was_present"),
        inserted.alias("inserted"),
        (kept & (F.col("statement") > 0)).alias("has_statement"),
        (kept & (F.col("allocation") > 0)).alias("has_allocation"),
        (kept & (F.col("star") > 0)).alias("in_star"),
    )


REPORT_GROUP = ("year", "region", "status_name")


def _grouped_facts(star: Tables) -> DataFrame:
    """Each fact's crime id with its group in the case report.

    Stations and statuses go to the facts, of which a few of them have a large share.
    """
    stations, statuses = star["dim_station"].select("station_key", "region"), star["dim_status"]
    fact = star["fact_crime"].join(star["dim_time"], "time_key").join(stored_lookup(stations), "station_key")
    return fact.join(stored_lookup(statuses), "status_key").select("crime_id", F.struct(*REPORT_GROUP).alias("group"))


def case_report_changes(before: Tables, after: Tables) -> DataFrame:
    """The case report's totals in two stars, with new, arrived and departed crimes for each group.

    A crime has one fact in each star at most, so the two are joined on its id and each
    pair adds to its old and its new group.
    """
    old = _grouped_facts(before).withColumnRenamed("group", "old")
    new = _grouped_facts(after).withColumnRenamed("group", "new")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    stayed = had & has & F.col("old").eqNullSafe(F.col("new"))

    def entry(group: str, **counts: Column) -> Column:
        names = ("cases_before", "cases_after", "new_cases", "moved_in", "moved_out")
        return F.struct(F.col(group).alias("group"), *[counts.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    one = F.lit(True)
    entries = F.array(
        entry("old", cases_before=one, moved_out=~stayed),
        entry("new", cases_after=one, new_cases=~had, moved_in=had & ~stayed),
    )
    rows = old.join(new, "crime_id", "full").select(F.explode(entries).alias("e")).select("e.*").where(F.col("group").isNotNull())
    totals = rows.groupBy("group").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    return totals.select("group.*", *totals.columns[1:])


def crime_updates(
    src_crime_register: DataFrame, pl_reported_crime: DataFrame, cfg: IntegrationConfig = DEFAULT_INTEGRATION
) -> tuple[DataFrame, DataFrame]:
    """Master crimes whose status or close date the source has changed, and the master with them applied.

    A crime listed several times counts as closed when any of its rows is, with the latest close date.
    """
    status = recode(match_key("crime_status"), {"CLOSED": "CLOSED"}, "OPEN")
    closed = status == "CLOSED"
    states = (
        src_crime_register.where(F.col("crime_id").isNotNull())
        .groupBy(offset_key("crime_id", cfg.crime_offset).alias("_id"))
        .agg(F.max(F.struct(closed.alias("closed"), keep_if("closed_date", closed).alias("date"))).alias("_state"))
    )
    joined = pl_reported_crime.join(states, F.col("reported_crime_id") == F.col("_id"), "left")
    known = F.col("_id").isNotNull()
    new_status = F.when(F.col("_state.closed"), "CLOSED").otherwise("OPEN")
    same = F.col("crime_status").eqNullSafe(new_status) & F.col("date_closed").eqNullSafe(F.col("_state.date"))
    updates = joined.where(known & ~same).select(
        "reported_crime_id", "crime_status", "date_closed", new_status.alias("new_status"), F.col("_state.date").alias("new_date_closed")
    )
    applied = {
        "crime_status": F.when(known, new_status).otherwise(F.col("crime_status")),
        "date_closed": F.when(known, F.col("_state.date")).otherwise(F.col("date_closed")),
    }
    updated = joined.select(*[applied.get(c, F.col(c)).alias(c) for c in pl_reported_crime.columns])
    return updates.distinct(), updated


def recovered_crime_links(source: Tables, master: Tables, merged: Tables, cfg: IntegrationConfig = DEFAULT_INTEGRATION) -> DataFrame:
    """Officer and witness links of integrated crimes whose person the master knows under another id.

    Integration skips a person already in the master, and with it the link from the
    crime.  ``master_id`` is the lowest id that the master had for the person's name (officers) or
    name and address (witnesses).
    """
    employees = lookup_table(master["pl_police_employee"], "emp_name", "emp_id")
    officers = officer_rows(source["src_officer"], cfg).join(employees, F.col("emp_name") == F.col("_match"))
    person = F.struct("witness_name", "witness_address")
    complete = F.col("witness_name").isNotNull() & F.col("witness_address").isNotNull()
    witnesses = lookup_table(master["pl_witness"].where(complete), person, "witness_id")
    reporters = witness_rows(source["src_crime_reporter"], cfg).where(complete).join(witnesses, person == F.col("_match"))
    roles = (
        ("officer", "police_id", cfg.officer_offset, officers, "emp_id", merged["pl_police_employee"]),
        ("witness", "reporter_id", cfg.reporter_offset, reporters, "witness_id", merged["pl_witness"]),
    )
    register = source["src_crime_register"].select(offset_key("crime_id", cfg.crime_offset).alias("reported_crime_id"), "police_id", "reporter_id")
    links = None
    for role, column, offset, people, key, present in roles:
        known = people.groupBy(F.col(key).alias("_person")).agg(F.min("_value").alias("master_id"))
        skipped = new_rows(known, present, [("_person", key)])
        pairs = register.select("reported_crime_id", F.col(column).alias("source_id")).where(F.col("source_id").isNotNull()).distinct()
        # One person can report a large share of the crimes, so the few people needed go to the crimes.
        used = register.select(offset_key(column, offset).alias("_used")).distinct()
        needed = stored_lookup(with_parent(skipped, "_person", used, "_used"))
        part = pairs.join(needed, offset_key("source_id", offset) == F.col("_person"))
        part = part.select(F.lit(role).alias("role"), "reported_crime_id", "source_id", "master_id")
        links = part if links is None else links.unionByName(part)
    return with_parent(links, "reported_crime_id", merged["pl_reported_crime"], "reported_crime_id")


def station_history(existing: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The station dimension after a refresh: all existing rows with their keys, then new versions.

    A station whose name or region has changed gets another row with the next key;
    ``is_current`` tells the rows that the refreshed dimension still holds.
    """
    version = ["station_id", "station_name", "region"]
    now = refreshed.select(*version).distinct()
    held = now.select(*[F.col(c).alias(f"_{c}") for c in version], F.lit(True).alias("_held"))
    same = F.lit(True)
    for c in version:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    kept = existing.join(held, same, "left").select("station_key", *version, F.coalesce("_held", F.lit(False)).alias("is_current"))
    fresh = new_rows(now, existing, [(c, c) for c in version], null_safe=True)
    added = assign_keys(fresh, [F.col(c).asc_nulls_last() for c in version], "station_key", existing)
    return kept.unionByName(added.withColumn("is_current", F.lit(True)))
