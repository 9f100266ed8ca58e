"""Row validation with quarantine, and declared-constraint checks.

Constraints are not enforced by Parquet, so each declared constraint is a job that
returns its violations; publishing refuses a set of tables that has any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def required(*cols: str) -> Column:
    """Rule: all given columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def allowed(col: str, values: Sequence[str]) -> Column:
    """Rule: the value is one of a literal list, compared exactly (NULL is unknown)."""
    return F.col(col).isin(list(values))


def split(df: DataFrame, rule: Column, keep_unknown: bool = False) -> tuple[DataFrame, DataFrame]:
    """Good rows satisfy the rule; bad rows break it.

    A rule that evaluates to NULL (unknown) puts a row in neither output, as a
    ``WHERE rule`` / ``WHERE NOT rule`` pair does; ``keep_unknown`` sends it to bad.
    """
    good = df.where(rule)
    bad = df.where(~F.coalesce(rule, F.lit(False))) if keep_unknown else df.where(~rule)
    return good, bad


def with_verdict(df: DataFrame, rule: Column, keep_unknown: bool = False, name: str = "verdict") -> DataFrame:
    """Both sides of ``split`` in one pass, labelled 'good' or 'bad'."""
    verdict = F.when(rule, F.lit("good")).when(~rule, F.lit("bad"))
    if keep_unknown:
        verdict = F.when(F.coalesce(rule, F.lit(False)), F.lit("good")).otherwise(F.lit("bad"))
    out = df.withColumn(name, verdict)
    return out if keep_unknown else out.where(F.col(name).isNotNull())


def key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    null_key = F.lit(False)
    for c in cols:
        null_key = null_key | F.col(c).isNull()
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(null_key | (F.col("row_count") > 1))


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per mandatory column with the number of NULLs in it."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, violations)")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with the child rows holding them.

    Both tables are grouped by value together instead of joined, so a value held by many rows costs no more than a rare one.
    """
    held = child.select(F.col(fk).alias("value"), F.lit(True).alias("_child"))
    both = held.union(parent.select(pk, F.lit(False))).where(F.col("value").isNotNull())
    counted = both.groupBy("value").agg(F.count(F.lit(1)).alias("row_count"), F.every("_child").alias("_orphan"))
    return counted.where("_orphan").drop("_orphan")


def length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rows with text longer (in characters) than declared, one row per column and value."""
    parts = [
        df.where(F.length(c) > n).select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, n in limits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_counts(
    df: DataFrame,
    key: str,
    mandatory: Sequence[str] = (),
    limits: Mapping[str, int] | None = None,
    references: Mapping[str, tuple[DataFrame, str]] | None = None,
) -> DataFrame:
    """Violations of a table's declared constraints: column_name, kind, violations.

    ``mandatory`` columns hold no NULL, texts are at most as long as ``limits`` says, and
    each column of ``references`` is NULL or a key of its (parent table, key).  The
    table is read once for its key, once for NULLs and lengths and once for each reference.
    """
    shared = key_violations(df, [key]).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias(f"primary_key:{key}"))
    passes = [shared]
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in mandatory]
    counts += [F.count_if(F.length(c) > n).alias(f"max_length:{c}") for c, n in (limits or {}).items()]
    if counts:
        passes.append(df.agg(*counts))
    for c, (parent, pk) in (references or {}).items():
        passes.append(orphans(df, c, parent, pk).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias(f"foreign_key:{c}")))
    out = None
    for counted in passes:
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(name.split(":", 1)[1]).alias("column_name"), F.lit(name.split(":", 1)[0]).alias("kind"),
                F.col(f"`{name}`").cast("long").alias("violations"),
            )
            for name in counted.columns
        ]))
        part = counted.select(rows.alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out
