"""Existence checks and lookups between a batch and the table it is merged into.

All are equi-joins, so Spark picks broadcast hash or sort-merge at run time (AQE
turns a join into a broadcast once the runtime size of a side is known to be small,
and splits skewed partitions of a sort-merge join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root

#: Largest lookup table that a join sends to every executor, in bytes of its values.
BROADCAST_BYTES = 32 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def new_rows(
    src: DataFrame,
    target: DataFrame,
    on: Sequence[tuple[Column | str, Column | str]],
    null_safe: bool = False,
) -> DataFrame:
    """NOT EXISTS: rows of ``src`` with no ``target`` row equal on every pair of ``on``.

    Each pair is (source expression, target expression).  With plain equality a
    NULL key matches nothing, so such rows always survive; ``null_safe`` makes two
    NULLs equal.  The target keys are projected (and de-duplicated) first, so only
    the key columns are shuffled.
    """
    keys = [_col(t).alias(f"_t{i}") for i, (_, t) in enumerate(on)]
    probe = target.select(*keys).distinct()
    cond = None
    for i, (s, _) in enumerate(on):
        eq = _col(s).eqNullSafe(probe[f"_t{i}"]) if null_safe else _col(s) == probe[f"_t{i}"]
        cond = eq if cond is None else cond & eq
    return src.join(probe, cond, "left_anti")


def not_in(src: DataFrame, key: Column | str, target: DataFrame, target_col: Column | str) -> DataFrame:
    """``key NOT IN (SELECT target_col FROM target)`` with SQL three-valued logic.

    A NULL anywhere in the target column makes the predicate unknown for every row,
    so nothing qualifies; a NULL key qualifies only when the target is empty.

    Written as a plain anti join plus a guard from one scalar subquery over the
    target, instead of Spark's null-aware anti join, which needs the whole target
    in one broadcast and otherwise degrades to a nested-loop join.
    """
    k = _col(key)
    values = target.select(_col(target_col).alias("_v"))
    stats = values.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_v").isNull()).alias("nulls"),
        )
    ).scalar()
    present = values.where(F.col("_v").isNotNull()).distinct()
    survivors = src.join(present, k == present["_v"], "left_anti")
    return survivors.where((stats["nulls"] == 0) & (k.isNotNull() | (stats["rows"] == 0)))


def lookup_table(dim: DataFrame, key: Column | str, value: Column | str, name: str = "_match") -> DataFrame:
    """One row per non-NULL match key with the lowest value holding it."""
    return (
        dim.select(_col(key).alias(name), _col(value).alias("_value"))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.min("_value").alias("_value"))
    )


def stored_lookup(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A lookup table stored once and, when its measured size is at most ``limit``, marked for broadcast.

    The planner can only guess the size of a table derived from large inputs, and would
    shuffle the large side of the join by a key with few values.  A table over the
    limit stays unmarked, so the join shuffles both sides.
    """
    work_root(table.sparkSession)
    stored = table.checkpoint(eager=True)
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in table.columns]
    size = stored.agg(F.coalesce(F.sum(sum(widths, F.lit(0)).cast("long")), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(stored) if size <= limit else stored


def lookup(
    df: DataFrame,
    key: Column | str,
    dim: DataFrame,
    dim_key: Column | str,
    value: Column | str,
    out: str,
    default=None,
) -> DataFrame:
    """Add ``out`` = lowest ``value`` of ``dim`` whose ``dim_key`` equals ``key``, else ``default``.

    A correlated scalar lookup with a first-row limit, written as aggregate plus left
    join: it never adds or removes rows, and NULL keys take the default.
    """
    table = lookup_table(dim, dim_key, value)
    joined = df.join(table, _col(key) == table["_match"], "left")
    filled = F.col("_value") if default is None else F.coalesce(F.col("_value"), F.lit(default))
    return joined.withColumn(out, filled).drop("_match", "_value")


def with_parent(df: DataFrame, key: Column | str, parent: DataFrame, parent_key: Column | str, hot_keys: bool = False) -> DataFrame:
    """EXISTS: rows whose ``key`` is held by some parent row; several parents do not multiply a row.

    ``hot_keys`` is for large parents of which some have a large share of the rows: only the parents' keys are
    then held in memory, and the rows of a key pass by them unsorted.
    """
    p = parent.select(_col(parent_key).alias("_p"))
    return df.join(p.hint("shuffle_hash") if hot_keys else p, _col(key) == p["_p"], "left_semi")


def merge_new(target: DataFrame, delta: DataFrame) -> DataFrame:
    """The target after an insert-only merge: all existing rows plus the new ones."""
    return target.unionByName(delta.select(*target.columns))
