"""Surrogate keys, gap-free numbering and one-row-per-key selection.

``number_rows`` numbers rows 1..n in a total order without sending all rows to
one task, which an unpartitioned ``row_number()`` window would do:

1. range-partition the rows on the order (plus a hash of the whole row, so that
   a value shared by a large share of the rows still spreads over partitions),
   and sort each partition;
2. checkpoint, so the partitioning and the in-partition order are fixed on shared
   storage and every later pass sees the same rows in the same places;
3. count the rows of each partition (one row per partition) and turn the counts
   into running offsets;
4. number each row as its partition's offset plus its position in the partition,
   which ``monotonically_increasing_id`` exposes in its lower 33 bits.

Only step 1 shuffles; the offsets table has one row per partition, so its size is
bounded by the partition count and it is broadcast.  Unless a partition count is
given, the range exchange leaves sizing to adaptive execution, which merges
neighbouring ranges up to its advisory partition size; merging neighbours keeps
the global order, so partitions end up sized by bytes rather than by a fixed count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root

_POS_BITS = 33


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_num",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order_by`` order, without gaps.

    Rows that tie on ``order_by`` get consecutive numbers in an arbitrary order, so
    ties should only occur between rows that are interchangeable for the caller.
    ``start`` may be a Column, e.g. a scalar subquery over existing keys.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints go to the shared work folder
    order = [_col(c) for c in order_by]
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    keyed = df.withColumn("_spread", spread)
    range_keys = [*order, F.col("_spread")]
    ranged = keyed.repartitionByRange(partitions, *range_keys) if partitions else keyed.repartitionByRange(*range_keys)
    ranged = ranged.sortWithinPartitions(*range_keys).checkpoint(eager=True)
    placed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .cast("long")
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    pos_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + pos_in_part).cast("long")
    )
    return numbered.drop("_part", "_pos", "_offset", "_spread")


def assign_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    existing: DataFrame | None = None,
    existing_key: str | None = None,
) -> DataFrame:
    """Give rows the next unused surrogate keys after the largest existing key."""
    if existing is None:
        return number_rows(df, order_by, name, start=1)
    top = existing.agg(F.coalesce(F.max(existing_key or name), F.lit(0)).cast("long")).scalar()
    return number_rows(df, order_by, name, start=top + 1)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the lowest in ``order_by`` (ascending, NULLs last).

    Expressed as a ``min`` over a struct, so the work is combined map-side and a
    key held by a third of all rows never lands whole in one task.  Rows that tie
    on ``order_by`` are broken by the remaining columns in their given order
    (ascending, NULLs last), so the choice is deterministic.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    rest = [c for c in columns if c not in order_by]
    ranked = []
    for c in order_by:
        ranked += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    for c in rest:
        ranked += [F.col(c).isNull().alias(f"_rn_{c}"), F.col(c).alias(f"_r_{c}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ranked)).alias("_best"))
    out = [F.col(k) for k in keys]
    for c in columns:
        src = f"_v_{c}" if c in order_by else f"_r_{c}"
        out.append(F.col(f"_best.{src}").alias(c))
    return best.select(*out)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count, as one DataFrame (each count runs on executors)."""
    parts = [
        t.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(n).alias(name_col), count_col)
        for n, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
