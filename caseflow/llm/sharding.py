"""Sharding by proportional stratified interleaving.

Every shard should hold the same mixture of sources as the whole table.  The rows of each
source are shuffled with a seed and ranked; rank r of n becomes the fraction (r - 1/2) / n.
Sorted by that fraction, the sources interleave in proportion everywhere, so that cutting
the order into equal pieces gives shards of equal size and mixture.

Both rankings use ``number_rows``, which range-partitions the rows, so that a source with a
third of all rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import row_key, stored
from caseflow.operators.keys import number_rows


def interleaved_shards(rows: DataFrame, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one at most, and so do a stratum's rows in any two shards, give or
    take one for rounding.  NULL is a stratum of its own; equal rows are placed one by one.
    The rows pass through two sorts, so give keys and sizes rather than whole texts.  Existing
    columns ``shard`` and ``slot`` are replaced.
    """
    data = [c for c in rows.columns if c not in ("shard", "slot")]
    order = F.xxhash64(F.lit(seed), *data)
    packed = stored(rows.select(F.col(stratum).alias("stratum"), order.alias("order"), F.struct(*data).alias("row")))
    ranked = number_rows(packed, ["stratum", "order"], "place")
    strata = ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    strata = strata.withColumnRenamed("stratum", "own")
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("size")
    mixed = ranked.join(strata, F.col("stratum").eqNullSafe(F.col("own"))).select(fraction.alias("fraction"), "stratum", "order", "row")
    placed = number_rows(mixed, ["fraction", "stratum", "order"], "place", start=0)
    total = packed.count()
    shard = F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")
    begin = F.expr(f"(shard * cast({total} as bigint) + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("place") - begin).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, stratum: str = "source", id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> None:
    """Write whole documents as Parquet, one folder ``shard=N`` for each shard, in slot order.

    Only keys are ranked; texts move once, to their shard.  Equal rows go to their shards as
    one, so sizes can differ by the number of repeated rows.  Columns ``shard`` and ``slot`` are replaced.
    """
    docs = docs.select(row_key(id_col, text_col).alias("_key"), F.col(stratum).alias("_stratum"), F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("_row"))
    keys = docs.select("_key", "_stratum").dropDuplicates(["_key"])
    placed = stored(interleaved_shards(keys, "_stratum", shards, seed).drop("_stratum"))
    whole = docs.join(placed, "_key").select("_row.*", "shard", "slot")
    whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
