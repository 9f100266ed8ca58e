"""What changed between two versions of a set of tables.

Versions mostly agree, so rows are not compared one by one.  Each version is first summed up by spans of
``SPAN`` neighbouring keys; rows go on to the comparison only from spans whose sums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1000
#: Spans share this many sums, which bounds the table that is sent to every executor.
SUMS = 1 << 16


def _span(key: str) -> Column:
    return F.coalesce(F.pmod(F.floor(F.col(key) / SPAN), F.lit(SUMS)), F.lit(-1)).alias("_span")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one version holds more often than the other, with ``rows_added`` and ``rows_removed``.

    The first column, an integer, is the key.  Rows are equal when all columns are, NULLs included.  Two
    different spans pass as equal with a probability of about one in 2**64.
    """
    columns = old.columns
    both = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1))).withColumn("_span", _span(columns[0]))
    # A NULL leaves the hash as it is, so which columns are NULL counts as well.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(28,0)")
    sums = both.groupBy("_span").agg(F.sum("_side").alias("rows"), F.sum(row * F.col("_side")).alias("hashes"))
    differing = sums.where("rows != 0 or hashes != 0").select("_span")
    counts = both.join(F.broadcast(differing), "_span", "left_semi").groupBy(*columns).agg(F.sum("_side").alias("_more")).where("_more != 0")
    return counts.select(*columns, F.greatest("_more", F.lit(0)).alias("rows_added"), F.greatest(-F.col("_more"), F.lit(0)).alias("rows_removed"))


def changed_keys(table: str, rows: DataFrame) -> DataFrame:
    """Changed rows of one table counted by key."""
    return rows.groupBy(F.col(rows.columns[0]).cast("long").alias("key_value")).agg(
        F.sum("rows_added").alias("rows_added"), F.sum("rows_removed").alias("rows_removed")
    ).select(F.lit(table).alias("table_name"), "key_value", "rows_added", "rows_removed")
