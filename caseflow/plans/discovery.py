"""Keys and references that tables obey in fact, found by searching instead of presumed.

Keys: a set of columns is a key when it tells nearly all distinct rows of its table apart and no
smaller part of it does.  Sets are tried smallest first, and those that hold a key are left out.  One pass
for each size estimates the number of values of every set by a sketch of a few kilobytes; only the sets that
come near the number of rows are counted exactly.

References: a column refers to another when nearly all of its values occur there.  Values of all
columns of one type are brought together once, so every pair of columns is judged from the same
shuffle.  Each value then says which columns hold it, and equal answers are summed before pairs
are formed, so pairs grow with the columns, not with the rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.parallel import run_all
from caseflow.sources.tables import Tables
from caseflow.sources.workspace import work_root

#: Share of rows that a key identifies, or whose value a reference finds.
LEAST_COVERAGE = 0.95
#: Logarithm of a sketch's size, for a relative error of 0.01, and how far below the least coverage an estimate may lie: ten times the error.
SKETCH_SIZE = 14
MARGIN = 0.1


def _all_present(columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def table_keys(table: DataFrame, least: float = LEAST_COVERAGE) -> dict[tuple[str, ...], float]:
    """The keys of a table, as column names in table order, each with the share of distinct rows that it identifies.

    A row is identified when none of the key's values is NULL in it and no other distinct row has the
    same ones.  Column sets grow as 2 to the number of columns, so give a selection of a very wide table.
    """
    work_root(table.sparkSession)
    rows = table.distinct().checkpoint()
    total = rows.count()
    keys: dict[tuple[str, ...], float] = {}
    for size in range(1, len(table.columns) + 1 if total else 1):
        sets = [s for s in combinations(table.columns, size) if not any(set(key) <= set(s) for key in keys)]
        if not sets:
            break
        values = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(_all_present(s), F.xxhash64(*s)), SKETCH_SIZE)) for s in sets]
        whole = [F.count_if(_all_present(s)) for s in sets]
        found = rows.agg(F.array(*values).alias("values"), F.array(*whole).alias("whole")).first()
        for columns, estimate, present in zip(sets, found["values"], found["whole"]):
            if present < least * total or estimate < (least - MARGIN) * total:
                continue
            single = rows.where(_all_present(columns)).groupBy(*columns).count().where("count = 1").count()
            if single >= least * total:
                keys[columns] = single / total
    return keys


def column_references(tables: Tables, least: float = LEAST_COVERAGE) -> DataFrame:
    """Ordered pairs of columns of equal type of which the second holds nearly all values of the first.

    Returns ``table_name``, ``column_name``, ``parent_table``, ``parent_column`` and ``coverage``, the share of the first
    column's rows with a value that has one the second also holds.  Repeated rows count.
    """
    columns = [(name, field.name, field.dataType) for name, table in tables.items() for field in table.schema.fields]
    pairs = []
    for kind in {str(c[2]): c[2] for c in columns}.values():
        held = []
        for name, table in tables.items():
            own = [F.struct(F.lit(i).alias("column"), F.col(column).alias("value")) for i, (t, column, of) in enumerate(columns) if t == name and of == kind]
            held += [table.select(F.inline(F.array(*own)))] if own else []
        rows = reduce(DataFrame.union, held).where("value is not null").groupBy("value", "column").agg(F.count(F.lit(1)).alias("rows"))
        values = rows.groupBy("value").agg(F.collect_list(F.struct("column", "rows")).alias("held"))
        holders = values.select(F.array_sort("held.column").alias("holders"), F.inline("held"))
        pairs.append(holders.groupBy("holders", "column").agg(F.sum("rows").alias("rows")))
    counted = reduce(DataFrame.union, pairs)
    both = counted.select("column", "rows", F.explode("holders").alias("parent")).groupBy("column", "parent").agg(F.sum("rows").alias("rows"))
    totals = both.where(F.col("column") == F.col("parent")).select("column", F.col("rows").alias("total"))
    names = both.sparkSession.createDataFrame([(i, t, c) for i, (t, c, _) in enumerate(columns)], "column int, table_name string, column_name string")
    found = both.where(F.col("column") != F.col("parent")).join(totals, "column").where(F.col("rows") >= least * F.col("total"))
    return found.join(names, "column").join(names.toDF("parent", "parent_table", "parent_column"), "parent").select(
        "table_name", "column_name", "parent_table", "parent_column", (F.col("rows") / F.col("total")).alias("coverage"))


def keys_and_references(tables: Tables, least: float = LEAST_COVERAGE) -> DataFrame:
    """All keys (``kind`` key) and references (``kind`` reference) of the tables in one list."""
    keys = run_all({name: (lambda t=table: table_keys(t, least)) for name, table in tables.items()}, max_workers=4)
    rows = [("key", name, ",".join(columns), None, None, share) for name, found in keys.items() for columns, share in found.items()]
    schema = "kind string, table_name string, column_names string, parent_table string, parent_column string, coverage double"
    listed = next(iter(tables.values())).sparkSession.createDataFrame(rows, schema)
    references = column_references(tables, least).withColumnRenamed("column_name", "column_names")
    return listed.unionByName(references.withColumn("kind", F.lit("reference")))
