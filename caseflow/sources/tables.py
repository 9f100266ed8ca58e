"""Reading tables against declared schemas, snapshots and appends."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from caseflow.functions.text import blank_to_null
from caseflow.sources.schemas import MASTER_TABLES, OPTIONAL_MASTER_TABLES, SCHEMAS, SOURCE_TABLES

Tables = dict[str, DataFrame]


class SchemaError(ValueError):
    """A table lacks a declared column or holds a value of the wrong type."""


#: Types that a declared type can hold without changing a value.
_LOSSLESS = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType),
    T.TimestampNTZType: (T.TimestampType, T.DateType),
    T.StringType: (T.CharType, T.VarcharType),
}


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Fit rows to a declared layout: names, order and types; empty text becomes NULL.

    Missing columns raise ``SchemaError``, and so does a column of a type whose values
    could change when read as the declared one, such as fractions or text for an id.
    """
    renames = dict(renames or {})
    present = {renames.get(c, c): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"missing declared columns {missing}; found {df.columns}")
    cols = []
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        src = present[f.name]
        c = F.col(src)
        if actual[src] != f.dataType:
            if not isinstance(actual[src], _LOSSLESS.get(type(f.dataType), ()) + (T.NullType,)):
                raise SchemaError(f"column {src} of type {actual[src]} cannot be read as {f.dataType}")
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (or a folder ``<root>/<name>``) with its declared schema."""
    schema = schema or SCHEMAS[name]
    path = root if root.endswith(".parquet") else f"{root.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), schema)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared layout of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


def _read_if_present(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def load_source(spark: SparkSession, root: str, names: Iterable[str] = SOURCE_TABLES) -> Tables:
    """The source tables below ``root``, read against their declared schemas."""
    return {n: read_table(spark, root, n) for n in names}


def load_master(spark: SparkSession, root: str, names: Iterable[str] = MASTER_TABLES, with_links: bool = False) -> Tables:
    """The master tables below ``root``.

    Statements and work allocations link people to crimes.  A first integration starts them empty;
    ``with_links`` reads those that the master already has, if any.
    """
    out = {}
    for n in names:
        if n in OPTIONAL_MASTER_TABLES:
            df = _read_if_present(spark, root, n) if with_links else None
            out[n] = df if df is not None else empty_table(spark, n)
        else:
            out[n] = read_table(spark, root, n)
    return out


def master_files(spark: SparkSession, root: str, with_links: bool = False) -> dict[str, list[str]]:
    """The files below ``root`` that ``load_master`` reads, by table."""
    read = [n for n in MASTER_TABLES if n not in OPTIONAL_MASTER_TABLES or with_links and _read_if_present(spark, root, n) is not None]
    return {n: [f"{root.rstrip('/')}/{n}.parquet"] for n in read}


def snapshot(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Store a result as a Parquet table at ``path`` and return it read back.

    Reading back cuts the lineage, so later steps start from stored rows and a lost
    executor never forces the whole upstream plan to run again.
    """
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Append a result to a Parquet table, fitted to the table's named columns."""
    df.select(*columns).write.mode("append").parquet(path)
