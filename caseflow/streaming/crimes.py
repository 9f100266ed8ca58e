"""Continuous integration of the crime register, and running daily status counts.

Both jobs read the register with Structured Streaming from a landing folder and
keep their progress in a checkpoint folder, so a stopped job resumes where it
left off: the file sink and the per-batch writes are idempotent per micro-batch,
so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_INTEGRATION, IntegrationConfig
from caseflow.functions.codes import recode
from caseflow.functions.text import match_key
from caseflow.plans.integration import CrimeLookups, crimes_from
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import conform


def read_register_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The crime register at ``path`` as a stream: one Parquet file, or a folder of them.

    The stream source takes a single file only where the path is a pattern, so the last
    letter is written as one; a folder that matches it is read whole.
    """
    if not any(c in path for c in "*?[{"):
        path = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    reader = spark.readStream.schema(SCHEMAS["src_crime_register"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), SCHEMAS["src_crime_register"])


def _stored_once(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``; the first call stores ``df`` there."""
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException:  # nothing was committed there yet
        df.write.mode("append").parquet(path)
        return df.sparkSession.read.parquet(path)


def stream_integrate_crimes(
    register: DataFrame,
    lookups: CrimeLookups,
    out_path: str,
    checkpoint_path: str,
    static_path: str,
    cfg: IntegrationConfig = DEFAULT_INTEGRATION,
    available_now: bool = True,
) -> DataFrame:
    """Append the crime step's rows for every micro-batch to ``out_path``.

    Every batch is checked against the master as it stood before the stream
    started: ``lookups`` are static.  They are stored once below ``static_path``,
    so micro-batches join stored tables instead of re-running the lookups (and the
    stream's plan holds no batch-only operators such as the key numbering).  A
    restarted stream finds them there and uses them again, so it is checked against
    the same master as before.
    Returns the committed rows of the sink once the available input is processed
    (``available_now``); otherwise the query keeps running and the sink grows.
    """
    lookups = lookups.map(lambda name, df: _stored_once(df, f"{static_path}/{name}.parquet"))
    rows = crimes_from(register, lookups, cfg)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(out_path)
    if available_now:
        query.awaitTermination()
    return register.sparkSession.read.schema(SCHEMAS["pl_reported_crime"]).parquet(out_path)


def normalised_status(c: str = "crime_status"):
    """CLOSED when the trimmed, upper-cased status is CLOSED, else OPEN (NULL included)."""
    return recode(match_key(c), {"CLOSED": "CLOSED"}, "OPEN")


def stream_daily_status_counts(
    register: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = True
) -> DataFrame:
    """Running crime counts per report day and normalised status.

    A stateful streaming aggregation without a watermark, so late rows still count.
    Each micro-batch writes the keys it changed to ``<out_path>/updates/batch_id=N``;
    a replayed batch adds the same counts to its folder again, which changes no result.
    ``latest_counts`` reads the newest count of every key.
    """
    counts = (
        register.select(F.to_date("reported_date").alias("report_day"), normalised_status().alias("status"))
        .groupBy("report_day", "status")
        .agg(F.count(F.lit(1)).alias("crimes"))
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_path}/updates/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return latest_counts(register.sparkSession, out_path)


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest running count of every (report_day, status) in the update log."""
    updates = spark.read.schema("report_day date, status string, crimes bigint, batch_id bigint").parquet(
        f"{out_path}/updates"
    )
    return updates.groupBy("report_day", "status").agg(F.max_by("crimes", "batch_id").cast("long").alias("crimes"))
