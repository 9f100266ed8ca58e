"""Where jobs write intermediate and published tables.

Jobs write only below a work root on shared storage.  By default this is the
folder the cluster names in ``spark.checkpoint.dir``, so checkpoints, snapshots
and published tables land in the same place every executor can reach.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session (or the
    SparkContext's checkpoint directory when only that is set).

    The SparkContext's checkpoint directory is pointed at it when it has none, so
    that ``DataFrame.checkpoint`` writes to the same shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        # A checkpoint directory set on the SparkContext directly is shared storage too.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def standing_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over the tables at ``source`` shares.

    Published sets, stream progress and sinks live here, so a later run replaces or
    continues what an earlier one left.
    """
    return f"{work_root(spark)}/caseflow/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/caseflow/{job}-{uuid.uuid4().hex[:12]}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in the same run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
