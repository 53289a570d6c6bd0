"""Where jobs write their tables, and how they cut long lineages.

All outputs live under the shared folder named by ``spark.checkpoint.dir``
(every executor and the driver must see it). Each call gets a fresh
sub-folder, so jobs never overwrite or remove data they did not write in
the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir`` or the context's checkpoint dir).

    Only a session that runs in one process may do without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base and sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="returnlens-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach")
    return base


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one output of one run."""
    return os.path.join(shared_dir(spark), "returnlens", name, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, grows: bool = False) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Used to cut lineage between heavy stages (survives executor loss: the
    data is on shared storage, not in executor memory).

    ``grows`` marks a table with a row per visit that will be joined to visits.
    Its compressed files are up to a hundred times smaller than its rows in
    memory, so by their size Spark would gather it on the driver and send it
    whole to every executor; marked, it is joined by a shuffle.
    """
    spark = df.sparkSession
    path = write_table(df, output_path(spark, name))
    stored = spark.read.parquet(path)
    return stored.hint("merge") if grows else stored
