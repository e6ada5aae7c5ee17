"""Session-level helpers: where jobs keep intermediate and published tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). A local session without one gets a
    private temporary folder, which is only acceptable because every task
    then runs on this machine; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="cauce-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "cauce", *parts, f"run-{uuid.uuid4().hex}"])


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write a derived table to a fresh shared folder and read it back.

    Unlike a checkpoint, the table read back has its real size, so the planner
    broadcasts it to a join exactly when it is small enough.
    """
    path = run_folder(df.sparkSession, "derived", *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame that later steps read several times.

    A reliable checkpoint in the shared folder: a lost executor does not lose
    it, and the plans that read it stay short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
