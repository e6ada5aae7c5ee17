"""Versioned, all-or-nothing publishing of warehouse tables on plain files.

A warehouse folder holds, per table and run, attempt folders
(``<table>/run=<run_id>/attempt=<id>``) and a commit log
(``_commits/run=<run_id>/attempt=<id>``) whose records name the attempt
folder of every table of a run. A run first writes every table, then writes
its commit record; readers only see tables through committed records, so a
run that stops half-way publishes nothing and the previous versions stay
readable until the new ones are complete. A rerun writes fresh attempt
folders and a newer commit record; nothing already written is deleted or
overwritten. A table in hash buckets is committed by the path of its manifest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from cauce.sources.buckets import MANIFEST, read_buckets

_COMMIT_SCHEMA = "run_id string, paths map<string, string>, committed_at timestamp"


def new_attempt() -> str:
    return uuid.uuid4().hex


def _commits_path(base: str) -> str:
    return f"{base.rstrip('/')}/_commits"


def committed_runs(spark: SparkSession, base: str) -> list[dict]:
    """Commit records, oldest first (one small row per committed attempt)."""
    try:
        log = spark.read.option("recursiveFileLookup", "true").schema(_COMMIT_SCHEMA).json(_commits_path(base))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in log.select("run_id", "paths", "committed_at").orderBy("committed_at").collect()]


def run_paths(spark: SparkSession, base: str, run_id: str) -> dict[str, str]:
    """Folder of every table that a run committed, newest attempt first."""
    paths: dict[str, str] = {}
    for record in committed_runs(spark, base):
        if record["run_id"] == run_id:
            paths |= record["paths"] or {}
    return paths


def current_path(spark: SparkSession, base: str, table: str, before_run: str | None = None) -> str | None:
    """Folder of the current version of ``table``; None when it was never published.

    Runs are ordered by their first commit, so running an old one again does
    not make its tables current. ``before_run``: only look at runs before that
    one, which gives a repeated run the base that it had the first time."""
    records = committed_runs(spark, base)
    order = {run: k for k, run in enumerate(dict.fromkeys(r["run_id"] for r in records))}
    last = order.get(before_run, len(order))
    earlier = [(order[r["run_id"]], r["committed_at"], r["paths"][table]) for r in records if order[r["run_id"]] < last and table in (r["paths"] or {})]
    return max(earlier)[2] if earlier else None


def read_current(spark: SparkSession, base: str, table: str, before_run: str | None = None) -> DataFrame | None:
    path = current_path(spark, base, table, before_run)
    return read_version(spark, path) if path else None


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The table that a commit record names by this path."""
    return read_buckets(spark, path) if in_buckets(path) else spark.read.parquet(path)


def in_buckets(path: str) -> bool:
    return path.endswith(f"/{MANIFEST}")


def version_folder(base: str, table: str, run_id: str, attempt: str) -> str:
    return f"{base.rstrip('/')}/{table}/run={run_id}/attempt={attempt}"


def write_version(df: DataFrame, base: str, table: str, run_id: str, attempt: str) -> tuple[DataFrame, str]:
    """Write one table of a run into a fresh attempt folder; returns the
    table read back and its folder."""
    path = version_folder(base, table, run_id, attempt)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def commit(spark: SparkSession, base: str, run_id: str, attempt: str, paths: dict[str, str]) -> None:
    """Make every table of the run visible at once."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(run_id, paths, now)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{_commits_path(base)}/run={run_id}/attempt={attempt}")
