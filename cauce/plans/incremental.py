"""The clean water-quality table, kept up to date delivery by delivery.

Deliveries (the ``archivo`` groups of the measurement table) are taken in
order of their earliest arrival, ties by name. A delivery can be recalled, as
if it had never come, and put back. No change rewrites or reads again what
earlier deliveries brought, other than the rows of the sample keys at stake.
The state folder holds, per change:

* ``rows/<attempt>``: every accepted row of new deliveries, written once;
* ``counts/<attempt>``: how often each unit and value occurs per parameter
  and department among the rows of the clean table. The counts of the change
  before are added to and taken from, for the keys whose row changes;
* ``fills/<attempt>``: the modes and medians of these counts, which fill
  missing units and values;
* ``log/<version>-<attempt>``: the deliveries that came or went, written
  last. It is the commit: a change without it was interrupted and is made
  again in a fresh attempt, and nothing written before is deleted.

The clean table is read from these: of every sample key the row with the
lowest ``fila`` among deliveries in force, its gaps filled.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cauce.operators.impute import changed_counts
from cauce.operators.dedupe import dedupe_by_key
from cauce.plans import measurements as M
from cauce.plans import rules
from cauce.session import stored

_ROWS = ("archivo string, fila long, departamento string, municipio string, fecha_muestra date, parametro string, valor double, "
         "unidad string, nombre_punto string, latitud double, longitud double")
_COUNTS = "parametro string, departamento string, unidad string, valor double, n long"
_FILLS = "parametro string, departamento string, _de_departamento double, _de_parametro double, _unidad string"
_LOG = "version long, attempt string, archivo string, vigente boolean"


def _log(spark: SparkSession, state: str) -> DataFrame:
    """One row per delivery and committed change; none before the first."""
    try:
        return spark.read.option("recursiveFileLookup", "true").schema(_LOG).parquet(f"{state}/log")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def deliveries(spark: SparkSession, state: str) -> DataFrame:
    """``archivo`` of every delivery processed so far and whether it is in
    force (``vigente``) or recalled."""
    return _log(spark, state).groupBy("archivo").agg(F.max_by("vigente", "version").alias("vigente"))


def _last_change(spark: SparkSession, state: str) -> tuple[int, str | None]:
    last = _log(spark, state).orderBy(F.desc("version")).select("version", "attempt").first()
    return (last["version"], last["attempt"]) if last else (0, None)


def last_version(spark: SparkSession, state: str) -> int:
    """Number of committed changes."""
    return _last_change(spark, state)[0]


def _table(spark: SparkSession, state: str, name: str, attempt: str | None, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{state}/{name}/{attempt}") if attempt else spark.createDataFrame([], schema)


def _rows(spark: SparkSession, state: str) -> DataFrame:
    """Accepted rows of all committed deliveries, recalled ones too."""
    brought = [r["attempt"] for r in _log(spark, state).groupBy("archivo").agg(F.min_by("attempt", "version").alias("attempt")).select("attempt").distinct().collect()]
    return spark.read.schema(_ROWS).parquet(*[f"{state}/rows/{x}" for x in brought]) if brought else spark.createDataFrame([], _ROWS)


def _in_force(rows: DataFrame, files: DataFrame) -> DataFrame:
    return rows.join(files.where("vigente").select("archivo"), "archivo", "left_semi")


def _first_rows(rows: DataFrame) -> DataFrame:
    return dedupe_by_key(rows.drop("archivo"), M.SAMPLE_KEY, ["fila"])


def _commit(spark: SparkSession, state: str, attempt: str, changes: DataFrame, new_rows: DataFrame | None) -> int:
    """Apply the deliveries in ``changes`` (``archivo, vigente``), whose rows
    are stored already or, for new ones, in ``new_rows``."""
    version, previous = _last_change(spark, state)
    before, after = deliveries(spark, state), changes.unionByName(deliveries(spark, state).join(changes, "archivo", "left_anti"))
    old = _rows(spark, state)
    everything = old if new_rows is None else old.unionByName(new_rows)
    # Only sample keys of the deliveries that come or go can change their row; at first that is all of them.
    changing = everything.join(changes.select("archivo"), "archivo", "left_semi").select(*M.SAMPLE_KEY)
    touched = stored(changing.distinct(), "touched") if version else None
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in M.SAMPLE_KEY]

    def counted(rows: DataFrame, files: DataFrame) -> DataFrame:
        at_stake = _in_force(rows, files)
        return M.value_counts(_first_rows(at_stake.alias("r").join(touched.alias("t"), same, "left_semi") if touched else at_stake))

    counts = changed_counts(_table(spark, state, "counts", previous, _COUNTS), counted(everything, after), counted(old, before))
    counts.write.parquet(f"{state}/counts/{attempt}")
    M.fill_values(_table(spark, state, "counts", attempt, _COUNTS)).write.parquet(f"{state}/fills/{attempt}")
    changes.select(F.lit(version + 1).cast("long").alias("version"), F.lit(attempt).alias("attempt"), "archivo", "vigente") \
        .coalesce(1).write.parquet(f"{state}/log/{version + 1:06d}-{attempt}")
    return version + 1


def refresh(spark: SparkSession, samples: DataFrame, state: str, as_of: dt.date = rules.DEFAULT_AS_OF,
            files_per_refresh: int | None = None, max_refreshes: int | None = None) -> int:
    """Process pending deliveries, ``files_per_refresh`` at a time (all at
    once by default), committing each refresh. Recalled deliveries are not
    pending. Returns the last committed version."""
    files = stored(samples.groupBy("archivo").agg(F.min("recibido").alias("first")), "deliveries")
    refreshes = 0
    while max_refreshes is None or refreshes < max_refreshes:
        pending = files.join(deliveries(spark, state), "archivo", "left_anti").orderBy("first", "archivo")
        batch = stored((pending.limit(files_per_refresh) if files_per_refresh else pending).select("archivo", F.lit(True).alias("vigente")), "batch")
        if not batch.head():
            break
        attempt = uuid.uuid4().hex
        parsed = M.annotate_measurements(samples.join(batch, "archivo", "left_semi"), as_of, keep=("archivo",)).where("motivo is null")
        parsed.select("archivo", *M.PARSED_COLUMNS).write.parquet(f"{state}/rows/{attempt}")
        _commit(spark, state, attempt, batch, _table(spark, state, "rows", attempt, _ROWS))
        refreshes += 1
    return last_version(spark, state)


def recall(spark: SparkSession, state: str, archivo: str, undo: bool = False) -> int:
    """Take a delivery out of the clean table or, with ``undo``, put a
    recalled one back. A delivery that is unknown, or already so, changes
    nothing. Returns the last committed version."""
    changes = stored(deliveries(spark, state).where((F.col("archivo") == archivo) & (F.col("vigente") != undo)).select("archivo", F.lit(undo).alias("vigente")), "recall")
    if not changes.head():
        return last_version(spark, state)
    return _commit(spark, state, uuid.uuid4().hex, changes, None)


def current_clean(spark: SparkSession, state: str) -> DataFrame:
    """The clean table after the last committed change; empty before the first."""
    fills = _table(spark, state, "fills", _last_change(spark, state)[1], _FILLS)
    return M.fill_measurements(_first_rows(_in_force(_rows(spark, state), deliveries(spark, state))), fills).select(*M.CLEAN_COLUMNS)
