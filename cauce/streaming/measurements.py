"""Streaming jobs over arriving water-quality rows.

The source is a folder of Parquet files with the measurement table's schema
(``readStream`` picks up new files as they land). Each job applies the
per-row rules of the batch cleaner and keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it stopped.

* :func:`start_ingest` appends one row per sample key, the earliest
  arrival, to an append-only table. The earliest row per key lives in the
  streaming state store, so each micro-batch only looks up its own keys; a
  replayed batch's newer attempt replaces the older one for readers, so a
  restart neither loses nor repeats rows.
* :func:`start_daily_counts` counts on-time samples per municipality,
  parameter and day in a stateful aggregation; rows received more than the
  on-time bound after their sample day are ignored.
* :func:`start_quality_alerts` keeps one alert per municipality, day and
  parameter family with an out-of-range pH or chlorine reading.

Aggregations run in update mode; each micro-batch merges its updated keys
into a new version of the result table, so the newest committed version is
the current result. Every batch output goes to a fresh attempt folder
followed by a small commit marker; a replayed batch adds a newer attempt
instead of overwriting, so replays are idempotent without deleting data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cauce.plans import measurements as M
from cauce.plans import rules

# Marker standing for an unnamed monitoring point inside a set of points.
_NO_POINT = "\u0000"

# The lateness bound is a per-row rule comparing arrival time with the
# sample day, so it does not depend on arrival order. A watermark on the
# sample day cannot evict state safely: samples dated after their own arrival
# push it past days that can still receive on-time rows. Aggregation state is
# therefore kept per key (one small row per output row) in the checkpoint.


def measurement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of measurement Parquet files: a folder of them, or one file."""
    schema = ("fila bigint, departamento string, municipio string, fecha string, propiedad_observada string, "
              "resultado string, unidad_del_resultado string, nombre_del_punto_de_monitoreo string, "
              "latitud string, longitud string, archivo string, recibido timestamp_ntz")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern may stand for a file or a folder, where a plain path has to be a folder.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def _accepted(stream: DataFrame, as_of: dt.date) -> DataFrame:
    return M.annotate_measurements(stream, as_of, keep=("recibido",)).where(F.col("motivo").isNull())


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write a micro-batch's output into a fresh attempt folder, then a marker
    naming it. A replayed batch writes a new attempt and a newer marker;
    readers take the newest marker of each batch, so nothing is deleted."""
    attempt = uuid.uuid4().hex
    path = f"{out_dir}/data/batch-{batch_id:09d}-{attempt}"
    df.write.mode("errorifexists").parquet(path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marker = df.sparkSession.createDataFrame([(batch_id, path, now)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/commits/batch-{batch_id:09d}-{attempt}")


_MARKER_SCHEMA = "batch long, path string, committed_at timestamp"


def _committed(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(batch, folder) of every committed batch, newest attempt per batch."""
    try:
        markers = spark.read.option("recursiveFileLookup", "true").schema(_MARKER_SCHEMA).json(f"{out_dir}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    latest = markers.groupBy("batch").agg(F.max_by("path", "committed_at").alias("path"))
    return sorted((r["batch"], r["path"]) for r in latest.collect())


def _batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    paths = [p for _, p in _committed(spark, out_dir)]
    return spark.read.parquet(*paths) if paths else None


# --- ingest -------------------------------------------------------------------------

INGEST_COLUMNS = ["fila", "recibido", *M.CLEAN_COLUMNS[:4], "valor", "unidad", "nombre_punto", "latitud", "longitud"]


def _append_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*INGEST_COLUMNS), out_dir, batch_id)
    return run


def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                 trigger_once: bool = True) -> StreamingQuery:
    """Clean arriving rows and append the earliest row of each new sample key.

    A streaming ``min_by`` aggregation keyed by the sample key keeps the
    earliest (recibido, fila) row per key in the checkpointed state store,
    so a micro-batch only looks up its own keys. In update mode a key is
    emitted when it first arrives (and again only if an earlier arrival
    shows up later); each batch's emitted rows are appended.
    """
    key = list(M.SAMPLE_KEY)
    rows = _accepted(stream, as_of).select(*INGEST_COLUMNS)
    best = rows.groupBy(*key).agg(
        F.min_by(F.struct(*[c for c in INGEST_COLUMNS if c not in key]), F.struct("recibido", "fila")).alias("_r"))
    out = best.select(*key, "_r.*").select(*INGEST_COLUMNS)
    writer = (out.writeStream.outputMode("update").foreachBatch(_append_batch(out_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The appended rows; a key emitted twice (an earlier arrival seen late)
    keeps its earliest row."""
    batches = _batches(spark, out_dir)
    if batches is None:
        return None
    key = list(M.SAMPLE_KEY)
    earliest = F.min_by(F.struct(*[c for c in INGEST_COLUMNS if c not in key]), F.struct("recibido", "fila"))
    return batches.groupBy(*key).agg(earliest.alias("_r")).select(*key, "_r.*").select(*INGEST_COLUMNS)


# --- merged aggregates ------------------------------------------------------------------

def _append_updates(out_dir: str):
    """foreachBatch sink: append the keys that the batch changed, with its number."""
    def run(updates: DataFrame, batch_id: int) -> None:
        _write_batch(updates.withColumn("_lote", F.lit(batch_id).cast("long")), out_dir, batch_id)
    return run


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame | None:
    """The result table: of every key, the row of the newest batch that changed it."""
    batches = _batches(spark, out_dir)
    if batches is None:
        return None
    rest = [c for c in batches.columns if c not in (*keys, "_lote")]
    return batches.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_lote").alias("_r")).select(*keys, "_r.*")


DAILY_KEYS = ["departamento", "municipio", "parametro", "fecha_muestra"]


def start_daily_counts(stream: DataFrame, out_dir: str, checkpoint: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                       on_time_days: int = rules.ON_TIME_DAYS, trigger_once: bool = True) -> StreamingQuery:
    """Accepted samples per municipality, parameter and day, ignoring rows
    received after 00:00 of the sample day plus ``on_time_days``; points
    counted with an unnamed point as one."""
    rows = _accepted(stream, as_of)
    deadline = F.to_timestamp_ntz(F.date_add("fecha_muestra", on_time_days).cast("string"))
    on_time = rows.where(F.col("recibido") <= deadline)
    agg = (on_time.groupBy(*DAILY_KEYS)
           .agg(F.count(F.lit(1)).alias("muestras"),
                F.collect_set(F.coalesce(F.col("nombre_punto"), F.lit(_NO_POINT))).alias("_puntos")))
    out = agg.select(*DAILY_KEYS, "muestras", F.size("_puntos").cast("long").alias("puntos"))
    writer = (out.writeStream.outputMode("update").foreachBatch(_append_updates(out_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


ALERT_KEYS = ["departamento", "municipio", "familia", "fecha_muestra"]


def start_quality_alerts(stream: DataFrame, out_dir: str, checkpoint: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                         trigger_once: bool = True) -> StreamingQuery:
    """One alert per municipality, day and family (PH, CLORO) with an
    out-of-range reading (value before the plausibility rule): first
    arrival, number of alerting readings and the worst value (furthest from
    the range; ties: the smaller value)."""
    rows = _accepted(stream, as_of)
    ph_lo, ph_hi = rules.PH_RANGE
    cl_lo, cl_hi = rules.CHLORINE_RANGE
    p, v = F.col("parametro"), F.col("valor_leido")
    fam = F.when(p == "PH", F.lit("PH")).when(p.startswith("CLORO"), F.lit("CLORO"))
    lo = F.when(fam == "PH", F.lit(ph_lo)).otherwise(F.lit(cl_lo))
    hi = F.when(fam == "PH", F.lit(ph_hi)).otherwise(F.lit(cl_hi))
    alerting = rows.withColumn("familia", fam).where(
        F.col("familia").isNotNull() & v.isNotNull() & ((v < lo) | (v > hi)))
    alerting = alerting.withColumn("_dist", F.greatest(lo - v, v - hi))
    agg = (alerting.groupBy(*ALERT_KEYS)
           .agg(F.min("recibido").alias("primera_llegada"), F.count(F.lit(1)).alias("lecturas"),
                F.min_by("valor_leido", F.struct(-F.col("_dist"), F.col("valor_leido"))).alias("peor_valor")))
    out = agg.select(*ALERT_KEYS, "primera_llegada", "lecturas", "peor_valor")
    writer = (out.writeStream.outputMode("update").foreachBatch(_append_updates(out_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
