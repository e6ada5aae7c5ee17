"""Star-schema loads: the provider dimension, service facts and
water-quality facts. Loads are idempotent: a fact key already present is
skipped, existing facts never change, and new facts get ids above the
previous maximum."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.dedupe import dedupe_by_key
from cauce.operators.merge import OrphanKeyError, assign_ids, find_orphans, max_id, upsert

PRESTADOR_COLUMNS = ["provider_id", "nombre", "tipo", "clasificacion", "departamento", "municipio", "direccion",
                     "telefono", "email"]
FACT_SERVICIO_KEY = ["provider_id", "servicio", "fecha"]
FACT_SERVICIO_COLUMNS = ["id", "provider_id", "servicio", "estado", "fecha"]
FACT_CALIDAD_KEY = ["departamento", "municipio", "parametro", "fecha"]
FACT_CALIDAD_COLUMNS = ["id", "departamento", "municipio", "parametro", "valor", "fecha", "unidad"]
DEFAULT_SERVICE = "acueducto"


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in PRESTADOR_COLUMNS))


def empty_service_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id long, provider_id string, servicio string, estado string, fecha date")


def empty_quality_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id long, departamento string, municipio string, parametro string, "
                                     "valor double, fecha date, unidad string")


def upsert_prestador(dim: DataFrame, stage: DataFrame) -> DataFrame:
    """Upsert the provider stage into the provider dimension by provider_id,
    replacing all eight attributes. Rows with an empty id ('') are skipped; a
    space-only id is a real id."""
    src = stage.where(F.col("provider_id").isNotNull() & (F.col("provider_id") != "")).select(*PRESTADOR_COLUMNS)
    return upsert(dim.select(*PRESTADOR_COLUMNS), src, ["provider_id"], PRESTADOR_COLUMNS[1:])


def stage_service_facts(stage: DataFrame, as_of: dt.date) -> DataFrame:
    """Service facts ready to load: empty provider ids dropped, service
    defaulting to 'acueducto' and date to ``as_of``, one row per
    (provider_id, servicio, fecha) keeping the smallest status, NULL last."""
    prepared = stage.where(F.col("provider_id").isNotNull() & (F.col("provider_id") != "")).select(
        "provider_id", F.coalesce("servicio", F.lit(DEFAULT_SERVICE)).alias("servicio"), "estado",
        F.coalesce("fecha", F.lit(as_of)).alias("fecha"))
    return dedupe_by_key(prepared, FACT_SERVICIO_KEY, [F.col("estado").isNull(), F.col("estado")])


def append_facts(facts: DataFrame, staged: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The fact table after appending the staged rows whose key it lacks,
    numbered above its current maximum id."""
    new = staged.join(facts.select(*keys), keys, "left_anti")
    start = max_id(facts)
    numbered = assign_ids(new, keys, start)
    return facts.select(*columns).unionByName(numbered.select(*columns))


def load_star(dim: DataFrame, facts: DataFrame, prestador_stage: DataFrame, servicio_stage: DataFrame,
              as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Upsert the provider dimension, then append service facts. A staged
    fact whose provider is absent from the new dimension fails the whole
    load before anything is returned for writing."""
    new_dim = upsert_prestador(dim, prestador_stage)
    staged = stage_service_facts(servicio_stage, as_of)
    if find_orphans(staged, new_dim, ["provider_id"]).limit(1).count():
        raise OrphanKeyError("service facts reference providers missing from the provider dimension")
    return new_dim, append_facts(facts, staged, FACT_SERVICIO_KEY, FACT_SERVICIO_COLUMNS)


def stage_quality_facts(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Water-quality facts at municipality, parameter and day grain: one
    reading per key, the one with the smallest point name (NULL first)."""
    prepared = clean.where(F.col("departamento").isNotNull() & F.col("municipio").isNotNull()
                           & F.col("parametro").isNotNull()).select(
        "departamento", "municipio", "parametro", "valor", F.coalesce("fecha_muestra", F.lit(as_of)).alias("fecha"),
        "unidad", "nombre_punto")
    kept = dedupe_by_key(prepared, FACT_CALIDAD_KEY, [F.col("nombre_punto").isNotNull(), F.col("nombre_punto")])
    return kept.drop("nombre_punto")
