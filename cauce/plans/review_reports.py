"""Reports that rate deliveries and list readings and places for follow-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.plans import rules
from cauce.plans.measurements import annotate_measurements, plausible_value
from cauce.plans.provider_reports import DIM_PRESTADORES_ATTRS, DIM_PRESTADORES_KEY, collapse_providers

_REQUIRED = {"sin_departamento": "departamento", "sin_municipio": "municipio", "sin_fecha": "fecha", "sin_parametro": "propiedad_observada"}


def delivery_completeness(raw: DataFrame) -> DataFrame:
    """Per delivery file, rows without each field that cleaning requires
    (NULL, empty or only spaces), rows without any of them, and the share of
    complete rows."""
    missing = {name: F.coalesce(F.trim(c), F.lit("")) == "" for name, c in _REQUIRED.items()}
    counts = raw.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("filas"), *[F.count_if(c).alias(name) for name, c in missing.items()],
        F.count_if(F.greatest(*missing.values())).alias("incompletas"))
    return counts.withColumn("proporcion_completas", (F.col("filas") - F.col("incompletas")) / F.col("filas"))


def exceedance_trend(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly share of accepted readings outside the plausible range of their
    parameter family, per department, before such values are removed."""
    par, value = F.col("parametro"), F.col("valor_leido")
    family = F.when(par.startswith("CLORO"), F.lit("CLORO")).when(par.isin("PH", *rules.NON_NEGATIVE_PARAMETERS), par)
    readings = annotate_measurements(raw, as_of, keep=()).where(F.col("motivo").isNull() & value.isNotNull() & family.isNotNull())
    return readings.groupBy("departamento", family.alias("familia"), F.trunc("fecha_muestra", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("lecturas"), F.count_if(plausible_value(par, value).isNull()).alias("fuera"),
    ).withColumn("proporcion", F.col("fuera") / F.col("lecturas"))


def service_coverage(clean: DataFrame, merged: DataFrame) -> DataFrame:
    """Per department, sampled municipalities and those of them where a
    provider's row names an aqueduct service and an operating status."""
    place = ["departamento", "municipio"]
    serving = merged.where(F.upper("servicio").contains("ACUED") & F.upper("estado").contains("OPER"))
    covered = serving.select(*place, F.lit(1).alias("cubierto")).distinct()
    return clean.select(*place).distinct().join(covered, place, "left").groupBy("departamento").agg(
        F.count(F.lit(1)).alias("municipios"), F.count("cubierto").alias("cubiertos"),
    ).withColumn("proporcion", F.col("cubiertos") / F.col("municipios"))


def dimension_changes(published: DataFrame, merged: DataFrame) -> DataFrame:
    """What the merged providers would change in the published dimension.

    ``cambio`` is ``nuevo`` for a key that only the sources have, ``ausente``
    for one that only the dimension has, and ``modificado``, with the old and
    new value, for each attribute that differs. Equal rows are left out.
    """
    old = published.dropDuplicates(DIM_PRESTADORES_KEY).select(
        *DIM_PRESTADORES_KEY, F.struct(*DIM_PRESTADORES_ATTRS).alias("_old"))
    new = collapse_providers(merged).select(*DIM_PRESTADORES_KEY, F.struct(*DIM_PRESTADORES_ATTRS).alias("_new"))
    before, after, none = F.col("_old"), F.col("_new"), F.lit(None).cast("string")

    def change(kind, field, a, b):
        return F.struct(F.lit(kind).alias("cambio"), field.alias("campo"), a.alias("valor_anterior"), b.alias("valor_nuevo"))

    fields = F.array(*[change("modificado", F.lit(c), before[c], after[c]) for c in DIM_PRESTADORES_ATTRS])
    changes = (F.when(before.isNull(), F.array(change("nuevo", none, none, none)))
               .when(after.isNull(), F.array(change("ausente", none, none, none)))
               .otherwise(F.filter(fields, lambda x: ~x["valor_anterior"].eqNullSafe(x["valor_nuevo"]))))
    return old.join(new, DIM_PRESTADORES_KEY, "full_outer").select(*DIM_PRESTADORES_KEY, F.inline(changes))


def colliding_readings(clean: DataFrame) -> DataFrame:
    """Municipality, day and parameter with several clean readings, of which
    the fact table keeps one (``valor_hecho``): that of the first point by
    name, an unnamed point before all others."""
    point = F.col("nombre_punto")
    return clean.groupBy("departamento", "municipio", "fecha_muestra", "parametro").agg(
        F.count(F.lit(1)).alias("lecturas"), F.min("valor").alias("valor_min"), F.max("valor").alias("valor_max"),
        F.count_distinct("unidad").alias("unidades"),
        F.min_by("valor", F.struct(point.isNotNull(), point)).alias("valor_hecho"),
    ).where(F.col("lecturas") > 1)
