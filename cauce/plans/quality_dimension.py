"""Water-quality summaries per municipality (the traffic-light dimension) and
the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.quantiles import lower_medians
from cauce.operators.aggregates import distinct_with_null, range_status
from cauce.operators.impute import lower_median, mode_of
from cauce.plans import rules
from cauce.session import materialize

GEO = ["departamento", "municipio"]


def quality_by_geo(clean: DataFrame) -> DataFrame:
    """The water-quality dimension: one row per (departamento, municipio).

    Latest sample date; pH and chlorine status (``SIN_DATO``, ``ALERTA``,
    ``OK``); monitoring points (an unnamed point counts as one point);
    readings; distinct parameters. One grouped aggregate over the clean table.
    """
    return clean.groupBy(*GEO).agg(
        F.max("fecha_muestra").alias("fecha_ult_muestra"),
        range_status("parametro", "valor", "PH", *rules.PH_RANGE).alias("estado_ph"),
        range_status("parametro", "valor", "CLORO", *rules.CHLORINE_RANGE).alias("estado_cloro"),
        distinct_with_null("nombre_punto").alias("puntos_monitoreo"),
        F.count(F.lit(1)).alias("mediciones"),
        F.count_distinct("parametro").alias("parametros_distintos"),
    )


def daily_aggregate(clean: DataFrame) -> DataFrame:
    """Per municipality, day and parameter: lower median value and the most
    frequent non-blank unit (ties to the smallest)."""
    unit = F.when(F.trim(F.col("unidad")) != "", F.col("unidad"))
    return clean.groupBy(*GEO, "fecha_muestra", "parametro").agg(
        lower_median("valor").alias("valor_mediana"),
        mode_of(unit).alias("unidad_moda"),
    )


def department_summary(dim_calidad: DataFrame) -> DataFrame:
    """Municipalities per department by pH and chlorine status."""
    def n(col, value):
        return F.count_if(F.col(col) == value)
    return dim_calidad.groupBy("departamento").agg(
        F.count(F.lit(1)).alias("municipios"),
        n("estado_ph", "OK").alias("ph_ok"), n("estado_ph", "ALERTA").alias("ph_alerta"),
        n("estado_ph", "SIN_DATO").alias("ph_sin_dato"),
        n("estado_cloro", "OK").alias("cloro_ok"), n("estado_cloro", "ALERTA").alias("cloro_alerta"),
        n("estado_cloro", "SIN_DATO").alias("cloro_sin_dato"),
    )


def grouping_sets_summary(clean: DataFrame) -> DataFrame:
    """Readings, sampled municipalities and lower median value per
    (department, parameter), per department, per parameter and overall;
    ``nivel`` names the grouping.

    Rows are counted per place, parameter and value first. Only these counts
    are repeated for the four groupings, and no task holds all values of one.
    """
    counts = materialize(clean.groupBy(*GEO, "parametro", "valor").agg(F.count(F.lit(1)).alias("_n")))
    dep, par, none = F.col("departamento"), F.col("parametro"), F.lit(None).cast("string")
    levels = [("departamento_parametro", dep, par), ("departamento", dep, none), ("parametro", none, par),
              ("total", none, none)]
    # Blank text stands for "all" until the end, so that the groups can be joined.
    keys = ["nivel", "_dep", "_par"]
    long = counts.select("*", F.inline(F.array(*[
        F.struct(F.lit(name).alias("nivel"), F.coalesce(d, F.lit("")).alias("_dep"), F.coalesce(p, F.lit("")).alias("_par"))
        for name, d, p in levels])))
    medians = lower_medians(long, keys, "valor", "_n", "valor_mediana")
    places = long.groupBy(*keys, *GEO).agg(F.sum("_n").alias("_n"))
    totals = places.groupBy(*keys).agg(F.sum("_n").alias("mediciones"), F.count(F.lit(1)).alias("municipios"))
    return totals.join(medians, keys, "left").select(
        "nivel", F.nullif("_dep", F.lit("")).alias("departamento"), F.nullif("_par", F.lit("")).alias("parametro"),
        "mediciones", "municipios", "valor_mediana")
