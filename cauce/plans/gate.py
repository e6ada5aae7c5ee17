"""The quality gate between cleaning and publishing, and the declarative
expectation suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.plans import rules


class GateFailed(RuntimeError):
    pass


def _metric_rows(stats: DataFrame, names: list[tuple[int, str, bool]]) -> DataFrame:
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(order).alias("orden"), F.lit(name).alias("metrica"), F.col(name).cast("long").alias("valor"),
                 F.lit(blocking).alias("bloqueante"))
        for order, name, blocking in names])))


def quality_gate(providers: DataFrame, clean: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Twelve named metrics over the clean provider table (S) and the clean
    water-quality table (C).

    Row counts pass when above zero, other blocking metrics when zero; the
    municipality-day collision count is informational. When either table is
    empty only the two row counts are returned. Two aggregates per table; only metric rows reach the driver.
    """
    s_stats = providers.agg(
        F.count(F.lit(1)).alias("rows_clean_staging"),
        F.count_if(F.col("provider_id").isNull() | F.col("nombre").isNull() | F.col("departamento").isNull()
                   | F.col("municipio").isNull() | F.col("servicio").isNull()).alias("nulls_clean_staging"),
    )
    lat, lon = F.col("latitud"), F.col("longitud")
    v, p = F.col("valor"), F.col("parametro")
    c_stats = clean.agg(
        F.count(F.lit(1)).alias("rows_clean_calidad"),
        F.count_if(F.col("departamento").isNull() | F.col("municipio").isNull() | F.col("fecha_muestra").isNull()
                   | p.isNull()).alias("nulls_clean_calidad"),
        F.count_if(~F.col("fecha_muestra").between(F.lit(rules.FIRST_SAMPLE_DATE), F.lit(as_of))).alias(
            "fechas_fuera_rango"),
        F.count_if(lat.isNull() != lon.isNull()).alias("latlon_despareados"),
        F.count_if(~lat.between(*rules.LAT_RANGE) | ~lon.between(*rules.LON_RANGE)).alias("coords_fuera_col"),
        F.count_if((p == "PH") & v.isNotNull() & ~v.between(*rules.PH_RANGE)).alias("ph_fuera_0_14"),
        F.count_if(p.startswith("CLORO") & v.isNotNull() & ~v.between(*rules.CHLORINE_RANGE)).alias(
            "cloro_fuera_0_5"),
    )
    dups_s = providers.groupBy("provider_id", "servicio", "departamento", "municipio").count() \
        .agg(F.count_if(F.col("count") > 1).alias("dups_clean_staging"))
    point = F.coalesce(F.col("nombre_punto"), F.lit(""))
    # The counts per point are summed up to those per municipality and day, so the table is grouped once.
    day = ["departamento", "municipio", "parametro", "fecha_muestra"]
    per_day = clean.groupBy(*day, point).count().groupBy(*day).agg(
        F.count_if(F.col("count") > 1).alias("repeated"), F.sum("count").alias("rows"))
    dups_c = per_day.agg(F.coalesce(F.sum("repeated"), F.lit(0)).alias("dups_calidad_punto"),
                         F.count_if(F.col("rows") > 1).alias("colisiones_calidad_muni_dia"))
    report = (_metric_rows(s_stats, [(1, "rows_clean_staging", True), (3, "nulls_clean_staging", True)])
              .unionByName(_metric_rows(c_stats, [(2, "rows_clean_calidad", True), (4, "nulls_clean_calidad", True)]))
              .unionByName(_metric_rows(dups_s, [(5, "dups_clean_staging", True)]))
              .unionByName(_metric_rows(dups_c, [(6, "dups_calidad_punto", True), (7, "colisiones_calidad_muni_dia", False)]))
              .unionByName(_metric_rows(c_stats, [(8, "fechas_fuera_rango", True), (9, "latlon_despareados", True),
                                                  (10, "coords_fuera_col", True), (11, "ph_fuera_0_14", True),
                                                  (12, "cloro_fuera_0_5", True)])))
    # The report has twelve rows; a window over it (not over data) tells
    # whether both tables have rows, else only the two counts are kept.
    is_count = F.col("metrica").startswith("rows_")
    smallest_count = F.min(F.when(is_count, F.col("valor"))).over(Window.partitionBy())
    report = report.withColumn("_smallest", smallest_count).where(is_count | (F.col("_smallest") > 0))
    passed = (F.when(F.col("metrica").startswith("rows_"), F.col("valor") > 0)
              .when(~F.col("bloqueante"), F.lit(True))
              .otherwise(F.col("valor") == 0))
    return report.select(F.col("orden").cast("int"), "metrica", "valor", "bloqueante", passed.alias("aprobado"))


def enforce_gate(report: DataFrame) -> list[dict]:
    """Collect the metric rows (at most twelve) and raise when a blocking
    metric fails; every failure is reported together."""
    rows = [r.asDict() for r in report.orderBy("orden").collect()]
    failed = [r for r in rows if r["bloqueante"] and not r["aprobado"]]
    if failed:
        raise GateFailed("quality gate failed: " + ", ".join(f"{r['metrica']}={r['valor']}" for r in failed))
    if len(rows) < 12:
        raise GateFailed("quality gate failed: a clean table is empty")
    return rows


def enforce_expectations(report: DataFrame) -> None:
    """Raise when an expectation of the (short) report fails."""
    failed = [f"{r.expectativa} {r.columna or ''}".strip() for r in report.where(~F.col("exito")).collect()]
    if failed:
        raise GateFailed("expectations failed: " + ", ".join(failed))


# The declared expectation suite: a row-count bound and two not-null rules.
EXPECTATION_SUITE = (
    {"expectativa": "row_count_between", "columna": None, "min": 1, "max": None},
    {"expectativa": "not_null", "columna": "departamento"},
    {"expectativa": "not_null", "columna": "municipio"},
)


def run_expectations(df: DataFrame, suite=EXPECTATION_SUITE) -> DataFrame:
    """Evaluate a declarative suite in one aggregate and return one row per
    expectation: ``expectativa, columna, observado, exito``."""
    aggs, rows = [], []
    for i, rule in enumerate(suite):
        name = f"_e{i}"
        if rule["expectativa"] == "row_count_between":
            aggs.append(F.count(F.lit(1)).alias(name))
            ok = F.lit(True)
            if rule.get("min") is not None:
                ok = ok & (F.col(name) >= rule["min"])
            if rule.get("max") is not None:
                ok = ok & (F.col(name) <= rule["max"])
        elif rule["expectativa"] == "not_null":
            aggs.append(F.count_if(F.col(rule["columna"]).isNull()).alias(name))
            ok = F.col(name) == 0
        else:
            raise ValueError(f"unknown expectation {rule['expectativa']}")
        rows.append(F.struct(F.lit(rule["expectativa"]).alias("expectativa"),
                             F.lit(rule.get("columna")).cast("string").alias("columna"),
                             F.col(name).cast("long").alias("observado"), ok.alias("exito")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
