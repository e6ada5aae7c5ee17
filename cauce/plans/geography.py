"""The conformed geography dimension and the reports that cross provider and
water-quality places."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.text import fold_accents
from cauce.operators.merge import OrphanKeyError, find_orphans, insert_if_absent

GEO = ["departamento", "municipio"]


def conformed_places(*tables: DataFrame) -> DataFrame:
    """Distinct (departamento, municipio) pairs used by any of the tables,
    compared exactly as they are."""
    out = None
    for t in tables:
        pairs = t.select(*GEO)
        out = pairs if out is None else out.unionByName(pairs)
    return out.distinct()


def build_dim_geo(providers: DataFrame, clean: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Geography dimension: every place of the clean provider and water-quality
    tables. Existing rows of ``previous`` are kept as they are; only new pairs
    are added."""
    places = conformed_places(providers, clean)
    if previous is None:
        return places
    return insert_if_absent(previous.select(*GEO).distinct(), places, GEO)


def backfill_geo(dim_geo: DataFrame, children: list[tuple[str, DataFrame]]) -> DataFrame:
    """Pairs that the child dimensions use and the geography lacks, each with
    the first child (in the given order) that uses it, as ``origen``."""
    used = None
    for rank, (name, child) in enumerate(children):
        pairs = child.select(*GEO).where(F.col("departamento").isNotNull() & F.col("municipio").isNotNull()) \
            .distinct().select(*GEO, F.lit(rank).alias("_rank"), F.lit(name).alias("origen"))
        used = pairs if used is None else used.unionByName(pairs)
    missing = used.join(dim_geo.select(*GEO), GEO, "left_anti")
    first = missing.groupBy(*GEO).agg(F.min_by("origen", "_rank").alias("origen"))
    return first


def validate_geo_keys(dim_geo: DataFrame, children: list[tuple[str, DataFrame]]) -> None:
    """Fail when a child dimension uses a place the geography lacks."""
    for name, child in children:
        if find_orphans(child, dim_geo, GEO).limit(1).count():
            raise OrphanKeyError(f"{name} has places missing from the geography dimension")


def geo_spelling_conflicts(providers: DataFrame, clean: DataFrame) -> DataFrame:
    """Provider and water-quality places that differ only by folded accents."""
    def folded(df):
        return df.select(*GEO).distinct().select(
            *GEO, fold_accents("departamento").alias("_fd"), fold_accents("municipio").alias("_fm"))
    p = folded(providers).toDF("departamento_prestador", "municipio_prestador", "_fd", "_fm")
    m = folded(clean).toDF("departamento_calidad", "municipio_calidad", "_fd", "_fm")
    j = p.join(m, ["_fd", "_fm"])
    differ = (F.col("departamento_prestador") != F.col("departamento_calidad")) | \
        (F.col("municipio_prestador") != F.col("municipio_calidad"))
    return j.where(differ).select("departamento_prestador", "municipio_prestador",
                                  "departamento_calidad", "municipio_calidad")


def alert_municipalities_with_providers(dim_calidad: DataFrame, provision: DataFrame) -> DataFrame:
    """Municipalities in pH or chlorine alert, with their aqueduct and
    operating provider counts (0 when no provider matches)."""
    alerts = dim_calidad.where((F.col("estado_ph") == "ALERTA") | (F.col("estado_cloro") == "ALERTA"))
    j = alerts.join(provision.select(*GEO, "acueducto_total", "operativos_total"), GEO, "left")
    return j.select(*GEO, "estado_ph", "estado_cloro",
                    F.coalesce("acueducto_total", F.lit(0)).cast("long").alias("acueducto_total"),
                    F.coalesce("operativos_total", F.lit(0)).cast("long").alias("operativos_total"))


def sampled_without_provider(dim_calidad: DataFrame, providers: DataFrame) -> DataFrame:
    """Sampled municipalities without any registered provider."""
    return dim_calidad.join(providers.select(*GEO), GEO, "left_anti").select(
        *GEO, "mediciones", "fecha_ult_muestra")


def coverage_gaps(dim_geo: DataFrame, dim_calidad: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Places with no sample in the last ``days`` days, including places never
    sampled."""
    since = F.date_sub(F.lit(as_of), days)
    recent = dim_calidad.where(F.col("fecha_ult_muestra") >= since).select(*GEO)
    gaps = dim_geo.select(*GEO).distinct().join(recent, GEO, "left_anti")
    last = dim_calidad.groupBy(*GEO).agg(F.max("fecha_ult_muestra").alias("fecha_ult_muestra"))
    out = gaps.join(last, GEO, "left")
    return out.select(*GEO, "fecha_ult_muestra",
                      F.datediff(F.lit(as_of), F.col("fecha_ult_muestra")).cast("int").alias("dias_sin_muestra"))
