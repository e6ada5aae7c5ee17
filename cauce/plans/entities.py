"""Provider entity resolution and service-status history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.dates import months_between_calendar
from cauce.functions.text import normalize_name
from cauce.operators.components import connected_components

# Node codes: API records rank before CSV rows, so a component's label is
# its smallest (fuente, id) with 'api' < 'csv'. Input positions are
# non-negative and below 2**62.
_CSV_OFFSET = 1 << 62


def _code(fuente: str, id_col: str):
    return F.col(id_col).cast("long") + (F.lit(_CSV_OFFSET) if fuente == "csv" else F.lit(0))


def tax_key(nit):
    """The nine-digit tax id: text before the first '-', digits only,
    exactly nine of them; NULL otherwise."""
    digits = F.regexp_replace(F.substring_index(nit, "-", 1), r"[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def _link_key(*parts):
    """One text key for the parts, NULL if any is NULL. Each part follows its
    length, so values that hold a separator never run into each other."""
    return F.concat(*[x for p in parts for x in (F.length(p).cast("string"), F.lit(":"), p)])


def _name_key(df: DataFrame):
    return _link_key(normalize_name("nombre"), normalize_name("departamento_prestacion"), normalize_name("municipio_prestacion"))


def provider_entities(csv: DataFrame, api: DataFrame) -> DataFrame:
    """Group provider rows of both registries into entities linked,
    transitively, by a shared nine-digit tax id (CSV rows) or a shared
    normalised name and place (either source).

    One row per input row: ``fuente, id, entidad_fuente, entidad_id,
    miembros``.
    """
    c = csv.select(_code("csv", "fila").alias("node"), _link_key(tax_key(F.col("nit"))).alias("tk"),
                   _name_key(csv).alias("nk"))
    a = api.select(_code("api", "registro").alias("node"), F.lit(None).cast("string").alias("tk"),
                   _name_key(api).alias("nk"))
    rows = c.unionByName(a)
    links = rows.select("node", F.col("tk").alias("key")).unionByName(rows.select("node", F.col("nk").alias("key")))
    labels = connected_components(links, rows.select("node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("miembros"))
    out = labels.join(sizes, "label")

    def decode(code, name_src, name_id):
        is_csv = F.col(code) >= F.lit(_CSV_OFFSET)
        return (F.when(is_csv, F.lit("csv")).otherwise(F.lit("api")).alias(name_src),
                F.when(is_csv, F.col(code) - F.lit(_CSV_OFFSET)).otherwise(F.col(code)).alias(name_id))

    return out.select(*decode("node", "fuente", "id"), *decode("label", "entidad_fuente", "entidad_id"),
                      F.col("miembros").cast("long"))


DEFAULT_SERVICE = "acueducto"


def status_reports(stage: DataFrame) -> DataFrame:
    """One status per provider, service and report date: reports with an id,
    a date and a status; service lower-cased (NULL as 'acueducto'); status
    upper-cased; the smallest status of a date wins."""
    valid = stage.where(F.col("provider_id").isNotNull() & (F.col("provider_id") != "")
                        & F.col("fecha").isNotNull() & F.col("estado").isNotNull())
    return valid.groupBy(
        "provider_id", F.coalesce(F.lower(F.trim("servicio")), F.lit(DEFAULT_SERVICE)).alias("servicio"), "fecha",
    ).agg(F.min(F.upper(F.trim("estado"))).alias("estado"))


def status_history(stage: DataFrame) -> DataFrame:
    """Runs of consecutive report dates with the same status per provider
    service: ``provider_id, servicio, estado, desde, hasta, reportes``.

    A window over one provider service's report dates marks status changes;
    a running sum of the marks numbers the runs."""
    reports = status_reports(stage)
    w = Window.partitionBy("provider_id", "servicio").orderBy("fecha")
    changed = F.when(F.lag("estado").over(w) == F.col("estado"), 0).otherwise(1)
    marked = reports.withColumn("_chg", changed).withColumn("_run", F.sum("_chg").over(w))
    return marked.groupBy("provider_id", "servicio", "_run").agg(
        F.first("estado").alias("estado"), F.min("fecha").alias("desde"), F.max("fecha").alias("hasta"),
        F.count(F.lit(1)).alias("reportes"),
    ).drop("_run")


def latest_status_as_of(stage: DataFrame, as_of: dt.date) -> DataFrame:
    """Status of every provider service from its latest report on or before
    ``as_of``, with the calendar months since that report."""
    reports = status_reports(stage).where(F.col("fecha") <= F.lit(as_of))
    latest = reports.groupBy("provider_id", "servicio").agg(
        F.max_by(F.struct("fecha", "estado"), "fecha").alias("_l"))
    return latest.select("provider_id", "servicio", F.col("_l.estado").alias("estado"),
                         F.col("_l.fecha").alias("fecha_reporte"),
                         months_between_calendar(F.lit(as_of), F.col("_l.fecha")).alias("meses_desde_reporte"))
