"""The daily warehouse runs and the preview views.

Order: clean both sources (materialised once), gate, build and upsert the
three geographic dimensions, build the geography insert-only and backfill it
with the places the dimensions use, validate their keys, then publish every
table of the run together. A failed gate or key check raises before
anything is committed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cauce.operators.dedupe import dedupe_by_key
from cauce.operators.merge import assign_ids, upsert
from cauce.plans import gate as GT
from cauce.plans import geography as G
from cauce.plans import measurements as M
from cauce.plans import provider_reports as RP
from cauce.plans import providers as PR
from cauce.plans import quality_dimension as Q
from cauce.plans import rules
from cauce.plans import star as ST
from cauce.session import stored
from cauce.sources import api_pages as AP
from cauce.sources import csv_lines as CL
from cauce.sources import publish as PB
from cauce.sources.buckets import upsert_buckets, write_buckets

GEO = ["departamento", "municipio"]
PRESTACION_COUNTS = ["total_prestadores", "acueducto_total", "alcantarillado_total", "aseo_total",
                     "operativos_total", "suspendidos_total"]
CALIDAD_ATTRS = ["fecha_ult_muestra", "estado_ph", "estado_cloro", "puntos_monitoreo", "mediciones",
                 "parametros_distintos"]


PREVIEW_COLUMNS = {
    "v_clean_preview": ["provider_id", "nombre", "departamento", "municipio", "clasificacion", "servicio", "estado"],
    "v_clean_calidad_preview": ["departamento", "municipio", "fecha_muestra", "parametro", "valor", "unidad"],
    "v_clean_calidad_agg": ["departamento", "municipio", "fecha_muestra", "parametro", "valor_mediana", "unidad_moda"],
}


def publish_preview_views(providers: DataFrame, clean: DataFrame, base: str) -> None:
    """Store a new edition of the previews for SQL users under ``base``: the
    provider preview, the water-quality preview and the daily aggregate.

    One record, written after all tables, makes the edition current. The views
    of every session that :func:`create_preview_views` made look it up, so all
    three change together, and a run that stops before changes nothing.
    """
    spark, edition = clean.sparkSession, f"run-{PB.new_attempt()}"
    tables = {"v_clean_preview": providers, "v_clean_calidad_preview": clean, "v_clean_calidad_agg": Q.daily_aggregate(clean)}
    for name, columns in PREVIEW_COLUMNS.items():
        tables[name].select(*columns).write.parquet(f"{base}/{name}/edition={edition}")
    current = f"{base}/current"
    try:
        number = spark.read.schema("number long").parquet(current).agg(F.max("number")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        number = 0
    spark.createDataFrame([(number + 1, edition)], "number long, edition string").coalesce(1).write.mode("append").parquet(current)
    create_preview_views(spark, base)


def create_preview_views(spark: SparkSession, base: str) -> None:
    """Make the three preview views in this session. They show the edition that
    is current when they are queried."""
    for name, columns in PREVIEW_COLUMNS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{base}/{name}` "
                  f"WHERE edition = (SELECT max_by(edition, number) FROM parquet.`{base}/current`)")


def _upsert_or_new(previous: DataFrame | None, source: DataFrame, keys, cols) -> DataFrame:
    if previous is None:
        return source
    return upsert(previous.select(*keys, *cols), source.select(*keys, *cols), keys, cols)


def build_warehouse(spark: SparkSession, csv: DataFrame, api: DataFrame, samples: DataFrame,
                    previous_prestadores: DataFrame, warehouse: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                    run_id: str | None = None, provider_mode: str = "lenient", buckets: int = 8) -> DataFrame:
    """Run the whole daily load into ``warehouse`` and return the geography
    joined to the provision and water-quality dimensions.

    ``run_id`` names the run (default: the as-of date); rerunning the same
    run after a stop writes fresh attempt folders and publishes the same
    tables. ``provider_mode`` is ``lenient`` (every provider row is kept, with
    sentinels) or ``strict``. The rows that cleaning rejects are stored with the
    run as ``rechazos_calidad`` and, in strict mode, ``rechazos_prestadores``.
    The upserts start from the latest committed version of each dimension
    of an earlier run (for the provider dimension, ``previous_prestadores``
    when none was published yet). The upserted dimensions lie in hash buckets,
    of which a run writes only those that it changes; ``buckets`` is their
    number when a dimension is first stored.
    """
    run_id = run_id or as_of.strftime("%Y%m%d")
    attempt = PB.new_attempt()
    paths: dict[str, str] = {}

    def write(df, name):
        out, paths[name] = PB.write_version(df, warehouse, name, run_id, attempt)
        return out

    merged = (PR.merge_providers(csv, api) if provider_mode == "lenient"
              else PR.clean_providers_strict(csv, api).select(
                  *PR.STRICT_COLUMNS, *[F.lit(None).cast("string").alias(c) for c in PR.CONTACT_COLUMNS]))
    # Every table is written straight to its version of this run; nothing is
    # visible to readers until the commit at the end. The clean tables are
    # materialised once here and read back by every later step.
    merged = write(merged, "clean_staging")
    clean, rejected = M.clean_and_rejected(samples, as_of)
    clean = write(clean, "clean_calidad")
    write(rejected, "rechazos_calidad")
    if provider_mode == "strict":
        write(PR.provider_rejects_strict(csv, api), "rechazos_prestadores")

    GT.enforce_gate(GT.quality_gate(merged, clean, as_of))

    def upserted(name, source, keys, cols, first):
        """Store the next version of a dimension; ``first`` makes one that isn't in buckets yet from its previous rows."""
        path, folder = PB.current_path(spark, warehouse, name, before_run=run_id), PB.version_folder(warehouse, name, run_id, attempt)
        if path and PB.in_buckets(path):
            paths[name] = upsert_buckets(path, stored(source, name), keys, cols, folder)
        else:
            paths[name] = write_buckets(first(PB.read_version(spark, path) if path else None), keys, buckets, folder)
        return PB.read_version(spark, paths[name])

    provision, quality = RP.provision_by_geo(merged), Q.quality_by_geo(clean)
    staged = {
        "dim_prestadores": upserted(
            "dim_prestadores", RP.collapse_providers(merged), RP.DIM_PRESTADORES_KEY, RP.DIM_PRESTADORES_ATTRS,
            lambda previous: RP.build_dim_prestadores(merged, previous_prestadores if previous is None else previous)),
        "dim_prestacion_geo": upserted("dim_prestacion_geo", provision, GEO, PRESTACION_COUNTS,
                                       lambda previous: _upsert_or_new(previous, provision, GEO, PRESTACION_COUNTS)),
        "dim_calidad_geo": upserted("dim_calidad_geo", quality, GEO, CALIDAD_ATTRS,
                                    lambda previous: _upsert_or_new(previous, quality, GEO, CALIDAD_ATTRS)),
        "dim_geo_base": write(G.build_dim_geo(merged, clean, PB.read_current(spark, warehouse, "dim_geo", before_run=run_id)), "dim_geo_base")}
    children = [("dim_prestadores", staged["dim_prestadores"]), ("dim_prestacion_geo", staged["dim_prestacion_geo"]),
                ("dim_calidad_geo", staged["dim_calidad_geo"])]
    added = G.backfill_geo(staged["dim_geo_base"], children)
    geo = write(staged["dim_geo_base"].unionByName(added.select(*GEO)), "dim_geo")
    G.validate_geo_keys(geo, children)

    PB.commit(spark, warehouse, run_id, attempt, {k: v for k, v in paths.items() if k != "dim_geo_base"})
    publish_preview_views(merged, clean, f"{warehouse}/previews")
    out = geo.join(staged["dim_prestacion_geo"], GEO, "left").join(staged["dim_calidad_geo"], GEO, "left")
    return out.select(*GEO, "total_prestadores", "operativos_total", "suspendidos_total", "fecha_ult_muestra",
                      "estado_ph", "estado_cloro", "mediciones")


DAILY_TABLES = ("stg_old", "stg_new", "stg_api", "clean_staging", "clean_calidad", "rechazos_calidad", "dim_geo",
                "dim_prestadores", "dim_prestacion_geo", "dim_calidad_geo")


def run_daily_etl(spark: SparkSession, lines: DataFrame, pages: DataFrame, previous_prestadores: DataFrame,
                  warehouse: str, as_of: dt.date = rules.DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """The daily load from delivered CSV lines and recorded API pages: staging
    tables, then :func:`build_warehouse`. Returns the stored rows per table.

    The staging tables are committed before the clean tables are built, so
    that they can be examined when the gate stops the run. Rows are numbered
    by their place in the deliveries, never by the order in which lines and
    pages are stored.
    """
    run_id = run_id or as_of.strftime("%Y%m%d")
    attempt = PB.new_attempt()
    staged, paths = {}, {}
    for name, rows in [("stg_old", CL.ingest_provider_csv(lines)), ("stg_new", CL.ingest_measurement_csv(lines)),
                       ("stg_api", AP.read_api_pages(pages))]:
        staged[name], paths[name] = PB.write_version(rows, warehouse, name, run_id, attempt)
    PB.commit(spark, warehouse, run_id, attempt, paths)
    delivered = ["archivo", "numero"]
    build_warehouse(spark, assign_ids(staged["stg_old"], delivered, 0, id_col="fila"),
                    assign_ids(staged["stg_api"], ["consulta", "desplazamiento", "posicion"], 0, id_col="registro"),
                    assign_ids(staged["stg_new"], delivered, 0, id_col="fila"), previous_prestadores, warehouse, as_of, run_id)
    published = PB.run_paths(spark, warehouse, run_id)
    counts = [PB.read_version(spark, published[name]).agg(F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas"))
              for name in DAILY_TABLES]
    return reduce(DataFrame.unionByName, counts)


def build_star_warehouse(spark: SparkSession, csv: DataFrame, api: DataFrame, samples: DataFrame, warehouse: str,
                         as_of: dt.date = rules.DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Load strictly cleaned providers and clean water quality into a stored
    star model: ``dim_prestador``, ``fact_servicio`` and ``fact_calidad``.

    A provider takes all its attributes from one clean row, the first by
    department, municipality and service. Facts are only appended: a fact key
    already stored is skipped. If an expectation on the water-quality table
    fails, nothing is published. Rejected rows are stored with the run.
    Returns the service facts with the attributes of their provider.
    """
    run_id = run_id or as_of.strftime("%Y%m%d")
    attempt = PB.new_attempt()
    paths: dict[str, str] = {}

    def write(df, name):
        out, paths[name] = PB.write_version(df, warehouse, name, run_id, attempt)
        return out

    def previous(name, empty):
        table = PB.read_current(spark, warehouse, name, before_run=run_id)
        return empty(spark) if table is None else table

    providers = write(PR.clean_providers_strict(csv, api), "clean_prestadores")
    write(PR.provider_rejects_strict(csv, api), "rechazos_prestadores")
    clean, rejected = M.clean_and_rejected(samples, as_of)
    clean = write(clean, "clean_calidad")
    write(rejected, "rechazos_calidad")
    GT.enforce_expectations(GT.run_expectations(clean))

    one_each = dedupe_by_key(providers, ["provider_id"], [*GEO, "servicio"])
    absent = [c for c in ST.PRESTADOR_COLUMNS if c not in one_each.columns]
    dim, services = ST.load_star(
        previous("dim_prestador", ST.empty_dimension), previous("fact_servicio", ST.empty_service_facts),
        one_each.select("*", *[F.lit(None).cast("string").alias(c) for c in absent]),
        providers.select("provider_id", "servicio", "estado", F.lit(as_of).alias("fecha")), as_of)
    quality = ST.append_facts(previous("fact_calidad", ST.empty_quality_facts), ST.stage_quality_facts(clean, as_of),
                              ST.FACT_CALIDAD_KEY, ST.FACT_CALIDAD_COLUMNS)
    dim, services = write(dim, "dim_prestador"), write(services, "fact_servicio")
    write(quality, "fact_calidad")
    PB.commit(spark, warehouse, run_id, attempt, paths)
    return services.join(dim, "provider_id").select("provider_id", "servicio", "fecha", "estado", "nombre", "clasificacion", *GEO)
