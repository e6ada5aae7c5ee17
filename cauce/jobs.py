"""Jobs: one function per published table or report.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet`` (``muestras_calidad``, ``prestadores_csv``,
``prestadores_api``, ``paginas_api``, ``lineas_csv``,
``prestadores_previos``, ``prestador_stage``, ``servicio_stage``), and
returns a DataFrame. Jobs that publish also write under the session's shared
folder (``spark.checkpoint.dir``). Optional keyword arguments carry the
run's parameters, such as the as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import profiling as P
from cauce.plans import anomalies as AN
from cauce.plans import entities as EN
from cauce.plans import gate as GT
from cauce.plans import incremental as IN
from cauce.plans import geography as G
from cauce.plans import measurement_reports as MR
from cauce.plans import measurements as M
from cauce.plans import profiles as PF
from cauce.plans import provider_reports as RP
from cauce.plans import providers as PR
from cauce.plans import quality_dimension as Q
from cauce.plans import review_reports as RR
from cauce.plans import rules
from cauce.plans import star as ST
from cauce.plans import warehouse as WH
from cauce.session import materialize, run_folder
from cauce.sources import api_pages as AP
from cauce.sources import csv_lines as CL
from cauce.sources.tables import read_table, table_path
from cauce.streaming import measurements as SM


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "muestras_calidad")


def _kept(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """The clean table without imputed units and values, for reports that read neither."""
    return M.kept_measurements(_samples(spark, folder), as_of)


# --- measurements -----------------------------------------------------------

def parse_measurement_rows(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per-row water-quality rules; rejected rows dropped."""
    return M.parse_measurement_rows(_samples(spark, folder), as_of)


def clean_measurements(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The clean water-quality table."""
    return M.clean_measurements(_samples(spark, folder), as_of)


def measurement_rejects(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Quarantine of the rows that cleaning drops, with the first reason."""
    return M.measurement_rejects(_samples(spark, folder), as_of)


def imputation_summary(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """How much of each parameter's clean data is imputed."""
    return M.imputation_summary(_samples(spark, folder), as_of)


# --- water-quality dimension and reports ------------------------------------

def build_dim_calidad_geo(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Traffic-light water-quality status per municipality."""
    return Q.quality_by_geo(clean_measurements(spark, folder, as_of))


def calidad_daily_agg(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Lower median value and most frequent unit per municipality, day and parameter."""
    return Q.daily_aggregate(clean_measurements(spark, folder, as_of))


def department_quality_summary(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Municipalities per department by pH and chlorine status."""
    return Q.department_summary(build_dim_calidad_geo(spark, folder, as_of))


def calidad_grouping_sets(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Readings, municipalities and median per department and parameter, per
    department, per parameter and overall."""
    return Q.grouping_sets_summary(clean_measurements(spark, folder, as_of))


# --- providers --------------------------------------------------------------

def _csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prestadores_csv")


def _api(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prestadores_api")


def merge_providers_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient provider merge: every row, seat fallback, sentinels, de-duplicated."""
    return PR.merge_providers(_csv(spark, folder), _api(spark, folder))


def merge_providers_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient merge with place names folded like the water-quality data."""
    return PR.merge_providers(_csv(spark, folder), _api(spark, folder), fold_geo=True)


def clean_providers_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict provider cleaning."""
    return PR.clean_providers_strict(_csv(spark, folder), _api(spark, folder))


def provider_rejects_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the provider rows strict cleaning drops."""
    return PR.provider_rejects_strict(_csv(spark, folder), _api(spark, folder))


def build_dim_prestacion_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers per municipality, overall, by service and by status."""
    return RP.provision_by_geo(merge_providers_lenient(spark, folder))


def build_dim_prestadores(spark: SparkSession, folder: str) -> DataFrame:
    """Provider dimension upserted into the previously published one."""
    return RP.build_dim_prestadores(merge_providers_lenient(spark, folder),
                                    read_table(spark, folder, "prestadores_previos"))


def providers_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers per municipality and service."""
    return RP.providers_by_service(merge_providers_lenient(spark, folder))


def operating_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of operating and suspended providers per municipality."""
    return RP.operating_share(build_dim_prestacion_geo(spark, folder))


def provider_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Provider ids of the merge carrying more than one name."""
    return RP.provider_key_collisions(merge_providers_lenient(spark, folder))


def check_contact_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Doubtful e-mail addresses and phone numbers in the merged providers."""
    return RP.check_contact_patterns(merge_providers_lenient(spark, folder))


def check_sentinel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the unknown sentinel in merged provider columns."""
    return RP.check_sentinel_share(merge_providers_lenient(spark, folder))


def cross_source_provider_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Providers listed in both the CSV registry and the API."""
    return RP.cross_source_overlap(_csv(spark, folder), _api(spark, folder))


def department_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw department spellings with their normal form and catalogue status."""
    return RP.department_spelling_audit(_samples(spark, folder), _csv(spark, folder), _api(spark, folder))


def approx_providers_per_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct providers per municipality, by HyperLogLog sketches
    that start as lists of values and so count small groups exactly."""
    merged = merge_providers_lenient(spark, folder)
    geo = [F.upper(F.trim(F.coalesce(F.col(c), F.lit("")))).alias(c) for c in ("departamento", "municipio")]
    return merged.select(*geo, "provider_id").groupBy("departamento", "municipio").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("provider_id", F.lit(14))).cast("long").alias("prestadores_aprox"))


def provider_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Provider entities linked by tax id or normalised name and place."""
    return EN.provider_entities(_csv(spark, folder), _api(spark, folder))


def provider_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive reports with the same status per provider service."""
    return EN.status_history(read_table(spark, folder, "servicio_stage"))


def latest_service_status_asof(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Status of every provider service as of a date."""
    return EN.latest_status_as_of(read_table(spark, folder, "servicio_stage"), as_of)


# --- geography and cross-source reports ---------------------------------------

def build_dim_geo(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Conformed geography from clean providers and clean water quality."""
    return G.build_dim_geo(merge_providers_lenient(spark, folder), parse_measurement_rows(spark, folder, as_of))


def geo_key_validation(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Places added to a provider-only geography so that the three geographic
    dimensions have no orphan; fails if an orphan remains."""
    merged = materialize(merge_providers_lenient(spark, folder))
    clean = _kept(spark, folder, as_of)
    base = G.conformed_places(merged)
    children = [("dim_prestadores", RP.build_dim_prestadores(merged, read_table(spark, folder, "prestadores_previos"))),
                ("dim_prestacion_geo", RP.provision_by_geo(merged)),
                ("dim_calidad_geo", Q.quality_by_geo(clean))]
    added = materialize(G.backfill_geo(base, children))
    G.validate_geo_keys(base.unionByName(added.select("departamento", "municipio")), children)
    return added


def geo_spelling_conflicts(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Places that providers and water quality spell differently only by accents."""
    return G.geo_spelling_conflicts(merge_providers_lenient(spark, folder), parse_measurement_rows(spark, folder, as_of))


def alert_municipalities_with_providers(spark: SparkSession, folder: str,
                                        as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Municipalities in water-quality alert with their aqueduct providers."""
    return G.alert_municipalities_with_providers(build_dim_calidad_geo(spark, folder, as_of),
                                                 RP.provision_by_geo(merge_providers_folded(spark, folder)))


def sampled_without_provider(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Sampled municipalities without any registered provider."""
    return G.sampled_without_provider(Q.quality_by_geo(_kept(spark, folder, as_of)),
                                      merge_providers_folded(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF, dias: int = 90) -> DataFrame:
    """Municipalities without a recent sample, including those never sampled."""
    clean = materialize(_kept(spark, folder, as_of))
    dim_geo = G.build_dim_geo(merge_providers_lenient(spark, folder), clean)
    return G.coverage_gaps(dim_geo, Q.quality_by_geo(clean), as_of, dias)


# --- measurement reports ---------------------------------------------------------

def monthly_parameter_trend(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly readings, municipalities, mean and median per department and parameter."""
    return MR.monthly_parameter_trend(clean_measurements(spark, folder, as_of))


def point_latest_reading(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Latest reading of every parameter at every named point."""
    return MR.point_latest_reading(clean_measurements(spark, folder, as_of))


def sampling_gaps_by_point(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Sampling regularity per monitoring point."""
    return MR.sampling_gaps_by_point(_kept(spark, folder, as_of))


def rolling_ph_alert_rate(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Trailing 30-day share of out-of-range pH readings per municipality."""
    return MR.rolling_ph_alert_rate(M.annotate_measurements(_samples(spark, folder), as_of, keep=()))


def unit_inconsistency(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Parameters reported in more than one unit."""
    return MR.unit_inconsistency(parse_measurement_rows(spark, folder, as_of))


def municipality_coordinates(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Representative coordinates per municipality."""
    return MR.municipality_coordinates(_kept(spark, folder, as_of))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows and worst delay per delivery file."""
    return MR.late_arrival_report(M.annotate_measurements(_samples(spark, folder)))


def approx_parameter_quantiles(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per parameter."""
    return MR.approx_parameter_quantiles(clean_measurements(spark, folder, as_of))


# --- checks and loads ----------------------------------------------------------

def quality_gate(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The twelve gate metrics over the clean tables (report only, no raise)."""
    merged = materialize(merge_providers_lenient(spark, folder))
    clean = materialize(clean_measurements(spark, folder, as_of))
    return GT.quality_gate(merged, clean, as_of)


def run_expectation_suite(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The declared expectation suite on the clean water-quality table."""
    return GT.run_expectations(M.kept_measurements(_samples(spark, folder), as_of))


def load_star_model(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Star load into an empty model: provider dimension upserted, service
    facts appended; returns the fact table."""
    _, new_facts = ST.load_star(ST.empty_dimension(spark), ST.empty_service_facts(spark),
                                read_table(spark, folder, "prestador_stage"),
                                read_table(spark, folder, "servicio_stage"), as_of)
    return new_facts


def load_fact_calidad(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Water-quality facts appended into an empty fact table."""
    staged = ST.stage_quality_facts(clean_measurements(spark, folder, as_of), as_of)
    return ST.append_facts(ST.empty_quality_facts(spark), staged, ST.FACT_CALIDAD_KEY, ST.FACT_CALIDAD_COLUMNS)


# --- profiling -----------------------------------------------------------------------

def standardize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Locale-aware numbers of the result and coordinate columns."""
    return PF.standardize_numbers(_samples(spark, folder))


def infer_numeric_columns(spark: SparkSession, folder: str, min_ratio: float = 0.7, converted: bool = False) -> DataFrame:
    """Report of which provider-registry columns are mostly numbers or, with
    ``converted``, the registry with those columns as numbers."""
    table, report = P.infer_numeric_columns(PF.registry_without_position(_csv(spark, folder)), min_ratio=min_ratio)
    return table if converted else report


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of the delivered water-quality columns."""
    m, _ = PF.numeric_measurements(_samples(spark, folder), keep_text=True)
    return P.describe_table(m)


def histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of the numeric delivered columns."""
    m, numeric = PF.numeric_measurements(_samples(spark, folder))
    return P.histogram(m, numeric, bins)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the numeric delivered columns."""
    m, numeric = PF.numeric_measurements(_samples(spark, folder))
    return P.box_stats(m, numeric)


def outliers_iqr(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences and outliers of the numeric delivered columns."""
    m, numeric = PF.numeric_measurements(_samples(spark, folder))
    return P.outliers_iqr(m, numeric, k)


def outliers_zscore(spark: SparkSession, folder: str, z: float = 3.0) -> DataFrame:
    """Z-score outliers of the numeric delivered columns."""
    m, numeric = PF.numeric_measurements(_samples(spark, folder))
    return P.outliers_zscore(m, numeric, z)


def rank_outlier_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns ranked by interquartile outliers."""
    return PF.rank_outlier_columns(_samples(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric delivered columns."""
    m, numeric = PF.numeric_measurements(_samples(spark, folder))
    return P.correlation_matrix(m, numeric)


def column_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column scorecard of the water-quality table as stored."""
    return P.column_scorecard(_samples(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and percentage of every provider-registry column."""
    return P.null_profile(PF.registry_without_position(_csv(spark, folder)))


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per pattern of NULL API provider fields."""
    return P.null_patterns(PF.api_without_position(_api(spark, folder)), list(rules.PROVIDER_API_FIELDS))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows of the provider registry."""
    return P.duplicate_rows(PF.registry_without_position(_csv(spark, folder)))


def sample_rows(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Repeatable small sample of API provider records."""
    return P.sample_rows(_api(spark, folder), n, seed)


def rank_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """The four most informative categorical registry columns."""
    table = PF.registry_without_position(_csv(spark, folder))
    return P.rank_categoricals(table, PF.categorical_columns(table))


def top_k_with_other(spark: SparkSession, folder: str) -> DataFrame:
    """Top nine values plus OTROS for the chosen registry columns."""
    return PF.top_k_with_other(_csv(spark, folder))


def value_counts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top values with shares of the API records' categorical columns."""
    table = PF.api_without_position(_api(spark, folder))
    return P.value_counts(table, PF.categorical_columns(table), k)


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and distinct counts of the API records' categorical columns."""
    table = PF.api_without_position(_api(spark, folder))
    return P.categorical_summary(table, PF.categorical_columns(table))


def export_profile_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the six profiling reports of the API records as CSV and return
    the NULL report read back from its file."""
    out_dir = out_dir or run_folder(spark, "profiles")
    paths = PF.export_profile(_api(spark, folder), out_dir)
    return PF.read_null_report(spark, paths["nulos"])


# --- ingestion -------------------------------------------------------------------------

def ingest_measurement_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Water-quality staging table from raw delivered CSV lines."""
    return CL.ingest_measurement_csv(read_table(spark, folder, "lineas_csv"))


def ingest_provider_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Provider staging table from raw delivered CSV lines."""
    return CL.ingest_provider_csv(read_table(spark, folder, "lineas_csv"))


def ingest_provider_api(spark: SparkSession, folder: str) -> DataFrame:
    """Provider staging records from recorded API pages."""
    return AP.read_api_pages(read_table(spark, folder, "paginas_api"))


# --- warehouse run, refreshes and views ----------------------------------------------------

def build_warehouse(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                    warehouse: str | None = None, run_id: str | None = None,
                    provider_mode: str = "lenient") -> DataFrame:
    """The daily run: clean, gate, build and upsert the dimensions, backfill
    and validate geography, publish all tables together. Returns the
    geography joined to the provision and water-quality dimensions."""
    warehouse = warehouse or run_folder(spark, "warehouse")
    return WH.build_warehouse(spark, _csv(spark, folder), _api(spark, folder), _samples(spark, folder),
                              read_table(spark, folder, "prestadores_previos"), warehouse, as_of, run_id, provider_mode)


def run_daily_etl(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                  warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """The daily run from delivered CSV lines and API pages to the published
    dimensions. Returns the stored rows per table."""
    return WH.run_daily_etl(spark, read_table(spark, folder, "lineas_csv"), read_table(spark, folder, "paginas_api"),
                            read_table(spark, folder, "prestadores_previos"),
                            warehouse or run_folder(spark, "warehouse"), as_of, run_id)


def build_star_warehouse(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                         warehouse: str | None = None, run_id: str | None = None) -> DataFrame:
    """Stored provider dimension, service facts and water-quality facts.
    Returns the service facts with their provider's attributes."""
    return WH.build_star_warehouse(spark, _csv(spark, folder), _api(spark, folder), _samples(spark, folder),
                                   warehouse or run_folder(spark, "star"), as_of, run_id)


def publish_preview_views(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                          base: str | None = None) -> DataFrame:
    """Publish a new edition of the preview views and return the water-quality preview."""
    clean = materialize(clean_measurements(spark, folder, as_of))
    WH.publish_preview_views(merge_providers_lenient(spark, folder), clean, base or run_folder(spark, "previews"))
    return spark.table("v_clean_calidad_preview")


def incremental_measurement_refresh(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                                    state: str | None = None, files_per_refresh: int | None = None) -> DataFrame:
    """Refresh the clean water-quality table delivery by delivery; returns
    the clean table after every pending delivery is processed."""
    state = state or run_folder(spark, "incremental")
    IN.refresh(spark, _samples(spark, folder), state, as_of, files_per_refresh)
    return IN.current_clean(spark, state)


def recall_delivery(spark: SparkSession, folder: str, archivo: str | None = None, as_of: dt.date = rules.DEFAULT_AS_OF,
                    state: str | None = None) -> DataFrame:
    """Withdraw a delivery file (by default the one with the most rows) from
    the stored clean water-quality table; returns the table without it."""
    state, samples = state or run_folder(spark, "incremental"), _samples(spark, folder)
    IN.refresh(spark, samples, state, as_of)
    largest = samples.groupBy("archivo").count().orderBy(F.desc("count"), "archivo").first()
    if archivo is not None or largest is not None:
        IN.recall(spark, state, archivo if archivo is not None else largest["archivo"])
    return IN.current_clean(spark, state)


def learned_reading_anomalies(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Anomaly score of every clean reading against its parameter, place and season."""
    return AN.score_readings(materialize(M.clean_measurements(_samples(spark, folder), as_of, with_flags=True)))


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without required fields per water-quality delivery file."""
    return RR.delivery_completeness(_samples(spark, folder))


def parameter_exceedance_trend(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly share of readings outside the plausible range."""
    return RR.exceedance_trend(_samples(spark, folder), as_of)


def provider_service_coverage(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Share of sampled municipalities with an operating aqueduct provider."""
    return RR.service_coverage(_kept(spark, folder, as_of), merge_providers_folded(spark, folder))


def provider_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and vanished providers since the published dimension."""
    return RR.dimension_changes(read_table(spark, folder, "prestadores_previos"), merge_providers_lenient(spark, folder))


def reading_collision_review(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Clean readings that share municipality, day and parameter."""
    return RR.colliding_readings(clean_measurements(spark, folder, as_of))


# --- streaming ----------------------------------------------------------------------------------

def _stream_source(spark: SparkSession, folder: str) -> DataFrame:
    return SM.measurement_stream(spark, table_path(folder, "muestras_calidad"))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_measurement_ingest(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                              out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the measurement rows, append one row per sample key; returns
    the output table once everything available has arrived."""
    base = run_folder(spark, "streams", "ingest")
    out_dir, checkpoint = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    _run_to_end(SM.start_ingest(_stream_source(spark, folder), out_dir, checkpoint, as_of))
    result = SM.read_ingested(spark, out_dir)
    if result is None:
        return spark.createDataFrame([], "fila long, recibido timestamp_ntz, departamento string, municipio string, "
                                         "fecha_muestra date, parametro string, valor double, unidad string, "
                                         "nombre_punto string, latitud double, longitud double")
    return result


def stream_daily_sample_counts(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                               out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming on-time sample counts per municipality, parameter and day."""
    base = run_folder(spark, "streams", "daily_counts")
    out_dir, checkpoint = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    _run_to_end(SM.start_daily_counts(_stream_source(spark, folder), out_dir, checkpoint, as_of))
    result = SM.read_latest(spark, out_dir, SM.DAILY_KEYS)
    if result is None:
        return spark.createDataFrame([], "departamento string, municipio string, parametro string, "
                                         "fecha_muestra date, muestras long, puntos long")
    return result.select(*SM.DAILY_KEYS, "muestras", "puntos")


def stream_quality_alerts(spark: SparkSession, folder: str, as_of: dt.date = rules.DEFAULT_AS_OF,
                          out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming pH and chlorine alerts per municipality, day and family."""
    base = run_folder(spark, "streams", "alerts")
    out_dir, checkpoint = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    _run_to_end(SM.start_quality_alerts(_stream_source(spark, folder), out_dir, checkpoint, as_of))
    result = SM.read_latest(spark, out_dir, SM.ALERT_KEYS)
    if result is None:
        return spark.createDataFrame([], "departamento string, municipio string, familia string, fecha_muestra date, "
                                         "primera_llegada timestamp_ntz, lecturas long, peor_valor double")
    return result.select(*SM.ALERT_KEYS, "primera_llegada", "lecturas", "peor_valor")
