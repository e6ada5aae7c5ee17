"""Stored star model and the daily run, loaded more than once. Input rows
that the tests add are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cauce import jobs
from cauce.plans import measurements as M
from cauce.plans import review_reports as RR
from cauce.plans import warehouse as WH
from cauce.sources import publish as PB
from tests.rows import API_SCHEMA, CSV_SCHEMA, measurements, registry_row, sample


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_star_model_appends_facts_and_keeps_ids(spark):
    base = tempfile.mkdtemp(prefix="cauce-test-star-")
    api = spark.createDataFrame([], API_SCHEMA)
    first_day, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)

    def load(day, providers, readings):
        return WH.build_star_warehouse(spark, spark.createDataFrame(providers, CSV_SCHEMA), api,
                                       measurements(spark, readings), base, day)

    day_one = [registry_row(1, nit="1"), registry_row(2, nit="2")], [sample(1), sample(2, fecha="sin fecha")]
    assert load(first_day, *day_one).count() == 2
    facts = {name: _rows(PB.read_current(spark, base, name)) for name in ("fact_servicio", "fact_calidad")}
    load(first_day, *day_one)
    assert all(_rows(PB.read_current(spark, base, name)) == rows for name, rows in facts.items())
    assert [r.motivo for r in PB.read_current(spark, base, "rechazos_calidad").collect()] == ["fecha_invalida"]

    later = load(next_day, [registry_row(1, nit="2", nombre="Nuevo"), registry_row(2, nit="3")], [sample(1, res="9"), sample(2, par="Cloro")])
    assert {(r.provider_id, r.fecha.day, r.nombre) for r in later.collect()} == {
        ("1", 1, "AGUAS DEL RIO"), ("2", 1, "NUEVO"), ("2", 2, "NUEVO"), ("3", 2, "AGUAS DEL RIO")}
    for name, rows in facts.items():
        now = _rows(PB.read_current(spark, base, name))
        assert set(rows) <= set(now) and len({r[0] for r in now}) == len(now) > len(rows)


def test_daily_run_accounts_for_every_delivered_row(spark, small):
    base = tempfile.mkdtemp(prefix="cauce-test-daily-")
    counts = {r.tabla: r.filas for r in jobs.run_daily_etl(spark, small, warehouse=base).collect()}
    assert set(counts) == set(WH.DAILY_TABLES)
    assert counts["clean_calidad"] + counts["rechazos_calidad"] == counts["stg_new"] == jobs.ingest_measurement_csv(spark, small).count()
    assert counts == {r.tabla: r.filas for r in jobs.run_daily_etl(spark, small, warehouse=base).collect()}


def test_strict_warehouse_stores_both_quarantines(spark, small):
    base = tempfile.mkdtemp(prefix="cauce-test-strict-")
    jobs.build_warehouse(spark, small, warehouse=base, provider_mode="strict")
    for table, job in [("rechazos_prestadores", jobs.provider_rejects_strict), ("rechazos_calidad", jobs.measurement_rejects)]:
        assert _rows(PB.read_current(spark, base, table)) == _rows(job(spark, small))


def test_published_dimension_only_misses_absent_providers(spark, small):
    left = RR.dimension_changes(jobs.build_dim_prestadores(spark, small), jobs.merge_providers_lenient(spark, small))
    assert {r.cambio for r in left.collect()} <= {"ausente"}


def test_preview_views_change_together(spark, small, tmp_path, monkeypatch):
    samples = spark.read.parquet(f"{small}/muestras_calidad.parquet")
    providers = jobs.merge_providers_lenient(spark, small)
    clean, base = M.clean_measurements(samples).orderBy("departamento", "municipio", "fecha_muestra", "parametro", "nombre_punto"), str(tmp_path / "previews")
    WH.publish_preview_views(providers, clean, base)
    other = spark.newSession()
    WH.create_preview_views(other, base)

    def shown():
        return [other.table(name).count() for name in WH.PREVIEW_COLUMNS]

    first = shown()
    assert first == [providers.count(), clean.count(), jobs.calidad_daily_agg(spark, small).count()]
    got = other.table("v_clean_calidad_preview")
    assert got.columns == WH.PREVIEW_COLUMNS["v_clean_calidad_preview"] and got.exceptAll(clean.select(*got.columns)).count() == 0
    with monkeypatch.context() as stopped:
        stopped.setattr(WH, "create_preview_views", lambda *_: None)
        stopped.setattr(WH.Q, "daily_aggregate", lambda _: clean.select(F.raise_error(F.lit("stopped")).alias("departamento"), *[F.lit(1).alias(c) for c in WH.PREVIEW_COLUMNS["v_clean_calidad_agg"][1:]]))
        with pytest.raises(Exception, match="stopped"):
            WH.publish_preview_views(providers.limit(2), clean.limit(3), base)
    assert shown() == first
    WH.publish_preview_views(providers.limit(2), clean.limit(3), base)
    assert shown()[:2] == [2, 3] and shown()[2] <= 3


def test_next_run_shares_unchanged_buckets(spark, small):
    base = tempfile.mkdtemp(prefix="cauce-test-buckets-")
    first = _rows(jobs.build_warehouse(spark, small, warehouse=base, run_id="1"))
    tables = ["dim_prestadores", "dim_prestacion_geo", "dim_calidad_geo"]
    stored = {name: _rows(PB.read_current(spark, base, name)) for name in tables}
    assert _rows(jobs.build_warehouse(spark, small, warehouse=base, run_id="2")) == first
    for name in tables:
        files = [set(PB.read_version(spark, PB.run_paths(spark, base, run)[name]).inputFiles()) for run in "12"]
        assert files[0] == files[1] and _rows(PB.read_current(spark, base, name)) == stored[name]
