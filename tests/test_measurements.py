"""Water-quality cleaning rules and summaries on small built rows."""

import datetime as dt

from cauce.plans import measurements as M
from cauce.plans import quality_dimension as Q
from tests.rows import measurements, sample


def test_plausibility_and_coordinates(spark):
    raw = measurements(spark, [
        sample(1, par="PH", res="14"), sample(2, par="PH", res="14.1", fecha="2024-01-11"),
        sample(3, par="Clorofila", res="6"), sample(4, par="Cloruros", res="6"),
        sample(5, par="Turbidez", res="-1"), sample(6, lat="15", lon="-66"), sample(7, lat="16", lon="-70", point="P2"),
        sample(8, lat="4", lon="", point="P3"), sample(9, lat="4,5", lon="-70", point="P4"),
    ])
    got = {r.fila: r for r in M.parse_measurement_rows(raw).collect()}
    assert got[1].valor == 14.0 and got[2].valor is None
    assert got[3].valor is None and got[4].valor == 6.0
    assert got[5].valor is None
    assert (got[6].latitud, got[6].longitud) == (15.0, -66.0)
    for f in (7, 8, 9):
        assert (got[f].latitud, got[f].longitud) == (None, None)


def test_rejection_reasons_in_order(spark):
    raw = measurements(spark, [
        sample(1, dep=None), sample(2, fecha="sin fecha"), sample(3, fecha="1999-12-31"),
        sample(4, dep="La Guajira"), sample(5), sample(6), sample(7, fecha="2027-01-01"),
    ])
    got = {r.fila: r.motivo for r in M.measurement_rejects(raw, dt.date(2026, 12, 31)).collect()}
    assert got == {1: "clave_vacia", 2: "fecha_invalida", 3: "fecha_fuera_de_rango",
                   4: "departamento_fuera_de_catalogo", 6: "duplicado", 7: "fecha_fuera_de_rango"}
    kept = M.clean_measurements(raw)
    assert kept.count() == 1


def test_clean_keeps_lowest_fila_and_null_point_is_a_key(spark):
    raw = measurements(spark, [
        sample(10, res="1", point=None), sample(3, res="2", point=None), sample(4, res="3", point=" "),
        sample(5, res="", unit=None, point="P9"),
    ])
    clean = {(r.nombre_punto,): r for r in M.clean_measurements(raw).collect()}
    assert clean[(None,)].valor == 2.0
    assert clean[("P9",)].unidad == "U pH"
    # The blank point trims to NULL and joins the NULL key; fila 3 survives.
    assert len(clean) == 2


def test_quality_status_per_municipality(spark):
    raw = measurements(spark, [
        sample(1, mun="Sin Ph", par="Turbidez", res="1"),
        sample(2, mun="Ph Nulo", par="pH", res="ND"),
        sample(3, mun="Alerta", par="pH in situ", res="15"),
        sample(4, mun="Alerta", par="Cloro residual", res="1", point=None),
        sample(5, mun="Alerta", par="Cloro residual", res="1", point=None, fecha="2024-01-11"),
        sample(6, mun="Alerta", par="Cloro residual", res="1", point="P1", fecha="2024-01-12"),
    ])
    dim = {r.municipio: r for r in Q.quality_by_geo(M.clean_measurements(raw)).collect()}
    assert dim["SIN PH"].estado_ph == "SIN_DATO"
    assert dim["PH NULO"].estado_ph == "OK"
    assert dim["ALERTA"].estado_ph == "ALERTA" and dim["ALERTA"].estado_cloro == "OK"
    assert dim["ALERTA"].puntos_monitoreo == 2 and dim["ALERTA"].mediciones == 4
    assert dim["ALERTA"].fecha_ult_muestra == dt.date(2024, 1, 12)


def test_result_does_not_depend_on_partitioning(spark, small):
    raw = spark.read.parquet(f"{small}/muestras_calidad.parquet")
    a = sorted(M.clean_measurements(raw).collect())
    b = sorted(M.clean_measurements(raw.repartition(13)).collect())
    assert a == b
