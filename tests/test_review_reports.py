"""Review reports on small invented deliveries."""

import datetime as dt

from cauce.plans import review_reports as R

_COLUMNS = ("fila long, archivo string, departamento string, municipio string, fecha string, propiedad_observada string, resultado string, "
            "unidad_del_resultado string, nombre_del_punto_de_monitoreo string, latitud string, longitud string")


def _row(k, file, *values):
    return (k, file, *values, "u", None, None, None)


def test_delivery_completeness(spark):
    rows = [_row(1, "a", "Boyacá", "Tunja", "2020-01-02", "pH", "7"), _row(2, "a", " ", None, "sin fecha", "pH", "7"), _row(3, "b", "x", "y", "", "", "7")]
    got = {r.archivo: tuple(r)[1:] for r in R.delivery_completeness(spark.createDataFrame(rows, _COLUMNS)).collect()}
    assert got == {"a": (2, 1, 1, 0, 0, 1, 0.5), "b": (1, 0, 0, 1, 1, 1, 0.0)}


def test_exceedance_trend(spark):
    day = "2020-01-02"
    rows = [_row(k, "a", "Boyacá", "Tunja", day, p, v) for k, (p, v) in enumerate(
        [("pH", "7"), ("ph", "14.5"), ("pH", "14.5"), ("Cloro libre", "5"), ("Dureza", "-1"), ("Dureza total", "-1"), ("pH", "ND")])]
    got = {(r.departamento, r.familia, r.mes, r.lecturas, r.fuera) for r in R.exceedance_trend(spark.createDataFrame(rows, _COLUMNS)).collect()}
    month = dt.date(2020, 1, 1)
    assert got == {("BOYACA", "PH", month, 3, 2), ("BOYACA", "CLORO", month, 1, 0), ("BOYACA", "DUREZA", month, 1, 1)}


def test_service_coverage(spark):
    clean = spark.createDataFrame([("A", "x"), ("A", "x"), ("A", "y"), ("B", "z")], "departamento string, municipio string")
    merged = spark.createDataFrame([("A", "x", "ACUEDUCTO", "OPERATIVA")] * 2 + [("A", "y", "ACUEDUCTO", None), ("A", "y", "ASEO", "OPERATIVA"), ("C", "x", "ACUEDUCTO", "OPERATIVA")],
                                   "departamento string, municipio string, servicio string, estado string")
    assert {tuple(r) for r in R.service_coverage(clean, merged).collect()} == {("A", 2, 1, 0.5), ("B", 1, 0, 0.0)}
