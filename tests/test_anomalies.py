"""Anomaly scores against a numpy version of the same model."""

import datetime as dt

import pandas as pd
import pytest

from cauce.plans import anomalies as A
from cauce.plans import measurements as M


def test_scores_match_numpy(spark, medium):
    raw = spark.read.parquet(f"{medium}/muestras_calidad.parquet")
    clean = M.clean_measurements(raw, with_flags=True)
    got = A.score_readings(clean, min_support=30).toPandas()
    pdf = clean.toPandas()
    pdf["mes"] = pd.to_datetime(pdf["fecha_muestra"]).dt.month
    levels = [("parametro_departamento_mes", ["parametro", "departamento", "mes"]),
              ("parametro_mes", ["parametro", "mes"]), ("parametro", ["parametro"])]
    stats = {}
    for name, keys in levels:
        g = pdf[pdf["valor_origen"] == 0].groupby(keys)["valor"]
        stats[name] = pd.DataFrame({"n": g.count(), "m": g.mean(), "s": g.std(ddof=1)})
    got["mes"] = pd.to_datetime(got["fecha_muestra"]).dt.month
    checked = 0
    for row in got.sample(n=min(400, len(got)), random_state=1).itertuples():
        level = None
        for name, keys in levels:
            key = tuple(getattr(row, k) for k in keys)
            key = key[0] if len(key) == 1 else key
            if key in stats[name].index:
                st = stats[name].loc[key]
                if st.n >= 30 and st.s > 0:
                    level = (name, st.m, st.s)
                    break
        if level is None:
            assert row.nivel_modelo is None or pd.isna(row.nivel_modelo)
            continue
        assert row.nivel_modelo == level[0]
        if not pd.isna(row.puntaje):
            assert row.puntaje == pytest.approx(abs(row.valor - level[1]) / level[2])
            assert row.anomala == (abs(row.valor - level[1]) / level[2] > 3.5)
        checked += 1
    assert checked > 100


def test_planted_outliers_are_flagged(spark):
    """Invented readings: sixty ordinary ones, two far off, and one filled in."""
    day = dt.date(2024, 3, 5)
    rows = [("A", "B", day, "PH", 7 + (k % 7) / 10, "u", f"p{k}", 0) for k in range(60)]
    rows += [("A", "B", day, "PH", 13.0, "u", "high", 0), ("A", "B", day, "PH", 1.0, "u", "low", 0), ("A", "B", day, "PH", 13.0, "u", "filled", 1)]
    clean = spark.createDataFrame(rows, "departamento string, municipio string, fecha_muestra date, parametro string, valor double, "
                                        "unidad string, nombre_punto string, valor_origen int")
    assert {r.nombre_punto for r in A.score_readings(clean).where("anomala").collect()} == {"high", "low"}
