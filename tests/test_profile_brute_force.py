"""Profiling jobs at sf0.01 against plain pandas and numpy versions written
from the rules."""

import math

import numpy as np
import pandas as pd
import pytest

from cauce import jobs
from cauce.functions.numbers import parse_number_like
from cauce.plans import rules


@pytest.fixture(scope="module")
def samples_pd(medium):
    return pd.read_parquet(f"{medium}/muestras_calidad.parquet")


@pytest.fixture(scope="module")
def parsed_pd(spark, medium):
    """Every column read as numbers; test_number_rule checks that reading itself."""
    table = spark.read.parquet(f"{medium}/muestras_calidad.parquet")
    return table.select(*[parse_number_like(c).alias(c) for c in rules.MEASUREMENT_CSV_COLUMNS]).toPandas()


@pytest.fixture(scope="module")
def numeric_pd(samples_pd, parsed_pd):
    present = samples_pd[parsed_pd.columns].notna().sum()
    return {c: parsed_pd[c].dropna().to_numpy() for c in parsed_pd if present[c] and parsed_pd[c].notna().sum() / present[c] >= 0.7}


def test_number_rule(spark):
    """Texts and their values, worked out by hand."""
    cases = [("7.1", 7.1), ("7,1", 7.1), (" 12 ", 12.0), ("-3,5", -3.5), ("1.234,5", 1234.5), ("1,234.5", 1234.5), ("1.234.567,8", 1234567.8),
             ("1,234", 1.234), ("1,234,567", None), ("1.2.3", None), ("12%", 0.12), ("12,5 %", 0.125), ("<0.5", 0.5), ("$ 40", 40.0), (".5", 0.5),
             ("5.", 5.0), ("ND", None), ("", None), ("   ", None), ("-", None), ("3-4", None), (None, None)]
    got = spark.createDataFrame(list(enumerate(x for x, _ in cases)), "i int, t string").select("i", parse_number_like("t").alias("v")).collect()
    assert {cases[r.i][0]: r.v for r in got} == {text: pytest.approx(v) if v is not None else None for text, v in cases}


def test_outliers_and_box(spark, medium, numeric_pd):
    iqr = {r.columna: r for r in jobs.outliers_iqr(spark, medium).collect()}
    box = {r.columna: r for r in jobs.box_stats(spark, medium).collect()}
    z = {r.columna: r for r in jobs.outliers_zscore(spark, medium).collect()}
    assert set(iqr) == set(numeric_pd) == set(box) == set(z)
    for c, v in numeric_pd.items():
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert (iqr[c].q1, iqr[c].q3) == pytest.approx((q1, q3))
        assert iqr[c].atipicos == int(((v < lo) | (v > hi)).sum()) and iqr[c].n == len(v)
        assert (box[c].mediana, box[c].bigote_inferior, box[c].bigote_superior) == pytest.approx(
            (med, v[v >= lo].min(), v[v <= hi].max()))
        mean, sd = v.mean(), v.std()
        assert (z[c].media, z[c].desviacion) == pytest.approx((mean, sd))
        assert z[c].atipicos == int((np.abs(v - mean) > 3 * sd).sum())


def test_histogram_counts(spark, medium, numeric_pd):
    h = {}
    for r in jobs.histogram(spark, medium).collect():
        h.setdefault(r.columna, {})[r.bin] = r.frecuencia
    for c, v in numeric_pd.items():
        lo, hi = v.min(), v.max()
        w = (hi - lo) / 30
        bins = np.ones(len(v), dtype=int) if w == 0 else np.minimum(np.floor((v - lo) / w).astype(int) + 1, 30)
        want = {b: int((bins == b).sum()) for b in range(1, 31)}
        assert h[c] == want


def test_correlation(spark, medium, parsed_pd, numeric_pd):
    cols = list(numeric_pd)
    want = parsed_pd[cols].corr(method="pearson", min_periods=2)
    for r in jobs.correlation_matrix(spark, medium).collect():
        expected = want.loc[r.columna_a, r.columna_b]
        if math.isnan(expected):
            assert r.correlacion is None
        else:
            assert r.correlacion == pytest.approx(expected, abs=1e-9)


def _categorical(df):
    excluded = set(rules.PROFILE_EXCLUDED_NAMES)
    return [c for c in df.columns if df[c].dtype == object and c.upper() not in excluded
            and not any(s in c.upper() for s in rules.PROFILE_EXCLUDED_SUBSTRINGS)]


def test_value_counts_and_categorical_summary(spark, medium):
    api = pd.read_parquet(f"{medium}/prestadores_api.parquet").drop(columns=["registro"])
    cats = _categorical(api)
    got = {(r.columna, r.rango): (r.valor, r.filas) for r in jobs.value_counts(spark, medium).collect()}
    summary = {r.columna: (r.nulos, r.distintos) for r in jobs.categorical_summary(spark, medium).collect()}
    for c in cats:
        counts = api[c].fillna("NULO").value_counts()
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (val, n) in enumerate(ordered, start=1):
            assert got[(c, i)] == (val, n)
        assert summary[c] == (int(api[c].isna().sum()), int(api[c].nunique(dropna=True)))


def test_rank_categoricals_entropy(spark, medium):
    csv = pd.read_parquet(f"{medium}/prestadores_csv.parquet").drop(columns=["fila"])
    got = {r.columna: r for r in jobs.rank_categoricals(spark, medium).collect()}
    for c, r in got.items():
        p = csv[c].value_counts(dropna=False, normalize=True).to_numpy()
        assert r.n_unicos == len(p)
        assert r.entropia == pytest.approx(float(-(p * np.log2(p)).sum()))


def test_scorecard(spark, medium, samples_pd):
    got = {r.columna: r for r in jobs.column_scorecard(spark, medium).collect()}
    assert set(got) == set(samples_pd.columns)
    for c in samples_pd.columns:
        nulls = int(samples_pd[c].isna().sum())
        assert (got[c].filas, got[c].nulos, got[c].distintos) == (len(samples_pd), nulls, samples_pd[c].nunique())


def test_describe_numbers_and_texts(spark, medium, samples_pd, numeric_pd):
    got = {(r.columna, r.estadistico): r.valor_num if r.valor_txt is None else r.valor_txt for r in jobs.describe_table(spark, medium).collect()}
    want = {}
    for c in rules.MEASUREMENT_CSV_COLUMNS:
        if c in numeric_pd:
            want |= {(c, k): v for k, v in pd.Series(numeric_pd[c]).describe().items()}
        else:
            counts = samples_pd[c].value_counts()
            top = min(counts.index[counts == counts.max()], key=lambda x: x.encode())
            want |= {(c, "count"): counts.sum(), (c, "unique"): len(counts), (c, "top"): top, (c, "freq"): counts.max()}
    assert got == {k: v if isinstance(v, str) else pytest.approx(v) for k, v in want.items()}


def test_columns_ranked_by_outliers(spark, medium, samples_pd, numeric_pd):
    outliers = {}
    for c, v in numeric_pd.items():
        q1, q3 = np.quantile(v, [0.25, 0.75])
        outliers[c] = int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
    ranked = sorted((-n, c) for c, n in outliers.items() if n >= 0.01 * len(samples_pd))
    got = sorted((r.rango, r.columna, r.atipicos_iqr, r.destacada) for r in jobs.rank_outlier_columns(spark, medium).collect())
    assert got == [(k, c, -n, k <= 4) for k, (n, c) in enumerate(ranked, 1)] and got


def test_mostly_numeric_registry_columns(spark, medium):
    table = spark.read.parquet(f"{medium}/prestadores_csv.parquet").drop("fila")
    numbers = table.select(*[parse_number_like(c).alias(c) for c in table.columns]).toPandas()
    present = table.toPandas().notna().sum()
    want = {c: (present[c], numbers[c].notna().sum(), numbers[c].notna().sum() / present[c] >= 0.7) for c in table.columns if present[c]}
    assert {r.columna: (r.no_nulos, r.convertibles, r.convertida) for r in jobs.infer_numeric_columns(spark, medium).collect()} == want
    kinds = dict(jobs.infer_numeric_columns(spark, medium, converted=True).dtypes)
    assert kinds == {c: "double" if c in want and want[c][2] else "string" for c in table.columns} and "double" in kinds.values()
