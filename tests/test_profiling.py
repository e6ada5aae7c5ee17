"""Profiling reports on small built tables."""

import pytest

from cauce.operators import profiling as P


def test_outliers_iqr_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = P.outliers_iqr(df, ["x"]).collect()[0]
    assert (r.limite_inferior, r.limite_superior, r.atipicos, r.n) == (-2.75, 9.25, 1, 4)
    b = P.box_stats(df, ["x"]).collect()[0]
    assert (b.bigote_inferior, b.bigote_superior, b.atipicos) == (1.0, 3.0, 1)


def test_zscore_and_constant_column(spark):
    df = spark.createDataFrame([(float(i), 5.0) for i in range(20)] + [(1000.0, 5.0)], "x double, c double")
    got = {r.columna: r for r in P.outliers_zscore(df, ["x", "c"]).collect()}
    assert got["x"].atipicos == 1 and got["c"].atipicos == 0 and got["c"].desviacion == 0.0


def test_top_k_with_other(spark):
    ten = spark.createDataFrame([(f"v{i}",) for i in range(10)], "c string")
    eleven = spark.createDataFrame([(f"v{i}",) for i in range(11)] + [("v0",), (None,)], "c string")
    assert P.top_k_with_other(ten, ["c"]).count() == 10
    got = {r.valor: r.filas for r in P.top_k_with_other(eleven, ["c"]).collect()}
    assert len(got) == 10 and got["OTROS"] == 13 - sum(v for k, v in got.items() if k != "OTROS")
    assert got["v0"] == 2


def test_duplicates_and_null_profile(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "")], "x string, y string")
    d = P.duplicate_rows(df).collect()
    assert [(r.x, r.y, r.copias) for r in d] == [("a", None, 2)]
    nulls = {r.columna: (r.nulos, r.porcentaje) for r in P.null_profile(df).collect()}
    assert nulls == {"x": (0, 0.0), "y": (3, 75.0)}


def test_histogram_closed_last_bin_and_constant(spark):
    df = spark.createDataFrame([(0.0, 2.0), (1.0, 2.0), (3.0, 2.0)], "x double, k double")
    h = {(r.columna, r.bin): r.frecuencia for r in P.histogram(df, ["x", "k"], bins=3).collect()}
    assert h[("x", 1)] == 1 and h[("x", 2)] == 1 and h[("x", 3)] == 1
    assert h[("k", 1)] == 3 and h[("k", 2)] == 0


def test_correlation_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.columna_a, r.columna_b): r.correlacion for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(0.9933992677987828) and got[("b", "a")] == got[("a", "b")]


def test_rank_categoricals_tops_up(spark):
    df = spark.createDataFrame([("x", "1", "u1"), ("y", "1", "u2"), ("x", "2", "u3")], "a string, b string, c string")
    got = [(r.columna, r.motivo) for r in P.rank_categoricals(df, ["a", "b", "c"], k=4, max_unique=2).orderBy("orden").collect()]
    assert got == [("a", "entropia"), ("b", "entropia"), ("c", "relleno")]


def test_sample_is_repeatable_across_partitionings(spark):
    df = spark.range(500).selectExpr("id", "cast(id % 7 as string) AS s")
    a = [r.id for r in P.sample_rows(df, 5, 42).collect()]
    b = [r.id for r in P.sample_rows(df.repartition(9), 5, 42).collect()]
    assert a == b and len(set(a)) == 5
