"""Jobs without a single exact answer, checked by the bounds they promise or
against brute-force versions, and every reference statement on the odd
tables (NULLs, repeated rows and keys)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cauce import jobs
from cauce.operators.merge import OrphanKeyError
from cauce.plans import star as ST
from cauce.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark


def test_approx_providers_within_ten_percent(spark, medium):
    exact = {(r.departamento, r.municipio): r.total_prestadores for r in jobs.build_dim_prestacion_geo(spark, medium).collect()}
    approx = {(r.departamento, r.municipio): r.prestadores_aprox for r in jobs.approx_providers_per_geo(spark, medium).collect()}
    assert set(exact) == set(approx)
    for k, x in exact.items():
        assert abs(approx[k] - x) <= math.floor(0.1 * x), (k, x, approx[k])


def test_approx_quantiles_within_rank_error(spark, medium):
    clean = jobs.clean_measurements(spark, medium).where(F.col("valor").isNotNull())
    values = {}
    for r in clean.select("parametro", "valor").collect():
        values.setdefault(r.parametro, []).append(r.valor)
    for r in jobs.approx_parameter_quantiles(spark, medium).collect():
        vals = sorted(values[r.parametro])
        n = len(vals)
        assert r.lecturas == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_entity_resolution_matches_union_find(spark, medium):
    csv = spark.read.parquet(f"{medium}/prestadores_csv.parquet").collect()
    api = spark.read.parquet(f"{medium}/prestadores_api.parquet").collect()
    import re
    fold = str.maketrans("ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ", "AEIOUAEIOUaeiouaeiouNn")

    def n(x):
        if x is None:
            return None
        y = x.translate(fold).strip(" ").upper()
        return y or None

    nodes, keys = [], {}
    for r in csv:
        node = ("csv", r.fila)
        nodes.append(node)
        if r.nit is not None:
            digits = re.sub(r"[^0-9]", "", r.nit.split("-")[0])
            if len(digits) == 9:
                keys.setdefault(("t", digits), []).append(node)
    for src, rows, pos in (("csv", csv, "fila"), ("api", api, "registro")):
        for r in rows:
            node = (src, getattr(r, pos))
            if src == "api":
                nodes.append(node)
            parts = (n(r.nombre), n(r.departamento_prestacion), n(r.municipio_prestacion))
            if all(p is not None for p in parts):
                keys.setdefault(("n",) + parts, []).append(node)
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {(r.fuente, r.id): ((r.entidad_fuente, r.entidad_id), r.miembros)
           for r in jobs.provider_entity_resolution(spark, medium).collect()}
    assert got == want


def test_star_load_is_idempotent_and_checks_orphans(spark, medium):
    dim = ST.empty_dimension(spark)
    facts = ST.empty_service_facts(spark)
    pstage = spark.read.parquet(f"{medium}/prestador_stage.parquet")
    sstage = spark.read.parquet(f"{medium}/servicio_stage.parquet")
    import datetime as dt
    new_dim, loaded = ST.load_star(dim, facts, pstage, sstage, dt.date(2026, 12, 31))
    loaded = spark.createDataFrame(loaded.collect(), loaded.schema)
    rows = loaded.collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    assert loaded.groupBy(*ST.FACT_SERVICIO_KEY).count().where("count > 1").count() == 0
    _, again = ST.load_star(new_dim, loaded, pstage, sstage, dt.date(2026, 12, 31))
    assert sorted(again.collect()) == sorted(rows)
    orphan = sstage.limit(1).withColumn("provider_id", F.lit("no-such-provider"))
    with pytest.raises(OrphanKeyError):
        ST.load_star(dim, facts, pstage, sstage.unionByName(orphan), dt.date(2026, 12, 31))


def test_sample_rows_are_input_rows(spark, medium):
    got = jobs.sample_rows(spark, medium)
    table = spark.read.parquet(f"{medium}/prestadores_api.parquet")
    assert got.count() == 5 and got.distinct().count() == 5
    assert got.exceptAll(table).count() == 0


ODD = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
if not os.path.isdir(ODD):
    ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_reference_sql_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duckdb(duckdb_over(ODD), reference_queries()[name], cols), name)
