"""Restartable and idempotent jobs: streams stopped and resumed, the
warehouse run repeated, the incremental refresh interrupted."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cauce.plans import gate as GT
from cauce.plans import incremental as IN
from cauce.plans import measurements as M
from cauce.plans import warehouse as WH
from cauce.sources import publish as PB
from cauce.streaming import measurements as SM


@pytest.fixture(scope="module")
def samples(spark, small):
    return spark.read.parquet(f"{small}/muestras_calidad.parquet")


def _split_by_arrival(samples, folder, parts=3):
    """Write the rows as ``parts`` files in arrival order."""
    ordered = samples.withColumn("_part", F.ntile(parts).over(Window.orderBy("recibido", "fila")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(part_dir, source, name):
    """Copy a written part's Parquet files into the streamed folder."""
    import glob
    import shutil
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(os.path.join(part_dir, "*.parquet")))):
        shutil.copy(f, os.path.join(source, f"{name}-{i}.parquet"))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_ingest_restart_gives_earliest_arrival(spark, samples):
    base = tempfile.mkdtemp(prefix="cauce-test-stream-")
    parts = _split_by_arrival(samples, os.path.join(base, "parts"))
    source = os.path.join(base, "source")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _land(parts[0], source, "a")
    SM.start_ingest(SM.measurement_stream(spark, source), out, ckpt).awaitTermination()
    for i, p in enumerate(parts[1:]):
        _land(p, source, f"b{i}")
    SM.start_ingest(SM.measurement_stream(spark, source), out, ckpt).awaitTermination()
    got = SM.read_ingested(spark, out)
    accepted = M.annotate_measurements(samples).where(F.col("motivo").isNull())
    key = list(M.SAMPLE_KEY)
    want = accepted.groupBy(*key).agg(F.min_by(F.struct(*[c for c in SM.INGEST_COLUMNS if c not in key]),
                                                F.struct("recibido", "fila")).alias("_r")).select(*key, "_r.*")
    assert _sorted(got.select(*SM.INGEST_COLUMNS).collect()) == _sorted(want.select(*SM.INGEST_COLUMNS).collect())


def test_stream_daily_counts_match_batch(spark, samples):
    base = tempfile.mkdtemp(prefix="cauce-test-counts-")
    parts = _split_by_arrival(samples, os.path.join(base, "parts"))
    source, out, ckpt = (os.path.join(base, x) for x in ("source", "out", "ckpt"))
    for i, p in enumerate(parts):
        _land(p, source, f"p{i}")
        SM.start_daily_counts(SM.measurement_stream(spark, source), out, ckpt).awaitTermination()
    got = SM.read_latest(spark, out, SM.DAILY_KEYS).select(*SM.DAILY_KEYS, "muestras", "puntos")
    acc = M.annotate_measurements(samples).where(F.col("motivo").isNull())
    on_time = acc.where(F.col("recibido") <= F.to_timestamp_ntz(F.date_add("fecha_muestra", 31).cast("string")))
    want = on_time.groupBy(*SM.DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("muestras"),
        (F.count_distinct("nombre_punto") + F.max(F.col("nombre_punto").isNull().cast("int"))).alias("puntos"))
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_warehouse_rerun_publishes_the_same_tables(spark, small):
    from cauce import jobs
    wh = tempfile.mkdtemp(prefix="cauce-test-wh-")
    first = _sorted(jobs.build_warehouse(spark, small, warehouse=wh, run_id="r1").collect())
    again = _sorted(jobs.build_warehouse(spark, small, warehouse=wh, run_id="r1").collect())
    later = _sorted(jobs.build_warehouse(spark, small, warehouse=wh, run_id="r2").collect())
    assert first == again == later
    runs = [r["run_id"] for r in PB.committed_runs(spark, wh)]
    assert runs == ["r1", "r1", "r2"]
    dims = PB.read_current(spark, wh, "dim_prestadores")
    assert dims.groupBy("departamento", "municipio", "provider_id").count().where("count > 1").count() == 0


def test_failed_gate_publishes_nothing(spark, small):
    csv = spark.read.parquet(f"{small}/prestadores_csv.parquet")
    api = spark.read.parquet(f"{small}/prestadores_api.parquet")
    samples = spark.read.parquet(f"{small}/muestras_calidad.parquet").where("false")
    prev = spark.read.parquet(f"{small}/prestadores_previos.parquet")
    wh = tempfile.mkdtemp(prefix="cauce-test-gate-")
    with pytest.raises(GT.GateFailed):
        WH.build_warehouse(spark, csv, api, samples, prev, wh, run_id="bad")
    assert PB.committed_runs(spark, wh) == []


def _clean(samples):
    return _sorted(M.clean_measurements(samples, dt.date(2026, 12, 31)).collect())


def test_incremental_refresh_equals_full_rebuild_after_a_stop(spark, samples):
    state = tempfile.mkdtemp(prefix="cauce-test-inc-")
    files = samples.select("archivo").distinct().count()
    step = max(files // 4, 1)
    assert IN.current_clean(spark, state).collect() == []
    assert IN.refresh(spark, samples, state, files_per_refresh=step, max_refreshes=2) == 2
    assert IN.deliveries(spark, state).count() == min(2 * step, files)
    os.makedirs(os.path.join(state, "rows", "interrupted"))  # a change stopped before its commit
    final_version = IN.refresh(spark, samples, state, files_per_refresh=step)
    assert IN.refresh(spark, samples, state) == final_version
    assert _sorted(IN.current_clean(spark, state).collect()) == _clean(samples)


def test_recalled_delivery_leaves_no_trace_and_can_come_back(spark, samples):
    state = tempfile.mkdtemp(prefix="cauce-test-recall-")
    # Each sample arrives twice; the second delivery repeats all keys with later positions and other values.
    again = samples.where("fila % 3 = 0").withColumns({"fila": F.col("fila") + 10_000_000, "archivo": F.lit("again.csv"), "resultado": F.lit("6.25")})
    both = samples.unionByName(again)
    first = samples.groupBy("archivo").count().orderBy(F.desc("count")).first()["archivo"]
    IN.refresh(spark, both, state)
    complete = _clean(both)
    assert _sorted(IN.current_clean(spark, state).collect()) == complete
    version = IN.recall(spark, state, first)
    assert IN.recall(spark, state, first) == IN.recall(spark, state, "unknown.csv") == IN.refresh(spark, both, state) == version
    assert _sorted(IN.current_clean(spark, state).collect()) == _clean(both.where(F.col("archivo") != first)) != complete
    assert IN.recall(spark, state, first, undo=True) == version + 1
    assert _sorted(IN.current_clean(spark, state).collect()) == complete


def test_a_new_delivery_counts_only_its_own_sample_keys(spark, samples, monkeypatch):
    state, counted = tempfile.mkdtemp(prefix="cauce-test-counts-"), []
    last = samples.orderBy(F.desc("recibido")).first()["archivo"]
    IN.refresh(spark, samples.where(F.col("archivo") != last), state)
    right = M.value_counts
    monkeypatch.setattr(M, "value_counts", lambda kept: (counted.append(kept.count()), right(kept))[1])
    IN.refresh(spark, samples, state)
    assert 0 < max(counted) <= samples.where(F.col("archivo") == last).count()


def test_stream_alerts_match_batch(spark, samples):
    base = tempfile.mkdtemp(prefix="cauce-test-alerts-")
    parts = _split_by_arrival(samples, os.path.join(base, "parts"))
    source, out, ckpt = (os.path.join(base, x) for x in ("source", "out", "ckpt"))
    for i, p in enumerate(parts):
        _land(p, source, f"p{i}")
        SM.start_quality_alerts(SM.measurement_stream(spark, source), out, ckpt).awaitTermination()
    got = SM.read_latest(spark, out, SM.ALERT_KEYS).select(*SM.ALERT_KEYS, "primera_llegada", "lecturas", "peor_valor").collect()
    rows = M.annotate_measurements(samples).where(F.col("motivo").isNull()).select(
        "departamento", "municipio", "parametro", "fecha_muestra", "recibido", "valor_leido").collect()
    want = {}
    for r in rows:
        fam = "PH" if r.parametro == "PH" else ("CLORO" if r.parametro.startswith("CLORO") else None)
        if fam is None or r.valor_leido is None:
            continue
        lo, hi = (0.0, 14.0) if fam == "PH" else (0.0, 5.0)
        v = r.valor_leido
        if lo <= v <= hi:
            continue
        k = (r.departamento, r.municipio, fam, r.fecha_muestra)
        first, n, worst = want.get(k, (r.recibido, 0, v))
        dist = lambda x: max(lo - x, x - hi)
        if dist(v) > dist(worst) or (dist(v) == dist(worst) and v < worst):
            worst = v
        want[k] = (min(first, r.recibido), n + 1, worst)
    assert {(r.departamento, r.municipio, r.familia, r.fecha_muestra): (r.primera_llegada, r.lecturas, r.peor_valor)
            for r in got} == want
