"""Input that is allowed but unusual. All rows are invented for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from cauce import jobs
from cauce.operators.cleaning import normalize_headers
from cauce.operators.components import component_labels
from cauce.operators.profiling import categorical_summary, top_k_with_other
from cauce.plans import provider_reports
from cauce.plans.entities import provider_entities
from cauce.sources import publish
from cauce.sources.api_pages import DamagedPageError, read_api_pages
from cauce.sources.csv_lines import read_csv_lines


def _lines(spark, *texts):
    return spark.createDataFrame([("f.csv", k, bytearray(t.encode())) for k, t in enumerate(texts, 1)], "archivo string, numero long, contenido binary")


@pytest.mark.parametrize("header, line, want", [
    (",".join(f"c{k}" for k in range(70)), ",".join(str(k) for k in range(70)), ("0", "1")),
    ("c0,c1,", "a,b,c", ("a", "b")),
    ("c0,c1", f'"{"x, " * 7000}",b', ("x, " * 7000, "b")),
])
def test_csv_lines_of_any_width_and_length(spark, header, line, want):
    rows = read_csv_lines(_lines(spark, header, line), ["c0", "c1"]).collect()
    assert [(r.c0, r.c1) for r in rows] == [want]


def test_damaged_page_fails(spark):
    def page(k, body):
        return (k, "q", 2 * k, 2, 1, 200, body)
    good, last = json.dumps([{"nombre": "a"}, {"nombre": "b"}]), "[]"
    schema = "pagina_id long, consulta string, desplazamiento long, limite int, intento int, estado_http int, cuerpo string"
    assert read_api_pages(spark.createDataFrame([page(0, good), page(1, good), page(2, last)], schema)).count() == 4
    with pytest.raises(DamagedPageError):
        read_api_pages(spark.createDataFrame([page(0, good), page(1, good[:-9]), page(2, last)], schema))


def test_header_names_stay_distinct(spark):
    assert len(set(normalize_headers(spark.createDataFrame([(1, 2, 3)], "`a` int, ` a` int, `a_1` int")).columns)) == 3


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 1000).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    labels = component_labels(chain).collect()
    assert len(labels) == 999 and {r.label for r in labels} == {0}


def test_names_with_bars_stay_apart(spark):
    csv = spark.createDataFrame([(1, None, "A|B", "C", "D"), (2, None, "A", "B|C", "D")],
                                "fila long, nit string, nombre string, departamento_prestacion string, municipio_prestacion string")
    api = csv.select(F.col("fila").alias("registro"), *csv.columns[2:]).limit(0)
    assert {r.miembros for r in provider_entities(csv, api).collect()} == {1}


def test_contact_patterns_reject_a_final_newline(spark):
    rows = spark.createDataFrame([("a@b.co\n", "1234567\n"), ("a@b.co", "1234567")], "email string, telefono string")
    assert {r.valor for r in provider_reports.check_contact_patterns(rows).collect()} == {1}


def test_value_named_like_the_rest_is_merged(spark):
    rows = spark.createDataFrame([("OTROS",)] * 5 + [(f"v{k}",) for k in range(12)], "c string")
    top = top_k_with_other(rows, ["c"]).collect()
    assert len({r.valor for r in top}) == len(top) and sum(r.filas for r in top) == 17


def test_summary_lists_columns_of_an_empty_table(spark):
    assert [tuple(r) for r in categorical_summary(spark.createDataFrame([], "c string"), ["c"]).collect()] == [("c", 0, 0)]


def test_old_run_again_keeps_its_base_and_the_current_tables(spark, tmp_path):
    base = str(tmp_path)
    for run, attempt, path in (("d1", "a", "one"), ("d2", "b", "two"), ("d1", "c", "one again")):
        publish.commit(spark, base, run, attempt, {"t": path})
    assert publish.current_path(spark, base, "t") == "two"
    assert publish.current_path(spark, base, "t", before_run="d1") is None
    assert publish.current_path(spark, base, "t", before_run="d2") == "one again"


def test_stream_reads_a_file_and_a_folder(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/muestras_calidad.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/muestras_calidad.parquet")
    one, parts = (jobs.stream_measurement_ingest(spark, x).count() for x in (small, str(tmp_path)))
    assert one == parts > 0
