"""Generic cleaning operators, checks and the file reader on small rows
made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cauce.operators import checks as C
from cauce.operators import cleaning as K
from cauce.sources.csv_lines import lines_from_files, read_csv_lines


def test_headers_schema_keys_and_categories(spark):
    df = spark.createDataFrame([(" 1 ", "Aseo y acueducto", None), ("x", "Energía", "p")], "` Año `string, `Valor (mg/L)` string, `año` string")
    df = K.normalize_headers(df)
    assert df.columns == ["ano", "valor_mg_l_", "ano_1"]
    schema = StructType([StructField("ano", DoubleType()), StructField("falta", StringType())])
    conformed = K.conform_schema(df, schema).collect()
    assert [(r.ano, r.falta) for r in conformed] == [(1.0, None), (None, None)]
    keyed = K.derive_key(df, "id", "ano_1", ["ano", "valor_mg_l_"]).collect()
    assert len(keyed[0].id) == 32 and keyed[1].id == "p"
    mapped = K.map_categories(df, "valor_mg_l_", [("contains", "ACUED", "ACUEDUCTO"), ("contains", "ASEO", "ASEO")]).collect()
    assert [r.valor_mg_l_ for r in mapped] == ["ACUEDUCTO", "ENERGÍA"]


def test_filters_joins_and_unions(spark):
    df = spark.createDataFrame([("META", dt.date(2000, 1, 1), " "), ("LA GUAJIRA", dt.date(1999, 12, 31), "a"),
                                (None, dt.date(2026, 12, 31), "b")], "d string, f date, x string")
    assert K.require_keys(df, ["d", "x"], reject_blank=True).count() == 1
    assert K.filter_date_range(df, "f", dt.date(2000, 1, 1), dt.date(2026, 12, 31)).count() == 2
    assert K.filter_domain(df, "d", ["META"]).count() == 1
    cat = spark.createDataFrame([("META",)], "nombre string")
    assert K.filter_domain(df, "d", cat).count() == 1
    counts = spark.createDataFrame([("META", 3)], "d string, n int")
    joined = {r.d: r.n for r in K.join_rollups(df.select("d"), [counts], ["d"], ["n"]).collect()}
    assert joined == {"META": 3, "LA GUAJIRA": 0, None: 0}
    u = K.union_sources([("csv", df.select("d")), ("api", df.select("x"))]).collect()
    assert len(u) == 6 and {r._fuente for r in u} == {0, 1}


def test_checks_pass_on_clean_and_fail_on_dirty(spark):
    clean = spark.createDataFrame([(1, 4.0, -70.0), (2, None, None)], "k int, lat double, lon double")
    dirty = spark.createDataFrame([(1, 16.0, None), (1, 4.0, -70.0)], "k int, lat double, lon double")
    for df, ok in ((clean, True), (dirty, False)):
        rows = (C.check_row_count(df, "t").unionByName(C.check_unique(df, "t", ["k"]))
                .unionByName(C.check_range(df, "t", "lat", -5, 15)).unionByName(C.check_paired_nulls(df, "t", "lat", "lon"))
                .collect())
        assert rows[0].passed
        assert all(r.passed for r in rows[1:]) == ok
    empty = clean.where("false")
    assert not C.check_row_count(empty, "t").collect()[0].passed
    assert C.check_not_null(dirty, "t", ["lon"]).collect()[0].value == 1
    s = spark.createDataFrame([("DESCONOCIDO",)] + [("A",)] * 9, "c string")
    assert not C.check_sentinel_share(s, "t", "c", "DESCONOCIDO").collect()[0].passed
    assert C.check_pattern(s, "t", "c", "^[A-Z]$").collect()[0].value == 1


def test_lines_from_files_keeps_bytes(spark):
    folder = tempfile.mkdtemp(prefix="cauce-test-files-")
    with open(os.path.join(folder, "calidad_a.csv"), "wb") as f:
        f.write("Departamento,Municipio\r\nMeta,Peña\r\n".encode("latin-1"))
    with open(os.path.join(folder, "calidad_b.csv"), "wb") as f:
        f.write("﻿Departamento,Municipio\nNariño,\n\n".encode("utf-8"))
    lines = lines_from_files(spark, folder)
    got = {(r.archivo, r.numero): bytes(r.contenido) for r in lines.collect()}
    assert got[("calidad_a.csv", 2)] == "Meta,Peña".encode("latin-1")
    assert ("calidad_a.csv", 3) not in got and got[("calidad_b.csv", 3)] == b""
    parsed = {(r.archivo, r.numero): (r.departamento, r.municipio)
              for r in read_csv_lines(lines, ["departamento", "municipio"]).collect()}
    assert parsed[("calidad_a.csv", 2)] == ("Meta", "Peña") and parsed[("calidad_b.csv", 2)] == ("Nariño", None)


def test_lines_from_files_reads_one_file_in_splits(spark, tmp_path):
    want = [f"línea {k} {'x' * (k % 50)}".encode("latin-1") for k in range(300)]
    (tmp_path / "calidad 1.csv").write_bytes(b"\n".join(want))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = lines_from_files(spark, str(tmp_path)).select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [bytes(r.contenido) for r in sorted(rows, key=lambda r: r.numero)] == want
    assert {r.numero for r in rows} == set(range(1, 301)) and len({r.part for r in rows}) > 1
    assert {r.archivo for r in rows} == {"calidad 1.csv"}
