"""Raw CSV lines and recorded API pages; all contents are made up for the tests."""

import datetime as dt
import json

import pytest

from cauce.sources.api_pages import DamagedPageError, MissingPageError, read_api_pages
from cauce.sources.csv_lines import normalize_header, read_csv_lines, records_from_files

LINES_SCHEMA = "linea_id bigint, archivo string, numero bigint, contenido binary"
PAGES_SCHEMA = ("pagina_id bigint, consulta string, desplazamiento bigint, limite int, intento int, estado_http int, "
                "cuerpo string, recibido timestamp_ntz")


def test_header_normalisation():
    assert normalize_header(" Año de Muestra ") == "ano_de_muestra"
    assert normalize_header("Valor (mg/L)") == "valor_mg_l_"
    assert normalize_header("DEPARTAMENTO PRESTACIÓN") == "departamento_prestacion"


def test_csv_lines_encoding_padding_and_overflow(spark):
    utf8 = ["﻿A,B , C".encode("utf-8"), b"1,x,y", b"2,short", b"3,a,b,c,d", b'4,"q,""x""",NA', b"5,,",
            b'6,a,b,']
    latin = ["A,B,C".encode("latin-1"), "7,Peña,ñ".encode("latin-1")]
    rows = [(i, "f1.csv", n + 1, c) for i, (n, c) in enumerate(enumerate(utf8))]
    rows += [(100 + n, "f2.csv", n + 1, c) for n, c in enumerate(latin)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = {(r.archivo, r.numero): (r.a, r.b, r.c) for r in read_csv_lines(lines, ["a", "b", "c"]).collect()}
    assert got[("f1.csv", 2)] == ("1", "x", "y")
    assert got[("f1.csv", 3)] == ("2", "short", None)
    assert ("f1.csv", 4) not in got and ("f1.csv", 7) not in got
    assert got[("f1.csv", 5)] == ("4", 'q,"x"', None)
    assert got[("f1.csv", 6)] == ("5", None, None)
    assert got[("f2.csv", 2)] == ("7", "Peña", "ñ")


def _page(pid, off, recs, status=200, envelope=False, query="c1", limit=2):
    body = json.dumps({"data": recs} if envelope else recs) if status == 200 else json.dumps({"error": "busy"})
    return (pid, query, off, limit, 1, status, body, dt.datetime(2026, 1, 1))


def test_api_pages_retries_envelope_and_end(spark):
    recs = [{"nombre": "Acueducto Río", "estado": None}, {"nombre": "Aseo Ñ"}]
    pages = spark.createDataFrame([
        _page(1, 0, recs), _page(2, 2, [], status=503), _page(3, 2, recs, envelope=True), _page(4, 4, []),
        _page(5, 6, recs),
    ], PAGES_SCHEMA)
    got = read_api_pages(pages).orderBy("desplazamiento", "posicion").collect()
    assert [(r.desplazamiento, r.posicion, r.nombre) for r in got] == [
        (0, 0, "Acueducto Río"), (0, 1, "Aseo Ñ"), (2, 0, "Acueducto Río"), (2, 1, "Aseo Ñ")]
    assert got[0].estado is None and got[0].servicio is None


def test_api_missing_page_fails(spark):
    recs = [{"nombre": "a"}, {"nombre": "b"}]
    pages = spark.createDataFrame([_page(1, 0, recs), _page(2, 2, [], status=500), _page(3, 4, [])], PAGES_SCHEMA)
    with pytest.raises(MissingPageError):
        read_api_pages(pages).collect()


def test_api_empty_first_page(spark):
    pages = spark.createDataFrame([_page(1, 0, [])], PAGES_SCHEMA)
    out = read_api_pages(pages)
    assert out.count() == 0 and "clasificacion" in out.columns


def _brute_force(lines_rows, prefix, columns):
    """Plain-Python reading of the raw lines with the csv module."""
    import csv
    import io
    from cauce.plans.rules import NA_TOKENS
    files = {}
    for r in lines_rows:
        if r.archivo.startswith(prefix):
            files.setdefault(r.archivo, []).append((r.numero, bytes(r.contenido)))
    out = {}
    for name, lines in files.items():
        lines.sort()
        try:
            for _, b in lines:
                b.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        decoded = []
        for n, b in lines:
            if n == 1 and b.startswith(b"\xef\xbb\xbf"):
                b = b[3:]
            decoded.append((n, b.decode(enc)))
        header = [normalize_header(h) for h in next(csv.reader(io.StringIO(decoded[0][1])))]
        for n, text in decoded[1:]:
            fields = next(csv.reader(io.StringIO(text)), [])
            if len(fields) > len(header):
                continue
            vals = dict(zip(header, fields))
            out[(name, n)] = tuple(None if vals.get(c) is None or vals.get(c) in NA_TOKENS else vals[c] for c in columns)
    return out


@pytest.mark.parametrize("prefix", ["calidad", "prestadores"])
def test_csv_ingest_matches_plain_python(spark, medium, prefix):
    from cauce.plans import rules
    from cauce.sources import csv_lines
    lines = spark.read.parquet(f"{medium}/lineas_csv.parquet")
    cols = list(rules.MEASUREMENT_CSV_COLUMNS if prefix == "calidad" else rules.PROVIDER_CSV_COLUMNS)
    job = csv_lines.ingest_measurement_csv if prefix == "calidad" else csv_lines.ingest_provider_csv
    got = {(r.archivo, r.numero): tuple(r[c] for c in cols) for r in job(lines).collect()}
    want = _brute_force(lines.collect(), prefix, cols)
    assert got == want


def test_paged_api_source_reads_every_page(spark):
    """Page size 2, five records: three pages, the last one short. Records
    are made up for the test."""
    import os
    import tempfile
    from cauce.sources.paged_api import read_paged_json
    folder = tempfile.mkdtemp(prefix="cauce-test-pages-")
    recs = [{"nombre": f"Acueducto {i}", "estado": None if i == 3 else "Activa"} for i in range(5)]
    for off in range(0, 6, 2):
        body = recs[off:off + 2]
        with open(os.path.join(folder, f"{off}.json"), "w", encoding="utf-8") as f:
            json.dump({"data": body} if off == 2 else body, f)
    df = read_paged_json(spark, f"file:{folder}", ["nombre", "estado"], page_size=2)
    got = sorted((r.nombre, r.estado) for r in df.collect())
    assert got == sorted((r["nombre"], r["estado"]) for r in recs)
    assert df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("split_bytes", [60, 997, 10**8])
def test_quoted_line_breaks_keep_records_whole(spark, tmp_path, split_bytes):
    """Files of made-up fields, cut anywhere for reading, against Python's csv module."""
    import csv
    import random
    rng, want = random.Random(split_bytes), {}
    pieces = ["Calle 1", "\n", "\n\n", "\r\n", ",", '"', "ñ", " ", "x" * 90, ""]
    for name, encoding in (("a 1.csv", "utf-8"), ("b.csv", "latin-1"), ("c+ñ.csv", "utf-8")):
        rows = [[str(k), "".join(rng.choices(pieces, k=rng.choice([0, 1, 2, 9]))), "".join(rng.choices(pieces, k=2))] for k in range(80)]
        with open(tmp_path / name, "w", encoding=encoding, newline="") as file:
            csv.writer(file, lineterminator=rng.choice(["\n", "\r\n"])).writerows([["k", "a", "b"], *rows])
        want |= {(name, int(k)): (a or None, b or None) for k, a, b in rows}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = read_csv_lines(records_from_files(spark, str(tmp_path)), ["k", "a", "b"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.archivo, int(r.k)): (r.a, r.b) for r in found} == want and len(found) == len(want)


def test_unpaired_quote_fails(spark, tmp_path):
    (tmp_path / "good.csv").write_text('a\n"b\nc"\n')
    assert [bytes(r.contenido) for r in records_from_files(spark, str(tmp_path)).orderBy("numero").collect()] == [b"a", b'"b\nc"']
    (tmp_path / "bad.csv").write_text('a\n"b\nc\n')
    with pytest.raises(ValueError, match="bad.csv"):
        records_from_files(spark, str(tmp_path))


def test_damaged_page_after_the_end_is_ignored(spark):
    last = _page(1, 0, [{"nombre": "a"}])
    damaged = (2, "c1", 2, 2, 1, 200, "{not json", dt.datetime(2026, 1, 1))
    assert [r.nombre for r in read_api_pages(spark.createDataFrame([last, damaged], PAGES_SCHEMA)).collect()] == ["a"]
    full = _page(1, 0, [{"nombre": "a"}, {"nombre": "b"}])
    for pages in ([full, damaged], [full, damaged, _page(3, 4, [])]):
        with pytest.raises(DamagedPageError):
            read_api_pages(spark.createDataFrame(pages, PAGES_SCHEMA))


@pytest.mark.parametrize("url", [None, "", " "])
def test_paged_api_without_an_address_is_empty(spark, url):
    from cauce.sources.paged_api import read_paged_json
    table = read_paged_json(spark, url, ["nombre", "estado"])
    assert table.collect() == [] and table.columns == ["nombre", "estado"]
