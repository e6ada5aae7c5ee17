"""Provider cleaners, dimensions and checks on small built rows."""

from cauce.plans import providers as PR
from cauce.plans import provider_reports as RP
from tests.rows import API_SCHEMA, CSV_SCHEMA, api_row, registry_row


def frames(spark, csv_rows, api_rows):
    return spark.createDataFrame(csv_rows, CSV_SCHEMA), spark.createDataFrame(api_rows, API_SCHEMA)


def test_lenient_merge_fallbacks_and_keys(spark):
    csv, api = frames(spark, [
        registry_row(1, nit="", dep=None, mun=" ", dep_dom="meta", mun_dom="Centro"),
        registry_row(2, nit=" 800 ", servicio=None, nombre="  "),
        registry_row(3), registry_row(4, telefono="sin dato"),
    ], [api_row(1), api_row(2)])
    rows = PR.merge_providers(csv, api).collect()
    by_pos = {(r.provider_id, r.servicio): r for r in rows}
    r1 = [r for r in rows if r.municipio == "CENTRO"][0]
    assert r1.departamento == "META" and len(r1.provider_id) == 32
    r2 = by_pos[(" 800 ", "DESCONOCIDO")]
    assert r2.nombre == "DESCONOCIDO"
    # CSV rows 3 and 4 share a key; the lower fila keeps its phone.
    assert by_pos[("800000001", "ACUEDUCTO")].telefono == "3001234567"
    api_ids = [r for r in rows if r.direccion is None and r.provider_id not in (" 800 ",) and r.municipio == "VILLA UNO"]
    assert len(api_ids) == 1 and len(api_ids[0].provider_id) == 32


def test_strict_mapping_and_rejects(spark):
    csv, api = frames(spark, [
        registry_row(1, servicio="Aseo y acueducto", estado="activa"),
        registry_row(2, servicio="Energía", estado="Suspensión", nit="900"),
        registry_row(3, servicio="Energía", estado=None, nit="901", clasif=" "),
        registry_row(4, dep="La Guajira", nit="902"),
        registry_row(5, nombre=None, nit="903"),
        registry_row(6, servicio="Aseo y acueducto", estado="activa"),
        registry_row(7, nombre="", nit="904"),
    ], [])
    got = {r.provider_id: r for r in PR.clean_providers_strict(csv, api).collect()}
    assert got["800000001"].servicio == "ACUEDUCTO" and got["800000001"].estado == "OPERATIVA"
    assert got["900"].servicio == "ENERGIA" and got["900"].estado == "SUSPENDIDA"
    assert got["901"].estado == "OTRO" and got["901"].clasificacion == "PEQUENO"
    rejects = {(r.fuente, r.id): r.motivo for r in PR.provider_rejects_strict(csv, api).collect()}
    assert rejects == {("csv", 4): "departamento_fuera_de_catalogo", ("csv", 5): "campo_nulo",
                       ("csv", 6): "duplicado", ("csv", 7): "clave_vacia"}


def test_dimension_upsert_keeps_es_publica(spark):
    csv, api = frames(spark, [registry_row(1, email=None)], [])
    merged = PR.merge_providers(csv, api)
    previous = spark.createDataFrame(
        [("META", "VILLA UNO", "800000001", "X", "ACUEDUCTO", "ACTIVA", None, None, None, "old@example.com", True),
         ("META", "OTRO", "1", "Y", None, None, None, None, None, None, None)],
        "departamento string, municipio string, provider_id string, nombre string, servicio string, estado string, "
        "clasificacion string, direccion string, telefono string, email string, es_publica boolean")
    dim = RP.build_dim_prestadores(merged, previous)
    got = {r.municipio: r for r in dim.collect()}
    assert got["VILLA UNO"].email is None and got["VILLA UNO"].es_publica is True
    assert got["VILLA UNO"].nombre == "Aguas del Río"
    assert got["OTRO"].nombre == "Y"
    again = RP.build_dim_prestadores(merged, dim)
    assert sorted(again.collect()) == sorted(dim.collect())


def test_provision_counts_and_contact_checks(spark):
    csv, api = frames(spark, [
        registry_row(1, servicio="Acueducto y aseo", estado="No operativa", email="a@b.co"),
        registry_row(2, nit="2", servicio="Alcantarillado", estado="Suspendida", email="bad@@x.co",
                     telefono="(300) 123-4567"),
        registry_row(3, nit="3", servicio="Gas", estado=None, email="no space@x.co", telefono="123"),
    ], [])
    merged = PR.merge_providers(csv, api)
    p = RP.provision_by_geo(merged).collect()[0]
    assert (p.total_prestadores, p.acueducto_total, p.aseo_total, p.alcantarillado_total) == (3, 1, 1, 1)
    assert (p.operativos_total, p.suspendidos_total) == (1, 1)
    checks = {r.check: (r.valor, r.revisados, r.aprobado) for r in RP.check_contact_patterns(merged).collect()}
    assert checks == {"emails_dudosos": (2, 3, False), "telefonos_dudosos": (1, 3, False)}
