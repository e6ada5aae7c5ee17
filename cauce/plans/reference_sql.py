"""Reference SQL (DuckDB dialect) stating the result of jobs over their input
tables, registered as views under the table names (``muestras_calidad``,
``prestadores_csv``, ``prestadores_api``, ...).

The statements are written independently of the Spark plans, from the rules
alone, and tests compare each job with its statement. Shared parts live in
.sql files beside this module, named for what they compute; this module
assembles complete statements from them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

FOLD_FROM = "ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ"
FOLD_TO = "AEIOUAEIOUaeiouaeiouNn"


def read_sql(file_name: str) -> str:
    """A .sql file of this folder without its leading comment lines."""
    lines = (_HERE / file_name).read_text().splitlines()
    return "\n".join(ln for ln in lines if not ln.startswith("--"))


def _annotated() -> str:
    return f"annotated AS ({read_sql('water_quality_rows.sql')})"


_PARSED_COLS = "fila, departamento, municipio, fecha_muestra, parametro, valor, unidad, nombre_punto, latitud, longitud"
_CLEAN_COLS = "departamento, municipio, fecha_muestra, parametro, valor, unidad, nombre_punto, latitud, longitud"


def _clean_prefix() -> str:
    return (f"WITH {_annotated()},\nparsed AS (SELECT {_PARSED_COLS} FROM annotated WHERE motivo IS NULL),\n"
            f"{read_sql('clean_water_quality.sql')}")


def _merge_prefix(fold: bool = False) -> str:
    body = read_sql("lenient_provider_merge.sql")
    place = (lambda x: f"translate({x}, '{FOLD_FROM}', '{FOLD_TO}')") if fold else (lambda x: x)
    for c in ("departamento_prestacion", "departamento_domicilio", "municipio_prestacion", "municipio_domicilio"):
        body = body.replace(f"PLACE({c})", place(c))
    return f"WITH {body}"


def _strict_prefix() -> str:
    rows = read_sql("strict_provider_rows.sql").replace("FOLD_FROM", FOLD_FROM).replace("FOLD_TO", FOLD_TO)
    return f"""WITH strict_rows AS ({rows}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY provider_id, servicio, departamento, municipio
                                        ORDER BY src, id) AS rn
           FROM strict_rows WHERE motivo IS NULL),
kept AS (SELECT * FROM ranked WHERE rn = 1),
class_mode AS (
  SELECT servicio, clasificacion AS moda FROM (
    SELECT servicio, clasificacion, row_number() OVER (PARTITION BY servicio ORDER BY count(*) DESC, clasificacion) AS r
    FROM kept WHERE clasificacion IS NOT NULL GROUP BY servicio, clasificacion) WHERE r = 1),
filled AS (
  SELECT k.* REPLACE (coalesce(k.clasificacion, m.moda) AS clasificacion),
    (coalesce(k.provider_id, '') = '' OR coalesce(k.nombre, '') = '' OR coalesce(k.departamento, '') = ''
     OR coalesce(k.municipio, '') = '' OR coalesce(k.servicio, '') = '') AS blank_key
  FROM kept k LEFT JOIN class_mode m ON k.servicio = m.servicio)"""


def _quality_dim() -> str:
    return """dim AS (
  SELECT departamento, municipio, max(fecha_muestra) AS fecha_ult_muestra,
    CASE WHEN NOT bool_or(upper(parametro) LIKE '%PH%') THEN 'SIN_DATO'
         WHEN coalesce(bool_or(upper(parametro) LIKE '%PH%' AND (valor < 0 OR valor > 14)), false) THEN 'ALERTA'
         ELSE 'OK' END AS estado_ph,
    CASE WHEN NOT bool_or(upper(parametro) LIKE '%CLORO%') THEN 'SIN_DATO'
         WHEN coalesce(bool_or(upper(parametro) LIKE '%CLORO%' AND (valor < 0 OR valor > 5)), false) THEN 'ALERTA'
         ELSE 'OK' END AS estado_cloro,
    CAST(count(DISTINCT coalesce(nombre_punto, chr(0))) AS BIGINT) AS puntos_monitoreo,
    CAST(count(*) AS BIGINT) AS mediciones,
    CAST(count(DISTINCT parametro) AS BIGINT) AS parametros_distintos
  FROM clean GROUP BY departamento, municipio)"""


def _provision() -> str:
    return """norm AS (
  SELECT upper(trim(coalesce(departamento, ''))) AS departamento, upper(trim(coalesce(municipio, ''))) AS municipio,
         provider_id, upper(trim(coalesce(servicio, ''))) AS servicio, upper(trim(coalesce(estado, ''))) AS estado
  FROM merged),
provision AS (
  SELECT departamento, municipio,
    CAST(count(DISTINCT provider_id) AS BIGINT) AS total_prestadores,
    CAST(count(DISTINCT CASE WHEN servicio LIKE '%ACUED%' THEN provider_id END) AS BIGINT) AS acueducto_total,
    CAST(count(DISTINCT CASE WHEN servicio LIKE '%ALCANT%' THEN provider_id END) AS BIGINT) AS alcantarillado_total,
    CAST(count(DISTINCT CASE WHEN servicio LIKE '%ASEO%' THEN provider_id END) AS BIGINT) AS aseo_total,
    CAST(count(DISTINCT CASE WHEN estado LIKE '%OPER%' THEN provider_id END) AS BIGINT) AS operativos_total,
    CAST(count(DISTINCT CASE WHEN estado LIKE '%SUSP%' THEN provider_id END) AS BIGINT) AS suspendidos_total
  FROM norm GROUP BY departamento, municipio)"""


def _lower_median(value: str, table: str, keys: str) -> str:
    """Rows (keys, med) with the ceil(n/2)-th smallest non-NULL value."""
    return f"""(SELECT {keys}, {value} AS med FROM (
      SELECT {keys}, {value}, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
             count(*) OVER (PARTITION BY {keys}) AS n
      FROM {table} WHERE {value} IS NOT NULL) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))"""


def reference_queries() -> dict[str, str]:
    """Job name -> DuckDB statement returning the same rows."""
    q: dict[str, str] = {}
    q["parse_measurement_rows"] = f"WITH {_annotated()} SELECT {_PARSED_COLS} FROM annotated WHERE motivo IS NULL"
    q["measurement_rejects"] = f"""WITH {_annotated()},
ranked AS (SELECT fila, row_number() OVER (PARTITION BY departamento, municipio, parametro, fecha_muestra,
                                           nombre_punto ORDER BY fila) AS rn
           FROM annotated WHERE motivo IS NULL)
SELECT fila, motivo FROM annotated WHERE motivo IS NOT NULL
UNION ALL SELECT fila, 'duplicado' FROM ranked WHERE rn > 1"""
    q["clean_measurements"] = f"{_clean_prefix()}\nSELECT {_CLEAN_COLS} FROM clean"
    q["imputation_summary"] = f"""{_clean_prefix()}
SELECT parametro, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE unidad_imputada) AS BIGINT) AS unidad_imputada,
       CAST(count(*) FILTER (WHERE valor_origen = 1) AS BIGINT) AS valor_imputado_departamento,
       CAST(count(*) FILTER (WHERE valor_origen = 2) AS BIGINT) AS valor_imputado_parametro,
       CAST(count(*) FILTER (WHERE valor_origen IS NULL) AS BIGINT) AS valor_nulo
FROM clean GROUP BY parametro"""
    q["build_dim_calidad_geo"] = f"{_clean_prefix()},\n{_quality_dim()}\nSELECT * FROM dim"
    q["department_quality_summary"] = f"""{_clean_prefix()},
{_quality_dim()}
SELECT departamento, CAST(count(*) AS BIGINT) AS municipios,
  CAST(count(*) FILTER (WHERE estado_ph = 'OK') AS BIGINT) AS ph_ok,
  CAST(count(*) FILTER (WHERE estado_ph = 'ALERTA') AS BIGINT) AS ph_alerta,
  CAST(count(*) FILTER (WHERE estado_ph = 'SIN_DATO') AS BIGINT) AS ph_sin_dato,
  CAST(count(*) FILTER (WHERE estado_cloro = 'OK') AS BIGINT) AS cloro_ok,
  CAST(count(*) FILTER (WHERE estado_cloro = 'ALERTA') AS BIGINT) AS cloro_alerta,
  CAST(count(*) FILTER (WHERE estado_cloro = 'SIN_DATO') AS BIGINT) AS cloro_sin_dato
FROM dim GROUP BY departamento"""
    q["calidad_daily_agg"] = f"""{_clean_prefix()},
meds AS {_lower_median('valor', 'clean', 'departamento, municipio, fecha_muestra, parametro')},
units AS (
  SELECT departamento, municipio, fecha_muestra, parametro, unidad FROM (
    SELECT *, row_number() OVER (PARTITION BY departamento, municipio, fecha_muestra, parametro
                                 ORDER BY c DESC, unidad) AS rn
    FROM (SELECT departamento, municipio, fecha_muestra, parametro, unidad, count(*) AS c FROM clean
          WHERE unidad IS NOT NULL AND trim(unidad) <> '' GROUP BY ALL)) WHERE rn = 1),
groups AS (SELECT DISTINCT departamento, municipio, fecha_muestra, parametro FROM clean)
SELECT g.departamento, g.municipio, g.fecha_muestra, g.parametro, m.med AS valor_mediana, u.unidad AS unidad_moda
FROM groups g
LEFT JOIN meds m USING (departamento, municipio, fecha_muestra, parametro)
LEFT JOIN units u USING (departamento, municipio, fecha_muestra, parametro)"""
    q["monthly_parameter_trend"] = f"""{_clean_prefix()},
m AS (SELECT *, date_trunc('month', fecha_muestra)::DATE AS mes FROM clean),
meds AS {_lower_median('valor', 'm', 'departamento, parametro, mes')}
SELECT departamento, parametro, mes, CAST(count(*) AS BIGINT) AS lecturas,
       CAST(count(DISTINCT municipio) AS BIGINT) AS municipios, avg(valor) AS valor_promedio,
       any_value(meds.med) AS valor_mediana
FROM m LEFT JOIN meds USING (departamento, parametro, mes) GROUP BY departamento, parametro, mes"""
    q["municipality_coordinates"] = f"""{_clean_prefix()}
SELECT departamento, municipio, avg(latitud) AS latitud_media, avg(longitud) AS longitud_media,
       CAST(count(*) AS BIGINT) AS lecturas, CAST(count(DISTINCT coalesce(nombre_punto, chr(0))) AS BIGINT) AS puntos
FROM clean WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY departamento, municipio"""
    q["point_latest_reading"] = f"""{_clean_prefix()}
SELECT departamento, municipio, nombre_punto, parametro, fecha_muestra, valor, unidad FROM (
  SELECT *, row_number() OVER (PARTITION BY departamento, municipio, nombre_punto, parametro
                               ORDER BY fecha_muestra DESC) AS rn
  FROM clean WHERE nombre_punto IS NOT NULL) WHERE rn = 1"""
    q["late_arrival_report"] = f"""WITH {_annotated()}
SELECT archivo, CAST(count(*) AS BIGINT) AS filas,
  CAST(count(fecha_muestra) AS BIGINT) AS con_fecha,
  CAST(count(*) FILTER (WHERE fecha_muestra IS NOT NULL
                        AND recibido > CAST(fecha_muestra + INTERVAL 31 DAY AS TIMESTAMP)) AS BIGINT) AS tardias,
  CAST(max(date_diff('day', fecha_muestra, CAST(recibido AS DATE))) AS INTEGER) AS max_retraso_dias
FROM annotated GROUP BY archivo"""
    q["merge_providers_lenient"] = f"{_merge_prefix()}\nSELECT * FROM merged"
    q["merge_providers_folded"] = f"{_merge_prefix(fold=True)}\nSELECT * FROM merged"
    q["build_dim_prestacion_geo"] = f"{_merge_prefix()},\n{_provision()}\nSELECT * FROM provision"
    q["operating_share"] = f"""{_merge_prefix()},
{_provision()}
SELECT departamento, municipio, total_prestadores,
  CASE WHEN total_prestadores <> 0 THEN 100.0 * operativos_total / total_prestadores END AS pct_operativos,
  CASE WHEN total_prestadores <> 0 THEN 100.0 * suspendidos_total / total_prestadores END AS pct_suspendidos
FROM provision"""
    q["providers_by_service"] = f"""{_merge_prefix()}
SELECT departamento, municipio, servicio, CAST(count(DISTINCT provider_id) AS BIGINT) AS prestadores
FROM merged GROUP BY departamento, municipio, servicio"""
    q["provider_key_collisions"] = f"""{_merge_prefix()}
SELECT provider_id, CAST(count(DISTINCT nombre) AS BIGINT) AS nombres, CAST(count(*) AS BIGINT) AS filas,
       min(nombre) AS nombre_min, max(nombre) AS nombre_max
FROM merged GROUP BY provider_id HAVING count(DISTINCT nombre) >= 2"""
    q["department_spelling_audit"] = f"""WITH raw AS (
  SELECT departamento AS d FROM muestras_calidad
  UNION ALL SELECT departamento_prestacion FROM prestadores_csv
  UNION ALL SELECT departamento_prestacion FROM prestadores_api),
counted AS (SELECT d, CAST(count(*) AS BIGINT) AS filas FROM raw WHERE d IS NOT NULL GROUP BY d)
SELECT d AS departamento_crudo,
  nullif(upper(trim(translate(d, '{FOLD_FROM}', '{FOLD_TO}'))), '') AS normalizado,
  coalesce(nullif(upper(trim(translate(d, '{FOLD_FROM}', '{FOLD_TO}'))), '') IN ('AMAZONAS', 'ANTIOQUIA', 'ARAUCA',
    'ATLANTICO', 'BOLIVAR', 'BOYACA', 'CALDAS', 'CAQUETA', 'CASANARE', 'CAUCA', 'CESAR', 'CHOCO', 'CORDOBA',
    'CUNDINAMARCA', 'GUAINIA', 'GUAJIRA', 'GUAVIARE', 'HUILA', 'MAGDALENA', 'META', 'NARINO', 'NORTE DE SANTANDER',
    'PUTUMAYO', 'QUINDIO', 'RISARALDA', 'SAN ANDRES Y PROVIDENCIA', 'SANTANDER', 'SUCRE', 'TOLIMA',
    'VALLE DEL CAUCA', 'VAUPES', 'VICHADA', 'BOGOTA D.C.'), false) AS en_catalogo,
  filas
FROM counted"""
    q["null_patterns"] = """SELECT
  CASE WHEN nombre IS NULL THEN '1' ELSE '0' END || CASE WHEN departamento_prestacion IS NULL THEN '1' ELSE '0' END
  || CASE WHEN municipio_prestacion IS NULL THEN '1' ELSE '0' END
  || CASE WHEN departamento_domicilio IS NULL THEN '1' ELSE '0' END
  || CASE WHEN municipio_domicilio IS NULL THEN '1' ELSE '0' END || CASE WHEN servicio IS NULL THEN '1' ELSE '0' END
  || CASE WHEN estado IS NULL THEN '1' ELSE '0' END || CASE WHEN clasificacion IS NULL THEN '1' ELSE '0' END AS patron,
  CAST(count(*) AS BIGINT) AS filas
FROM prestadores_api GROUP BY patron"""
    q["duplicate_rows"] = """SELECT nit, nombre, departamento_prestacion, municipio_prestacion, departamento_domicilio,
  municipio_domicilio, servicio, estado, clasificacion, direccion, telefono, email, tipo_inscripcion,
  representante_legal, CAST(count(*) - 1 AS BIGINT) AS copias
FROM prestadores_csv GROUP BY ALL HAVING count(*) > 1"""
    reports = """reports AS (
  SELECT provider_id, coalesce(lower(trim(servicio)), 'acueducto') AS servicio, fecha, min(upper(trim(estado))) AS estado
  FROM servicio_stage
  WHERE provider_id IS NOT NULL AND provider_id <> '' AND fecha IS NOT NULL AND estado IS NOT NULL
  GROUP BY ALL)"""
    q["provider_status_history"] = f"""WITH {reports},
marked AS (SELECT *, CASE WHEN lag(estado) OVER w = estado THEN 0 ELSE 1 END AS chg FROM reports
           WINDOW w AS (PARTITION BY provider_id, servicio ORDER BY fecha)),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY provider_id, servicio ORDER BY fecha) AS run FROM marked)
SELECT provider_id, servicio, any_value(estado) AS estado, min(fecha) AS desde, max(fecha) AS hasta,
       CAST(count(*) AS BIGINT) AS reportes
FROM runs GROUP BY provider_id, servicio, run"""
    q["latest_service_status_asof"] = f"""WITH {reports},
latest AS (SELECT *, row_number() OVER (PARTITION BY provider_id, servicio ORDER BY fecha DESC) AS rn
           FROM reports WHERE fecha <= DATE '2024-06-30')
SELECT provider_id, servicio, estado, fecha AS fecha_reporte,
       CAST((2024 * 12 + 6) - (year(fecha) * 12 + month(fecha)) AS INTEGER) AS meses_desde_reporte
FROM latest WHERE rn = 1"""
    q["rolling_ph_alert_rate"] = f"""WITH {_annotated()},
ph AS (SELECT departamento, municipio, fecha_muestra, valor_leido FROM annotated
       WHERE motivo IS NULL AND parametro = 'PH' AND valor_leido IS NOT NULL),
days AS (SELECT DISTINCT departamento, municipio, fecha_muestra FROM ph)
SELECT d.departamento, d.municipio, d.fecha_muestra, CAST(count(*) AS BIGINT) AS lecturas_30d,
       CAST(count(*) FILTER (WHERE p.valor_leido < 0 OR p.valor_leido > 14) AS BIGINT) AS fuera_30d,
       count(*) FILTER (WHERE p.valor_leido < 0 OR p.valor_leido > 14) / count(*) AS tasa
FROM days d JOIN ph p ON p.departamento = d.departamento AND p.municipio = d.municipio
 AND p.fecha_muestra BETWEEN d.fecha_muestra - INTERVAL 29 DAY AND d.fecha_muestra
GROUP BY d.departamento, d.municipio, d.fecha_muestra"""
    q["sampling_gaps_by_point"] = f"""{_clean_prefix()},
days AS (SELECT DISTINCT departamento, municipio, nombre_punto, fecha_muestra FROM clean WHERE nombre_punto IS NOT NULL),
gaps AS (SELECT *, date_diff('day', lag(fecha_muestra) OVER (PARTITION BY departamento, municipio, nombre_punto
                                                             ORDER BY fecha_muestra), fecha_muestra) AS gap FROM days)
SELECT departamento, municipio, nombre_punto, min(fecha_muestra) AS primer_dia, max(fecha_muestra) AS ultimo_dia,
       CAST(count(*) AS BIGINT) AS dias_muestreados, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_brecha_dias
FROM gaps GROUP BY departamento, municipio, nombre_punto"""
    q["unit_inconsistency"] = f"""WITH {_annotated()},
counts AS (SELECT parametro, unidad, count(*) AS n FROM annotated WHERE motivo IS NULL AND unidad IS NOT NULL
           GROUP BY parametro, unidad),
ranked AS (SELECT *, row_number() OVER (PARTITION BY parametro ORDER BY n DESC, unidad) AS rn,
                  sum(n) OVER (PARTITION BY parametro) AS total, count(*) OVER (PARTITION BY parametro) AS k FROM counts)
SELECT parametro, list_sort(list(unidad)) AS unidades, max(CASE WHEN rn = 1 THEN unidad END) AS unidad_moda,
       max(CASE WHEN rn = 1 THEN n END) / max(total) AS proporcion_moda
FROM ranked WHERE k >= 2 GROUP BY parametro"""
    norm = lambda c: f"nullif(upper(trim(translate({c}, '{FOLD_FROM}', '{FOLD_TO}'))), '')"
    q["cross_source_provider_overlap"] = f"""WITH c AS (
  SELECT {norm('nombre')} AS nombre, {norm('departamento_prestacion')} AS departamento,
         {norm('municipio_prestacion')} AS municipio, nullif(trim(nit), '') AS nit FROM prestadores_csv),
a AS (
  SELECT {norm('nombre')} AS nombre, {norm('departamento_prestacion')} AS departamento,
         {norm('municipio_prestacion')} AS municipio FROM prestadores_api),
cc AS (SELECT nombre, departamento, municipio, CAST(count(*) AS BIGINT) AS filas_csv,
              list_sort(list(DISTINCT nit) FILTER (WHERE nit IS NOT NULL)) AS nits
       FROM c WHERE nombre IS NOT NULL AND departamento IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL),
ac AS (SELECT nombre, departamento, municipio, CAST(count(*) AS BIGINT) AS filas_api
       FROM a WHERE nombre IS NOT NULL AND departamento IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL)
SELECT cc.nombre, cc.departamento, cc.municipio, filas_csv, filas_api, coalesce(nits, []) AS nits
FROM cc JOIN ac USING (nombre, departamento, municipio)"""
    q["geo_spelling_conflicts"] = f"""{_clean_prefix()},
{_merge_prefix()[len('WITH '):]},
p AS (SELECT DISTINCT departamento, municipio FROM merged),
m AS (SELECT DISTINCT departamento, municipio FROM clean)
SELECT p.departamento AS departamento_prestador, p.municipio AS municipio_prestador,
       m.departamento AS departamento_calidad, m.municipio AS municipio_calidad
FROM p JOIN m ON translate(p.departamento, '{FOLD_FROM}', '{FOLD_TO}') = translate(m.departamento, '{FOLD_FROM}', '{FOLD_TO}')
 AND translate(p.municipio, '{FOLD_FROM}', '{FOLD_TO}') = translate(m.municipio, '{FOLD_FROM}', '{FOLD_TO}')
WHERE p.departamento <> m.departamento OR p.municipio <> m.municipio"""
    q["coverage_gaps"] = f"""{_clean_prefix()},
{_merge_prefix()[len('WITH '):]},
{_quality_dim()},
geo AS (SELECT departamento, municipio FROM merged UNION SELECT departamento, municipio FROM clean)
SELECT g.departamento, g.municipio, d.fecha_ult_muestra,
       CAST(date_diff('day', d.fecha_ult_muestra, DATE '2026-12-31') AS INTEGER) AS dias_sin_muestra
FROM geo g LEFT JOIN dim d USING (departamento, municipio)
WHERE d.fecha_ult_muestra IS NULL OR d.fecha_ult_muestra < DATE '2026-12-31' - INTERVAL 90 DAY"""
    both = f"{_clean_prefix()},\n{_merge_prefix()[len('WITH '):]}"
    q["quality_gate"] = f"""{both},
s AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE provider_id IS NULL OR nombre IS NULL OR departamento IS NULL OR municipio IS NULL
                         OR servicio IS NULL) AS nulls FROM merged),
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE departamento IS NULL OR municipio IS NULL OR fecha_muestra IS NULL OR parametro IS NULL) AS nulls,
        count(*) FILTER (WHERE fecha_muestra < DATE '2000-01-01' OR fecha_muestra > DATE '2026-12-31') AS fechas,
        count(*) FILTER (WHERE (latitud IS NULL) <> (longitud IS NULL)) AS despareados,
        count(*) FILTER (WHERE latitud < -5 OR latitud > 15 OR longitud < -82 OR longitud > -66) AS coords,
        count(*) FILTER (WHERE parametro = 'PH' AND valor IS NOT NULL AND (valor < 0 OR valor > 14)) AS ph,
        count(*) FILTER (WHERE starts_with(parametro, 'CLORO') AND valor IS NOT NULL AND (valor < 0 OR valor > 5)) AS cloro
      FROM clean),
d1 AS (SELECT count(*) AS n FROM (SELECT 1 FROM merged GROUP BY provider_id, servicio, departamento, municipio
                                  HAVING count(*) > 1)),
d2 AS (SELECT count(*) AS n FROM (SELECT 1 FROM clean GROUP BY departamento, municipio, parametro, fecha_muestra,
                                  coalesce(nombre_punto, '') HAVING count(*) > 1)),
d3 AS (SELECT count(*) AS n FROM (SELECT 1 FROM clean GROUP BY departamento, municipio, parametro, fecha_muestra
                                  HAVING count(*) > 1)),
metrics AS (
  SELECT 1 AS orden, 'rows_clean_staging' AS metrica, (SELECT n FROM s) AS valor, true AS bloqueante
  UNION ALL SELECT 2, 'rows_clean_calidad', (SELECT n FROM c), true
  UNION ALL SELECT 3, 'nulls_clean_staging', (SELECT nulls FROM s), true
  UNION ALL SELECT 4, 'nulls_clean_calidad', (SELECT nulls FROM c), true
  UNION ALL SELECT 5, 'dups_clean_staging', (SELECT n FROM d1), true
  UNION ALL SELECT 6, 'dups_calidad_punto', (SELECT n FROM d2), true
  UNION ALL SELECT 7, 'colisiones_calidad_muni_dia', (SELECT n FROM d3), false
  UNION ALL SELECT 8, 'fechas_fuera_rango', (SELECT fechas FROM c), true
  UNION ALL SELECT 9, 'latlon_despareados', (SELECT despareados FROM c), true
  UNION ALL SELECT 10, 'coords_fuera_col', (SELECT coords FROM c), true
  UNION ALL SELECT 11, 'ph_fuera_0_14', (SELECT ph FROM c), true
  UNION ALL SELECT 12, 'cloro_fuera_0_5', (SELECT cloro FROM c), true)
SELECT CAST(orden AS INTEGER) AS orden, metrica, CAST(valor AS BIGINT) AS valor, bloqueante,
  CASE WHEN starts_with(metrica, 'rows_') THEN valor > 0 WHEN NOT bloqueante THEN true ELSE valor = 0 END AS aprobado
FROM metrics
WHERE starts_with(metrica, 'rows_') OR ((SELECT n FROM s) > 0 AND (SELECT n FROM c) > 0)"""
    q["build_dim_prestadores"] = f"""{_merge_prefix()},
src AS (SELECT upper(trim(departamento)) AS departamento, upper(trim(municipio)) AS municipio, provider_id,
          max(nombre) AS nombre, max(servicio) AS servicio, max(estado) AS estado, max(clasificacion) AS clasificacion,
          max(direccion) AS direccion, max(telefono) AS telefono, max(email) AS email
        FROM merged GROUP BY ALL),
tgt AS (SELECT DISTINCT ON (departamento, municipio, provider_id) * FROM prestadores_previos)
SELECT coalesce(s.departamento, t.departamento) AS departamento, coalesce(s.municipio, t.municipio) AS municipio,
  coalesce(s.provider_id, t.provider_id) AS provider_id,
  CASE WHEN s.provider_id IS NOT NULL THEN s.nombre ELSE t.nombre END AS nombre,
  CASE WHEN s.provider_id IS NOT NULL THEN s.servicio ELSE t.servicio END AS servicio,
  CASE WHEN s.provider_id IS NOT NULL THEN s.estado ELSE t.estado END AS estado,
  CASE WHEN s.provider_id IS NOT NULL THEN s.clasificacion ELSE t.clasificacion END AS clasificacion,
  CASE WHEN s.provider_id IS NOT NULL THEN s.direccion ELSE t.direccion END AS direccion,
  CASE WHEN s.provider_id IS NOT NULL THEN s.telefono ELSE t.telefono END AS telefono,
  CASE WHEN s.provider_id IS NOT NULL THEN s.email ELSE t.email END AS email,
  t.es_publica
FROM src s FULL OUTER JOIN tgt t
  ON s.departamento = t.departamento AND s.municipio = t.municipio AND s.provider_id = t.provider_id"""
    q["calidad_grouping_sets"] = f"""{_clean_prefix()}
SELECT CASE GROUPING(departamento, parametro) WHEN 0 THEN 'departamento_parametro' WHEN 1 THEN 'departamento'
            WHEN 2 THEN 'parametro' ELSE 'total' END AS nivel,
       departamento, parametro, CAST(count(*) AS BIGINT) AS mediciones,
       CAST(count(DISTINCT (departamento, municipio)) AS BIGINT) AS municipios,
       quantile_disc(valor, 0.5) AS valor_mediana
FROM clean GROUP BY GROUPING SETS ((departamento, parametro), (departamento), (parametro), ())"""
    folded = f"{_clean_prefix()},\n{_merge_prefix(fold=True)[len('WITH '):]}"
    q["alert_municipalities_with_providers"] = f"""{folded},
{_quality_dim()},
{_provision()}
SELECT d.departamento, d.municipio, d.estado_ph, d.estado_cloro,
       CAST(coalesce(p.acueducto_total, 0) AS BIGINT) AS acueducto_total,
       CAST(coalesce(p.operativos_total, 0) AS BIGINT) AS operativos_total
FROM dim d LEFT JOIN provision p USING (departamento, municipio)
WHERE d.estado_ph = 'ALERTA' OR d.estado_cloro = 'ALERTA'"""
    q["sampled_without_provider"] = f"""{folded},
{_quality_dim()}
SELECT d.departamento, d.municipio, d.mediciones, d.fecha_ult_muestra FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.departamento = d.departamento AND m.municipio = d.municipio)"""
    q["load_fact_calidad"] = f"""{_clean_prefix()},
staged AS (
  SELECT departamento, municipio, parametro, valor, coalesce(fecha_muestra, DATE '2026-12-31') AS fecha, unidad,
         row_number() OVER (PARTITION BY departamento, municipio, parametro, coalesce(fecha_muestra, DATE '2026-12-31')
                            ORDER BY nombre_punto NULLS FIRST) AS rn
  FROM clean WHERE departamento IS NOT NULL AND municipio IS NOT NULL AND parametro IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY departamento, municipio, parametro, fecha) AS BIGINT) AS id,
       departamento, municipio, parametro, valor, fecha, unidad
FROM staged WHERE rn = 1"""
    q["load_star_model"] = """WITH dim AS (SELECT provider_id FROM prestador_stage WHERE provider_id <> ''),
staged AS (
  SELECT provider_id, coalesce(servicio, 'acueducto') AS servicio, estado,
         coalesce(fecha, DATE '2026-12-31') AS fecha,
         row_number() OVER (PARTITION BY provider_id, coalesce(servicio, 'acueducto'), coalesce(fecha, DATE '2026-12-31')
                            ORDER BY estado NULLS LAST) AS rn
  FROM servicio_stage WHERE provider_id IS NOT NULL AND provider_id <> '')
SELECT CAST(row_number() OVER (ORDER BY provider_id, servicio, fecha) AS BIGINT) AS id, provider_id, servicio, estado, fecha
FROM staged WHERE rn = 1"""
    q["geo_key_validation"] = f"""{both},
base AS (SELECT DISTINCT departamento, municipio FROM merged),
used AS (
  SELECT upper(trim(departamento)) AS d, upper(trim(municipio)) AS m, 0 AS r, 'dim_prestadores' AS origen FROM merged
  UNION ALL SELECT departamento, municipio, 0, 'dim_prestadores' FROM prestadores_previos
  UNION ALL SELECT upper(trim(coalesce(departamento, ''))), upper(trim(coalesce(municipio, ''))), 1, 'dim_prestacion_geo'
            FROM merged
  UNION ALL SELECT departamento, municipio, 2, 'dim_calidad_geo' FROM clean)
SELECT u.d AS departamento, u.m AS municipio, arg_min(u.origen, u.r) AS origen
FROM used u
WHERE u.d IS NOT NULL AND u.m IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM base b WHERE b.departamento = u.d AND b.municipio = u.m)
GROUP BY u.d, u.m"""
    q["clean_providers_strict"] = f"""{_strict_prefix()}
SELECT provider_id, nombre, departamento, municipio, servicio, estado, clasificacion FROM filled WHERE NOT blank_key"""
    q["provider_rejects_strict"] = f"""{_strict_prefix()}
SELECT fuente, id, motivo FROM strict_rows WHERE motivo IS NOT NULL
UNION ALL SELECT fuente, id, 'duplicado' FROM ranked WHERE rn > 1
UNION ALL SELECT fuente, id, 'clave_vacia' FROM filled WHERE blank_key"""
    q["build_star_warehouse"] = f"""{_strict_prefix()},
s AS (SELECT * FROM filled WHERE NOT blank_key),
dim AS (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY departamento, municipio, servicio) AS pos FROM s)
SELECT f.provider_id, f.servicio, DATE '2026-12-31' AS fecha, f.estado, d.nombre, d.clasificacion, d.departamento, d.municipio
FROM (SELECT provider_id, servicio, min(estado) AS estado FROM s GROUP BY provider_id, servicio) f
JOIN dim d ON d.provider_id = f.provider_id AND d.pos = 1"""
    q["reading_collision_review"] = f"""{_clean_prefix()}
SELECT departamento, municipio, fecha_muestra, parametro, CAST(count(*) AS BIGINT) AS lecturas, min(valor) AS valor_min,
       max(valor) AS valor_max, CAST(count(DISTINCT unidad) AS BIGINT) AS unidades,
       (list(valor ORDER BY nombre_punto NULLS FIRST))[1] AS valor_hecho
FROM clean GROUP BY departamento, municipio, fecha_muestra, parametro HAVING count(*) > 1"""
    key = "departamento, municipio, provider_id"
    fields = ("nombre", "servicio", "estado", "clasificacion", "direccion", "telefono", "email")
    changed = " UNION ALL ".join(
        f"SELECT {key}, 'modificado' AS cambio, '{c}' AS campo, o.{c} AS valor_anterior, n.{c} AS valor_nuevo "
        f"FROM o JOIN n USING ({key}) WHERE o.{c} IS DISTINCT FROM n.{c}" for c in fields)
    q["provider_dimension_changes"] = f"""{_merge_prefix()},
n AS (SELECT upper(trim(departamento)) AS departamento, upper(trim(municipio)) AS municipio, provider_id,
             {', '.join(f'max({c}) AS {c}' for c in fields)} FROM merged GROUP BY ALL),
o AS (SELECT DISTINCT ON ({key}) * FROM prestadores_previos)
{changed}
UNION ALL SELECT {key}, 'nuevo', NULL, NULL, NULL FROM n ANTI JOIN o USING ({key})
UNION ALL SELECT {key}, 'ausente', NULL, NULL, NULL FROM o ANTI JOIN n USING ({key})"""
    return q
