-- Every delivered water-quality row after the per-row rules, with the first
-- reason it is rejected (NULL when accepted). As-of date: 2026-12-31.
SELECT
  fila, archivo, recibido, departamento, municipio, fecha_muestra, parametro, valor_leido,
  CASE WHEN (parametro = 'PH' AND (valor_leido < 0 OR valor_leido > 14))
         OR (starts_with(parametro, 'CLORO') AND (valor_leido < 0 OR valor_leido > 5))
         OR (parametro IN ('TURBIDEZ', 'CONDUCTIVIDAD', 'DUREZA', 'ALCALINIDAD') AND valor_leido < 0)
       THEN NULL ELSE valor_leido END AS valor,
  unidad, nombre_punto,
  CASE WHEN lat0 BETWEEN -5 AND 15 AND lon0 BETWEEN -82 AND -66 THEN lat0 END AS latitud,
  CASE WHEN lat0 BETWEEN -5 AND 15 AND lon0 BETWEEN -82 AND -66 THEN lon0 END AS longitud,
  CASE WHEN departamento IS NULL OR municipio IS NULL OR parametro IS NULL THEN 'clave_vacia'
       WHEN fecha_muestra IS NULL THEN 'fecha_invalida'
       WHEN fecha_muestra < DATE '2000-01-01' OR fecha_muestra > DATE '2026-12-31' THEN 'fecha_fuera_de_rango'
       WHEN departamento NOT IN ('AMAZONAS', 'ANTIOQUIA', 'ARAUCA', 'ATLANTICO', 'BOLIVAR', 'BOYACA', 'CALDAS',
         'CAQUETA', 'CASANARE', 'CAUCA', 'CESAR', 'CHOCO', 'CORDOBA', 'CUNDINAMARCA', 'GUAINIA', 'GUAJIRA',
         'GUAVIARE', 'HUILA', 'MAGDALENA', 'META', 'NARINO', 'NORTE DE SANTANDER', 'PUTUMAYO', 'QUINDIO',
         'RISARALDA', 'SAN ANDRES Y PROVIDENCIA', 'SANTANDER', 'SUCRE', 'TOLIMA', 'VALLE DEL CAUCA', 'VAUPES',
         'VICHADA', 'BOGOTA D.C.') THEN 'departamento_fuera_de_catalogo'
  END AS motivo
FROM (
  SELECT
    fila, archivo, recibido,
    nullif(upper(trim(translate(departamento, 'ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ', 'AEIOUAEIOUaeiouaeiouNn'))), '') AS departamento,
    nullif(upper(trim(translate(municipio, 'ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ', 'AEIOUAEIOUaeiouaeiouNn'))), '') AS municipio,
    nullif(upper(trim(translate(propiedad_observada, 'ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ', 'AEIOUAEIOUaeiouaeiouNn'))), '') AS parametro,
    coalesce(
      CASE WHEN regexp_full_match(regexp_replace(trim(fecha), ' +', ' ', 'g'),
                                  '[0-9]{4} [A-Za-z]{3} [0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
           THEN CAST(try_strptime(regexp_replace(trim(fecha), ' +', ' ', 'g'), '%Y %b %d %I:%M:%S %p') AS DATE) END,
      CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
           THEN CAST(try_strptime(substr(trim(fecha), 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN CAST(try_strptime(trim(fecha), '%Y/%m/%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(fecha), '[0-9]{8}')
           THEN CAST(try_strptime(substr(trim(fecha), 1, 4) || '-' || substr(trim(fecha), 5, 2) || '-'
                                  || substr(trim(fecha), 7, 2), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(fecha), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(fecha), '%m/%d/%Y') AS DATE) END
    ) AS fecha_muestra,
    CASE WHEN regexp_full_match(regexp_replace(resultado, '[^0-9.-]', '', 'g'), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN CAST(regexp_replace(resultado, '[^0-9.-]', '', 'g') AS DOUBLE) END AS valor_leido,
    nullif(trim(unidad_del_resultado), '') AS unidad,
    nullif(trim(nombre_del_punto_de_monitoreo), '') AS nombre_punto,
    CASE WHEN regexp_full_match(trim(latitud), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(latitud) AS DOUBLE) END AS lat0,
    CASE WHEN regexp_full_match(trim(longitud), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(longitud) AS DOUBLE) END AS lon0
  FROM muestras_calidad
) delivered
