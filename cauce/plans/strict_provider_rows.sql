-- Every provider row of both sources with its strict normal form and the
-- first per-row reason to drop it (NULL when it passes).
SELECT fuente, id, src, provider_id, nombre, departamento, municipio, servicio, estado, clasificacion,
  CASE WHEN raw_nombre IS NULL OR raw_dep IS NULL OR raw_mun IS NULL OR raw_serv IS NULL THEN 'campo_nulo'
       WHEN departamento IS NULL OR departamento NOT IN ('AMAZONAS', 'ANTIOQUIA', 'ARAUCA', 'ATLANTICO', 'BOLIVAR',
         'BOYACA', 'CALDAS', 'CAQUETA', 'CASANARE', 'CAUCA', 'CESAR', 'CHOCO', 'CORDOBA', 'CUNDINAMARCA', 'GUAINIA',
         'GUAJIRA', 'GUAVIARE', 'HUILA', 'MAGDALENA', 'META', 'NARINO', 'NORTE DE SANTANDER', 'PUTUMAYO', 'QUINDIO',
         'RISARALDA', 'SAN ANDRES Y PROVIDENCIA', 'SANTANDER', 'SUCRE', 'TOLIMA', 'VALLE DEL CAUCA', 'VAUPES',
         'VICHADA', 'BOGOTA D.C.') THEN 'departamento_fuera_de_catalogo'
  END AS motivo
FROM (
  SELECT fuente, id, src, raw_nombre, raw_dep, raw_mun, raw_serv,
    CASE WHEN src = 0 AND trim(nit) <> '' THEN trim(nit)
         ELSE md5(coalesce(nombre, '') || '|' || coalesce(departamento, '') || '|' || coalesce(municipio, '') || '|'
                  || coalesce(servicio_n, '')) END AS provider_id,
    nombre, departamento, municipio,
    CASE WHEN upper(trim(raw_serv)) LIKE '%ACUED%' THEN 'ACUEDUCTO'
         WHEN upper(trim(raw_serv)) LIKE '%ALCANT%' THEN 'ALCANTARILLADO'
         WHEN upper(trim(raw_serv)) LIKE '%ASEO%' THEN 'ASEO' ELSE servicio_n END AS servicio,
    CASE WHEN upper(trim(raw_estado)) IN ('OPERATIVA', 'EN OPERACION', 'EN OPERACIÓN', 'ACTIVA') THEN 'OPERATIVA'
         WHEN starts_with(upper(trim(raw_estado)), 'SUSPEN') THEN 'SUSPENDIDA' ELSE 'OTRO' END AS estado,
    nullif(clasificacion, '') AS clasificacion
  FROM (
    SELECT fuente, id, src, nit, nombre AS raw_nombre, departamento_prestacion AS raw_dep,
      municipio_prestacion AS raw_mun, servicio AS raw_serv, estado AS raw_estado,
      upper(trim(translate(nombre, 'FOLD_FROM', 'FOLD_TO'))) AS nombre,
      upper(trim(translate(departamento_prestacion, 'FOLD_FROM', 'FOLD_TO'))) AS departamento,
      upper(trim(translate(municipio_prestacion, 'FOLD_FROM', 'FOLD_TO'))) AS municipio,
      upper(trim(translate(servicio, 'FOLD_FROM', 'FOLD_TO'))) AS servicio_n,
      upper(trim(translate(clasificacion, 'FOLD_FROM', 'FOLD_TO'))) AS clasificacion
    FROM (
      SELECT 'csv' AS fuente, fila AS id, 0 AS src, nit, nombre, departamento_prestacion, municipio_prestacion,
             servicio, estado, clasificacion FROM prestadores_csv
      UNION ALL
      SELECT 'api', registro, 1, NULL, nombre, departamento_prestacion, municipio_prestacion, servicio, estado,
             clasificacion FROM prestadores_api))
)
