-- The lenient provider merge: CSV rows then API rows, seat fallback,
-- sentinels, tax id or hash as provider id, first row per provider key.
rows_in AS (
  SELECT 0 AS src, fila AS pos, nit,
         nombre, departamento_prestacion, municipio_prestacion, departamento_domicilio, municipio_domicilio,
         servicio, estado, clasificacion,
         nullif(trim(direccion), '') AS direccion, nullif(trim(telefono), '') AS telefono,
         nullif(trim(email), '') AS email
  FROM prestadores_csv
  UNION ALL
  SELECT 1, registro, NULL, nombre, departamento_prestacion, municipio_prestacion, departamento_domicilio,
         municipio_domicilio, servicio, estado, clasificacion, NULL, NULL, NULL
  FROM prestadores_api
),
normal AS (
  SELECT src, pos, nit, direccion, telefono, email,
    coalesce(nullif(trim(nombre), ''), 'DESCONOCIDO') AS nombre,
    coalesce(nullif(upper(trim(PLACE(departamento_prestacion))), ''), nullif(upper(trim(PLACE(departamento_domicilio))), ''), 'DESCONOCIDO') AS departamento,
    coalesce(nullif(upper(trim(PLACE(municipio_prestacion))), ''), nullif(upper(trim(PLACE(municipio_domicilio))), ''), 'DESCONOCIDO') AS municipio,
    coalesce(nullif(upper(trim(servicio)), ''), 'DESCONOCIDO') AS servicio,
    nullif(upper(trim(estado)), '') AS estado,
    nullif(upper(trim(clasificacion)), '') AS clasificacion
  FROM rows_in
),
keyed AS (
  SELECT *, CASE WHEN src = 0 AND nit IS NOT NULL AND nit <> '' THEN nit
                 ELSE md5(nombre || '|' || departamento || '|' || municipio || '|' || servicio) END AS provider_id
  FROM normal
),
merged AS (
  SELECT provider_id, nombre, departamento, municipio, servicio, estado, clasificacion, direccion, telefono, email
  FROM (SELECT *, row_number() OVER (PARTITION BY provider_id, servicio, departamento, municipio ORDER BY src, pos) AS rn
        FROM keyed) WHERE rn = 1
)
