-- The clean water-quality table built from the accepted rows (CTE "parsed"):
-- first row per sample key by fila, unit from the parameter mode, value from
-- the (parameter, department) lower median, then the parameter lower median.
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY departamento, municipio, parametro, fecha_muestra, nombre_punto
                                 ORDER BY fila) AS rn
    FROM parsed) WHERE rn = 1
),
unit_counts AS (SELECT parametro, unidad, count(*) AS c FROM kept WHERE unidad IS NOT NULL GROUP BY parametro, unidad),
unit_mode AS (
  SELECT parametro, unidad AS unidad_moda FROM (
    SELECT *, row_number() OVER (PARTITION BY parametro ORDER BY c DESC, unidad) AS rn FROM unit_counts) WHERE rn = 1
),
with_unit AS (
  SELECT k.* REPLACE (coalesce(k.unidad, m.unidad_moda) AS unidad),
         (k.unidad IS NULL AND m.unidad_moda IS NOT NULL) AS unidad_imputada
  FROM kept k LEFT JOIN unit_mode m ON k.parametro = m.parametro
),
dept_median AS (
  SELECT parametro, departamento, valor AS med FROM (
    SELECT parametro, departamento, valor,
           row_number() OVER (PARTITION BY parametro, departamento ORDER BY valor) AS rn,
           count(*) OVER (PARTITION BY parametro, departamento) AS n
    FROM with_unit WHERE valor IS NOT NULL) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
),
first_fill AS (
  SELECT w.* REPLACE (coalesce(w.valor, d.med) AS valor),
         CASE WHEN w.valor IS NOT NULL THEN 0 WHEN d.med IS NOT NULL THEN 1 END AS valor_origen
  FROM with_unit w LEFT JOIN dept_median d ON w.parametro = d.parametro AND w.departamento = d.departamento
),
param_median AS (
  SELECT parametro, valor AS med FROM (
    SELECT parametro, valor, row_number() OVER (PARTITION BY parametro ORDER BY valor) AS rn,
           count(*) OVER (PARTITION BY parametro) AS n
    FROM first_fill WHERE valor IS NOT NULL) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
),
clean AS (
  SELECT f.* EXCLUDE (valor_origen) REPLACE (coalesce(f.valor, p.med) AS valor),
         CASE WHEN f.valor_origen IS NOT NULL THEN f.valor_origen WHEN p.med IS NOT NULL THEN 2 END AS valor_origen
  FROM first_fill f LEFT JOIN param_median p ON f.parametro = p.parametro
)
