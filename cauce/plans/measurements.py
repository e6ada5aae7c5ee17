"""Cleaning of water-quality measurements.

Input: the delivered measurement rows (``muestras_calidad``): ``fila`` (input
position), the nine delivered text columns, ``archivo`` and ``recibido``.

The per-row rules normalise the place and parameter names, parse the sample
date, the value and the coordinates, and null implausible values. Rows
without a place, parameter or valid date, or outside the department
catalogue, are rejected. Cleaning then keeps one row per sample key and
imputes units (parameter mode) and values (department, then parameter lower
median).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.dates import parse_sample_date
from cauce.functions.numbers import extract_number, to_double_strict
from cauce.functions.text import normalize_name, trimmed
from cauce.operators.dedupe import dedupe_by_key, duplicate_losers, evaluate_once
from cauce.operators.impute import count_values, medians_of_counts, modes_of_counts
from cauce.plans import rules
from cauce.session import materialize, stored

SAMPLE_KEY = ("departamento", "municipio", "parametro", "fecha_muestra", "nombre_punto")

CLEAN_COLUMNS = (
    "departamento", "municipio", "fecha_muestra", "parametro", "valor", "unidad",
    "nombre_punto", "latitud", "longitud",
)
PARSED_COLUMNS = ("fila", "departamento", "municipio", "fecha_muestra", "parametro", "valor", "unidad",
                  "nombre_punto", "latitud", "longitud")


def plausible_value(parametro, valor):
    """NULL for values outside the plausible range of their parameter:
    pH outside [0, 14], chlorine (prefix CLORO) outside [0, 5], and negative
    turbidity, conductivity, hardness or alkalinity."""
    ph_lo, ph_hi = rules.PH_RANGE
    cl_lo, cl_hi = rules.CHLORINE_RANGE
    implausible = (
        ((parametro == "PH") & ((valor < ph_lo) | (valor > ph_hi)))
        | (parametro.startswith("CLORO") & ((valor < cl_lo) | (valor > cl_hi)))
        | (parametro.isin(*rules.NON_NEGATIVE_PARAMETERS) & (valor < 0))
    )
    return F.when(implausible, F.lit(None).cast("double")).otherwise(valor)


def sanitize_coordinates(lat, lon):
    """Coordinates inside the country box, or both NULL.

    Each value is nulled outside its range; if only one is left, both are
    nulled. Returns the pair of column expressions."""
    lat_ok = lat.between(*rules.LAT_RANGE)
    lon_ok = lon.between(*rules.LON_RANGE)
    both = lat_ok & lon_ok
    return F.when(both, lat), F.when(both, lon)


def annotate_measurements(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF,
                          keep: tuple[str, ...] = ("archivo", "recibido")) -> DataFrame:
    """Apply the per-row rules to every delivered row and say why a row is
    rejected.

    Returns ``fila``, the delivered columns named in ``keep``, the parsed columns,
    ``valor_leido`` (the number before the plausibility rule) and ``motivo``:
    NULL for an accepted row, else the first of ``clave_vacia``,
    ``fecha_invalida``, ``fecha_fuera_de_rango``,
    ``departamento_fuera_de_catalogo``.
    """
    lat, lon = sanitize_coordinates(to_double_strict("latitud"), to_double_strict("longitud"))
    parsed = raw.select(
        "fila", *keep,
        normalize_name("departamento").alias("departamento"),
        normalize_name("municipio").alias("municipio"),
        parse_sample_date("fecha").alias("fecha_muestra"),
        normalize_name("propiedad_observada").alias("parametro"),
        extract_number("resultado").alias("valor_leido"),
        trimmed("unidad_del_resultado").alias("unidad"),
        trimmed("nombre_del_punto_de_monitoreo").alias("nombre_punto"),
        lat.alias("latitud"),
        lon.alias("longitud"),
    )
    dep, mun, par, fecha = (F.col(c) for c in ("departamento", "municipio", "parametro", "fecha_muestra"))
    motivo = (
        F.when(dep.isNull() | mun.isNull() | par.isNull(), F.lit("clave_vacia"))
        .when(fecha.isNull(), F.lit("fecha_invalida"))
        .when(~fecha.between(F.lit(rules.FIRST_SAMPLE_DATE), F.lit(as_of)), F.lit("fecha_fuera_de_rango"))
        .when(~dep.isin(*rules.DEPARTMENTS), F.lit("departamento_fuera_de_catalogo"))
    )
    out = parsed.withColumn("valor", plausible_value(par, F.col("valor_leido"))).withColumn("motivo", motivo)
    return evaluate_once(out)


def parse_measurement_rows(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Accepted rows after the per-row rules, one per input row, with ``fila``."""
    return annotate_measurements(raw, as_of, keep=()).where(F.col("motivo").isNull()).select(*PARSED_COLUMNS)


def kept_measurements(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The rows of the clean table before imputation: one accepted row per
    sample key (NULL point equal to NULL), the lowest fila. Reports that need
    neither units nor values start here."""
    return _keep_first_sample(parse_measurement_rows(raw, as_of))


def _keep_first_sample(parsed: DataFrame) -> DataFrame:
    return dedupe_by_key(parsed, SAMPLE_KEY, ["fila"])


def value_counts(kept: DataFrame) -> DataFrame:
    """How often each unit and value occurs per parameter and department: all that imputation needs to know."""
    return count_values(kept, ["parametro", "departamento", "unidad", "valor"])


def fill_values(counts: DataFrame) -> DataFrame:
    """Per parameter and department of the counts, what fills a missing unit or
    value: the parameter's most frequent unit, the lower median of both, and
    that of the parameter over the values so filled."""
    medians = medians_of_counts(counts, "valor", [["parametro", "departamento"], ["parametro"]], ["_de_departamento", "_de_parametro"])
    return medians.join(modes_of_counts(counts, "unidad", ["parametro"], "_unidad"), "parametro", "left")


def fill_measurements(kept: DataFrame, fills: DataFrame, with_flags: bool = False) -> DataFrame:
    """The kept rows with missing units and values filled."""
    out = kept.join(fills, ["parametro", "departamento"], "left")
    flags = [(F.col("unidad").isNull() & F.col("_unidad").isNotNull()).alias("unidad_imputada"),
             F.when(F.col("valor").isNotNull(), 0).when(F.col("_de_departamento").isNotNull(), 1)
             .when(F.col("_de_parametro").isNotNull(), 2).alias("valor_origen")]
    filled = {"unidad": F.coalesce("unidad", "_unidad"), "valor": F.coalesce("valor", "_de_departamento", "_de_parametro")}
    return out.select(*[filled.get(c, F.col(c)).alias(c) for c in kept.columns], *(flags if with_flags else []))


def impute_measurements(kept: DataFrame, with_flags: bool = False) -> DataFrame:
    """Unit by parameter mode, then value by (parameter, department) lower
    median and then by parameter lower median over the filled values."""
    counts = stored(value_counts(kept), "counts")
    return fill_measurements(kept, stored(fill_values(counts), "fills"), with_flags)


def clean_measurements(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF, with_flags: bool = False) -> DataFrame:
    """The clean water-quality table: one row per sample key, imputed.

    The kept rows are counted and then filled, so they are checkpointed to the
    shared folder first.
    ``with_flags`` adds ``unidad_imputada`` (boolean) and ``valor_origen``
    (0 original, 1 department median, 2 parameter median, NULL missing).
    """
    out = impute_measurements(stored(kept_measurements(raw, as_of), "kept"), with_flags)
    cols = [*CLEAN_COLUMNS, *(["unidad_imputada", "valor_origen"] if with_flags else [])]
    return out.select(*cols)


def clean_and_rejected(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The clean table and the quarantine of the rows it lacks, parsed once."""
    rows = materialize(annotate_measurements(raw, as_of, keep=()))
    kept = materialize(_keep_first_sample(rows.where(F.col("motivo").isNull()).select(*PARSED_COLUMNS)))
    return impute_measurements(kept).select(*CLEAN_COLUMNS), _rejects(rows)


def measurement_rejects(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Every delivered row that cleaning drops, by ``fila``, with the first
    reason: the per-row reasons, then ``duplicado`` for a row whose sample
    key survives through a row with a lower fila."""
    return _rejects(materialize(annotate_measurements(raw, as_of, keep=()).select("fila", "motivo", *SAMPLE_KEY)))


def _rejects(annotated: DataFrame) -> DataFrame:
    per_row = annotated.where(F.col("motivo").isNotNull()).select("fila", "motivo")
    accepted = annotated.where(F.col("motivo").isNull()).select("fila", *SAMPLE_KEY)
    dups = duplicate_losers(accepted, SAMPLE_KEY, ["fila"], ["fila"]).select("fila", F.lit("duplicado").alias("motivo"))
    return per_row.unionByName(dups)


def imputation_summary(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per parameter: kept rows, units filled by the mode, values filled by
    the department median and by the parameter median, values still NULL."""
    flagged = clean_measurements(raw, as_of, with_flags=True)
    return flagged.groupBy("parametro").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("unidad_imputada")).alias("unidad_imputada"),
        F.count_if(F.col("valor_origen") == 1).alias("valor_imputado_departamento"),
        F.count_if(F.col("valor_origen") == 2).alias("valor_imputado_parametro"),
        F.count_if(F.col("valor_origen").isNull()).alias("valor_nulo"),
    )
