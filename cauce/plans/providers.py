"""Provider registry cleaning: the lenient merge (as scheduled), its folded
variant, and the strict cleaner with its quarantine.

Inputs: ``prestadores_csv`` (``fila`` plus the registry's text columns) and
``prestadores_api`` (``registro`` plus the eight API fields). CSV rows rank
before API rows; within a source the lower input position wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.functions.text import fold_accents, normalize_name, trimmed, upper_trimmed
from cauce.operators.dedupe import dedupe_by_key, duplicate_losers
from cauce.operators.impute import impute_mode
from cauce.plans import rules
from cauce.session import materialize

PROVIDER_KEY = ("provider_id", "servicio", "departamento", "municipio")
LENIENT_COLUMNS = ("provider_id", "nombre", "departamento", "municipio", "servicio", "estado", "clasificacion",
                   "direccion", "telefono", "email")
STRICT_COLUMNS = ("provider_id", "nombre", "departamento", "municipio", "servicio", "estado", "clasificacion")
CONTACT_COLUMNS = ("direccion", "telefono", "email")

CSV_RANK, API_RANK = 0, 1


def _hash_id(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the parts joined by '|'.
    Parts must be non-NULL (``concat_ws`` would skip a NULL)."""
    return F.md5(F.concat_ws("|", *parts))


def _with_missing(df: DataFrame, cols) -> DataFrame:
    """Add absent columns as typed NULL text, so older deliveries without the
    registered-seat or contact columns still conform."""
    for c in cols:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def _lenient_rows(df: DataFrame, source_rank: int, position: str, has_nit: bool, fold_geo: bool) -> DataFrame:
    df = _with_missing(df, ["nombre", "departamento_prestacion", "municipio_prestacion", "departamento_domicilio",
                            "municipio_domicilio", "servicio", "estado", "clasificacion", *CONTACT_COLUMNS,
                            *(["nit"] if has_nit else [])])

    def place(c: str) -> Column:
        return upper_trimmed(fold_accents(c) if fold_geo else F.col(c))

    nombre = F.coalesce(trimmed("nombre"), F.lit(rules.UNKNOWN))
    departamento = F.coalesce(place("departamento_prestacion"), place("departamento_domicilio"), F.lit(rules.UNKNOWN))
    municipio = F.coalesce(place("municipio_prestacion"), place("municipio_domicilio"), F.lit(rules.UNKNOWN))
    servicio = F.coalesce(upper_trimmed("servicio"), F.lit(rules.UNKNOWN))
    hashed = _hash_id(nombre, departamento, municipio, servicio)
    if has_nit:
        nit = F.col("nit")
        provider_id = F.when(nit.isNotNull() & (nit != ""), nit).otherwise(hashed)
        contact = [trimmed(c).alias(c) for c in CONTACT_COLUMNS]
    else:
        provider_id = hashed
        contact = [F.lit(None).cast("string").alias(c) for c in CONTACT_COLUMNS]
    return df.select(
        provider_id.alias("provider_id"), nombre.alias("nombre"), departamento.alias("departamento"),
        municipio.alias("municipio"), servicio.alias("servicio"), upper_trimmed("estado").alias("estado"),
        upper_trimmed("clasificacion").alias("clasificacion"), *contact,
        F.lit(source_rank).alias("_fuente"), F.col(position).cast("long").alias("_pos"),
    )


def merge_providers(csv: DataFrame, api: DataFrame, fold_geo: bool = False) -> DataFrame:
    """The lenient merge: every row kept, place falls back to the registered
    seat, sentinels for missing names, places and services, provider id from
    the tax id or a hash of the output values; one row per
    (provider_id, servicio, departamento, municipio), the CSV row with the
    lowest ``fila`` first, else the API row with the lowest ``registro``.

    ``fold_geo`` additionally folds accents in place names before the
    fallback, the hash and the de-duplication, so that provider places share
    keys with the water-quality data.
    """
    rows = _lenient_rows(csv, CSV_RANK, "fila", True, fold_geo).unionByName(
        _lenient_rows(api, API_RANK, "registro", False, fold_geo))
    kept = dedupe_by_key(rows, PROVIDER_KEY, ["_fuente", "_pos"])
    return kept.select(*LENIENT_COLUMNS)


# --- strict cleaning ----------------------------------------------------------

_REQUIRED_RAW = ("nombre", "departamento_prestacion", "municipio_prestacion", "servicio")


def _strict_service(servicio: str) -> Column:
    up = F.upper(F.trim(F.col(servicio)))
    out = None
    for pattern, value in rules.SERVICE_RULES:
        out = (F.when(up.contains(pattern), F.lit(value)) if out is None
               else out.when(up.contains(pattern), F.lit(value)))
    return out.otherwise(normalize_name(servicio, blank_as_null=False))


def _strict_status(estado: str) -> Column:
    up = F.upper(F.trim(F.col(estado)))
    return (F.when(up.isin(*rules.OPERATING_STATUSES), F.lit("OPERATIVA"))
            .when(up.startswith(rules.SUSPENDED_PREFIX), F.lit("SUSPENDIDA"))
            .otherwise(F.lit("OTRO")))


def _strict_rows(df: DataFrame, source: str, position: str, has_nit: bool) -> DataFrame:
    """Every input row with its strict normal form and the first per-row
    reason to drop it (``campo_nulo``, ``departamento_fuera_de_catalogo``)."""
    df = _with_missing(df, [*_REQUIRED_RAW, "estado", "clasificacion", *(["nit"] if has_nit else [])])

    def n(c: str) -> Column:
        return normalize_name(c, blank_as_null=False)

    nombre, departamento, municipio = n("nombre"), n("departamento_prestacion"), n("municipio_prestacion")
    hashed = _hash_id(*[F.coalesce(x, F.lit("")) for x in (nombre, departamento, municipio, n("servicio"))])
    if has_nit:
        nit = F.trim(F.col("nit"))
        provider_id = F.when(nit.isNotNull() & (nit != ""), nit).otherwise(hashed)
    else:
        provider_id = hashed
    missing = None
    for c in _REQUIRED_RAW:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    motivo = (F.when(missing, F.lit("campo_nulo"))
              .when(~departamento.isin(*rules.DEPARTMENTS), F.lit("departamento_fuera_de_catalogo")))
    return df.select(
        provider_id.alias("provider_id"), nombre.alias("nombre"), departamento.alias("departamento"),
        municipio.alias("municipio"), _strict_service("servicio").alias("servicio"),
        _strict_status("estado").alias("estado"),
        normalize_name("clasificacion").alias("clasificacion"),
        F.lit(source).alias("fuente"), F.col(position).cast("long").alias("id"),
        F.lit(CSV_RANK if source == "csv" else API_RANK).alias("_fuente"),
        motivo.alias("motivo"),
    )


def _strict_candidates(csv: DataFrame, api: DataFrame) -> DataFrame:
    return _strict_rows(csv, "csv", "fila", True).unionByName(_strict_rows(api, "api", "registro", False))


def _blank_key(df_cols=("provider_id", "nombre", "departamento", "municipio", "servicio")) -> Column:
    cond = None
    for c in df_cols:
        x = F.col(c).isNull() | (F.col(c) == "")
        cond = x if cond is None else (cond | x)
    return cond


def clean_providers_strict(csv: DataFrame, api: DataFrame) -> DataFrame:
    """The strict provider cleaner: required raw columns present, names and
    places folded and upper-cased, services and statuses mapped, catalogue
    departments only, one row per provider key (CSV first, then lowest
    position), NULL classification from its service's mode, and finally no
    blank key part."""
    rows = _strict_candidates(csv, api).where(F.col("motivo").isNull())
    kept = materialize(dedupe_by_key(rows.drop("motivo"), PROVIDER_KEY, ["_fuente", "id"]))
    filled = impute_mode(kept, "clasificacion", ["servicio"], blank_is_missing=False)
    return filled.where(~_blank_key()).select(*STRICT_COLUMNS)


def provider_rejects_strict(csv: DataFrame, api: DataFrame) -> DataFrame:
    """Input rows that the strict cleaner drops, with the first reason:
    ``campo_nulo``, ``departamento_fuera_de_catalogo``, ``duplicado`` or
    ``clave_vacia``."""
    rows = materialize(_strict_candidates(csv, api))
    per_row = rows.where(F.col("motivo").isNotNull()).select("fuente", "id", "motivo")
    passing = rows.where(F.col("motivo").isNull()).drop("motivo")
    dups = duplicate_losers(passing, PROVIDER_KEY, ["_fuente", "id"], ["fuente", "id"]) \
        .select("fuente", "id", F.lit("duplicado").alias("motivo"))
    kept = dedupe_by_key(passing, PROVIDER_KEY, ["_fuente", "id"])
    blank = kept.where(_blank_key()).select("fuente", "id", F.lit("clave_vacia").alias("motivo"))
    return per_row.unionByName(dups).unionByName(blank)
