"""Provider dimensions, dashboard counts and provider data checks, built on
the merged provider table (``provider_id, nombre, departamento, municipio,
servicio, estado, clasificacion, direccion, telefono, email``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.text import normalize_name
from cauce.operators.aggregates import distinct_counts
from cauce.operators.merge import upsert
from cauce.plans import rules

GEO = ["departamento", "municipio"]
DIM_PRESTADORES_KEY = ["departamento", "municipio", "provider_id"]
DIM_PRESTADORES_ATTRS = ["nombre", "servicio", "estado", "clasificacion", "direccion", "telefono", "email"]


def _upper_or_blank(c: str):
    return F.upper(F.trim(F.coalesce(F.col(c), F.lit(""))))


def provision_by_geo(merged: DataFrame) -> DataFrame:
    """Distinct providers per municipality: overall, per service family
    (ACUED, ALCANT, ASEO substrings) and per status (OPER, SUSP substrings).
    A provider can count in several columns; NO OPERATIVA counts as
    operating."""
    norm = merged.select(
        _upper_or_blank("departamento").alias("departamento"), _upper_or_blank("municipio").alias("municipio"),
        "provider_id", _upper_or_blank("servicio").alias("servicio"), _upper_or_blank("estado").alias("estado"))
    conditions = ([(name, F.col("servicio").contains(p)) for name, p in rules.SERVICE_COUNT_PATTERNS]
                  + [(name, F.col("estado").contains(p)) for name, p in rules.STATUS_COUNT_PATTERNS])
    return distinct_counts(norm, GEO, "provider_id", conditions, total="total_prestadores")


def collapse_providers(merged: DataFrame) -> DataFrame:
    """One row per place and provider; each attribute is its own maximum in
    byte order (NULLs ignored), so values may come from different rows."""
    return merged.groupBy(
        F.upper(F.trim("departamento")).alias("departamento"), F.upper(F.trim("municipio")).alias("municipio"),
        "provider_id",
    ).agg(*[F.max(c).alias(c) for c in DIM_PRESTADORES_ATTRS])


def build_dim_prestadores(merged: DataFrame, previous: DataFrame) -> DataFrame:
    """Upsert the collapsed providers into the previously published provider
    dimension: matched keys take the seven attributes and keep
    ``es_publica``; new keys get ``es_publica`` NULL; other keys stay."""
    target = previous.dropDuplicates(DIM_PRESTADORES_KEY).select(
        *DIM_PRESTADORES_KEY, *DIM_PRESTADORES_ATTRS, F.col("es_publica").cast("boolean"))
    return upsert(target, collapse_providers(merged), DIM_PRESTADORES_KEY, DIM_PRESTADORES_ATTRS, check_source=False)


def providers_by_service(merged: DataFrame) -> DataFrame:
    """Distinct providers per municipality and service, values as merged."""
    return merged.groupBy("departamento", "municipio", "servicio").agg(
        F.count_distinct("provider_id").alias("prestadores"))


def operating_share(provision: DataFrame) -> DataFrame:
    """Operating and suspended providers as percentages of all providers."""
    total = F.col("total_prestadores")
    return provision.select(
        "departamento", "municipio", "total_prestadores",
        F.when(total != 0, 100.0 * F.col("operativos_total") / total).alias("pct_operativos"),
        F.when(total != 0, 100.0 * F.col("suspendidos_total") / total).alias("pct_suspendidos"),
    )


def provider_key_collisions(merged: DataFrame) -> DataFrame:
    """Provider ids carrying two or more distinct names."""
    return merged.groupBy("provider_id").agg(
        F.count_distinct("nombre").alias("nombres"), F.count(F.lit(1)).alias("filas"),
        F.min("nombre").alias("nombre_min"), F.max("nombre").alias("nombre_max"),
    ).where(F.col("nombres") >= 2)


# E-mail: one '@' with something before it, and after it a dot with text on
# both sides; no white space anywhere. Phone: 7 or 10 ASCII digits once
# spaces, dots, dashes and parentheses are removed.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+[.][^@\s]+\z"
PHONE_PATTERN = r"^([0-9]{7}|[0-9]{10})\z"


def check_contact_patterns(merged: DataFrame, table: str = "clean_staging") -> DataFrame:
    """Warning checks on e-mail addresses and phone numbers (non-NULL only)."""
    email = F.col("email")
    phone = F.regexp_replace(F.col("telefono"), r"[ .\-()]", "")
    stats = merged.agg(
        F.count_if(F.col("email").isNotNull() & ~email.rlike(EMAIL_PATTERN)).alias("e_bad"),
        F.count("email").alias("e_all"),
        F.count_if(F.col("telefono").isNotNull() & ~phone.rlike(PHONE_PATTERN)).alias("t_bad"),
        F.count("telefono").alias("t_all"),
    )
    rows = stats.select(F.inline(F.array(
        F.struct(F.lit("emails_dudosos").alias("check"), F.col("e_bad").alias("valor"), F.col("e_all").alias("revisados")),
        F.struct(F.lit("telefonos_dudosos").alias("check"), F.col("t_bad").alias("valor"), F.col("t_all").alias("revisados")),
    )))
    return rows.select("check", F.lit(table).alias("tabla"), F.lit("warn").alias("severidad"),
                       F.col("valor").cast("long").alias("valor"), F.col("revisados").cast("long").alias("revisados"),
                       (F.col("valor") == 0).alias("aprobado"))


def check_sentinel_share(merged: DataFrame, cols=("nombre", "departamento", "municipio", "servicio"),
                         sentinel: str = rules.UNKNOWN, max_share: float = 0.05) -> DataFrame:
    """Share of the unknown sentinel per column; passes at or below the
    threshold. One aggregate for all columns."""
    aggs = [F.count(F.lit(1)).alias("_filas")] + [F.count_if(F.col(c) == sentinel).alias(c) for c in cols]
    stats = merged.agg(*aggs)
    long = stats.select("_filas", F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("centinelas")) for c in cols])))
    share = F.try_divide(F.col("centinelas").cast("double"), F.col("_filas"))
    return long.select(
        "columna", F.col("centinelas").cast("long").alias("centinelas"), F.col("_filas").cast("long").alias("filas"),
        F.when(F.col("_filas") > 0, share).alias("proporcion"), F.lit("warn").alias("severidad"),
        (F.when(F.col("_filas") > 0, share) <= max_share).alias("aprobado"),
    )


def cross_source_overlap(csv: DataFrame, api: DataFrame) -> DataFrame:
    """Match keys (folded name, department and municipality) present in both
    registries, with row counts per source and the tax ids of the CSV rows."""
    def keyed(df):
        return df.select(
            normalize_name("nombre").alias("nombre"), normalize_name("departamento_prestacion").alias("departamento"),
            normalize_name("municipio_prestacion").alias("municipio"), *(["nit"] if "nit" in df.columns else []),
        ).where(F.col("nombre").isNotNull() & F.col("departamento").isNotNull() & F.col("municipio").isNotNull())
    nit = F.trim(F.col("nit"))
    c = keyed(csv).groupBy("nombre", "departamento", "municipio").agg(
        F.count(F.lit(1)).alias("filas_csv"),
        F.array_sort(F.collect_set(F.when(nit != "", nit))).alias("nits"))
    a = keyed(api).groupBy("nombre", "departamento", "municipio").agg(F.count(F.lit(1)).alias("filas_api"))
    return c.join(a, ["nombre", "departamento", "municipio"]).select(
        "nombre", "departamento", "municipio", "filas_csv", "filas_api", "nits")


def department_spelling_audit(samples: DataFrame, csv: DataFrame, api: DataFrame) -> DataFrame:
    """Every raw department spelling in the three sources with its normal
    form, whether the catalogue accepts it, and how many rows use it."""
    raw = (samples.select(F.col("departamento").alias("d"))
           .unionByName(csv.select(F.col("departamento_prestacion").alias("d")))
           .unionByName(api.select(F.col("departamento_prestacion").alias("d"))))
    counts = raw.where(F.col("d").isNotNull()).groupBy("d").agg(F.count(F.lit(1)).alias("filas"))
    norm = normalize_name("d")
    return counts.select(
        F.col("d").alias("departamento_crudo"), norm.alias("normalizado"),
        F.coalesce(norm.isin(*rules.DEPARTMENTS), F.lit(False)).alias("en_catalogo"), "filas")
