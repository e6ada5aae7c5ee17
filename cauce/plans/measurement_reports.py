"""Analytical reports over parsed or clean water-quality rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.aggregates import distinct_with_null
from cauce.operators.impute import lower_median
from cauce.plans import rules

GEO = ["departamento", "municipio"]


def monthly_parameter_trend(clean: DataFrame) -> DataFrame:
    """Per department, parameter and month: readings, municipalities, mean
    and lower median of the values."""
    return clean.groupBy("departamento", "parametro", F.trunc("fecha_muestra", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("lecturas"),
        F.count_distinct("municipio").alias("municipios"),
        F.avg("valor").alias("valor_promedio"),
        lower_median("valor").alias("valor_mediana"),
    )


def point_latest_reading(clean: DataFrame) -> DataFrame:
    """Latest reading of every parameter at every named point. A ``max_by``
    aggregate (combined map-side), not a window."""
    latest = F.max_by(F.struct("fecha_muestra", "valor", "unidad"), "fecha_muestra").alias("_l")
    return clean.where(F.col("nombre_punto").isNotNull()) \
        .groupBy(*GEO, "nombre_punto", "parametro").agg(latest) \
        .select(*GEO, "nombre_punto", "parametro", "_l.fecha_muestra", "_l.valor", "_l.unidad")


def sampling_gaps_by_point(clean: DataFrame) -> DataFrame:
    """First and last sample day, sample days and the longest gap per point.

    Sample days are reduced to distinct (point, day) rows first, so the
    window that measures gaps sorts at most one row per day of a point."""
    point = [*GEO, "nombre_punto"]
    days = clean.where(F.col("nombre_punto").isNotNull()).select(*point, "fecha_muestra").distinct()
    w = Window.partitionBy(*point).orderBy("fecha_muestra")
    gaps = days.withColumn("_gap", F.datediff("fecha_muestra", F.lag("fecha_muestra").over(w)))
    return gaps.groupBy(*point).agg(
        F.min("fecha_muestra").alias("primer_dia"), F.max("fecha_muestra").alias("ultimo_dia"),
        F.count(F.lit(1)).alias("dias_muestreados"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_brecha_dias"),
    )


def rolling_ph_alert_rate(annotated: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing ``window_days`` share of out-of-range pH readings per
    municipality, for each day with a pH reading.

    Input: annotated measurement rows (accepted ones are used, with the value
    read before the plausibility rule). Readings are counted per day first,
    then a range window over the day number sums the trailing days; the
    window sorts one row per municipality and day."""
    lo, hi = rules.PH_RANGE
    ph = annotated.where(F.col("motivo").isNull() & (F.col("parametro") == "PH") & F.col("valor_leido").isNotNull())
    daily = ph.groupBy(*GEO, "fecha_muestra").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("valor_leido") < lo) | (F.col("valor_leido") > hi)).alias("_out"))
    day_no = F.unix_date("fecha_muestra")
    w = Window.partitionBy(*GEO).orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    out = daily.select(*GEO, "fecha_muestra", F.sum("_n").over(w).alias("lecturas_30d"),
                       F.sum("_out").over(w).alias("fuera_30d"))
    return out.select(*GEO, "fecha_muestra", F.col("lecturas_30d").cast("long"), F.col("fuera_30d").cast("long"),
                      (F.col("fuera_30d") / F.col("lecturas_30d")).alias("tasa"))


def unit_inconsistency(parsed: DataFrame) -> DataFrame:
    """Parameters reported in two or more units, with the sorted units, the
    most frequent unit (ties: smallest) and its share of rows with a unit."""
    counts = parsed.where(F.col("unidad").isNotNull()).groupBy("parametro", "unidad").agg(
        F.count(F.lit(1)).alias("_n"))
    best = F.min_by("unidad", F.struct(-F.col("_n"), F.col("unidad")))
    per = counts.groupBy("parametro").agg(
        F.array_sort(F.collect_list("unidad")).alias("unidades"),
        best.alias("unidad_moda"), F.max("_n").alias("_top"), F.sum("_n").alias("_all"))
    return per.where(F.size("unidades") >= 2).select(
        "parametro", "unidades", "unidad_moda", (F.col("_top") / F.col("_all")).alias("proporcion_moda"))


def municipality_coordinates(clean: DataFrame) -> DataFrame:
    """Mean valid coordinates per municipality, with readings and points."""
    located = clean.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    return located.groupBy(*GEO).agg(
        F.avg("latitud").alias("latitud_media"), F.avg("longitud").alias("longitud_media"),
        F.count(F.lit(1)).alias("lecturas"), distinct_with_null("nombre_punto").alias("puntos"))


def late_arrival_report(annotated: DataFrame, on_time_days: int = rules.ON_TIME_DAYS) -> DataFrame:
    """Per delivery file: rows, rows with a readable sample date (ignoring the
    range limits), rows received after 00:00 of the sample day plus
    ``on_time_days``, and the largest delay in days."""
    dated = F.col("fecha_muestra").isNotNull()
    deadline = F.to_timestamp_ntz(F.date_add("fecha_muestra", on_time_days))
    delay = F.datediff(F.to_date("recibido"), F.col("fecha_muestra"))
    return annotated.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(dated).alias("con_fecha"),
        F.count_if(dated & (F.col("recibido") > deadline)).alias("tardias"),
        F.max(F.when(dated, delay)).cast("int").alias("max_retraso_dias"),
    )


def approx_parameter_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each parameter's values.

    ``percentile_approx`` keeps a mergeable sketch per group; with the default
    accuracy the rank error is at most n / 10000. ``lecturas`` is exact."""
    q = F.percentile_approx("valor", [0.1, 0.5, 0.9], accuracy)
    return clean.where(F.col("valor").isNotNull()).groupBy("parametro").agg(
        F.count(F.lit(1)).alias("lecturas"), q.alias("_q")).select(
        "parametro", "lecturas", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
