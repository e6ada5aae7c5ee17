"""Anomaly scores of clean readings against a learned model of their
parameter, place and season.

The model is a set of per-group means and standard deviations of the clean
values, fitted at three levels: (parameter, department, calendar month),
(parameter, calendar month) and (parameter). A reading is scored against the
most specific level with enough support (``min_support`` values and a
positive deviation); its score is the absolute z-score, and readings above
``threshold`` are flagged. Every statistic is a mergeable aggregate, so
fitting is one grouped pass per level and scoring is a join with the small
model tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = (
    ("parametro_departamento_mes", ["parametro", "departamento", "mes"]),
    ("parametro_mes", ["parametro", "mes"]),
    ("parametro", ["parametro"]),
)


def fit_models(clean: DataFrame) -> dict[str, DataFrame]:
    """Mean, deviation and support of the measured values per group, for each
    level. Filled-in values would make the deviations too small."""
    values = clean.where("valor_origen = 0").withColumn("mes", F.month("fecha_muestra"))
    return {name: values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("valor").alias("media"),
                                            F.stddev_samp("valor").alias("desviacion"))
            for name, keys in LEVELS}


def score_readings(clean: DataFrame, models: dict[str, DataFrame] | None = None, min_support: int = 30,
                   threshold: float = 3.5) -> DataFrame:
    """Every clean reading with the level used, its mean and deviation, the
    score and the anomaly flag. Readings without a measured value get no score.
    ``clean``: the clean readings with ``valor_origen`` (0: measured)."""
    models = models or fit_models(clean)
    scored = clean.withColumn("mes", F.month("fecha_muestra"))
    for name, keys in LEVELS:
        m = models[name]
        usable = (F.col("n") >= min_support) & (F.col("desviacion") > 0)
        m = m.where(usable).select(*keys, F.col("media").alias(f"_m_{name}"), F.col("desviacion").alias(f"_s_{name}"))
        scored = scored.join(m, keys, "left")
    level = F.coalesce(*[F.when(F.col(f"_m_{n}").isNotNull(), F.lit(n)) for n, _ in LEVELS])
    media = F.coalesce(*[F.col(f"_m_{n}") for n, _ in LEVELS])
    desv = F.coalesce(*[F.col(f"_s_{n}") for n, _ in LEVELS])
    out = scored.withColumn("nivel_modelo", level).withColumn("media_modelo", media) \
        .withColumn("desviacion_modelo", desv)
    score = F.abs(F.col("valor") - F.col("media_modelo")) / F.col("desviacion_modelo")
    out = out.withColumn("puntaje", F.when((F.col("valor_origen") == 0) & F.col("desviacion_modelo").isNotNull(), score))
    return out.select("departamento", "municipio", "fecha_muestra", "parametro", "valor", "unidad", "nombre_punto",
                      "nivel_modelo", "media_modelo", "desviacion_modelo", "puntaje",
                      F.coalesce(F.col("puntaje") > threshold, F.lit(False)).alias("anomala"))
