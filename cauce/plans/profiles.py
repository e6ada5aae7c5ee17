"""Profiling reports of the delivered tables, configured for this warehouse.

The numeric profile of the water-quality deliveries first infers which of
the nine delivered text columns are numbers (70% parse ratio) and converts
them; the categorical profiles of the provider registries leave out place,
contact and registration columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cauce.functions.numbers import parse_number_like
from cauce.operators import profiling as P
from cauce.plans import rules
from cauce.session import materialize


def delivered_measurements(samples: DataFrame) -> DataFrame:
    """The nine delivered columns of the measurement table."""
    return samples.select(*rules.MEASUREMENT_CSV_COLUMNS)


def numeric_measurements(samples: DataFrame, min_ratio: float = 0.7,
                         keep_text: bool = False) -> tuple[DataFrame, list[str]]:
    """The delivered measurement columns with the mostly-numeric ones
    converted, and the names of the converted columns.

    The converted columns are checkpointed once, because every profile reads
    them several times and the number rule is the costly part; text columns
    are kept only when ``keep_text`` asks for them."""
    converted, report = P.infer_numeric_columns(delivered_measurements(samples), min_ratio=min_ratio)
    numeric = [c for c in rules.MEASUREMENT_CSV_COLUMNS if c in set(P.numeric_columns(converted))]
    cols = list(rules.MEASUREMENT_CSV_COLUMNS) if keep_text else numeric
    return materialize(converted.select(*cols)), numeric


def registry_without_position(csv: DataFrame) -> DataFrame:
    return csv.drop("fila")


def api_without_position(api: DataFrame) -> DataFrame:
    return api.drop("registro")


def categorical_columns(df: DataFrame) -> list[str]:
    return P.categorical_candidates(df, rules.PROFILE_EXCLUDED_NAMES, rules.PROFILE_EXCLUDED_SUBSTRINGS)


def standardize_numbers(samples: DataFrame) -> DataFrame:
    """Locale-aware numbers of the result and coordinate columns, by fila."""
    return samples.select("fila", parse_number_like("resultado").alias("resultado_num"),
                          parse_number_like("latitud").alias("latitud_num"),
                          parse_number_like("longitud").alias("longitud_num"))


def rank_outlier_columns(samples: DataFrame, k: int = 4, min_ratio: float = 0.01) -> DataFrame:
    m, numeric = numeric_measurements(samples)
    rows = samples.count()
    return P.rank_outlier_columns(P.outliers_iqr(m, numeric), P.outliers_zscore(m, numeric), rows, k, min_ratio)


def top_k_with_other(csv: DataFrame, max_groups: int = 10) -> DataFrame:
    """Bar-chart data for the columns that :func:`rank_categoricals` picks."""
    table = registry_without_position(csv)
    chosen = [r["columna"] for r in
              P.rank_categoricals(table, categorical_columns(table)).orderBy("orden").select("columna").collect()]
    if not chosen:
        return table.sparkSession.createDataFrame([], "columna string, valor string, filas long")
    return P.top_k_with_other(table, chosen, max_groups)


def export_profile(api: DataFrame, out_dir: str, top_k: int = 20) -> dict[str, str]:
    """Profile the API provider records and write six CSV reports with
    headers: describe, nulls, duplicates, categorical summary, top values and
    scorecard. Each run writes a fresh folder under ``out_dir``; returns the
    report paths."""
    table = api_without_position(api)
    cats = categorical_columns(table)
    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    reports = {
        "describe": P.describe_table(table),
        "nulos": P.null_profile(table),
        "duplicados": P.duplicate_rows(table),
        "categoricas": P.categorical_summary(table, cats),
        "top_valores": P.value_counts(table, cats, top_k),
        "scorecard": P.column_scorecard(table),
    }
    paths = {}
    for name, df in reports.items():
        path = f"{run}/{name}"
        # Per-column reports are small and go to one file; the duplicate
        # report grows with the data and keeps its partitions.
        small = df if name == "duplicados" else df.coalesce(1)
        small.write.mode("errorifexists").option("header", True).csv(path)
        paths[name] = path
    return paths


def read_null_report(spark, path: str) -> DataFrame:
    return spark.read.option("header", True).schema("columna string, nulos long, porcentaje double").csv(path)
