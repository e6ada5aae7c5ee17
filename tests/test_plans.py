"""Physical plans: scans do not multiply with columns, the cleaners stay on
built-in expressions, and the Parquet scan reads only the needed columns."""

import re

import pytest

from cauce import jobs
from cauce.plans import measurements
from cauce.plans.measurements import kept_measurements


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> int:
    return len(re.findall(r"(FileScan|Scan parquet|BatchScan)", plan))


@pytest.mark.parametrize("name", ["null_profile", "null_patterns", "column_scorecard", "duplicate_rows"])
def test_wide_reports_scan_once(spark, medium, name):
    assert scans(plan_of(getattr(jobs, name)(spark, medium))) == 1


def test_distinct_values_are_counted_on_narrow_rows(spark, medium):
    """Not on copies of whole rows, one a column, which took a task more than twice the memory."""
    assert "Expand" not in plan_of(jobs.column_scorecard(spark, medium))


def test_merged_checks_scan_each_source_once(spark, medium):
    assert scans(plan_of(jobs.check_sentinel_share(spark, medium))) == 2


@pytest.mark.parametrize("name", ["parse_measurement_rows", "merge_providers_lenient", "clean_providers_strict",
                                  "build_dim_prestacion_geo", "ingest_provider_api", "calidad_daily_agg"])
def test_no_python_in_the_plan(spark, medium, name):
    plan = plan_of(getattr(jobs, name)(spark, medium))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_parse_reads_only_needed_columns(spark, medium):
    plan = plan_of(jobs.parse_measurement_rows(spark, medium))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "fila" in read and "archivo" not in read and "recibido" not in read


@pytest.mark.parametrize("name", ["calidad_daily_agg", "sampling_gaps_by_point", "rolling_ph_alert_rate",
                                  "provider_status_history", "outliers_iqr", "top_k_with_other"])
def test_windows_are_partitioned(spark, medium, name):
    plan = plan_of(getattr(jobs, name)(spark, medium))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        assert not spec.strip().startswith("ORDER BY") and "specifiedwindowframe" not in spec.split(",")[0], spec


def test_imputation_leaves_the_large_table_in_place(spark, medium):
    """Neither parameters nor departments, which have few values, decide where rows go."""
    plan = plan_of(jobs.clean_measurements(spark, medium))
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_cleaning_scans_once_and_combines_before_the_shuffle(spark, medium):
    raw = spark.read.parquet(f"{medium}/muestras_calidad.parquet")
    plan = plan_of(kept_measurements(raw))
    assert scans(plan) == 1 and "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["municipality_coordinates", "sampling_gaps_by_point", "sampled_without_provider", "coverage_gaps",
                                  "geo_key_validation", "provider_service_coverage"])
def test_reports_on_places_and_dates_never_impute(spark, medium, monkeypatch, name):
    monkeypatch.delattr(measurements, "fill_values")
    assert getattr(jobs, name)(spark, medium).columns
