"""Every job on tables with the delivered schemas and no rows."""

import glob
import inspect
import os
import tempfile

import pytest

from cauce import jobs
from cauce.plans.gate import GateFailed

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


@pytest.fixture(scope="module")
def empty_folder(spark, small):
    folder = tempfile.mkdtemp(prefix="cauce-test-empty-")
    for path in glob.glob(os.path.join(small, "*.parquet")):
        spark.read.parquet(path).limit(0).coalesce(1).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_folder, name):
    if name in ("build_warehouse", "build_star_warehouse", "run_daily_etl"):
        with pytest.raises(GateFailed):
            getattr(jobs, name)(spark, empty_folder)
        return
    df = getattr(jobs, name)(spark, empty_folder)
    if name in ("quality_gate",):
        assert [r.metrica for r in df.orderBy("orden").collect()] == ["rows_clean_staging", "rows_clean_calidad"]
    elif name == "run_expectation_suite":
        assert df.count() == 3
    elif name == "check_contact_patterns":
        assert df.count() == 2
    elif name not in ("check_sentinel_share", "null_profile", "column_scorecard", "export_profile_reports",
                      "infer_numeric_columns", "describe_table", "categorical_summary"):
        assert df.count() == 0, name
