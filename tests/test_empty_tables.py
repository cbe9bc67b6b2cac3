"""Every job runs on tables without rows, as a new deployment has them."""

import os

import pytest

from viewlake.plans import runs

from .compare import PROJECT_TABLES

#: Targets of routing have a row each, also without messages.
WITH_ROWS = {"run_key_routing_skew": 5}
JOBS = sorted(n for n in dir(runs) if n.startswith("run_") and n != "run_folder")


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in PROJECT_TABLES:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        spark.createDataFrame([], table.schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS)
def test_job_without_rows(spark, empty_tables, job):
    assert getattr(runs, job)(spark, empty_tables).count() == WITH_ROWS.get(job, 0)
