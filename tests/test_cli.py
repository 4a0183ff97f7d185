"""The command-line job runner."""

import os

from prlens.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_plan_job_is_available():
    jobs = available_jobs()
    for name in ("elt_full_refresh", "cycle_time_percentiles", "saved_view_kpis", "stream_fetch_pages",
                 "upsert_latest_pull_requests", "validate_registry"):
        assert name in jobs


def test_runs_a_job_and_writes_its_result(spark, out_dir):
    target = os.path.join(out_dir, "kpis")
    main(["dashboard_kpis", data_dir("sf0.01"), "--repositories", "monorepo", "--cap", "48", "--output", target])
    row = spark.read.parquet(target).first()
    assert row["cap_used"] == 48.0 and row["total_prs"] > 0
