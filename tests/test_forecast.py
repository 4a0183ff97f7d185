"""Forecast of the time to merge: roles, what it may learn from, and its error."""

import os

import pytest
from pyspark.sql import functions as F

from prlens.operators.forecast import merge_time_forecast
from prlens.plans import lifecycle
from tests import fixture
from tests.conftest import data_dir
from tests.test_lifecycle import frame, row


def test_roles_and_sources_of_a_forecast(spark):
    merged = [row(day, f"2024-01-{day + 2:02}", created=f"2024-01-{day:02}", merged=f"2024-01-{day + 2:02}")
              for day in range(1, 11)]
    others = [row(20, "2024-01-09", created="2024-01-09"), row(21, "2024-01-09", created="2024-01-09", closed="2024-01-10"),
              row(22, "2024-01-09", created="2024-01-09", repo="Alpha")]
    got = {r.pr_id: r for r in merge_time_forecast(frame(spark, *merged, *merged, *others), fixture.registry_df(spark)).collect()}
    assert {p: (r.role, r.actual_hrs) for p, r in got.items()} == {9: ("test", 48.0), 10: ("test", 48.0), 20: ("open", None)}
    assert all(r.predicted_hrs == pytest.approx(48.0) for r in got.values())


def test_nothing_merged_yet(spark):
    got = merge_time_forecast(frame(spark, row(1, "2024-01-05")), fixture.registry_df(spark)).collect()
    assert [(r.role, r.predicted_hrs) for r in got] == [("open", 0.0)]


def test_error_is_reported_beside_that_of_the_median(spark, out_dir):
    forecasts = lifecycle.merge_time_forecast(spark, data_dir("sf0.1"), out_dir)
    assert forecasts.where(F.col("predicted_hrs").isNull() | (F.col("predicted_hrs") < 0)).count() == 0
    errors = spark.read.parquet(os.path.join(out_dir, "merge_time_forecast", "errors")).first()
    assert errors.tested > 0 and errors.forecast_error < errors.median_error
