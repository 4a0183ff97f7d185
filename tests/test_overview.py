"""The composed report and dashboard jobs agree with the single figures."""

from collections import Counter

import pytest

from prlens.plans import analytics, dashboard, overview
from tests.conftest import data_dir


def figures(df, figure):
    return {(r["repository_name"], r["label"], r["metric"]): r["value"]
            for r in df.where(df.figure == figure).collect()}


def test_dashboard_refresh_matches_the_single_figures(spark, out_dir):
    d = data_dir("sf0.01")
    got = overview.dashboard_refresh(spark, d, repositories=["monorepo", "keel_engine"], cap=72.0,
                                     out_dir=out_dir).persist()
    kpis = dashboard.dashboard_kpis(spark, d, ["monorepo", "keel_engine"], 72.0).first()
    k = figures(got, "kpis")
    for name in ("cap_used", "total_prs", "merged_prs", "merge_rate", "median_cycle", "top3_share"):
        assert k[(None, None, name)] == pytest.approx(float(kpis[name]))
    box = figures(got, "box_stats")
    for r in dashboard.cycle_time_box_stats(spark, d, ["monorepo", "keel_engine"], 72.0).collect():
        assert box[(r["repository_name"], None, "q3")] == pytest.approx(r["q3"])
    assert {key[0] for key in figures(got, "pareto")} == {"monorepo", "keel_engine"}


def test_analytics_reports_match_the_single_reports(spark, out_dir):
    d = data_dir("sf0.01")
    got = overview.analytics_reports(spark, d, out_dir=out_dir).persist()
    p = figures(got, "cycle_time_percentiles")
    for r in analytics.cycle_time_percentiles(spark, d).collect():
        assert p[(r["repository_name"], None, "p90_hrs")] == pytest.approx(r["p90_hrs"])
    t = figures(got, "top_contributors")
    assert len({(k[0], k[1]) for k in t}) == analytics.top_contributors(spark, d).count()
    w = figures(got, "weekday_velocity")
    assert len({(k[0], k[1]) for k in w}) == analytics.weekday_velocity(spark, d).count()


def test_streaming_intake_equals_batch_weekday_counts(spark, out_dir):
    from prlens.plans import streams

    d = data_dir("odd")
    got = streams.stream_weekday_intake(spark, d, out_dir=out_dir)
    streamed = {(r["repository_name"], r["day_opened"]): (r["prs_opened"], r["prs_merged"]) for r in got.collect()}
    batch = {(r["repository_name"], r["day_opened"]): (r["prs_opened"], r["prs_merged"])
             for r in analytics.weekday_velocity(spark, d).collect()}
    assert streamed == batch


def test_table_preview_returns_distinct_fact_rows(spark):
    from prlens.plans import warehouse

    d = data_dir("odd")
    preview = Counter(tuple(r) for r in warehouse.table_preview(spark, d).collect())
    fact = warehouse.fact_pull_requests(spark, d)
    assert sum(preview.values()) == 3
    assert fact.columns == warehouse.table_preview(spark, d).columns
    for row, times in preview.items():
        copies = Counter(tuple(r) for r in fact.where(fact.pr_id == row[0]).collect())
        assert copies[row] >= times
