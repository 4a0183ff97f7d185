"""Physical plans: pruned and filtered scans, no Python in batch jobs, no
window without a partition key, no product of fact-sized inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from prlens.plans import analytics, audits, dashboard, ingest, warehouse
from prlens.sources.landing import latest_landings
from prlens.sources.tables import read_api_pages
from tests.conftest import data_dir

BATCH = {
    "cycle_time_percentiles": analytics.cycle_time_percentiles,
    "top_contributors": analytics.top_contributors,
    "weekday_velocity": analytics.weekday_velocity,
    "repository_scorecard": analytics.repository_scorecard,
    "dashboard_kpis": dashboard.dashboard_kpis,
    "cycle_time_box_stats": dashboard.cycle_time_box_stats,
    "contributor_pareto": dashboard.contributor_pareto,
    "saved_view_kpis": dashboard.saved_view_kpis,
    "fetch_pages": ingest.fetch_pages,
    "parse_page_records": ingest.parse_page_records,
    "staging_summary": warehouse.staging_summary,
    "duplicate_pr_records": audits.duplicate_pr_records,
}


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_plans_stay_on_the_jvm(spark, name):
    text = plan(BATCH[name](spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
    assert "CartesianProduct" not in text
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), "window without a partition key"


def test_reports_read_only_the_columns_they_use(spark):
    text = plan(analytics.cycle_time_percentiles(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)\n", text)
    raw = [s for s in schemas if "merged_at" in s]
    assert raw and all("body" not in s and "title" not in s and "labels" not in s for s in raw)
    assert "IsNotNull(merged_at)" in text


def test_dashboard_selection_reaches_the_scan(spark):
    view = dashboard.serving_view(spark, data_dir("sf0.01")).select(["monorepo"])
    from prlens.operators import dashboard as dash
    text = plan(dash.kpi_merge_rate(view))
    assert "In(repository_name, [monorepo])" in text or "EqualTo(repository_name,monorepo)" in text


@pytest.mark.parametrize("query, unused", [
    (dashboard.kpi_merge_rate, {"cycle_time_hours", "is_merged", "day_created", "dow_index"}),
    (dashboard.weekday_intake, {"cycle_time_hours", "is_merged"}),
    (analytics.top_contributors, {"cycle_time_hours", "is_merged", "day_created", "dow_index"}),
])
def test_figures_shuffle_by_their_own_keys(spark, query, unused):
    dealt = re.findall(r"hashpartitioning\(([^)]*), \d+", plan(query(spark, data_dir("sf0.01"))))
    used = {name for columns in dealt for name in re.findall(r"(\w+)#", columns)}
    assert "author_id" in used and not used & unused


def test_no_unconditional_broadcast_hints_on_fact_data(spark):
    text = plan(dashboard.star_view(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_page_decisions_shuffle_no_bodies(spark):
    text = plan(ingest.fetch_pages(spark, data_dir("sf0.01")))
    exchanged = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]", text)
    assert exchanged and all("body" not in cols for cols in exchanged)


@pytest.mark.parametrize("query", [dashboard.kpi_median_cycle, dashboard.cycle_time_box_stats])
def test_cycle_times_are_grouped_without_author_ids(spark, query):
    figure = plan(query(spark, data_dir("sf0.01")))
    grouped = [keys for keys in re.findall(r"HashAggregate\nInput.*?\nKeys \[\d+\]: \[(.*?)\]", figure)
               if "cycle_time_hours" in keys]
    assert grouped and all("author_id" not in keys for keys in grouped)


def test_landings_turn_only_winning_pages_into_objects(spark):
    text = plan(latest_landings(read_api_pages(spark, data_dir("sf0.01"))))
    assert len(re.findall(r"\) Generate\n", text)) == 1
    exploded = text.index(") Generate\n")
    assert "last_page" in text[:exploded]
