"""Each query equals its reference SQL run by DuckDB over the same tables."""

import json
import os

import pytest

from prlens.operators import dashboard as dash_ops
from prlens.operators import lifecycle as life_ops
from prlens.operators import identities, marts, quality, reports, reviewers, saved_views, staging, timelines, upsert
from prlens.plans import analytics, audits, dashboard, ingest, lifecycle, streams, warehouse
from prlens.streaming import jobs as stream_jobs
from prlens.streaming import reviews as stream_reviews
from prlens.sources import api_pages as ap
from prlens.sources.landing import LATEST_LANDINGS_SQL, latest_landings
from prlens.sources.rest import FETCH_RECORDED_PAGES_SQL
from prlens.sources.tables import read_api_pages
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = {
    "stage_raw_zone": (lambda s, d: warehouse.star_from_tables(s, d).staging, marts.STAGING_SQL),
    "dim_repositories": (warehouse.dim_repositories, marts.DIM_REPOSITORIES_SQL),
    "dim_authors": (warehouse.dim_authors, marts.DIM_AUTHORS_SQL),
    "fact_pull_requests": (warehouse.fact_pull_requests, marts.FACT_PULL_REQUESTS_SQL),
    "star_view": (dashboard.star_view, marts.STAR_VIEW_SQL),
    "staging_summary": (warehouse.staging_summary, staging.STAGING_SUMMARY_SQL),
    "cycle_time_percentiles": (analytics.cycle_time_percentiles, reports.CYCLE_TIME_PERCENTILES_SQL),
    "author_merge_counts": (analytics.author_merge_counts, reports.AUTHOR_MERGE_COUNTS_SQL),
    "author_merge_share": (analytics.author_merge_share, reports.AUTHOR_MERGE_SHARE_SQL),
    "top_contributors": (analytics.top_contributors, reports.TOP_CONTRIBUTORS_SQL),
    "authors_to_threshold": (analytics.authors_to_threshold, reports.AUTHORS_TO_THRESHOLD_SQL),
    "weekday_velocity": (analytics.weekday_velocity, reports.WEEKDAY_VELOCITY_SQL),
    "monthly_velocity": (analytics.monthly_velocity, reports.MONTHLY_VELOCITY_SQL),
    "repository_scorecard": (analytics.repository_scorecard, reports.REPOSITORY_SCORECARD_SQL),
    "author_activity": (analytics.author_activity, reports.AUTHOR_ACTIVITY_SQL),
    "cycle_cap_bounds": (dashboard.cycle_cap_bounds, dash_ops.CYCLE_CAP_BOUNDS_SQL),
    "available_repositories": (dashboard.available_repositories, dash_ops.AVAILABLE_REPOSITORIES_SQL),
    "detail_records": (dashboard.detail_records, dash_ops.DETAIL_RECORDS_SQL),
    "weekday_intake": (dashboard.weekday_intake, dash_ops.WEEKDAY_INTAKE_SQL),
    "kpi_merge_rate": (dashboard.kpi_merge_rate, dash_ops.KPI_MERGE_RATE_SQL),
    "capped_merged_prs": (dashboard.capped_merged_prs, dash_ops.CAPPED_MERGED_PRS_SQL),
    "kpi_median_cycle": (dashboard.kpi_median_cycle, dash_ops.KPI_MEDIAN_CYCLE_SQL),
    "kpi_top3_share": (dashboard.kpi_top3_share, dash_ops.KPI_TOP3_SHARE_SQL),
    "dashboard_kpis": (dashboard.dashboard_kpis, dash_ops.DASHBOARD_KPIS_SQL),
    "contributor_pareto": (dashboard.contributor_pareto, dash_ops.CONTRIBUTOR_PARETO_SQL),
    "cycle_time_box_stats": (dashboard.cycle_time_box_stats, dash_ops.CYCLE_TIME_BOX_STATS_SQL),
    "negative_cycle_times": (audits.negative_cycle_times, quality.NEGATIVE_CYCLE_TIMES_SQL),
    "state_inconsistencies": (audits.state_inconsistencies, quality.STATE_INCONSISTENCIES_SQL),
    "unregistered_repositories": (audits.unregistered_repositories, quality.UNREGISTERED_REPOSITORIES_SQL),
    "renamed_authors": (audits.renamed_authors, quality.RENAMED_AUTHORS_SQL),
    "validate_registry": (audits.validate_registry, quality.VALIDATE_REGISTRY_SQL),
    "duplicate_pr_records": (audits.duplicate_pr_records, quality.DUPLICATE_PR_RECORDS_SQL),
    "staging_quality_report": (audits.staging_quality_report, quality.STAGING_QUALITY_REPORT_SQL),
    "fetch_pages": (ingest.fetch_pages, ap.FETCH_PAGES_SQL),
    "fetch_run_telemetry": (ingest.fetch_run_telemetry, ap.FETCH_RUN_TELEMETRY_SQL),
    "parse_page_records": (ingest.parse_page_records, ap.PARSE_PAGE_RECORDS_SQL),
    "rejected_page_records": (ingest.rejected_page_records, ap.REJECTED_PAGE_RECORDS_SQL),
    "elt_full_refresh": (ingest.elt_full_refresh, ingest.ELT_FACT_SQL),
    "upsert_latest_pull_requests": (warehouse.upsert_latest_pull_requests, upsert.LATEST_PULL_REQUESTS_SQL),
    "stream_latest_pr_state": (streams.stream_latest_pr_state, upsert.LATEST_PULL_REQUESTS_SQL),
    "stream_weekday_intake": (streams.stream_weekday_intake, stream_jobs.WEEKDAY_INTAKE_COUNTS_SQL),
    "stream_stage_raw_zone": (streams.stream_stage_raw_zone, marts.STAGING_SQL),
    "stream_fetch_pages": (streams.stream_fetch_pages, ap.FETCH_PAGES_SQL),
    "stream_parse_page_records": (streams.stream_parse_page_records, ap.PARSE_PAGE_RECORDS_SQL),
    "saved_view_kpis": (dashboard.saved_view_kpis, saved_views.SAVED_VIEW_KPIS_SQL),
    "saved_view_box_stats": (dashboard.saved_view_box_stats, saved_views.SAVED_VIEW_BOX_STATS_SQL),
    "saved_view_pareto": (dashboard.saved_view_pareto, saved_views.SAVED_VIEW_PARETO_SQL),
    "saved_view_weekday_intake": (dashboard.saved_view_weekday_intake, saved_views.SAVED_VIEW_WEEKDAY_INTAKE_SQL),
    "pull_request_history": (lifecycle.pull_request_history, life_ops.PULL_REQUEST_HISTORY_SQL),
    "review_latency": (lifecycle.review_latency, life_ops.REVIEW_LATENCY_SQL),
    "open_pr_backlog": (lifecycle.open_pr_backlog, life_ops.OPEN_PR_BACKLOG_SQL),
    "label_velocity": (lifecycle.label_velocity, life_ops.LABEL_VELOCITY_SQL),
    "reviews_with_pr_state": (lifecycle.reviews_with_pr_state, timelines.REVIEWS_WITH_PR_STATE_SQL),
    "peak_open_prs": (lifecycle.peak_open_prs, timelines.PEAK_OPEN_PRS_SQL),
    "cycle_time_with_open_prs": (lifecycle.cycle_time_with_open_prs, timelines.CYCLE_TIME_WITH_OPEN_PRS_SQL),
    "unapproved_merges": (lifecycle.unapproved_merges, reviewers.UNAPPROVED_MERGES_SQL),
    "contributor_retention": (lifecycle.contributor_retention, reviewers.CONTRIBUTOR_RETENTION_SQL),
    "stream_review_sessions": (streams.stream_review_sessions, reviewers.REVIEW_SESSIONS_SQL),
    "stream_first_reviews": (streams.stream_first_reviews, stream_reviews.FIRST_REVIEWS_SQL),
    "fetch_live_pages": (ingest.fetch_live_pages, FETCH_RECORDED_PAGES_SQL),
    "draft_conversion": (lifecycle.draft_conversion, life_ops.DRAFT_CONVERSION_SQL),
    "author_identities": (audits.author_identities, identities.AUTHOR_IDENTITIES_SQL),
    "stream_rejected_page_records": (streams.stream_rejected_page_records, ap.REJECTED_PAGE_RECORDS_SQL),
}

# Values rounded to hundredths may differ by one hundredth when the exact
# value sits on a half-hundredth and the two engines' doubles fall either side.
ROUNDED = {"staging_summary", "cycle_time_percentiles", "author_merge_share", "top_contributors",
           "weekday_velocity", "monthly_velocity", "repository_scorecard"}

DIRS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("tables", DIRS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    d = data_dir(tables)
    assert_same_rows(job(spark, d), d, sql, round_tol=0.01 if name in ROUNDED else 0.0)


@pytest.mark.parametrize("tables", DIRS)
def test_landed_objects_match_sql(spark, tables):
    d = data_dir(tables)
    landed = latest_landings(read_api_pages(spark, d))
    cols, expected = duck(d, LATEST_LANDINGS_SQL)
    assert cols == landed.columns
    got = landed.collect()

    def norm(rows):
        return sorted((r[0], r[1], r[2], r[3], r[4], json.dumps(json.loads(r[5]), sort_keys=True))
                      for r in rows)

    assert norm([tuple(r) for r in got]) == norm(expected)
