"""Ingest jobs over replayed REST responses: stop rules, validation,
landing, and the full refresh from pages to star schema and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import reports
from prlens.operators.serving import StarView
from prlens.plans.warehouse import checked_row_counts, write_all, write_parquet, write_star
from prlens.operators.staging import stage_pull_requests
from prlens.sources import api_pages as ap
from prlens.sources.landing import latest_landings, read_landings, write_landings
from prlens.sources.raw_json import read_landed_objects, rejected_landings, typed_landings, write_raw_json
from prlens.sources.rest import fetch_recorded_pages
from prlens.sources.tables import read_api_pages, read_registry, read_table
from prlens.workspace import job_dir


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which replayed pages each run requests, and how each one ends."""
    return ap.fetch_pages(read_api_pages(spark, tables_dir))


def fetch_run_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: pages requested and kept, records, stop reason, quota left."""
    return ap.fetch_run_telemetry(read_api_pages(spark, tables_dir))


def parse_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid PR objects of kept pages in the typed raw schema."""
    return ap.parse_page_records(read_api_pages(spark, tables_dir))


def rejected_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PR objects of kept pages that fail validation, with field and reason."""
    return ap.rejected_page_records(read_api_pages(spark, tables_dir))


def fetch_live_pages(spark: SparkSession, tables_dir: str, max_pages: int | None = None) -> DataFrame:
    """Pages fetched for every registered repository, under the stop rules, from the recorded responses."""
    return fetch_recorded_pages(read_registry(spark, tables_dir), read_table(spark, tables_dir, "canned_responses"), max_pages)


def extract_and_land(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every fetch run, land each repository's latest successful run
    (keeping earlier landings of repositories whose run landed nothing) and
    return the landed raw zone."""
    path = job_dir(spark, tables_dir, "landing", out_dir)
    write_landings(latest_landings(read_api_pages(spark, tables_dir)), path)
    return read_landings(spark, path)


def reload_json_raw_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the fetched objects as JSON per repository and read all landings back typed.

    Invalid objects are set aside in ``quarantine`` with their field and reason.
    """
    base = job_dir(spark, tables_dir, "json_raw_zone", out_dir)
    path = os.path.join(base, "landings")
    write_raw_json(latest_landings(read_api_pages(spark, tables_dir)), path)
    landed = read_landed_objects(spark, path)
    write_parquet(rejected_landings(landed), os.path.join(base, "quarantine"))
    return typed_landings(landed)


def elt_full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh from replayed pages to the star schema and the reports.

    Lands the latest run per repository, quarantines invalid objects, writes
    staging, the three marts and the three reports, and returns the written
    fact. Every output is replaced, so a rerun after a failed run repairs it.
    """
    base = job_dir(spark, tables_dir, "elt", out_dir)
    landing_path = os.path.join(base, "landing")
    write_landings(latest_landings(read_api_pages(spark, tables_dir)), landing_path)
    validated = ap.validate_objects(read_landings(spark, landing_path)).persist()
    write_parquet(ap.rejected_objects(validated), os.path.join(base, "quarantine"))
    raw = ap.as_raw_prs(ap.typed_objects(validated))
    staging = write_parquet(stage_pull_requests(raw), os.path.join(base, "stg_pull_requests"))
    validated.unpersist()
    written = write_star(staging, read_registry(spark, tables_dir), os.path.join(base, "marts"))
    checked_row_counts(written, staging)
    fact = written["fact_pull_requests"]
    view = StarView(fact, written["dim_authors"])
    counts = reports.author_merge_counts(view)
    report_dir = os.path.join(base, "reports")
    write_all({
        "cycle_time_percentiles": (reports.cycle_time_percentiles(fact),
                                   os.path.join(report_dir, "cycle_time_percentiles")),
        "top_contributors": (reports.top_contributors(counts), os.path.join(report_dir, "top_contributors")),
        "weekday_velocity": (reports.weekday_velocity(fact), os.path.join(report_dir, "weekday_velocity")),
    })
    return fact


# Reference SQL (DuckDB) of the fact the full refresh returns, over the
# tables ``api_pages`` and ``repositories``: valid objects of each
# repository's latest run that landed objects, typed and joined to the
# registry by exact name.
ELT_FACT_SQL = ap.PAGE_OBJECTS_CTES_SQL + """
, runs AS (SELECT repository_name, fetch_id, min(requested_at) AS first_at FROM objects
           GROUP BY repository_name, fetch_id)
, winners AS (SELECT repository_name, arg_max(fetch_id, (first_at, fetch_id)) AS fetch_id FROM runs
              GROUP BY repository_name)
, reg AS (SELECT repository_name, min(repository_id) AS repository_id FROM repositories
          WHERE repository_name IS NOT NULL GROUP BY repository_name)
, typed AS (
    SELECT o.repository_name,
           CAST(json_extract_string(o.obj, '$.id') AS BIGINT) AS pr_id,
           CASE WHEN json_type(json_extract(o.obj, '$.number')) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(o.obj, '$.number') AS BIGINT) END AS pr_number,
           CASE WHEN json_type(json_extract(o.obj, '$.user.id')) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(o.obj, '$.user.id') AS BIGINT) END AS author_id,
           json_extract_string(o.obj, '$.state') AS pr_state,
           json_extract_string(o.obj, '$.title') AS pr_title,
           CAST(o.c_at AS TIMESTAMPTZ) AS created_at, CAST(o.u_at AS TIMESTAMPTZ) AS updated_at,
           CAST(o.x_at AS TIMESTAMPTZ) AS closed_at, CAST(o.m_at AS TIMESTAMPTZ) AS merged_at
    FROM classified_objects o JOIN winners w ON o.repository_name = w.repository_name AND o.fetch_id = w.fetch_id
    WHERE o.field IS NULL)
SELECT t.pr_id, t.pr_number, CAST(r.repository_id AS INTEGER) AS repository_id, t.repository_name, t.author_id,
       t.pr_state, t.pr_title, t.created_at, t.updated_at, t.closed_at, t.merged_at,
       t.merged_at IS NOT NULL AS is_merged,
       round(date_diff('second', t.created_at, t.merged_at) / 3600.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE
           AS cycle_time_hours
FROM typed t LEFT JOIN reg r ON t.repository_name = r.repository_name
"""
