"""Streaming jobs over a tables folder: the part files of the ``raw_prs``,
``api_pages`` and ``review_events`` datasets (a folder or a single file) are the
streamed landings, responses and reviews. Each job drains the stream (``availableNow``), at most ``max_files``
files per batch if given, and returns its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.sources.tables import read_registry
from prlens.streaming import jobs, reviews
from prlens.streaming.sources import api_page_stream, raw_landing_stream, review_event_stream
from prlens.workspace import job_dir


def _dataset(tables_dir: str, table: str) -> str:
    """A pattern that only the table's dataset matches: a stream takes a plain path to be a folder, never a file."""
    return f"{tables_dir}/{table}.parque[t]"


def _landings(spark, tables_dir, max_files=None):
    return raw_landing_stream(spark, _dataset(tables_dir, "raw_prs"), max_files_per_trigger=max_files)


def _pages(spark, tables_dir, max_files=None):
    return api_page_stream(spark, _dataset(tables_dir, "api_pages"), max_files_per_trigger=max_files)


def _events(spark, tables_dir, max_files=None):
    return review_event_stream(spark, _dataset(tables_dir, "review_events"), max_files_per_trigger=max_files)


def stream_stage_raw_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return jobs.run_stage_stream(spark, _landings(spark, tables_dir, max_files),
                                 job_dir(spark, tables_dir, "stream_staging", out_dir))


def stream_latest_pr_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    return jobs.run_latest_state_stream(spark, _landings(spark, tables_dir, max_files),
                                        job_dir(spark, tables_dir, "stream_latest_state", out_dir))


def stream_weekday_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return jobs.run_weekday_intake_stream(spark, _landings(spark, tables_dir, max_files), read_registry(spark, tables_dir),
                                          job_dir(spark, tables_dir, "stream_weekday_intake", out_dir))


def stream_fetch_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    return jobs.run_fetch_pages_stream(spark, _pages(spark, tables_dir, max_files),
                                       job_dir(spark, tables_dir, "stream_fetch_pages", out_dir))


def stream_parse_page_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    valid, _ = jobs.run_parse_records_stream(spark, _pages(spark, tables_dir, max_files),
                                             job_dir(spark, tables_dir, "stream_parse_records", out_dir))
    return valid


def stream_rejected_page_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    _, rejected = jobs.run_parse_records_stream(spark, _pages(spark, tables_dir, max_files),
                                                job_dir(spark, tables_dir, "stream_parse_records", out_dir))
    return rejected


def stream_first_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    return reviews.run_first_reviews_stream(
        spark, _landings(spark, tables_dir, max_files), read_registry(spark, tables_dir),
        _events(spark, tables_dir, max_files), job_dir(spark, tables_dir, "stream_first_reviews", out_dir))


def stream_review_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    return reviews.run_review_sessions_stream(spark, _events(spark, tables_dir, max_files),
                                              job_dir(spark, tables_dir, "stream_review_sessions", out_dir))
