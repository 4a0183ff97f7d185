"""Jobs on the life of pull requests, over the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import forecast, lifecycle, pace, reviewers, summaries, timelines
from prlens.plans.warehouse import write_parquet
from prlens.sources.tables import read_raw_prs, read_registry, read_table
from prlens.workspace import job_dir, read_parquet_or_none


def draft_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pull requests opened as drafts that were merged, per registered repository."""
    return lifecycle.draft_conversion(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def label_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge rate and median cycle time of pull requests per label."""
    return lifecycle.label_velocity(read_raw_prs(spark, tables_dir))


def review_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long pull requests wait for their first review by someone else, per registered repository."""
    return lifecycle.review_latency(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir),
                                    read_table(spark, tables_dir, "review_events"))


def open_pr_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests opened, ended and still open at the end of every month, per registered repository."""
    return lifecycle.open_pr_backlog(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def reviews_with_pr_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review and comment with the state its pull request was last known to be in at that moment."""
    return timelines.reviews_with_pr_state(read_raw_prs(spark, tables_dir), read_table(spark, tables_dir, "review_events"))


def peak_open_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most pull requests a registered repository ever had open at once, and when."""
    return timelines.peak_open_prs(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def cycle_time_with_open_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time to merge per registered repository, with pull requests that are not merged yet counted."""
    return timelines.cycle_time_with_open_prs(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def pace_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady weekly merges per registered repository, and so when the pace changed."""
    return pace.pace_changes(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def unapproved_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests merged without a standing approval by someone else, or against a request for changes."""
    return reviewers.unapproved_merges(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir),
                                       read_table(spark, tables_dir, "review_events"))


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the contributors who joined a repository in a month open pull requests again later."""
    return reviewers.contributor_retention(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir))


def reviewer_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by their standing as reviewers."""
    return reviewers.reviewer_influence(read_raw_prs(spark, tables_dir), read_table(spark, tables_dir, "review_events"))


def merge_time_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast hours to merge, for open pull requests and a test on later merged ones.

    The folder ``errors`` beside the forecasts holds the test error and that of the plain median.
    """
    base = job_dir(spark, tables_dir, "merge_time_forecast", out_dir)
    forecasts = write_parquet(forecast.merge_time_forecast(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir)),
                              f"{base}/forecasts")
    write_parquet(forecast.forecast_errors(forecasts), f"{base}/errors")
    return forecasts.drop("median_hrs")


def fold_summaries(raw: DataFrame, registry: DataFrame, path: str, landing: str) -> DataFrame:
    """Add the summaries of a landing to those at ``path`` and return all of them.

    Earlier landings are not read again. A landing that is folded in once more replaces its own summaries.
    """
    summaries.monthly_summaries(raw, registry).write.mode("overwrite").parquet(f"{path}/landing={landing}")
    return raw.sparkSession.read.parquet(path)


def velocity_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume, authors and median cycle time at every level, from stored summaries per repository and month."""
    held = fold_summaries(read_raw_prs(spark, tables_dir), read_registry(spark, tables_dir),
                          job_dir(spark, tables_dir, "velocity_summaries", out_dir), "all")
    return summaries.velocity_at_every_level(held)


def extend_history(raw: DataFrame, path: str) -> DataFrame:
    """Add the versions of a landing to the history table at ``path`` and return the history.

    Only versions that the table does not hold in the same form are appended, so
    landings may come in any order and again; a rerun completes a failed run.
    """
    spark = raw.sparkSession
    landed, held = lifecycle.versions(raw), read_parquet_or_none(spark, path)
    (landed if held is None else landed.subtract(held)).write.mode("append").parquet(path)
    return lifecycle.version_periods(spark.read.parquet(path))


def pull_request_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each pull request with the period it was valid."""
    return extend_history(read_raw_prs(spark, tables_dir),
                          job_dir(spark, tables_dir, "pull_request_history", out_dir))
