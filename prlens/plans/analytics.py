"""Report jobs over the star schema of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import approx, reports
from prlens.plans.star import star_from_tables


def cycle_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: exact p25/p50/p75/p90 of merged cycle time per registered repository."""
    return reports.cycle_time_percentiles(star_from_tables(spark, tables_dir).fact)


def author_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged PRs per repository and login over the star view."""
    return reports.author_merge_counts(star_from_tables(spark, tables_dir).serving)


def author_merge_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full contributor ranking with share and cumulative share of merges."""
    return reports.author_merge_share(author_merge_counts(spark, tables_dir))


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: top five merged-PR authors per repository."""
    return reports.top_contributors(author_merge_counts(spark, tables_dir))


def authors_to_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many top authors reach 80% of each repository's merges."""
    return reports.authors_to_threshold(author_merge_share(spark, tables_dir))


def weekday_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: opened, merged and median cycle time by weekday of opening."""
    return reports.weekday_velocity(star_from_tables(spark, tables_dir).fact)


def monthly_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opened, merged and median cycle time by UTC month of opening."""
    return reports.monthly_velocity(star_from_tables(spark, tables_dir).fact)


def repository_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per registered repository with rows."""
    return reports.repository_scorecard(star_from_tables(spark, tables_dir).fact)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author pair: PRs opened and merged, repositories, first and last PR."""
    return reports.author_activity(star_from_tables(spark, tables_dir).staging)


def approx_cycle_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate report 1 within a small rank error, in one bounded-memory pass."""
    return approx.approx_cycle_time_percentiles(star_from_tables(spark, tables_dir).fact)


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct author accounts per repository name."""
    return approx.approx_distinct_authors(star_from_tables(spark, tables_dir).staging)


def approx_top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author accounts holding at least 1% of a repository's merges."""
    return approx.heavy_hitter_authors(star_from_tables(spark, tables_dir).fact)
