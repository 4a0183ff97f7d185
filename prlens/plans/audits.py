"""Audit jobs over the raw zone and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import identities, quality
from prlens.sources.tables import read_raw_prs, read_registry


def validate_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_registry(read_registry(spark, tables_dir))


def renamed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.renamed_authors(read_raw_prs(spark, tables_dir))


def duplicate_pr_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_pr_records(read_raw_prs(spark, tables_dir))


def unregistered_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_repositories(read_raw_prs(spark, tables_dir),
                                             read_registry(spark, tables_dir))


def negative_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_cycle_times(read_raw_prs(spark, tables_dir))


def state_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.state_inconsistencies(read_raw_prs(spark, tables_dir))


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staging_quality_report(read_raw_prs(spark, tables_dir),
                                          read_registry(spark, tables_dir))


def author_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identities.author_identities(read_raw_prs(spark, tables_dir))
