"""Input tables stored as Parquet, one dataset per table under a folder.

Readers return lazy DataFrames; Catalyst prunes the columns and pushes the
filters of whatever query consumes them down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_prs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw zone: one row per pull-request object per landing."""
    return read_table(spark, tables_dir, "raw_prs")


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed REST responses: one row per page a fetch run could request."""
    return read_table(spark, tables_dir, "api_pages")


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry of tracked repositories (``repository_id``, ``owner``, ``repository_name``)."""
    return read_table(spark, tables_dir, "repositories")


def read_saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved dashboard selections: repository list and cycle-time cap per view."""
    return read_table(spark, tables_dir, "saved_views")


def registry_by_name(registry: DataFrame) -> DataFrame:
    """One registry row per exact repository name.

    Names are unique in a valid registry (``validate_registry`` reports the
    rows that break it); should a name repeat, the smallest id wins so that
    joins on the name never multiply fact rows.
    """
    return (
        registry.where(F.col("repository_name").isNotNull())
        .groupBy("repository_name")
        .agg(F.min_by(F.struct("repository_id", "owner"), "repository_id").alias("r"))
        .select("repository_name", F.col("r.repository_id").alias("repository_id"),
                F.col("r.owner").alias("owner"))
    )
