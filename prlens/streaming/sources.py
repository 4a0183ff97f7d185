"""Streaming sources: folders that landings or API responses arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prlens.schemas import API_PAGE, RAW_PR, REVIEW_EVENT


def file_stream(spark: SparkSession, folder: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, read with a fixed schema so no file is sampled."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_landing_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw pull-request landings as a stream."""
    return file_stream(spark, folder, RAW_PR, max_files_per_trigger)


def api_page_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Replayed API responses as a stream."""
    return file_stream(spark, folder, API_PAGE, max_files_per_trigger)


def review_event_stream(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews and comments as a stream."""
    return file_stream(spark, folder, REVIEW_EVENT, max_files_per_trigger)
