"""Staging: the landed raw zone flattened and typed, one row per raw record.

Staging is a single narrow stage: a projection of the raw scan with two
derived columns. It keeps every raw row, repeats and older versions of a pull
request included, exactly as the raw zone holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.exprs import centi, cycle_time_hours, hours


def stage_pull_requests(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten raw pull-request objects into the staging schema.

    The author columns come from the nested ``user`` struct and are NULL for a
    deleted account. ``is_merged`` looks only at ``merged_at`` (never at
    ``state``) and is never NULL. Other raw fields are dropped, so the Parquet
    scan reads only the nine fields used here. ``carry`` names raw columns
    to keep after the staging columns, such as the landing's ``snapshot_at``.
    """
    return raw.select(
        F.col("id").alias("pr_id"),
        F.col("number").alias("pr_number"),
        F.col("repository_name"),
        F.col("state").alias("pr_state"),
        F.col("title").alias("pr_title"),
        F.col("user.login").alias("author_username"),
        F.col("user.id").alias("author_user_id"),
        F.col("created_at"),
        F.col("updated_at"),
        F.col("closed_at"),
        F.col("merged_at"),
        F.col("merged_at").isNotNull().alias("is_merged"),
        cycle_time_hours("created_at", "merged_at").alias("cycle_time_hours"),
        *[F.col(c) for c in carry],
    )


def staging_summary(staging: DataFrame) -> DataFrame:
    """Per repository name: volume, merges, mean and median cycle time.

    Every name counts, registered or not; repeats count each time. Mean and
    median are over the non-NULL cycle times, rounded to hundredths, and NULL
    when nothing merged. Rows are first counted per (name, cycle time), so a
    large repository's values are spread over many reducers before the
    per-name statistics.
    """
    merged_flag = F.when(F.col("merged_at").isNotNull(), 1).otherwise(0)
    counted = staging.groupBy("repository_name", centi().alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(merged_flag).alias("m"))
    return (
        counted.groupBy("repository_name")
        .agg(
            F.sum("n").cast("long").alias("total_prs"),
            F.sum("m").cast("long").alias("merged_prs"),
            F.try_divide(F.sum(F.col("c") * F.col("n")).cast("double"),
                         F.sum(F.when(F.col("c").isNotNull(), F.col("n")))).alias("avg_c"),
            F.percentile("c", 0.5, F.col("n")).alias("median_c"),
        )
        .select(
            "repository_name",
            "total_prs",
            "merged_prs",
            hours(F.col("avg_c")).alias("avg_cycle_time_hours"),
            hours(F.col("median_c")).alias("median_cycle_time_hours"),
        )
    )


# Reference SQL (DuckDB) of the staging summary over the table ``raw_prs``.
STAGING_SUMMARY_SQL = """
WITH stg AS (
    SELECT repository_name, merged_at,
           round(date_diff('second', created_at, merged_at) / 3600.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE
               AS cycle_time_hours
    FROM raw_prs
)
SELECT repository_name, count(*) AS total_prs, count(merged_at) AS merged_prs,
       round(round(avg(round(cycle_time_hours * 100)), 4)) / 100 AS avg_cycle_time_hours,
       round(round(median(round(cycle_time_hours * 100)), 4)) / 100 AS median_cycle_time_hours
FROM stg GROUP BY repository_name
"""
