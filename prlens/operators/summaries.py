"""Small summaries of pull requests that answer figures at every level.

One row per repository and month holds counts and two mergeable sketches, of the
author accounts and of the cycle times. Any selection of repositories and months
is answered by merging its rows; the pull requests are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.exprs import centi, cycle_time_hours, month_label
from prlens.operators.lifecycle import registered_rows

AUTHORS_LOG_SIZE = 16      # about 0.4 % error of the number of authors
CYCLE_ITEMS = 2_000        # about 0.2 % error of a quantile's rank


def monthly_summaries(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """One summary per registered repository and UTC month of opening; repeated rows count each time."""
    rows = registered_rows(raw, registry).select(
        "repository_name", month_label("created_at").alias("month"), "merged_at", F.col("user.id").alias("author"),
        centi(cycle_time_hours("created_at", "merged_at")).alias("cycle"))
    return rows.groupBy("repository_name", "month").agg(
        F.count(F.lit(1)).alias("prs_opened"), F.count("merged_at").alias("prs_merged"),
        F.hll_sketch_agg("author", AUTHORS_LOG_SIZE).alias("authors"),
        F.kll_sketch_agg_bigint("cycle", CYCLE_ITEMS).alias("cycles"))


def velocity_at_every_level(summaries: DataFrame) -> DataFrame:
    """Volume, authors and median cycle time per repository and month, over all of either, and over everything.

    ``summaries`` may hold several rows for a repository and month, one for each landing. A
    level's NULL stands for all repositories or months.
    """
    levels = summaries.cube("repository_name", "month").agg(
        F.sum("prs_opened").alias("prs_opened"), F.sum("prs_merged").alias("prs_merged"),
        F.hll_union_agg("authors").alias("authors"), F.kll_merge_agg_bigint("cycles", CYCLE_ITEMS).alias("cycles"))
    median = F.when(F.col("prs_merged") > 0, F.kll_sketch_get_quantile_bigint("cycles", F.lit(0.5)) / 100.0)
    return levels.where("prs_opened > 0").select(
        "repository_name", "month", "prs_opened", "prs_merged", F.hll_sketch_estimate("authors").alias("authors"),
        median.alias("median_cycle_hrs"))
