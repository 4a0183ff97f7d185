"""Approximate aggregates with stated error bounds.

They trade exactness for one pass in bounded memory per group: quantile and
HyperLogLog sketches merge on the map side, so a repository holding a third
of all rows still ships only one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.operators.marts import registered_facts
from prlens.operators.reports import REPORT_FRACTIONS

# 1 / accuracy is the relative rank error of percentile_approx.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch's register count: 2^16 registers give a
# relative standard error of about 1.04 / 256 = 0.4%.
DISTINCT_LG_K = 16


def approx_cycle_time_percentiles(fact: DataFrame, fractions=REPORT_FRACTIONS,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p25/p50/p75/p90 of merged cycle time per registered repository, each a
    value of the data within ``1/accuracy`` rank error; the count is exact."""
    q = F.percentile_approx("cycle_time_hours", list(fractions), accuracy)
    merged = registered_facts(fact).where(F.col("merged_at").isNotNull())
    return merged.groupBy("repository_name").agg(
        F.count(F.lit(1)).alias("merged_prs_count"), q.alias("q")
    ).select(
        "repository_name", "merged_prs_count",
        F.col("q")[0].alias("p25_hrs"), F.col("q")[1].alias("p50_median_hrs"),
        F.col("q")[2].alias("p75_hrs"), F.col("q")[3].alias("p90_hrs"),
    )


def approx_distinct_authors(staging: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct author ids per repository name.

    Uses the Apache DataSketches HyperLogLog sketch: a compact binary buffer
    that is exact while a group's distinct values are few and switches to
    registers beyond that. Sketches merge across tasks, and could be stored
    per landing and merged later.
    """
    sketch = F.hll_sketch_agg(F.col("author_user_id"), lg_k)
    return staging.groupBy("repository_name").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("approx_authors"))


def heavy_hitter_authors(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Author ids with at least ``min_share`` of a repository's merged rows.

    Counting per (repository, author) combines on the map side, so the shuffle
    carries one row per author per task; repository totals are summed apart and
    joined. The counts are exact, which meets any error bound.
    """
    merged = registered_facts(fact).where(
        F.col("merged_at").isNotNull() & F.col("author_id").isNotNull())
    counts = merged.groupBy("repository_name", "author_id").agg(
        F.count(F.lit(1)).alias("est_merged"))
    totals = counts.groupBy("repository_name").agg(F.sum("est_merged").alias("m"))
    return (counts.join(totals, "repository_name")
            .where(F.col("est_merged") >= F.col("m") * float(min_share))
            .select("repository_name", "author_id", "est_merged"))
