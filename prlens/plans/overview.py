"""Composed jobs that produce several figures at once: the three reports
over written marts, and every dashboard figure over the exported marts.

Their results are returned in one long table, (``figure``,
``repository_name``, ``label``, ``metric``, ``value``), so figures with
different shapes can be listed, compared and stored together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.operators import dashboard as dash
from prlens.operators import reports
from prlens.operators.serving import StarView
from prlens.plans.warehouse import build_star_schema, export_marts, write_all
from prlens.workspace import job_dir


def long_figures(df: DataFrame, figure: str, metrics: Sequence[str],
                 repository: str | None = "repository_name", label: str | None = None) -> DataFrame:
    """Unpivot ``metrics`` of a figure into (figure, repository, label, metric, value) rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(
        F.lit(figure).alias("figure"),
        (F.col(repository) if repository else F.lit(None)).cast("string").alias("repository_name"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        F.inline(pairs),
    )


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analytics_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the marts, then run and write the three reports over
    the written marts: cycle-time percentiles, top contributors and weekday
    velocity. Returns the reports in long form."""
    build_star_schema(spark, tables_dir, out_dir)
    base = job_dir(spark, tables_dir, "warehouse", out_dir)
    fact = spark.read.parquet(os.path.join(base, "fact_pull_requests"))
    authors = spark.read.parquet(os.path.join(base, "dim_authors"))
    view = StarView(fact, authors)
    out = job_dir(spark, tables_dir, "reports", out_dir)
    written = write_all({
        "cycle_time_percentiles": (reports.cycle_time_percentiles(fact), os.path.join(out, "cycle_time_percentiles")),
        "top_contributors": (reports.top_contributors(reports.author_merge_counts(view)),
                             os.path.join(out, "top_contributors")),
        "weekday_velocity": (reports.weekday_velocity(fact), os.path.join(out, "weekday_velocity")),
    })
    return _union([
        long_figures(written["cycle_time_percentiles"], "cycle_time_percentiles",
                     ["merged_prs_count", "p25_hrs", "p50_median_hrs", "p75_hrs", "p90_hrs"]),
        long_figures(written["top_contributors"], "top_contributors",
                     ["merged_prs", "pct_of_repo_merges", "cumulative_pct"], label="author_username"),
        long_figures(written["weekday_velocity"], "weekday_velocity",
                     ["prs_opened", "prs_merged", "median_cycle_hrs"], label="day_opened"),
    ])


def dashboard_refresh(spark: SparkSession, tables_dir: str, repositories: Iterable[str] | None = None,
                      cap: float | None = None, out_dir: str | None = None) -> DataFrame:
    """Export the marts, load the star view from the export and compute every
    dashboard figure for one selection and cap, in long form."""
    export_marts(spark, tables_dir, out_dir)
    base = job_dir(spark, tables_dir, "export", out_dir)
    view = StarView(spark.read.parquet(os.path.join(base, "fact_pull_requests")),
                    spark.read.parquet(os.path.join(base, "dim_authors")))
    cap = dash.resolve_cap(view, cap)
    selected = view.select(repositories)
    return _union([
        long_figures(dash.dashboard_kpis(selected, cap), "kpis",
                     ["cap_used", "total_prs", "merged_prs", "merge_rate", "median_cycle", "top3_share"],
                     repository=None),
        long_figures(dash.cycle_time_box_stats(selected, cap), "box_stats",
                     ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
        long_figures(dash.contributor_pareto(selected, cap), "pareto",
                     ["merges", "cumulative_pct", "author_rank", "reaches_threshold"],
                     label="author_username"),
        long_figures(dash.weekday_intake(selected), "weekday_intake", ["dow_index", "opened"],
                     label="day_created"),
    ])
