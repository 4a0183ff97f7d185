"""Reports over the marts: cycle-time percentiles, contributor rankings,
weekday and monthly velocity, and a per-repository scorecard.

Exact quantiles use Spark's ``percentile`` aggregate over the cycle time in
whole hundredths of an hour. It keeps one value -> count map per group and
combines partial maps on the map side, so a repository holding a large share
of all rows costs memory in proportion to its *distinct* cycle times, not its
rows. Quantiles are then turned back into hours and rounded to hundredths.

Contributor rankings aggregate first: they see one row per (repository,
author), never one row per pull request, and no task ranks a whole repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.exprs import centi, day_name, dow_index, hours, month_label, round2
from prlens.operators.marts import STAR_SCHEMA_CTES_SQL, registered_facts
from prlens.operators.ranking import ranked
from prlens.operators.serving import ROWS, StarView

REPORT_FRACTIONS = (0.25, 0.5, 0.75, 0.9)


def counted_by_value(rows: DataFrame, keys, measures: dict | None = None) -> DataFrame:
    """Rows per (keys, cycle time in hundredths ``c``), plus extra summed measures.

    Exact quantiles then run on these counts: the first aggregation spreads a
    hot group's rows over many reducers by value, and the per-group quantile
    sees one row per distinct value instead of one partial map per task.
    """
    measures = measures or {}
    return rows.groupBy(*keys, centi().alias("c")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(name) for name, m in measures.items()])


def cycle_time_percentiles(fact: DataFrame, fractions=REPORT_FRACTIONS) -> DataFrame:
    """Report 1: exact interpolated p25, p50, p75 and p90 of merged cycle times.

    Uses registered fact rows with ``merged_at`` set, repeats counted and
    negative durations included. Repositories without merges are absent.
    """
    merged = registered_facts(fact).where(F.col("merged_at").isNotNull())
    agg = counted_by_value(merged, ["repository_name"]).groupBy("repository_name").agg(
        F.sum("n").alias("merged_prs_count"), F.percentile("c", list(fractions), F.col("n")).alias("q"))
    return agg.select(
        "repository_name",
        F.col("merged_prs_count").cast("long").alias("merged_prs_count"),
        hours(F.col("q")[0]).alias("p25_hrs"),
        hours(F.col("q")[1]).alias("p50_median_hrs"),
        hours(F.col("q")[2]).alias("p75_hrs"),
        hours(F.col("q")[3]).alias("p90_hrs"),
    )


def author_merge_counts(view: StarView) -> DataFrame:
    """Merged PRs per repository and login over the star view.

    A NULL login is a group of its own; an id seen under two logins has each
    of its merges counted under both, as the star join gives. Merges are
    counted per author id before the login join.
    """
    return view.aggregate(["repository_name", "author_username"], {"merged_prs": F.col(ROWS)},
                          where=F.col("is_merged"))


def author_merge_share(counts: DataFrame) -> DataFrame:
    """Full contributor ranking per repository with share and cumulative share.

    Groups are ordered by merges descending, then login ascending with NULL
    last, so ties are broken the same way by the running sum and the rank.
    Percentages are of all groups of the repository and rounded to hundredths.
    """
    return ranked(counts, ["repository_name"], "author_username", "merged_prs").select(
        "repository_name",
        "author_username",
        "merged_prs",
        F.col("total").alias("repo_total_merged"),
        round2(F.col("merged_prs") * 100.0 / F.col("total")).alias("pct_of_repo_merges"),
        F.col("running").alias("cumulative_prs"),
        round2(F.col("running") * 100.0 / F.col("total")).alias("cumulative_pct"),
        "author_rank",
    )


def top_contributors(counts: DataFrame, n: int = 5) -> DataFrame:
    """Report 2: the first ``n`` authors of each repository by merges.

    Each task keeps only its own first ``n`` authors before the shuffle. Shares
    are of *all* merges of the repository, which are summed apart.
    """
    ordered = Window.partitionBy("repository_name").orderBy(F.desc("merged_prs"), F.asc_nulls_last("author_username"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = counts.select("repository_name", "author_username", "merged_prs", F.row_number().over(ordered).alias("rank"))
    totals = counts.groupBy("repository_name").agg(F.sum("merged_prs").alias("total"))
    share = (F.col("merged_prs"), F.sum("merged_prs").over(running))
    return top.where(F.col("rank") <= n).join(totals, "repository_name").select(
        "repository_name", "author_username", "merged_prs",
        *[round2(merged * 100.0 / F.col("total")).alias(name)
          for merged, name in zip(share, ("pct_of_repo_merges", "cumulative_pct"))])


def authors_to_threshold(share: DataFrame, threshold_pct: float = 80.0) -> DataFrame:
    """How many top authors together reach ``threshold_pct`` of the merges.

    The comparison uses exact integer arithmetic on the running count, not the
    rounded percentage.
    """
    reached = F.col("cumulative_prs") * 100.0 >= F.col("repo_total_merged") * float(threshold_pct)
    return share.groupBy("repository_name").agg(
        F.count(F.lit(1)).alias("authors_total"),
        F.max("repo_total_merged").alias("repo_total_merged"),
        F.min(F.when(reached, F.col("author_rank"))).cast("long").alias("authors_to_80"),
    )


def weekday_velocity(fact: DataFrame) -> DataFrame:
    """Report 3: opened, merged and median cycle time by weekday of opening.

    Registered fact rows, authorless ones included. The median is over merged
    rows and NULL when none merged. Rows come ordered by repository, then
    Sunday to Saturday.
    """
    keys = ["repository_name", "day_opened", "dow"]
    f = registered_facts(fact).select(
        "repository_name", day_name("created_at").alias("day_opened"), dow_index("created_at").alias("dow"),
        "merged_at", "cycle_time_hours")
    return (
        _velocity(f, keys)
        .orderBy("repository_name", F.asc_nulls_last("dow"))
        .select("repository_name", "day_opened", "prs_opened", "prs_merged", "median_cycle_hrs")
    )


def _velocity(rows: DataFrame, keys) -> DataFrame:
    """Opened rows, merged rows and the median merged cycle time per group."""
    merged_flag = F.when(F.col("merged_at").isNotNull(), 1).otherwise(0)
    counted = counted_by_value(rows, keys, {"m": merged_flag})
    return counted.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("prs_opened"),
        F.sum("m").cast("long").alias("prs_merged"),
        hours(F.percentile("c", 0.5, F.col("n"))).alias("median_cycle_hrs"),
    )


def monthly_velocity(fact: DataFrame) -> DataFrame:
    """Opened, merged and median cycle time per repository and UTC month of opening."""
    f = registered_facts(fact).select(
        "repository_name", month_label("created_at").alias("month"), "merged_at", "cycle_time_hours")
    return _velocity(f, ["repository_name", "month"])


def repository_scorecard(fact: DataFrame, top_k: int = 3) -> DataFrame:
    """One scorecard row per registered repository with rows.

    Volume, merges and authors come from one aggregation per (repository,
    author id), which the map side combines; only the first ``top_k`` authors
    of each task reach the ranking, and the quantiles come from a second
    aggregation over merged rows only.
    """
    f = registered_facts(fact)
    per_author = f.groupBy("repository_name", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("merged_at").alias("m"))
    rank = F.row_number().over(Window.partitionBy("repository_name").orderBy(F.desc("m"), F.asc("author_id")))
    top = (per_author.where(F.col("author_id").isNotNull()).select("repository_name", "m", rank.alias("rk"))
           .where(F.col("rk") <= top_k).groupBy("repository_name").agg(F.sum("m").alias("top_m")))
    volume = per_author.groupBy("repository_name").agg(
        F.sum("n").alias("total_prs"), F.sum("m").alias("merged_prs"), F.count("author_id").alias("authors"),
    ).join(top, "repository_name", "left").fillna(0, ["top_m"])
    quant = (
        counted_by_value(f.where(F.col("merged_at").isNotNull()), ["repository_name"])
        .groupBy("repository_name")
        .agg(F.percentile("c", [0.5, 0.9], F.col("n")).alias("q"))
    )
    return volume.join(quant, "repository_name", "left").select(
        "repository_name",
        "total_prs",
        "merged_prs",
        (F.col("merged_prs") * 100.0 / F.col("total_prs")).alias("merge_rate"),
        "authors",
        hours(F.col("q")[0]).alias("median_cycle_hrs"),
        hours(F.col("q")[1]).alias("p90_cycle_hrs"),
        F.when(F.col("merged_prs") > 0,
               F.col("top_m") * 100.0 / F.col("merged_prs")).alias("top3_author_share"),
    )


def author_activity(staging: DataFrame) -> DataFrame:
    """Per author pair of the dimension: PRs opened and merged, repositories
    touched, first and last PR."""
    return (
        staging.where(F.col("author_user_id").isNotNull())
        .groupBy(F.col("author_user_id").alias("author_id"), "author_username")
        .agg(
            F.count(F.lit(1)).alias("prs_opened"),
            F.count("merged_at").alias("prs_merged"),
            F.countDistinct("repository_name").alias("repositories"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )


# Reference SQL (DuckDB) of the reports, extending the star-schema CTEs.
CYCLE_TIME_PERCENTILES_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT repository_name, count(*) AS merged_prs_count,
       round(round(quantile_cont(round(cycle_time_hours * 100), 0.25), 4)) / 100 AS p25_hrs,
       round(round(quantile_cont(round(cycle_time_hours * 100), 0.5), 4)) / 100 AS p50_median_hrs,
       round(round(quantile_cont(round(cycle_time_hours * 100), 0.75), 4)) / 100 AS p75_hrs,
       round(round(quantile_cont(round(cycle_time_hours * 100), 0.9), 4)) / 100 AS p90_hrs
FROM fact WHERE repository_id IS NOT NULL AND merged_at IS NOT NULL
GROUP BY repository_name
"""

AUTHOR_MERGE_COUNTS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT repository_name, author_username, count(*) AS merged_prs
FROM v WHERE is_merged GROUP BY repository_name, author_username
"""

AUTHOR_MERGE_SHARE_SQL = STAR_SCHEMA_CTES_SQL + """
, c AS (SELECT repository_name, author_username, count(*) AS merged_prs
        FROM v WHERE is_merged GROUP BY repository_name, author_username)
, s AS (
    SELECT *, sum(merged_prs) OVER (PARTITION BY repository_name) AS repo_total_merged,
           sum(merged_prs) OVER (PARTITION BY repository_name
                                 ORDER BY merged_prs DESC, author_username ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_prs,
           row_number() OVER (PARTITION BY repository_name
                              ORDER BY merged_prs DESC, author_username ASC NULLS LAST) AS author_rank
    FROM c)
SELECT repository_name, author_username, merged_prs, CAST(repo_total_merged AS BIGINT) AS repo_total_merged,
       round(merged_prs * 100.0::DOUBLE / repo_total_merged * 100) / 100 AS pct_of_repo_merges,
       CAST(cumulative_prs AS BIGINT) AS cumulative_prs,
       round(cumulative_prs * 100.0::DOUBLE / repo_total_merged * 100) / 100 AS cumulative_pct,
       CAST(author_rank AS INTEGER) AS author_rank
FROM s
"""

TOP_CONTRIBUTORS_SQL = (
    "SELECT repository_name, author_username, merged_prs, pct_of_repo_merges, cumulative_pct FROM ("
    + AUTHOR_MERGE_SHARE_SQL + ") WHERE author_rank <= 5"
)

AUTHORS_TO_THRESHOLD_SQL = (
    "SELECT repository_name, count(*) AS authors_total, max(repo_total_merged) AS repo_total_merged, "
    "CAST(min(CASE WHEN cumulative_prs * 100.0 >= repo_total_merged * 80.0 THEN author_rank END) AS BIGINT) "
    "AS authors_to_80 FROM (" + AUTHOR_MERGE_SHARE_SQL + ") GROUP BY repository_name"
)

WEEKDAY_VELOCITY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT repository_name, dayname(timezone('UTC', created_at)) AS day_opened, count(*) AS prs_opened,
       count(merged_at) AS prs_merged,
       round(round(median(round(cycle_time_hours * 100)), 4)) / 100 AS median_cycle_hrs
FROM fact WHERE repository_id IS NOT NULL
GROUP BY repository_name, dayname(timezone('UTC', created_at)), dayofweek(timezone('UTC', created_at))
ORDER BY repository_name, dayofweek(timezone('UTC', created_at))
"""

MONTHLY_VELOCITY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT repository_name, strftime(timezone('UTC', created_at), '%Y-%m') AS month, count(*) AS prs_opened,
       count(merged_at) AS prs_merged,
       round(round(median(round(cycle_time_hours * 100)), 4)) / 100 AS median_cycle_hrs
FROM fact WHERE repository_id IS NOT NULL
GROUP BY repository_name, strftime(timezone('UTC', created_at), '%Y-%m')
"""

REPOSITORY_SCORECARD_SQL = STAR_SCHEMA_CTES_SQL + """
, f AS (SELECT * FROM fact WHERE repository_id IS NOT NULL)
, per_author AS (
    SELECT repository_name, author_id, count(merged_at) AS m,
           row_number() OVER (PARTITION BY repository_name
                              ORDER BY count(merged_at) DESC, author_id) AS rk
    FROM f WHERE author_id IS NOT NULL GROUP BY repository_name, author_id)
, top AS (SELECT repository_name, sum(m) AS top_m FROM per_author WHERE rk <= 3 GROUP BY repository_name)
, agg AS (
    SELECT repository_name, count(*) AS total_prs, count(merged_at) AS merged_prs,
           count(DISTINCT author_id) AS authors,
           quantile_cont(round(cycle_time_hours * 100), 0.5) FILTER (WHERE merged_at IS NOT NULL) AS q50,
           quantile_cont(round(cycle_time_hours * 100), 0.9) FILTER (WHERE merged_at IS NOT NULL) AS q90
    FROM f GROUP BY repository_name)
SELECT a.repository_name, a.total_prs, a.merged_prs, a.merged_prs * 100.0::DOUBLE / a.total_prs AS merge_rate,
       a.authors, round(round(a.q50, 4)) / 100 AS median_cycle_hrs, round(round(a.q90, 4)) / 100 AS p90_cycle_hrs,
       CASE WHEN a.merged_prs > 0 THEN coalesce(t.top_m, 0) * 100.0::DOUBLE / a.merged_prs END AS top3_author_share
FROM agg a LEFT JOIN top t ON a.repository_name = t.repository_name
"""

AUTHOR_ACTIVITY_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT author_user_id AS author_id, author_username, count(*) AS prs_opened, count(merged_at) AS prs_merged,
       count(DISTINCT repository_name) AS repositories, min(created_at) AS first_seen_at,
       max(created_at) AS last_seen_at
FROM stg WHERE author_user_id IS NOT NULL GROUP BY author_user_id, author_username
"""
