"""Dashboard figures for every saved view in one distributed job.

A saved view names a repository selection (NULL: every repository of the
serving view; an empty list: none) and a cap (NULL: the default cap). The
views are expanded into (view, repository, cap) selection rows, which are
joined on the repository name with counts of the serving view aggregated per
repository, per (repository, cycle time), per (repository, login, cap) and per
(repository, weekday). Each view's cap is then a filter on those counts. Counts
by login tell apart only the caps that views use, not single cycle times, so a
view is joined to at most one row per login and cap. Box plots and Pareto curves
are computed once for all views that cap a repository alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.operators.dashboard import box_stats_from_counts, cap_column, merged_flag, one, pareto_from_counts
from prlens.operators.marts import STAR_SCHEMA_CTES_SQL
from prlens.operators.serving import LOGIN, WITH_ID, StarView


def view_parameters(saved_views: DataFrame, default_cap) -> DataFrame:
    """(``view_id``, ``repositories``, ``cap_used``) per saved view; the
    default cap is a number or a Column."""
    return saved_views.select(
        "view_id", "repositories",
        F.coalesce(F.col("cap_hours"), cap_column(default_cap).cast("double")).alias("cap_used"))


def view_selections(params: DataFrame, view: StarView) -> DataFrame:
    """One row per (view, selected repository name) with the view's cap.

    A listed name counts once. A view with a NULL list selects every name of
    the serving view, so its rows are the product of the views selecting
    everything and the view's repositories, which is the size of the result by
    definition. Both are dimension tables, and Spark chooses how to pair them by
    their sizes.
    """
    listed = params.where(F.col("repositories").isNotNull()).select(
        "view_id", "cap_used",
        F.explode(F.array_distinct("repositories")).alias("repository_name"),
    ).where(F.col("repository_name").isNotNull())
    selects_all = params.where(F.col("repositories").isNull()).select("view_id", "cap_used")
    every = view.repository_names().crossJoin(selects_all).select("view_id", "cap_used", "repository_name")
    return listed.unionByName(every)


def _merged_counts(view: StarView) -> DataFrame:
    return view.aggregate(["repository_name", "cycle_time_hours"], {"cnt": one()},
                          where=F.col("is_merged"))


def _login_counts(view: StarView, selections: DataFrame) -> DataFrame:
    """Merged rows per (repository, login, least cap that keeps them); rows beyond every cap are left out."""
    caps = selections.select("cap_used").distinct().agg(F.collect_set("cap_used").alias("caps")).scalar()
    least = F.array_min(F.filter("caps", lambda cap: cap >= F.col("cycle_time_hours")))
    return view.aggregate(["repository_name", LOGIN, "least_cap"], {"cnt": one()}, where=F.col("is_merged"),
                          derived={"caps": caps, "least_cap": least}).where(F.col("least_cap").isNotNull())


def _capped(selections: DataFrame, counts: DataFrame, value: str = "cycle_time_hours") -> DataFrame:
    return selections.join(counts, "repository_name", "inner").where(F.col(value) <= F.col("cap_used"))


def saved_view_kpis(params: DataFrame, selections: DataFrame, view: StarView, k: int = 3) -> DataFrame:
    """The four dashboard KPIs per saved view (views selecting nothing get zeros)."""
    per_repo = view.aggregate(["repository_name"], {"n": one(), "m": merged_flag()})
    totals = selections.join(per_repo, "repository_name").groupBy("view_id").agg(
        F.sum("n").alias("total_prs"), F.sum("m").alias("merged_prs"))
    med = _capped(selections, _merged_counts(view)).groupBy("view_id").agg(
        F.percentile("cycle_time_hours", 0.5, F.col("cnt")).alias("median_cycle"),
        F.sum("cnt").alias("capped_n"))
    per_login = (_capped(selections, _login_counts(view, selections), "least_cap")
                 .where(F.col(LOGIN).isNotNull())
                 .groupBy("view_id", LOGIN).agg(F.sum("cnt").alias("m")))
    rank = F.row_number().over(Window.partitionBy("view_id").orderBy(F.desc("m"), F.asc(LOGIN)))
    top = per_login.withColumn("rk", rank).where(F.col("rk") <= k) \
        .groupBy("view_id").agg(F.sum("m").alias("top"))
    return (
        params.select("view_id", "cap_used")
        .join(totals, "view_id", "left")
        .join(med, "view_id", "left")
        .join(top, "view_id", "left")
        .select(
            "view_id",
            "cap_used",
            F.coalesce("total_prs", F.lit(0)).cast("long").alias("total_prs"),
            F.coalesce("merged_prs", F.lit(0)).cast("long").alias("merged_prs"),
            F.coalesce(F.try_divide(F.col("merged_prs").cast("double"), F.col("total_prs")) * 100.0,
                       F.lit(0.0)).alias("merge_rate"),
            F.coalesce("median_cycle", F.lit(0.0)).alias("median_cycle"),
            F.coalesce(F.try_divide(F.coalesce("top", F.lit(0)).cast("double"), F.col("capped_n")) * 100.0,
                       F.lit(0.0)).alias("top3_share"),
        )
    )


def _per_view(selections: DataFrame, counts: DataFrame, value: str,
              figures: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``figures`` of the capped counts of every (view, repository).

    Views with the same cap have the same figures of a repository, so these are computed once per repository and
    cap and handed to the views last. ``caps`` lists the caps of all rows of a view.
    """
    views = selections.groupBy("view_id", "repository_name").agg(F.sort_array(F.collect_list("cap_used")).alias("caps"))
    keys = ["repository_name", "caps"]
    capped = _capped(views.select(keys).distinct().withColumn("cap_used", F.explode("caps")), counts, value)
    found = figures(capped, keys)
    return views.join(found, keys).select("view_id", "repository_name", *[c for c in found.columns if c not in keys])


def saved_view_box_stats(selections: DataFrame, view: StarView) -> DataFrame:
    """Box-plot numbers per (view, repository) over the view's capped set."""
    return _per_view(selections, _merged_counts(view), "cycle_time_hours", box_stats_from_counts)


def saved_view_pareto(selections: DataFrame, view: StarView, threshold_pct: float = 80.0) -> DataFrame:
    """Pareto curve per (view, repository, login) over the view's capped set."""
    return _per_view(selections, _login_counts(view, selections), "least_cap", lambda capped, keys: pareto_from_counts(
        capped.groupBy(*keys, LOGIN).agg(F.sum("cnt").alias("merges")), keys, threshold_pct))


def saved_view_weekday_intake(selections: DataFrame, view: StarView) -> DataFrame:
    """PRs opened per (view, repository, weekday); caps are ignored."""
    per_day = view.aggregate(["repository_name", "day_created", "dow_index"], {"opened": F.col(WITH_ID)},
                             where=F.col("day_created").isNotNull() & F.col("dow_index").isNotNull())
    pairs = selections.select("view_id", "repository_name").distinct()
    return pairs.join(per_day, "repository_name", "inner").select(
        "view_id", "repository_name", "day_created", "dow_index", "opened")


# Reference SQL (DuckDB) of the saved-view figures over ``raw_prs``,
# ``repositories`` and ``saved_views``: each view's selected rows ``vrows``
# and capped rows ``vcapped``.
SAVED_VIEW_CTES_SQL = STAR_SCHEMA_CTES_SQL + """
, default_cap AS (SELECT least(coalesce(nullif(max(cycle_time_hours), 0.0), 200.0), 120.0) AS cap FROM v)
, caps AS (SELECT view_id, coalesce(cap_hours, (SELECT cap FROM default_cap)) AS cap_used FROM saved_views)
, sel AS (
    SELECT DISTINCT view_id, repository_name FROM (
        SELECT view_id, unnest(repositories) AS repository_name FROM saved_views WHERE repositories IS NOT NULL)
    WHERE repository_name IS NOT NULL
    UNION
    SELECT s.view_id, r.repository_name FROM saved_views s, (SELECT DISTINCT repository_name FROM v) r
    WHERE s.repositories IS NULL)
, vrows AS (SELECT s.view_id, v.* FROM sel s JOIN v ON s.repository_name = v.repository_name)
, vcapped AS (SELECT r.* FROM vrows r JOIN caps c ON r.view_id = c.view_id
              WHERE r.is_merged AND r.cycle_time_hours <= c.cap_used)
"""

SAVED_VIEW_KPIS_SQL = SAVED_VIEW_CTES_SQL + """
, tot AS (SELECT view_id, count(*) AS n, count(*) FILTER (WHERE is_merged) AS m FROM vrows GROUP BY view_id)
, med AS (SELECT view_id, median(cycle_time_hours) AS med, count(*) AS cn FROM vcapped GROUP BY view_id)
, logins AS (SELECT view_id, author_username, count(*) AS c,
                    row_number() OVER (PARTITION BY view_id ORDER BY count(*) DESC, author_username) AS rk
             FROM vcapped WHERE author_username IS NOT NULL GROUP BY view_id, author_username)
, top AS (SELECT view_id, sum(c) AS t FROM logins WHERE rk <= 3 GROUP BY view_id)
SELECT c.view_id, c.cap_used, coalesce(tot.n, 0) AS total_prs, coalesce(tot.m, 0) AS merged_prs,
       coalesce(tot.m::DOUBLE / nullif(tot.n, 0) * 100, 0.0) AS merge_rate,
       coalesce(med.med, 0.0) AS median_cycle,
       coalesce(coalesce(top.t, 0)::DOUBLE / nullif(med.cn, 0) * 100, 0.0) AS top3_share
FROM caps c LEFT JOIN tot ON c.view_id = tot.view_id LEFT JOIN med ON c.view_id = med.view_id
LEFT JOIN top ON c.view_id = top.view_id
"""

SAVED_VIEW_BOX_STATS_SQL = SAVED_VIEW_CTES_SQL + """
, q AS (
    SELECT view_id, repository_name, count(*) AS n, quantile_cont(cycle_time_hours, 0.25) AS q1,
           quantile_cont(cycle_time_hours, 0.5) AS median, quantile_cont(cycle_time_hours, 0.75) AS q3
    FROM vcapped GROUP BY view_id, repository_name)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.view_id, f.repository_name, f.n, f.q1, f.median, f.q3,
       min(c.cycle_time_hours) FILTER (WHERE c.cycle_time_hours >= f.lo) AS whisker_low,
       max(c.cycle_time_hours) FILTER (WHERE c.cycle_time_hours <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE c.cycle_time_hours < f.lo OR c.cycle_time_hours > f.hi) AS n_outliers
FROM vcapped c JOIN f ON c.view_id = f.view_id AND c.repository_name = f.repository_name
GROUP BY f.view_id, f.repository_name, f.n, f.q1, f.median, f.q3
"""

SAVED_VIEW_PARETO_SQL = SAVED_VIEW_CTES_SQL + """
, c AS (SELECT view_id, repository_name, author_username, count(*) AS merges FROM vcapped
        WHERE author_username IS NOT NULL GROUP BY view_id, repository_name, author_username)
, p AS (
    SELECT *, sum(merges) OVER (PARTITION BY view_id, repository_name ORDER BY merges DESC, author_username
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(merges) OVER (PARTITION BY view_id, repository_name) AS tot,
           row_number() OVER (PARTITION BY view_id, repository_name ORDER BY merges DESC, author_username) AS rk
    FROM c)
SELECT view_id, repository_name, author_username, merges, cum * 100.0::DOUBLE / tot AS cumulative_pct,
       CAST(rk AS INTEGER) AS author_rank, cum * 100.0::DOUBLE / tot >= 80 AS reaches_threshold
FROM p
"""

SAVED_VIEW_WEEKDAY_INTAKE_SQL = SAVED_VIEW_CTES_SQL + """
SELECT view_id, repository_name, day_created, dow_index, count(pr_id) AS opened FROM vrows
WHERE day_created IS NOT NULL AND dow_index IS NOT NULL
GROUP BY view_id, repository_name, day_created, dow_index
"""
