"""Dashboard figures as functions of (serving view, repository selection, cap).

The serving view is the star view (:class:`prlens.operators.serving.StarView`).
A *selection* keeps the rows of the named repositories (``None`` keeps all,
an empty list none); the *capped set* keeps the selected merged rows whose
cycle time is at most the cap, inclusive. The cap only drops rows, it never
clamps them. A cap is a number or a Column, such as the default cap as a
scalar subquery.

Every figure is computed from counts aggregated per author id before the
author join (see ``StarView.aggregate``): per repository, per (repository,
cycle time), per (repository, login) or per (repository, weekday). Later
stages see rows bounded by distinct values, however many pull requests a hot
repository or author holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.operators.marts import STAR_SCHEMA_CTES_SQL
from prlens.operators.ranking import ranked
from prlens.operators.serving import LOGIN, ROWS, WITH_ID, StarView

DEFAULT_CAP_HOURS = 120.0
FALLBACK_MAX_HOURS = 200.0
BOX_FRACTIONS = (0.25, 0.5, 0.75)
TUKEY_K = 1.5


def one() -> Column:
    """Measure: view rows."""
    return F.col(ROWS)


def cycle_cap_bounds(view: StarView) -> DataFrame:
    """Largest cycle time of the unfiltered view and the default cap.

    The maximum falls back to 200 hours when it is NULL (nothing merged) or 0;
    the default cap is the smaller of that and 120 hours.
    """
    return view.max_cycle_time().select(
        F.coalesce(F.nullif(F.col("mx"), F.lit(0.0)), F.lit(FALLBACK_MAX_HOURS)).alias("max_cycle_observed")
    ).select("max_cycle_observed",
             F.least(F.col("max_cycle_observed"), F.lit(DEFAULT_CAP_HOURS)).alias("default_cap"))


def default_cap(view: StarView) -> float:
    """The default cap as a number (runs a Spark job)."""
    return float(cycle_cap_bounds(view).first()["default_cap"])


def default_cap_column(view: StarView) -> Column:
    """The default cap as a scalar subquery: the query that uses it computes
    it in the same plan, without a separate job or a trip through Python."""
    return cycle_cap_bounds(view).select("default_cap").scalar()


def resolve_cap(view: StarView, cap: float | None) -> Column:
    """The cap to use: ``cap`` if given, else the view's default cap."""
    return default_cap_column(view) if cap is None else F.lit(float(cap))


def cap_column(cap) -> Column:
    return cap if isinstance(cap, Column) else F.lit(float(cap))


def capped_condition(cap) -> Column:
    return F.col("is_merged") & (F.col("cycle_time_hours") <= cap_column(cap))


def merged_flag() -> Column:
    """Measure: merged view rows."""
    return F.when(F.col("is_merged"), F.col(ROWS)).otherwise(0)


def capped_merged_prs(view: StarView, cap) -> DataFrame:
    """The capped set row by row: selected merged rows with cycle time at most ``cap``."""
    return view.rows().where(capped_condition(cap)).select(
        "pr_id", "pr_number", "repository_name", "author_username", "cycle_time_hours")


def detail_records(view: StarView) -> DataFrame:
    """Audit listing of the selected rows, without the cap."""
    return view.rows().select("pr_number", "repository_name", "author_username", "pr_state",
                              "created_at", "merged_at", "cycle_time_hours")


def available_repositories(view: StarView) -> DataFrame:
    """Repositories offered for selection: the distinct names in the view."""
    return view.repository_names()


def _rate(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)) * 100.0, F.lit(0.0))


def kpi_merge_rate(view: StarView) -> DataFrame:
    """Selected rows, merged rows and the merge rate in percent (0.0 if empty)."""
    totals = view.aggregate([], {"total_prs": one(), "merged_prs": merged_flag()})
    return totals.select(
        F.coalesce("total_prs", F.lit(0)).cast("long").alias("total_prs"),
        F.coalesce("merged_prs", F.lit(0)).cast("long").alias("merged_prs"),
    ).select("total_prs", "merged_prs", _rate("merged_prs", "total_prs").alias("merge_rate"))


def _cycle_counts(view: StarView, cap, keys: Sequence[str] = ()) -> DataFrame:
    return view.aggregate([*keys, "cycle_time_hours"], {"cnt": one()}, where=capped_condition(cap))


def kpi_median_cycle(view: StarView, cap) -> DataFrame:
    """Median cycle time of the capped set, unrounded; 0.0 when it is empty."""
    return _cycle_counts(view, cap).agg(
        F.coalesce(F.percentile("cycle_time_hours", 0.5, F.col("cnt")), F.lit(0.0)).alias("median_cycle"))


def _login_counts(view: StarView, cap, keys: Sequence[str] = ()) -> DataFrame:
    return view.aggregate([*keys, LOGIN], {"cnt": one()}, where=capped_condition(cap))


def _top_k_and_total(logins: DataFrame, k: int) -> DataFrame:
    """(top, all): capped rows of the ``k`` logins with most of them, and all
    capped rows, NULL logins included. ``orderBy(...).limit(k)`` plans as a
    distributed top-k; the two one-row parts are combined by a union."""
    top = (logins.where(F.col(LOGIN).isNotNull()).orderBy(F.desc("cnt"), F.asc(LOGIN)).limit(k)
           .select(F.col("cnt").alias("top"), F.lit(0).cast("long").alias("all")))
    total = logins.select(F.lit(0).cast("long").alias("top"), F.col("cnt").alias("all"))
    return top.unionByName(total).agg(F.sum("top").alias("top"), F.sum("all").alias("all"))


def kpi_top3_share(view: StarView, cap, k: int = 3) -> DataFrame:
    """Percent of capped rows by the ``k`` logins with most of them, pooled
    over repositories; NULL logins count only in the denominator."""
    return _top_k_and_total(_login_counts(view, cap), k).select(_rate("top", "all").alias("top3_share"))


def dashboard_kpis(view: StarView, cap, k: int = 3) -> DataFrame:
    """All four KPIs in one row: merge figures over the selection, median and
    top-``k`` share over the capped set."""
    null_long, null_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    totals = kpi_merge_rate(view).select("total_prs", "merged_prs", null_double.alias("median_cycle"),
                                         null_long.alias("top"), null_long.alias("all"))
    median = kpi_median_cycle(view, cap).select(null_long.alias("total_prs"), null_long.alias("merged_prs"),
                                                "median_cycle", null_long.alias("top"), null_long.alias("all"))
    top = _top_k_and_total(_login_counts(view, cap), k).select(
        null_long.alias("total_prs"), null_long.alias("merged_prs"), null_double.alias("median_cycle"),
        "top", "all")
    both = totals.unionByName(median).unionByName(top).agg(
        *[F.max(c).alias(c) for c in ("total_prs", "merged_prs", "median_cycle", "top", "all")])
    return both.select(
        cap_column(cap).cast("double").alias("cap_used"),
        "total_prs",
        "merged_prs",
        _rate("merged_prs", "total_prs").alias("merge_rate"),
        F.coalesce("median_cycle", F.lit(0.0)).alias("median_cycle"),
        _rate("top", "all").alias("top3_share"),
    )


def box_stats_from_counts(counts: DataFrame, keys: Sequence[str],
                          value: str = "cycle_time_hours") -> DataFrame:
    """Tukey box-plot numbers per group from (keys, value, cnt) rows.

    Quartiles interpolate linearly at position ``f * (n - 1)`` of the sorted
    values (``percentile`` weighted by the counts). Whiskers are the most
    extreme values inside ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR``; values beyond
    those fences are outliers. The per-group statistics have one row per group
    and are joined back to the value counts.
    """
    keys = list(keys)
    stats = counts.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.percentile(value, list(BOX_FRACTIONS), F.col("cnt")).alias("q"),
    ).select(
        *keys, "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("lo", F.col("q1") - TUKEY_K * (F.col("q3") - F.col("q1"))) \
     .withColumn("hi", F.col("q3") + TUKEY_K * (F.col("q3") - F.col("q1")))
    v = F.col(value)
    inside = (v >= F.col("lo")) & (v <= F.col("hi"))
    return (
        counts.join(stats, keys, "inner")
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
            F.sum(F.when(inside, F.lit(0)).otherwise(F.col("cnt"))).cast("long").alias("n_outliers"),
        )
        .select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                "whisker_low", "whisker_high", "n_outliers")
    )


def cycle_time_box_stats(view: StarView, cap) -> DataFrame:
    """Box-plot numbers of the capped cycle times per repository."""
    return box_stats_from_counts(_cycle_counts(view, cap, ["repository_name"]), ["repository_name"])


def pareto_from_counts(counts: DataFrame, keys: Sequence[str], threshold_pct: float = 80.0) -> DataFrame:
    """Pareto curve per group from (keys, author_username, merges) rows.

    Logins are ordered by merges descending, then login ascending; the running
    share is of the group's merges by non-NULL logins and is not rounded.
    """
    curve = ranked(counts.where(F.col(LOGIN).isNotNull()), keys, LOGIN, "merges")
    return curve.withColumn("cumulative_pct", F.col("running") * 100.0 / F.col("total")).select(
        *keys, LOGIN, F.col("merges").cast("long").alias("merges"), "cumulative_pct", "author_rank",
        (F.col("cumulative_pct") >= float(threshold_pct)).alias("reaches_threshold"))


def contributor_pareto(view: StarView, cap, threshold_pct: float = 80.0) -> DataFrame:
    """Unrounded Pareto curve of capped merges per repository and login."""
    counts = _login_counts(view, cap, ["repository_name"]).withColumnRenamed("cnt", "merges")
    return pareto_from_counts(counts, ["repository_name"], threshold_pct)


def weekday_intake(view: StarView) -> DataFrame:
    """PRs opened per repository and weekday; no cap, NULL keys dropped."""
    keys = ["repository_name", "day_created", "dow_index"]
    not_null = F.col("day_created").isNotNull() & F.col("dow_index").isNotNull()
    return view.aggregate(keys, {"opened": F.col(WITH_ID)}, where=not_null)


# Reference SQL (DuckDB) of the dashboard figures for the default selection
# (every repository) and the default cap, extending the star-schema CTEs.
_DEFAULT_CAP_CTE_SQL = """
, bounds AS (SELECT coalesce(nullif(max(cycle_time_hours), 0.0), 200.0) AS max_cycle_observed FROM v)
, cap AS (SELECT least(max_cycle_observed, 120.0) AS cap_used FROM bounds)
, capped AS (SELECT v.* FROM v, cap WHERE v.is_merged AND v.cycle_time_hours <= cap.cap_used)
"""

CYCLE_CAP_BOUNDS_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + """
SELECT max_cycle_observed, least(max_cycle_observed, 120.0) AS default_cap FROM bounds
"""

AVAILABLE_REPOSITORIES_SQL = STAR_SCHEMA_CTES_SQL + "SELECT DISTINCT repository_name FROM v"

DETAIL_RECORDS_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT pr_number, repository_name, author_username, pr_state, created_at, merged_at, cycle_time_hours FROM v
"""

WEEKDAY_INTAKE_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT repository_name, day_created, dow_index, count(pr_id) AS opened FROM v
WHERE repository_name IS NOT NULL AND day_created IS NOT NULL AND dow_index IS NOT NULL
GROUP BY repository_name, day_created, dow_index
"""

KPI_MERGE_RATE_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT count(*) AS total_prs, count(*) FILTER (WHERE is_merged) AS merged_prs,
       coalesce(count(*) FILTER (WHERE is_merged)::DOUBLE / nullif(count(*), 0) * 100, 0.0) AS merge_rate
FROM v
"""

CAPPED_MERGED_PRS_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + """
SELECT pr_id, pr_number, repository_name, author_username, cycle_time_hours FROM capped
"""

KPI_MEDIAN_CYCLE_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + """
SELECT coalesce(median(cycle_time_hours), 0.0) AS median_cycle FROM capped
"""

_TOP3_CTE_SQL = """
, logins AS (SELECT author_username, count(*) AS n FROM capped WHERE author_username IS NOT NULL
             GROUP BY author_username ORDER BY n DESC, author_username LIMIT 3)
"""

KPI_TOP3_SHARE_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + _TOP3_CTE_SQL + """
SELECT coalesce((SELECT sum(n) FROM logins)::DOUBLE / nullif((SELECT count(*) FROM capped), 0) * 100, 0.0)
       AS top3_share
"""

DASHBOARD_KPIS_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + _TOP3_CTE_SQL + """
SELECT (SELECT cap_used FROM cap) AS cap_used, count(*) AS total_prs,
       count(*) FILTER (WHERE is_merged) AS merged_prs,
       coalesce(count(*) FILTER (WHERE is_merged)::DOUBLE / nullif(count(*), 0) * 100, 0.0) AS merge_rate,
       coalesce((SELECT median(cycle_time_hours) FROM capped), 0.0) AS median_cycle,
       coalesce((SELECT sum(n) FROM logins)::DOUBLE / nullif((SELECT count(*) FROM capped), 0) * 100, 0.0)
           AS top3_share
FROM v
"""

CONTRIBUTOR_PARETO_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + """
, c AS (SELECT repository_name, author_username, count(*) AS merges FROM capped
        WHERE author_username IS NOT NULL GROUP BY repository_name, author_username)
, p AS (
    SELECT *, sum(merges) OVER (PARTITION BY repository_name ORDER BY merges DESC, author_username
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(merges) OVER (PARTITION BY repository_name) AS tot,
           row_number() OVER (PARTITION BY repository_name ORDER BY merges DESC, author_username) AS rk
    FROM c)
SELECT repository_name, author_username, merges, cum * 100.0::DOUBLE / tot AS cumulative_pct,
       CAST(rk AS INTEGER) AS author_rank, cum * 100.0::DOUBLE / tot >= 80 AS reaches_threshold
FROM p
"""

CYCLE_TIME_BOX_STATS_SQL = STAR_SCHEMA_CTES_SQL + _DEFAULT_CAP_CTE_SQL + """
, q AS (
    SELECT repository_name, count(*) AS n, quantile_cont(cycle_time_hours, 0.25) AS q1,
           quantile_cont(cycle_time_hours, 0.5) AS median, quantile_cont(cycle_time_hours, 0.75) AS q3
    FROM capped GROUP BY repository_name)
, f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.repository_name, f.n, f.q1, f.median, f.q3,
       min(c.cycle_time_hours) FILTER (WHERE c.cycle_time_hours >= f.lo) AS whisker_low,
       max(c.cycle_time_hours) FILTER (WHERE c.cycle_time_hours <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE c.cycle_time_hours < f.lo OR c.cycle_time_hours > f.hi) AS n_outliers
FROM capped c JOIN f ON c.repository_name = f.repository_name
GROUP BY f.repository_name, f.n, f.q1, f.median, f.q3
"""
