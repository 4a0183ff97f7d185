"""How pull requests move through their life: drafts, labels, first reviews,
the backlog of open ones and the history of their versions.

A pull request lands again with every snapshot, so each figure first reduces
the raw rows to one row per pull request. Spark combines these aggregates
before the shuffle, repeated rows change nothing, and everything after it
works on one row per pull request or fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.exprs import cycle_time_hours, percent, utc_date
from prlens.operators.reports import counted_by_value

PULL_REQUEST = ("repository_name", "id")
MICROS_PER_HOUR = 3_600_000_000


def registered_rows(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw rows whose repository name is exactly a registry name."""
    return raw.join(registry.select("repository_name"), "repository_name", "left_semi")


def draft_conversion(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered repository: pull requests opened as drafts, and how many of them were merged.

    The draft flag of the earliest version that has one counts; if rows of that
    version differ, it was a draft. A pull request marked ready later still
    counts, and it is merged when any of its rows says so.
    """
    known = F.when(F.col("draft").isNotNull(), F.struct("updated_at", (~F.col("draft")).alias("ready")))
    prs = registered_rows(raw, registry).groupBy(*PULL_REQUEST).agg(
        F.min(known).alias("opened"), F.count("merged_at").alias("merges"))
    return (prs.where(~F.col("opened.ready")).groupBy("repository_name")
            .agg(F.count(F.lit(1)).alias("draft_prs"), F.count_if(F.col("merges") > 0).alias("merged_draft_prs"))
            .withColumn("conversion_rate", percent("merged_draft_prs", "draft_prs")))


def label_velocity(raw: DataFrame) -> DataFrame:
    """Per label: pull requests that carry it, merge rate and median cycle time.

    A pull request is judged by its latest rows (greatest ``updated_at``, then
    ``snapshot_at``). Where these differ it has the labels of all of them, the
    earliest creation and the latest merge.
    """
    landed = raw.groupBy("id", "updated_at", "snapshot_at").agg(
        F.min("created_at").alias("created_at"), F.max("merged_at").alias("merged_at"),
        F.collect_set("labels").alias("labels"))
    latest = landed.groupBy("id").agg(
        F.max(F.struct("updated_at", "snapshot_at", "created_at", "merged_at", "labels")).alias("pr"))
    labelled = latest.select(
        F.explode(F.array_distinct(F.array_compact(F.flatten("pr.labels")))).alias("label"),
        F.col("pr.merged_at").isNotNull().cast("int").alias("merged"),
        cycle_time_hours("pr.created_at", "pr.merged_at").alias("cycle_time_hours"))
    return counted_by_value(labelled, ["label"], {"m": F.col("merged")}).groupBy("label").agg(
        F.sum("n").alias("prs"), F.sum("m").alias("merged_prs"),
        percent(F.sum("m"), F.sum("n")).alias("merge_rate"),
        (F.percentile("c", 0.5, F.col("n")) / 100.0).alias("median_cycle_hrs"))


def review_latency(raw: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """Per registered repository: hours from opening to the first review by someone else.

    Reviews and comments count alike when they come at or after the opening from
    a known account that is not an author of the pull request. Quantiles
    interpolate linearly and are NULL when nothing was reviewed.
    """
    prs = registered_rows(raw, registry).groupBy(*PULL_REQUEST).agg(
        F.min("created_at").alias("opened_at"), F.collect_set("user.id").alias("authors"))
    reviews = events.select("pr_id", F.col("user.id").alias("reviewer"), "submitted_at").where("reviewer IS NOT NULL")
    by_others = ((F.col("id") == F.col("pr_id")) & (F.col("submitted_at") >= F.col("opened_at"))
                 & ~F.array_contains("authors", F.col("reviewer")))
    waited = F.unix_micros(F.min("submitted_at")) - F.unix_micros(F.min("opened_at"))
    first = prs.join(reviews, by_others, "left").groupBy(*PULL_REQUEST).agg(waited.alias("waited"))
    counts = first.groupBy("repository_name", "waited").agg(F.count(F.lit(1)).alias("n"))
    quantiles = F.percentile("waited", [0.5, 0.9], F.col("n"))
    return counts.groupBy("repository_name").agg(
        F.sum("n").alias("prs"),
        F.coalesce(F.sum(F.when(F.col("waited").isNotNull(), F.col("n"))), F.lit(0)).alias("reviewed_prs"),
        (quantiles[0] / MICROS_PER_HOUR).alias("median_review_hrs"),
        (quantiles[1] / MICROS_PER_HOUR).alias("p90_review_hrs"))


def _month(instant: Column | str) -> Column:
    return F.trunc(utc_date(instant), "MM")


def open_pr_backlog(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered repository and UTC month: pull requests opened, ended and still open at its end.

    Months run from the repository's first opening to the month of the latest
    snapshot, those without a change included. A pull request ends when its latest
    rows say it was closed or merged, but never before it opened.
    """
    last_month = raw.agg(_month(F.max("snapshot_at"))).scalar()
    latest = F.max(F.struct("updated_at", "snapshot_at", F.greatest("closed_at", "merged_at").alias("ended_at")))
    prs = registered_rows(raw, registry).groupBy(*PULL_REQUEST).agg(
        F.min("created_at").alias("opened_at"), latest.alias("latest"))
    ended_at = F.when(F.col("latest.ended_at").isNotNull(), F.greatest("latest.ended_at", "opened_at"))
    steps = prs.select("repository_name", F.inline(F.array(
        F.struct(_month("opened_at").alias("changed"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(_month(ended_at).alias("changed"), F.lit(0).alias("opened"), F.lit(1).alias("ended")))))
    changes = steps.groupBy("repository_name", "changed").agg(
        F.sum("opened").alias("opened"), F.sum("ended").alias("ended")).where(F.col("changed") <= last_month)
    by_month = Window.partitionBy("repository_name").orderBy("changed")
    until = F.coalesce(F.add_months(F.lead("changed").over(by_month), -1), last_month)
    spans = changes.select("*", F.sum(F.col("opened") - F.col("ended")).over(by_month).alias("open_at_end"),
                           until.alias("until"))
    months = spans.withColumn("month", F.explode(F.sequence("changed", "until", F.expr("INTERVAL 1 MONTH"))))
    in_month = F.col("month") == F.col("changed")
    return months.select(
        "repository_name", F.date_format("month", "yyyy-MM").alias("month"),
        *[F.when(in_month, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("opened", "ended")], "open_at_end")


def versions(raw: DataFrame) -> DataFrame:
    """One row per version (id, ``updated_at``); where its rows differ, the greatest value that is set."""
    return raw.groupBy(F.col("id").alias("pr_id"), F.col("updated_at").alias("valid_from")).agg(
        F.max("repository_name").alias("repository_name"), F.max("state").alias("pr_state"),
        F.max("title").alias("pr_title"), F.max("closed_at").alias("closed_at"),
        F.max("merged_at").alias("merged_at"), F.min("snapshot_at").alias("first_landed_at"))


def version_periods(landed: DataFrame) -> DataFrame:
    """The history from the versions of all landings: each version with the period it was valid.

    Landings may carry the same version; their rows combine as within one landing.
    """
    merged = landed.groupBy("pr_id", "valid_from").agg(
        *[F.max(c).alias(c) for c in ("repository_name", "pr_state", "pr_title", "closed_at", "merged_at")],
        F.min("first_landed_at").alias("first_landed_at"))
    following = F.lead("valid_from").over(Window.partitionBy("pr_id").orderBy("valid_from"))
    return merged.withColumn("valid_to", following).select(
        "pr_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "repository_name",
        "pr_state", "pr_title", "closed_at", "merged_at", "first_landed_at")


# Reference SQL (DuckDB) over the tables raw_prs, repositories and review_events.
REGISTERED_CTE_SQL = """
WITH r AS (SELECT * FROM raw_prs WHERE repository_name IN (SELECT repository_name FROM repositories))
"""

DRAFT_CONVERSION_SQL = REGISTERED_CTE_SQL + """
, flags AS (SELECT repository_name, id, draft FROM r WHERE draft IS NOT NULL
            QUALIFY rank() OVER (PARTITION BY repository_name, id ORDER BY updated_at) = 1)
, drafts AS (SELECT repository_name, id FROM flags GROUP BY repository_name, id HAVING bool_or(draft))
, merges AS (SELECT DISTINCT repository_name, id, TRUE AS merged FROM r WHERE merged_at IS NOT NULL)
SELECT repository_name, count(*) AS draft_prs, count(merged) AS merged_draft_prs,
       count(merged)::DOUBLE / count(*) * 100 AS conversion_rate
FROM drafts LEFT JOIN merges USING (repository_name, id) GROUP BY repository_name
"""

LABEL_VELOCITY_SQL = """
WITH latest AS (SELECT * FROM raw_prs
                QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC, snapshot_at DESC) = 1)
, prs AS (SELECT id, min(created_at) AS created_at, max(merged_at) AS merged_at FROM latest GROUP BY id)
, tags AS (SELECT DISTINCT id, label FROM (SELECT id, unnest(labels) AS label FROM latest) WHERE label IS NOT NULL)
SELECT label, count(*) AS prs, count(merged_at) AS merged_prs,
       count(merged_at)::DOUBLE / count(*) * 100 AS merge_rate,
       median(round(date_diff('second', created_at, merged_at) / 3600.0::DOUBLE * 100) / 100) AS median_cycle_hrs
FROM tags JOIN prs USING (id) GROUP BY label
"""

REVIEW_LATENCY_SQL = REGISTERED_CTE_SQL + """
, prs AS (SELECT repository_name, id, min(created_at) AS opened_at FROM r GROUP BY repository_name, id)
, authors AS (SELECT DISTINCT repository_name, id, "user".id AS author FROM r WHERE "user".id IS NOT NULL)
, firsts AS (
    SELECT p.repository_name, p.id, min(e.submitted_at) AS reviewed_at
    FROM prs p JOIN review_events e ON e.pr_id = p.id AND e.submitted_at >= p.opened_at AND e."user".id IS NOT NULL
    WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.repository_name = p.repository_name AND a.id = p.id
                      AND a.author = e."user".id)
    GROUP BY p.repository_name, p.id)
, waits AS (SELECT repository_name, (epoch_us(reviewed_at) - epoch_us(opened_at)) / 3600000000.0::DOUBLE AS hrs
            FROM prs LEFT JOIN firsts USING (repository_name, id))
SELECT repository_name, count(*) AS prs, count(hrs) AS reviewed_prs, quantile_cont(hrs, 0.5) AS median_review_hrs,
       quantile_cont(hrs, 0.9) AS p90_review_hrs
FROM waits GROUP BY repository_name
"""

OPEN_PR_BACKLOG_SQL = REGISTERED_CTE_SQL + """
, prs AS (SELECT repository_name, id, min(created_at) AS opened_at FROM r GROUP BY repository_name, id)
, latest AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY repository_name, id
                                                  ORDER BY updated_at DESC, snapshot_at DESC) = 1)
, ends AS (SELECT repository_name, id, max(greatest(closed_at, merged_at)) AS ended_at FROM latest
           GROUP BY repository_name, id)
, lives AS (SELECT repository_name, date_trunc('month', timezone('UTC', opened_at)) AS opened,
                   date_trunc('month', timezone('UTC', CASE WHEN ended_at IS NOT NULL
                                                            THEN greatest(ended_at, opened_at) END)) AS ended
            FROM prs JOIN ends USING (repository_name, id))
, months AS (
    SELECT repository_name, unnest(generate_series(
        min(opened), (SELECT date_trunc('month', timezone('UTC', max(snapshot_at))) FROM raw_prs),
        INTERVAL 1 MONTH)) AS m
    FROM lives GROUP BY repository_name)
SELECT repository_name, strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE opened = m) AS opened,
       count(*) FILTER (WHERE ended = m) AS ended,
       count(*) FILTER (WHERE opened <= m AND (ended IS NULL OR ended > m)) AS open_at_end
FROM months JOIN lives USING (repository_name) GROUP BY repository_name, m
"""

PULL_REQUEST_HISTORY_SQL = """
WITH v AS (SELECT id AS pr_id, updated_at AS valid_from, max(repository_name) AS repository_name,
                  max(state) AS pr_state, max(title) AS pr_title, max(closed_at) AS closed_at,
                  max(merged_at) AS merged_at, min(snapshot_at) AS first_landed_at
           FROM raw_prs GROUP BY id, updated_at)
SELECT pr_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       repository_name, pr_state, pr_title, closed_at, merged_at, first_landed_at
FROM v WINDOW w AS (PARTITION BY pr_id ORDER BY valid_from)
"""
