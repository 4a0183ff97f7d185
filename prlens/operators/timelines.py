"""Figures that follow pull requests through time.

Each needs values in time order: the version in force at a review, the number of
pull requests open at an instant, the share still unmerged after a while. A
window over a whole repository or pull request would put a hot one into a single
task, so time is cut into spans: every span is ordered on its own, and only
its totals are carried into the later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.operators.lifecycle import MICROS_PER_HOUR, PULL_REQUEST, registered_rows, versions

SPAN_MICROS = 7 * 24 * MICROS_PER_HOUR
STATE = ("repository_name", "pr_state", "pr_title", "merged_at")


def span_of(micros: Column) -> Column:
    """Number of the week since 1970 that a value in microseconds lies in."""
    return F.floor(micros / SPAN_MICROS).cast("long")


def with_running_sums(rows: DataFrame, key: str, order: str, sums: dict[str, str]) -> DataFrame:
    """Add running sums per key, in the order of a column of microseconds and up to the row itself.

    ``sums`` maps new columns to those summed. The values of ``order`` are distinct
    per key. A key is ordered span by span.
    """
    rows = rows.withColumn("span", span_of(F.col(order)))
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(key, "span").agg(*(F.sum(value).alias(name) for name, value in sums.items())).select(
        key, "span", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums))
    within = Window.partitionBy(key, "span").orderBy(order)
    return rows.join(before, [key, "span"]).select(
        *(c for c in rows.columns if c != "span"),
        *((F.col(f"{name}_before") + F.sum(value).over(within)).alias(name) for name, value in sums.items()))


def reviews_with_pr_state(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Each submitted review and comment with the version of its pull request in force at that moment.

    That is the latest version whose ``updated_at`` is not after the event. The
    version's columns are NULL when the pull request has none that early, or never
    landed. Copies of an event count once.
    """
    event = ["event_type", "verdict", "submitted_at"]
    known = versions(raw).select("pr_id", F.col("valid_from").alias("at"), F.struct(
        F.col("valid_from").alias("version_from"), *STATE).alias("version"))
    asked = events.where("submitted_at IS NOT NULL").dropDuplicates(["event_id"]).select(
        "pr_id", F.col("submitted_at").alias("at"), "event_id", *event)
    span = span_of(F.unix_micros("at"))
    last = known.groupBy("pr_id", span.alias("span")).agg(F.max_by("version", "at").alias("version"))
    spans = last.unionByName(asked.select("pr_id", span.alias("span")).distinct(), allowMissingColumns=True) \
        .groupBy("pr_id", "span").agg(F.first("version", ignorenulls=True).alias("version"))
    earlier = Window.partitionBy("pr_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("pr_id", "span", F.last("version", ignorenulls=True).over(earlier).alias("version")) \
        .where("version IS NOT NULL")
    rows = known.withColumn("span", span).unionByName(carried, allowMissingColumns=True) \
        .unionByName(asked.withColumn("span", span), allowMissingColumns=True)
    # the carried version has no instant and comes first; an event comes after a version of the same instant
    so_far = Window.partitionBy("pr_id", "span").orderBy(
        F.col("at").asc_nulls_first(), F.col("event_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("event_id IS NOT NULL")
    return found.select("event_id", "pr_id", *event, "version.version_from", *(f"version.{c}" for c in STATE))


def lives(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per pull request of a registered repository: its opening, and merge and close by its latest rows."""
    rows = registered_rows(raw, registry).groupBy(*PULL_REQUEST, "updated_at", "snapshot_at").agg(
        F.min("created_at").alias("created_at"), F.max("merged_at").alias("merged_at"), F.max("closed_at").alias("closed_at"))
    version = F.struct("updated_at", "snapshot_at")
    return rows.groupBy(*PULL_REQUEST).agg(
        F.min("created_at").alias("opened_at"), F.max_by("merged_at", version).alias("merged_at"),
        F.max_by("closed_at", version).alias("closed_at"))


def peak_open_prs(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered repository: the most pull requests open at one instant, and the first such instant.

    A pull request is open from its opening up to, but not including, the instant it
    was closed or merged by its latest rows.
    """
    prs = lives(raw, registry)
    ended = F.greatest("merged_at", "closed_at")
    steps = prs.select("repository_name", F.inline(F.array(
        F.struct(F.unix_micros("opened_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.unix_micros(F.when(ended.isNotNull(), F.greatest(ended, "opened_at"))).alias("at"),
                 F.lit(-1).alias("step"))))).where("at IS NOT NULL")
    changes = steps.groupBy("repository_name", "at").agg(F.sum("step").alias("change"))
    levels = with_running_sums(changes, "repository_name", "at", {"open": "change"})
    peak = F.max(F.struct("open", (-F.col("at")).alias("earliest")))
    return levels.groupBy("repository_name").agg(peak.alias("peak")).select(
        "repository_name", F.greatest("peak.open", F.lit(0)).alias("peak_open"),
        F.when(F.col("peak.open") > 0, F.timestamp_micros(-F.col("peak.earliest"))).alias("peak_at"))


def cycle_time_with_open_prs(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered repository: quantiles of the time to merge, with unmerged pull requests counted.

    The share still unmerged after a time is the product-limit estimate (Kaplan and
    Meier): at every duration at which some merged, it falls by their share of those
    that had lasted as long. Unmerged ones last until they were closed, or until the
    latest snapshot. A quantile that was never reached is NULL.
    """
    last = raw.agg(F.max("snapshot_at")).scalar()
    until = F.coalesce("merged_at", "closed_at", last)
    lasted = F.greatest(F.unix_micros(until) - F.unix_micros("opened_at"), F.lit(0))
    counts = lives(raw, registry).groupBy("repository_name", lasted.alias("lasted")).agg(
        F.count(F.lit(1)).alias("n"), F.count("merged_at").alias("merged"))
    totals = counts.groupBy("repository_name").agg(F.sum("n").alias("prs"), F.sum("merged").alias("merged_prs"))
    ends = with_running_sums(counts, "repository_name", "lasted", {"ended": "n"}).join(totals, "repository_name")
    at_risk = F.col("prs") - F.col("ended") + F.col("n")
    stay = F.when(at_risk == F.col("merged"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("merged") / at_risk))
    merges = ends.where("merged > 0").select("repository_name", "lasted", stay.alias("fall"))
    unmerged = with_running_sums(merges, "repository_name", "lasted", {"log_share": "fall"})

    def first_at(share: float) -> Column:
        return F.min(F.when(F.exp("log_share") <= share + 1e-9, F.col("lasted"))) / MICROS_PER_HOUR

    quantiles = unmerged.groupBy("repository_name").agg(
        first_at(0.75).alias("p25_hrs"), first_at(0.5).alias("p50_median_hrs"),
        first_at(0.25).alias("p75_hrs"), first_at(0.1).alias("p90_hrs"))
    return totals.join(quantiles, "repository_name", "left")


# Reference SQL (DuckDB) over the tables raw_prs, repositories and review_events.
REVIEWS_WITH_PR_STATE_SQL = """
WITH v AS (SELECT id AS pr_id, updated_at AS version_from, max(repository_name) AS repository_name,
                  max(state) AS pr_state, max(title) AS pr_title, max(merged_at) AS merged_at
           FROM raw_prs GROUP BY id, updated_at)
, e AS (SELECT DISTINCT event_id, pr_id, event_type, verdict, submitted_at FROM review_events
        WHERE submitted_at IS NOT NULL)
SELECT event_id, e.pr_id, event_type, verdict, submitted_at, version_from, repository_name, pr_state, pr_title, merged_at
FROM e ASOF LEFT JOIN v ON e.pr_id = v.pr_id AND e.submitted_at >= v.version_from
"""

LIVES_CTE_SQL = """
WITH r AS (SELECT * FROM raw_prs WHERE repository_name IN (SELECT repository_name FROM repositories))
, opened AS (SELECT repository_name, id, min(created_at) AS opened_at FROM r GROUP BY repository_name, id)
, latest AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY repository_name, id
                                                  ORDER BY updated_at DESC, snapshot_at DESC) = 1)
, prs AS (SELECT repository_name, id, opened_at, max(merged_at) AS merged_at, max(closed_at) AS closed_at
          FROM latest JOIN opened USING (repository_name, id) GROUP BY repository_name, id, opened_at)
"""

PEAK_OPEN_PRS_SQL = LIVES_CTE_SQL + """
, steps AS (SELECT repository_name, opened_at AS moment, 1 AS step FROM prs UNION ALL
            SELECT repository_name, greatest(opened_at, greatest(merged_at, closed_at)), -1 FROM prs
            WHERE greatest(merged_at, closed_at) IS NOT NULL)
, changes AS (SELECT repository_name, moment, sum(step) AS step FROM steps GROUP BY repository_name, moment)
, levels AS (SELECT repository_name, moment, sum(step) OVER (PARTITION BY repository_name ORDER BY moment) AS level FROM changes)
SELECT repository_name, CAST(max(level) AS BIGINT) AS peak_open,
       CASE WHEN max(level) > 0 THEN arg_max(moment, (level, -epoch_us(moment))) END AS peak_at
FROM levels GROUP BY repository_name
"""

CYCLE_TIME_WITH_OPEN_PRS_SQL = LIVES_CTE_SQL + """
, d AS (SELECT repository_name, merged_at IS NOT NULL AS merged, greatest(0, epoch_us(coalesce(
            merged_at, closed_at, (SELECT max(snapshot_at) FROM raw_prs))) - epoch_us(opened_at)) AS lasted FROM prs)
, counts AS (SELECT repository_name, lasted, count(*) AS n, count(*) FILTER (WHERE merged) AS m
             FROM d GROUP BY repository_name, lasted)
, risk AS (SELECT *, sum(n) OVER (PARTITION BY repository_name ORDER BY lasted DESC) AS at_risk FROM counts)
, shares AS (SELECT repository_name, lasted, product(1 - m / at_risk::DOUBLE) OVER (
                 PARTITION BY repository_name ORDER BY lasted) AS s, m FROM risk)
SELECT repository_name, (SELECT count(*) FROM d WHERE d.repository_name = s.repository_name) AS prs,
       CAST(sum(m) AS BIGINT) AS merged_prs,
       min(lasted) FILTER (WHERE s <= 0.75 + 1e-9) / 3600000000.0::DOUBLE AS p25_hrs,
       min(lasted) FILTER (WHERE s <= 0.5 + 1e-9) / 3600000000.0::DOUBLE AS p50_median_hrs,
       min(lasted) FILTER (WHERE s <= 0.25 + 1e-9) / 3600000000.0::DOUBLE AS p75_hrs,
       min(lasted) FILTER (WHERE s <= 0.1 + 1e-9) / 3600000000.0::DOUBLE AS p90_hrs
FROM shares s GROUP BY repository_name
"""
