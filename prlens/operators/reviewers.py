"""Who opens and who reviews pull requests: approvals, returning contributors,
the standing of reviewers and their sittings.

Reviews and comments on a pull request count when they come from a known account
that none of its rows names as an author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.exprs import percent, utc_date
from prlens.operators.lifecycle import MICROS_PER_HOUR, PULL_REQUEST, REGISTERED_CTE_SQL, registered_rows
from prlens.operators.timelines import span_of, with_running_sums
from prlens.workspace import ensure_checkpoint_dir

DAMPING = 0.85
# Steps between two looks at how much the standings still change.
STEPS = 4


def unapproved_merges(raw: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """Merged pull requests with no standing approval by someone else, or with a standing request for changes.

    The merge is that of the latest rows. Each reviewer's last verdict up to the
    merge stands; at one instant the greatest event id is last.
    """
    latest = F.max(F.struct("updated_at", "snapshot_at", "merged_at"))
    merged = registered_rows(raw, registry).groupBy(*PULL_REQUEST).agg(
        latest.getField("merged_at").alias("merged_at"), F.collect_set("user.id").alias("authors")) \
        .where("merged_at IS NOT NULL")
    verdicts = events.where("event_type = 'review' AND verdict IN ('APPROVED', 'CHANGES_REQUESTED')").select(
        "pr_id", F.col("user.id").alias("reviewer"), "submitted_at", "event_id", "verdict").where("reviewer IS NOT NULL")
    in_time = ((F.col("id") == F.col("pr_id")) & (F.col("submitted_at") <= F.col("merged_at"))
               & ~F.array_contains("authors", F.col("reviewer")))
    standing = merged.join(verdicts, in_time, "left").groupBy(*PULL_REQUEST, "merged_at", "reviewer").agg(
        F.max_by("verdict", F.struct("submitted_at", "event_id")).alias("verdict"))
    return standing.groupBy(*PULL_REQUEST, "merged_at").agg(
        F.count_if(F.col("verdict") == "APPROVED").alias("approvals"),
        F.count_if(F.col("verdict") == "CHANGES_REQUESTED").alias("change_requests")) \
        .where("approvals = 0 OR change_requests > 0") \
        .select("repository_name", F.col("id").alias("pr_id"), "merged_at", "approvals", "change_requests")


def contributor_retention(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered repository and month of joining: contributors active again in each later month.

    An account joins a repository in the UTC month of its first pull request there
    and is active in every month in which it opens one.
    """
    months = registered_rows(raw, registry).where("user.id IS NOT NULL").groupBy(
        "repository_name", F.col("user.id").alias("account_id")).agg(
        F.collect_set(F.trunc(utc_date("created_at"), "MM")).alias("months"))
    active = months.select("repository_name", F.array_min("months").alias("joined"), F.explode("months").alias("month")) \
        .groupBy("repository_name", "joined", "month").agg(F.count(F.lit(1)).alias("active"))
    # everyone is active in the month of joining, so that month has the most
    contributors = F.max("active").over(Window.partitionBy("repository_name", "joined"))
    return active.withColumn("contributors", contributors).select(
        "repository_name", F.date_format("joined", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "joined").cast("int").alias("months_later"), "contributors", "active",
        percent(F.col("active"), F.col("contributors")).alias("retention_pct"))


def reviewer_influence(raw: DataFrame, events: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Accounts ranked by their standing as reviewers; all standings sum to 1.

    An author passes 85% of their standing on to the reviewers of their pull
    requests, by the number reviewed; the rest, and the standing of accounts
    nobody reviewed, is shared by all. That common share only scales the
    result, so the steps leave it out and the end divides by the sum. Steps
    repeat until no standing changed by more than ``tolerance`` of itself in the last four.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    prs = raw.groupBy("id").agg(F.collect_set("user.id").alias("authors")).where(F.size("authors") > 0)
    reviews = events.where("submitted_at IS NOT NULL AND user.id IS NOT NULL").select(
        F.col("pr_id").alias("id"), F.col("user.id").alias("reviewer")).distinct()
    links = reviews.join(prs, "id").where(~F.array_contains("authors", F.col("reviewer"))) \
        .select("id", "reviewer", F.explode("authors").alias("author")).checkpoint()
    counts = links.groupBy("author", "reviewer").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("author").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "author").select(
        "author", F.col("reviewer").alias("account_id"), (DAMPING * F.col("n") / F.col("total")).alias("share")).checkpoint()
    reviewed = links.groupBy(F.col("reviewer").alias("account_id")).agg(F.count_distinct("id").alias("reviewed_prs"))
    accounts = totals.select(F.col("author").alias("account_id"), F.lit(True).alias("passes"), F.lit(0).alias("reviewed_prs")) \
        .union(reviewed.select("account_id", F.lit(False), "reviewed_prs")) \
        .groupBy("account_id").agg(F.bool_or("passes").alias("passes"), F.max("reviewed_prs").alias("reviewed_prs")).checkpoint()

    start = accounts.select("account_id", "passes", F.lit(1.0).alias("standing"))
    standings, change = start, None
    while change is None or change > tolerance:
        after = standings
        for _ in range(STEPS):
            passed = shares.join(after.select(F.col("account_id").alias("author"), "standing"), "author").select(
                "account_id", F.lit(False).alias("passes"), (F.col("share") * F.col("standing")).alias("standing"))
            after = start.union(passed).groupBy("account_id").agg(
                F.bool_or("passes").alias("passes"), F.sum("standing").alias("standing"))
        after = after.checkpoint()
        moved = F.abs(after.standing - F.col("before")) / after.standing
        n, total, passing, change = after.join(
            standings.select("account_id", F.col("standing").alias("before")), "account_id").agg(
            F.count(F.lit(1)), F.sum("standing"), F.sum(F.when(F.col("passes"), F.col("standing"))), F.max(moved)).first()
        if not n:
            break
        # the solution's sum is n plus what is passed on: scaling to that takes away most of the error
        standings = after.withColumn("standing", F.col("standing") * (n / (total - DAMPING * passing)))
    total = standings.agg(F.sum("standing")).first()[0]
    return accounts.join(standings, "account_id").select(
        "account_id", "reviewed_prs", (F.col("standing") / F.lit(total)).alias("influence"))


def review_sessions(events: DataFrame, gap_hours: float = 2.0) -> DataFrame:
    """Reviews and comments of each account, grouped into sittings.

    An event belongs to the sitting of the account's previous event if it follows
    within the gap. Copies of an event count once. An account's time is cut into
    weeks that are ordered apart, so a very busy one is shared by many tasks.
    """
    account = ["account_id", "at"]
    seen = events.where("submitted_at IS NOT NULL AND user.id IS NOT NULL").dropDuplicates(["event_id"]).select(
        F.col("user.id").alias("account_id"), F.unix_micros("submitted_at").alias("at"), "pr_id") \
        .groupBy(*account, "pr_id").agg(F.count(F.lit(1)).alias("n"))
    instants = seen.select(*account).distinct().withColumn("span", span_of(F.col("at")))
    by_span = Window.partitionBy("account_id").orderBy("span")
    carried = instants.groupBy("account_id", "span").agg(F.max("at").alias("last")).select(
        "account_id", "span", F.lag("last").over(by_span).alias("carried"))
    previous = F.coalesce(F.lag("at").over(Window.partitionBy("account_id", "span").orderBy("at")), F.col("carried"))
    follows = F.col("at") - F.col("previous") <= int(gap_hours * MICROS_PER_HOUR)
    starts = instants.join(carried, ["account_id", "span"]).withColumn("previous", previous).select(
        *account, F.when(follows, 0).otherwise(1).alias("starts"))
    numbered = with_running_sums(starts, "account_id", "at", {"session": "starts"}).select(*account, "session")
    per_pr = seen.join(numbered, account).groupBy("account_id", "session", "pr_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n"))
    return per_pr.groupBy("account_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("pull_requests")).drop("session")


# Reference SQL (DuckDB) over the tables raw_prs, repositories and review_events.
UNAPPROVED_MERGES_SQL = REGISTERED_CTE_SQL + """
, latest AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY repository_name, id
                                                  ORDER BY updated_at DESC, snapshot_at DESC) = 1)
, merged AS (SELECT repository_name, id, max(merged_at) AS merged_at FROM latest GROUP BY repository_name, id
             HAVING max(merged_at) IS NOT NULL)
, authors AS (SELECT DISTINCT repository_name, id, "user".id AS author FROM r WHERE "user".id IS NOT NULL)
, standing AS (
    SELECT m.repository_name, m.id, e.verdict
    FROM merged m JOIN review_events e ON e.pr_id = m.id AND e.submitted_at <= m.merged_at
    WHERE e.event_type = 'review' AND e.verdict IN ('APPROVED', 'CHANGES_REQUESTED') AND e."user".id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.repository_name = m.repository_name AND a.id = m.id
                      AND a.author = e."user".id)
    QUALIFY row_number() OVER (PARTITION BY m.repository_name, m.id, e."user".id
                               ORDER BY e.submitted_at DESC, e.event_id DESC) = 1)
SELECT repository_name, id AS pr_id, merged_at, count(*) FILTER (WHERE verdict = 'APPROVED') AS approvals,
       count(*) FILTER (WHERE verdict = 'CHANGES_REQUESTED') AS change_requests
FROM merged LEFT JOIN standing USING (repository_name, id) GROUP BY repository_name, id, merged_at
HAVING approvals = 0 OR change_requests > 0
"""

CONTRIBUTOR_RETENTION_SQL = REGISTERED_CTE_SQL + """
, active AS (SELECT DISTINCT repository_name, "user".id AS account_id,
                    date_trunc('month', timezone('UTC', created_at)) AS m FROM r WHERE "user".id IS NOT NULL)
, cohorts AS (SELECT repository_name, account_id, min(m) AS joined FROM active GROUP BY repository_name, account_id)
, sizes AS (SELECT repository_name, joined, count(*) AS contributors FROM cohorts GROUP BY repository_name, joined)
SELECT repository_name, strftime(joined, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', joined, m) AS INTEGER) AS months_later, contributors, count(*) AS active,
       count(*)::DOUBLE / contributors * 100 AS retention_pct
FROM active JOIN cohorts USING (repository_name, account_id) JOIN sizes USING (repository_name, joined)
GROUP BY repository_name, joined, m, contributors
"""

REVIEW_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, "user".id AS account_id, pr_id, submitted_at FROM review_events
           WHERE "user".id IS NOT NULL AND submitted_at IS NOT NULL)
, marked AS (SELECT *, coalesce(epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) <= 7200000000, FALSE) AS follows
             FROM e WINDOW w AS (PARTITION BY account_id ORDER BY submitted_at, event_id))
, numbered AS (SELECT *, count(*) FILTER (WHERE NOT follows) OVER (
                   PARTITION BY account_id ORDER BY submitted_at, event_id ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT account_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS events,
       count(DISTINCT pr_id) AS pull_requests
FROM numbered GROUP BY account_id, session
"""
