"""Streaming jobs over reviews and comments.

Both jobs append to a Parquet sink whose commit log makes it exactly-once, and a
result is read from the sink at any moment. Nothing expires: a review may
arrive long before or after its pull request, and corrects the result then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prlens.operators.lifecycle import MICROS_PER_HOUR, PULL_REQUEST, REGISTERED_CTE_SQL, registered_rows
from prlens.operators.reviewers import review_sessions


def _append(rows: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(sink)


def review_matches_stream(landings: DataFrame, registry: DataFrame, events: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, parts: int = 4) -> StreamingQuery:
    """Pair what is known of each registered pull request with each of its reviews, whichever arrives first.

    Repeated rows and events are dropped before they reach the join. The reviews of
    a pull request are dealt into ``parts``, each with a copy of its few openings and authors, so
    that a much discussed one is not held by a single task.
    """
    opening = [*PULL_REQUEST, "created_at", "author"]
    openings = registered_rows(landings, registry).select(*PULL_REQUEST, "created_at", F.col("user.id").alias("author")) \
        .dropDuplicates(opening).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    reviews = events.where("user.id IS NOT NULL AND submitted_at IS NOT NULL").select(
        F.col("pr_id").alias("id"), F.col("user.id").alias("reviewer"), "submitted_at") \
        .dropDuplicates(["id", "reviewer", "submitted_at"]) \
        .withColumn("part", F.pmod(F.xxhash64("reviewer", "submitted_at"), F.lit(parts)).cast("int"))
    return _append(openings.join(reviews, ["id", "part"]).select(*opening, "reviewer", "submitted_at"),
                   sink, checkpoint, available_now)


def first_reviews(matches: DataFrame) -> DataFrame:
    """Each pull request's first review by someone else at or after its opening, as far as matches have arrived.

    Every review is matched with all openings and authors known of its pull
    request, so the earliest opening counts and a review by any author does not.
    """
    reviews = matches.groupBy(*PULL_REQUEST, "reviewer", "submitted_at").agg(
        F.min("created_at").alias("opened_at"),
        F.bool_or(F.coalesce(F.col("author") == F.col("reviewer"), F.lit(False))).alias("own"))
    first = reviews.where("NOT own AND submitted_at >= opened_at").groupBy(*PULL_REQUEST).agg(
        F.min("opened_at").alias("opened_at"), F.min("submitted_at").alias("first_review_at"))
    waited = F.unix_micros("first_review_at") - F.unix_micros("opened_at")
    return first.select("repository_name", F.col("id").alias("pr_id"), "opened_at", "first_review_at",
                        (waited / MICROS_PER_HOUR).alias("latency_hrs"))


def run_first_reviews_stream(spark: SparkSession, landings: DataFrame, registry: DataFrame, events: DataFrame,
                             out_dir: str) -> DataFrame:
    sink = os.path.join(out_dir, "matches")
    query = review_matches_stream(landings, registry, events, sink, os.path.join(out_dir, "_checkpoint"))
    query.awaitTermination()
    return first_reviews(spark.read.parquet(sink))


def reviews_stream(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each review or comment once, however often it arrives."""
    return _append(events.where("user.id IS NOT NULL AND submitted_at IS NOT NULL").dropDuplicates(["event_id"])
                   .select("event_id", "pr_id", "user", "submitted_at"), sink, checkpoint, available_now)


def run_review_sessions_stream(spark: SparkSession, events: DataFrame, out_dir: str, gap_hours: float = 2.0) -> DataFrame:
    sink = os.path.join(out_dir, "reviews")
    reviews_stream(events, sink, os.path.join(out_dir, "_checkpoint")).awaitTermination()
    return review_sessions(spark.read.parquet(sink), gap_hours)


# Reference SQL (DuckDB) of the first reviews once both tables have been read.
FIRST_REVIEWS_SQL = REGISTERED_CTE_SQL + """
, prs AS (SELECT repository_name, id, min(created_at) AS opened_at FROM r GROUP BY repository_name, id)
SELECT p.repository_name, p.id AS pr_id, p.opened_at, min(e.submitted_at) AS first_review_at,
       (epoch_us(min(e.submitted_at)) - epoch_us(p.opened_at)) / 3600000000.0::DOUBLE AS latency_hrs
FROM prs p JOIN review_events e ON e.pr_id = p.id AND e.submitted_at >= p.opened_at AND e."user".id IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.repository_name = p.repository_name AND r.id = p.id
                  AND r."user".id = e."user".id)
GROUP BY p.repository_name, p.id, p.opened_at
"""
