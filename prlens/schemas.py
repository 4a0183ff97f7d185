"""Schemas of the raw zone, staging and the marts, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("id", T.LongType()),
])

# Fields of a landed pull-request object that the jobs read, plus the
# landing metadata carried by the raw zone.
RAW_PR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("repository_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", USER),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
    T.StructField("draft", T.BooleanType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("author_association", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("snapshot_at", T.TimestampType()),
])

API_PAGE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("repository_name", T.StringType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("rate_remaining", T.LongType()),
    T.StructField("rate_reset", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A review or comment on a pull request.
REVIEW_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("pr_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("user", USER),
    T.StructField("submitted_at", T.TimestampType()),
])

# A page fetched for a registry repository, with how it ended.
FETCHED_PAGE = T.StructType([
    T.StructField("repository_id", T.IntegerType()),
    T.StructField("owner", T.StringType()),
    T.StructField("repository_name", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n_records", T.IntegerType()),
    T.StructField("rate_remaining", T.LongType()),
    T.StructField("rate_reset", T.LongType()),
    T.StructField("body", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("repository_id", T.IntegerType()),
    T.StructField("owner", T.StringType()),
    T.StructField("repository_name", T.StringType()),
])

SAVED_VIEW = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("repositories", T.ArrayType(T.StringType())),
    T.StructField("cap_hours", T.DoubleType()),
    T.StructField("owner_login", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

STAGING_COLUMNS = (
    "pr_id", "pr_number", "repository_name", "pr_state", "pr_title", "author_username",
    "author_user_id", "created_at", "updated_at", "closed_at", "merged_at", "is_merged",
    "cycle_time_hours",
)

FACT_COLUMNS = (
    "pr_id", "pr_number", "repository_id", "repository_name", "author_id", "pr_state",
    "pr_title", "created_at", "updated_at", "closed_at", "merged_at", "is_merged",
    "cycle_time_hours",
)

DIM_REPOSITORY_COLUMNS = ("repository_id", "repository_name", "full_name", "tracked_since")

DIM_AUTHOR_COLUMNS = ("author_id", "author_username", "first_seen_at")

STAR_VIEW_COLUMNS = (
    "pr_id", "pr_number", "repository_name", "author_username", "pr_state", "created_at",
    "merged_at", "is_merged", "cycle_time_hours", "day_created", "dow_index",
)
