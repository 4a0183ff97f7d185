"""Data-quality audits of the raw zone and the registry.

Each audit returns the rows (or counts) that silently change the marts and
reports: repeated landings, superseded versions, unregistered or mis-cased
repository names, renamed authors and contradictory lifecycle instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prlens.functions.exprs import cycle_time_hours
from prlens.sources.tables import registry_by_name

# Keeps microseconds, so instants that differ below a millisecond stay apart.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's canonical JSON text over all columns.

    Two rows get the same digest exactly when every column is equal, NULLs
    equal to NULLs and nested values compared whole; shuffling the 32-byte
    digest instead of the row keeps wide text columns out of the exchange.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS), 256)


def validate_registry(registry: DataFrame) -> DataFrame:
    """One row per (registry row, problem): ``null_field``, ``duplicate_id``,
    ``duplicate_name`` or ``case_collision``. Empty for a valid registry."""
    name = F.col("repository_name")
    lower = F.lower(name)
    n_id = F.count(F.lit(1)).over(Window.partitionBy("repository_id"))
    n_name = F.count(F.lit(1)).over(Window.partitionBy("repository_name"))
    n_lower = F.count(F.lit(1)).over(Window.partitionBy(lower))
    checked = registry.select("repository_id", "repository_name", "owner",
                              n_id.alias("n_id"), n_name.alias("n_name"), n_lower.alias("n_lower"))
    problems = F.array(
        F.when(F.col("repository_id").isNull() | F.col("owner").isNull() | name.isNull(),
               F.lit("null_field")),
        F.when(F.col("repository_id").isNotNull() & (F.col("n_id") > 1), F.lit("duplicate_id")),
        F.when(name.isNotNull() & (F.col("n_name") > 1), F.lit("duplicate_name")),
        F.when(name.isNotNull() & (F.col("n_lower") > F.col("n_name")), F.lit("case_collision")),
    )
    return (checked.select("repository_id", "repository_name", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .select(F.col("repository_id").cast("int"), "repository_name", "problem"))


def renamed_authors(raw: DataFrame) -> DataFrame:
    """Author ids seen under two or more distinct logins, with those logins."""
    pairs = raw.where(F.col("user.id").isNotNull() & F.col("user.login").isNotNull()).select(
        F.col("user.id").alias("author_id"), F.col("user.login").alias("login")).distinct()
    return (pairs.groupBy("author_id")
            .agg(F.count(F.lit(1)).alias("n_logins"), F.array_sort(F.collect_list("login")).alias("logins"))
            .where(F.col("n_logins") >= 2))


def duplicate_pr_records(raw: DataFrame) -> DataFrame:
    """Ids landed more than once: rows, distinct rows and distinct versions."""
    per_row = raw.select("id", "updated_at", row_digest(raw).alias("h")).groupBy("id", "h").agg(
        F.count(F.lit(1)).alias("c"), F.min("updated_at").alias("updated_at"))
    return (per_row.groupBy("id")
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.countDistinct("updated_at").alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select("id", F.col("n_rows").cast("long"), "n_distinct_rows", "n_versions"))


def unregistered_repositories(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw repository names without an exact registry entry, with the registry
    name equal to it ignoring case, if any."""
    reg = registry_by_name(registry)
    counts = raw.groupBy("repository_name").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = counts.join(reg.select("repository_name"), "repository_name", "left_anti")
    by_lower = reg.groupBy(F.lower("repository_name").alias("lk")).agg(
        F.min("repository_name").alias("registered_as"))
    return (missing.withColumn("lk", F.lower("repository_name"))
            .join(by_lower, "lk", "left")
            .select("repository_name", "n_rows", "registered_as"))


def negative_cycle_times(raw: DataFrame) -> DataFrame:
    """Raw rows merged before they were created, with their (negative) cycle time."""
    return raw.where(F.col("merged_at") < F.col("created_at")).select(
        "id", "repository_name", "snapshot_at", "created_at", "merged_at",
        cycle_time_hours("created_at", "merged_at").alias("cycle_time_hours"))


def state_inconsistencies(raw: DataFrame) -> DataFrame:
    """One row per (raw row, issue) where state and lifecycle instants disagree."""
    state, merged, closed = F.col("state"), F.col("merged_at"), F.col("closed_at")
    is_open = state == F.lit("open")
    issues = F.array(
        F.when(state.isNull() | ~state.isin("open", "closed"), F.lit("unknown_state")),
        F.when(is_open & merged.isNotNull(), F.lit("open_but_merged")),
        F.when(is_open & closed.isNotNull(), F.lit("open_but_closed")),
        F.when((state == F.lit("closed")) & closed.isNull(), F.lit("closed_without_closed_at")),
        F.when(merged.isNotNull() & closed.isNull(), F.lit("merged_without_closed_at")),
        F.when(merged < F.col("created_at"), F.lit("merged_before_created")),
    )
    return (raw.select("id", "snapshot_at", "repository_name", "state", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))


QUALITY_CHECKS = (
    "repeated_row",
    "superseded_version",
    "unregistered_repository",
    "missing_author",
    "author_without_login",
    "merged_before_created",
    "open_but_merged",
    "merged_without_closed_at",
)


def staging_quality_report(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Failing-row count of each of eight raw-zone checks (0 when none fail)."""
    reg = registry_by_name(registry).select("repository_name", F.lit(True).alias("registered"))
    flags = raw.join(reg, "repository_name", "left").agg(
        F.count_if(F.col("registered").isNull()).alias("unregistered_repository"),
        F.count_if(F.col("user").isNull()).alias("missing_author"),
        F.count_if(F.col("user").isNotNull() & F.col("user.login").isNull()).alias("author_without_login"),
        F.count_if(F.col("merged_at") < F.col("created_at")).alias("merged_before_created"),
        F.count_if((F.col("state") == F.lit("open")) & F.col("merged_at").isNotNull()).alias("open_but_merged"),
        F.count_if(F.col("merged_at").isNotNull() & F.col("closed_at").isNull()).alias("merged_without_closed_at"),
    )
    names = list(QUALITY_CHECKS[2:])
    rows = flags.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failing_rows")) for n in names
    ])).alias("r")).select("r.*")

    def surplus(key: Column, check: str) -> DataFrame:
        # rows minus distinct keys = sum over keys of (copies - 1)
        return (raw.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("c"))
                .agg(F.sum(F.col("c") - 1).alias("failing_rows"))
                .select(F.lit(check).alias("check_name"),
                        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows")))

    return (surplus(row_digest(raw), "repeated_row")
            .unionByName(surplus(F.col("id"), "superseded_version"))
            .unionByName(rows))


# Reference SQL (DuckDB) of the audits over ``raw_prs`` and ``repositories``.
NEGATIVE_CYCLE_TIMES_SQL = """
SELECT id, repository_name, snapshot_at, created_at, merged_at,
       round(date_diff('second', created_at, merged_at) / 3600.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE
           AS cycle_time_hours
FROM raw_prs WHERE merged_at < created_at
"""

STATE_INCONSISTENCIES_SQL = """
SELECT id, snapshot_at, repository_name, state, issue FROM (
    SELECT id, snapshot_at, repository_name, state, unnest([
        CASE WHEN state IS NULL OR state NOT IN ('open', 'closed') THEN 'unknown_state' END,
        CASE WHEN state = 'open' AND merged_at IS NOT NULL THEN 'open_but_merged' END,
        CASE WHEN state = 'open' AND closed_at IS NOT NULL THEN 'open_but_closed' END,
        CASE WHEN state = 'closed' AND closed_at IS NULL THEN 'closed_without_closed_at' END,
        CASE WHEN merged_at IS NOT NULL AND closed_at IS NULL THEN 'merged_without_closed_at' END,
        CASE WHEN merged_at < created_at THEN 'merged_before_created' END]) AS issue
    FROM raw_prs)
WHERE issue IS NOT NULL
"""

UNREGISTERED_REPOSITORIES_SQL = """
WITH names AS (SELECT repository_name, count(*) AS n_rows FROM raw_prs GROUP BY repository_name)
SELECT n.repository_name, n.n_rows,
       (SELECT min(r.repository_name) FROM repositories r
        WHERE lower(r.repository_name) = lower(n.repository_name)) AS registered_as
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM repositories r WHERE r.repository_name = n.repository_name)
"""

RENAMED_AUTHORS_SQL = """
WITH pairs AS (SELECT DISTINCT "user".id AS author_id, "user".login AS login FROM raw_prs
               WHERE "user".id IS NOT NULL AND "user".login IS NOT NULL)
SELECT author_id, count(*) AS n_logins, list_sort(list(login)) AS logins
FROM pairs GROUP BY author_id HAVING count(*) >= 2
"""

VALIDATE_REGISTRY_SQL = """
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY repository_id) AS n_id,
           count(*) OVER (PARTITION BY repository_name) AS n_name,
           count(*) OVER (PARTITION BY lower(repository_name)) AS n_lower
    FROM repositories)
SELECT repository_id, repository_name, problem FROM (
    SELECT repository_id, repository_name, unnest([
        CASE WHEN repository_id IS NULL OR owner IS NULL OR repository_name IS NULL THEN 'null_field' END,
        CASE WHEN repository_id IS NOT NULL AND n_id > 1 THEN 'duplicate_id' END,
        CASE WHEN repository_name IS NOT NULL AND n_name > 1 THEN 'duplicate_name' END,
        CASE WHEN repository_name IS NOT NULL AND n_lower > n_name THEN 'case_collision' END]) AS problem
    FROM r)
WHERE problem IS NOT NULL
"""

DUPLICATE_PR_RECORDS_SQL = """
WITH counts AS (SELECT id, count(*) AS n_rows FROM raw_prs GROUP BY id HAVING count(*) > 1),
distinct_rows AS (SELECT id, count(*) AS n_distinct_rows, count(DISTINCT updated_at) AS n_versions
                  FROM (SELECT DISTINCT * FROM raw_prs) GROUP BY id)
SELECT c.id, c.n_rows, d.n_distinct_rows, d.n_versions FROM counts c JOIN distinct_rows d ON c.id = d.id
"""

STAGING_QUALITY_REPORT_SQL = """
SELECT 'repeated_row' AS check_name,
       (SELECT count(*) FROM raw_prs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_prs)) AS failing_rows
UNION ALL SELECT 'superseded_version', count(*) - count(DISTINCT id) FROM raw_prs
UNION ALL SELECT 'unregistered_repository', count(*) FROM raw_prs r
    WHERE NOT EXISTS (SELECT 1 FROM repositories g WHERE g.repository_name = r.repository_name)
UNION ALL SELECT 'missing_author', count(*) FROM raw_prs WHERE "user" IS NULL
UNION ALL SELECT 'author_without_login', count(*) FROM raw_prs WHERE "user" IS NOT NULL AND "user".login IS NULL
UNION ALL SELECT 'merged_before_created', count(*) FROM raw_prs WHERE merged_at < created_at
UNION ALL SELECT 'open_but_merged', count(*) FROM raw_prs WHERE state = 'open' AND merged_at IS NOT NULL
UNION ALL SELECT 'merged_without_closed_at', count(*) FROM raw_prs
    WHERE merged_at IS NOT NULL AND closed_at IS NULL
"""
