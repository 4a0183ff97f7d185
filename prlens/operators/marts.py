"""Star schema: repository and author dimensions and the pull-request fact.

Joins with the registry are on the exact repository name. The registry is a
dimension table; Spark broadcasts it when its size (from the file sizes at
plan time, or the shuffle statistics under adaptive execution) is below the
broadcast threshold, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.exprs import day_name, dow_index
from prlens.schemas import DIM_AUTHOR_COLUMNS, DIM_REPOSITORY_COLUMNS, FACT_COLUMNS
from prlens.sources.tables import registry_by_name


def dim_repositories(staging: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct staging repository name, with its earliest PR.

    ``repository_id`` and ``full_name`` (``owner/name``) come from the
    registry row of exactly that name and are NULL for an unregistered name; a
    name that differs from a registered one only by case is unregistered.
    """
    seen = staging.groupBy("repository_name").agg(F.min("created_at").alias("tracked_since"))
    reg = registry_by_name(registry)
    return (
        seen.join(reg, "repository_name", "left")
        .select(
            F.col("repository_id").cast("int").alias("repository_id"),
            "repository_name",
            F.when(F.col("repository_id").isNotNull(),
                   F.concat(F.col("owner"), F.lit("/"), F.col("repository_name"))).alias("full_name"),
            "tracked_since",
        )
        .select(*DIM_REPOSITORY_COLUMNS)
    )


def dim_authors(staging: DataFrame) -> DataFrame:
    """One row per (account id, login) pair with a known id.

    An id seen under two logins gets two rows, and a NULL login is a pair of
    its own. ``first_seen_at`` is the pair's earliest PR in any repository.
    """
    return (
        staging.where(F.col("author_user_id").isNotNull())
        .groupBy(F.col("author_user_id").alias("author_id"), "author_username")
        .agg(F.min("created_at").alias("first_seen_at"))
        .select(*DIM_AUTHOR_COLUMNS)
    )


def fact_pull_requests(staging: DataFrame, registry: DataFrame) -> DataFrame:
    """Every staging row with its registry repository id and author id.

    Rows of unregistered names keep a NULL ``repository_id``; authorless rows
    keep a NULL ``author_id``. The row count equals staging's.
    """
    reg = registry_by_name(registry).select("repository_name", "repository_id")
    return (
        staging.join(reg, "repository_name", "left")
        .withColumn("repository_id", F.col("repository_id").cast("int"))
        .withColumnRenamed("author_user_id", "author_id")
        .select(*FACT_COLUMNS)
    )


def registered_facts(fact: DataFrame) -> DataFrame:
    """Fact rows of registered repositories.

    The fact's ``repository_id`` comes from the registry row with exactly the
    fact's name, so a non-NULL id means the name *is* the registered name and
    the inner join with the repository dimension reduces to this filter.
    """
    return fact.where(F.col("repository_id").isNotNull())


def star_view(fact: DataFrame, authors: DataFrame) -> DataFrame:
    """Fact rows joined to every author row with the same id, plus weekdays.

    Rows of unregistered repositories or without an author id drop out; an id
    with two logins yields two rows per fact row, exactly as the serving view
    of the marts does. The author join is an equi-join on ``author_id``;
    adaptive execution splits a hot author's partition when it is skewed.
    """
    f = registered_facts(fact).where(F.col("author_id").isNotNull())
    a = authors.select("author_id", "author_username")
    return f.join(a, "author_id", "inner").select(
        "pr_id",
        "pr_number",
        "repository_name",
        "author_username",
        "pr_state",
        "created_at",
        "merged_at",
        "is_merged",
        "cycle_time_hours",
        day_name("created_at").alias("day_created"),
        dow_index("created_at").alias("dow_index"),
    )


def mart_row_counts(repositories: DataFrame, authors: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count of each mart: (``table_name``, ``row_count``)."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    return (
        count(repositories, "dim_repositories")
        .unionByName(count(authors, "dim_authors"))
        .unionByName(count(fact, "fact_pull_requests"))
    )


# Reference SQL (DuckDB) for the star schema over the tables ``raw_prs`` and
# ``repositories``: registry by name, staging, fact, author dimension and the
# serving view ``v``, as common table expressions that queries extend.
STAR_SCHEMA_CTES_SQL = """
WITH reg AS (
    SELECT repository_name, min(repository_id) AS repository_id, arg_min(owner, repository_id) AS owner
    FROM repositories WHERE repository_name IS NOT NULL GROUP BY repository_name
), stg AS (
    SELECT id AS pr_id, number AS pr_number, repository_name, state AS pr_state, title AS pr_title,
           "user".login AS author_username, "user".id AS author_user_id,
           created_at, updated_at, closed_at, merged_at,
           merged_at IS NOT NULL AS is_merged,
           round(date_diff('second', created_at, merged_at) / 3600.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE
               AS cycle_time_hours
    FROM raw_prs
), fact AS (
    SELECT s.pr_id, s.pr_number, CAST(r.repository_id AS INTEGER) AS repository_id, s.repository_name,
           s.author_user_id AS author_id, s.pr_state, s.pr_title, s.created_at, s.updated_at, s.closed_at,
           s.merged_at, s.is_merged, s.cycle_time_hours
    FROM stg s LEFT JOIN reg r ON s.repository_name = r.repository_name
), dim_authors AS (
    SELECT author_user_id AS author_id, author_username, min(created_at) AS first_seen_at
    FROM stg WHERE author_user_id IS NOT NULL GROUP BY author_user_id, author_username
), v AS (
    SELECT f.pr_id, f.pr_number, f.repository_name, a.author_username, f.pr_state, f.created_at,
           f.merged_at, f.is_merged, f.cycle_time_hours,
           dayname(timezone('UTC', f.created_at)) AS day_created,
           CAST(dayofweek(timezone('UTC', f.created_at)) AS BIGINT) AS dow_index
    FROM fact f JOIN dim_authors a ON f.author_id = a.author_id
    WHERE f.repository_id IS NOT NULL
)
"""

STAGING_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM stg"

FACT_PULL_REQUESTS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM fact"

DIM_AUTHORS_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM dim_authors"

STAR_VIEW_SQL = STAR_SCHEMA_CTES_SQL + "SELECT * FROM v"

DIM_REPOSITORIES_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT CAST(r.repository_id AS INTEGER) AS repository_id, s.repository_name,
       CASE WHEN r.repository_id IS NOT NULL THEN r.owner || '/' || s.repository_name END AS full_name,
       min(s.created_at) AS tracked_since
FROM stg s LEFT JOIN reg r ON s.repository_name = r.repository_name
GROUP BY r.repository_id, s.repository_name, r.owner
"""

BUILD_STAR_SCHEMA_SQL = STAR_SCHEMA_CTES_SQL + """
SELECT 'dim_repositories' AS table_name, count(DISTINCT repository_name) AS row_count FROM stg
UNION ALL SELECT 'dim_authors', count(*) FROM dim_authors
UNION ALL SELECT 'fact_pull_requests', count(*) FROM fact
"""
