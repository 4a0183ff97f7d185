"""Author identity resolution: account ids linked through shared logins.

Ids are the vertices of a graph; two ids are linked when some rows give them
the same login. Identities are the connected components, labelled by their
smallest id (see :mod:`prlens.operators.components`). Each login contributes a
star of edges to its smallest id, never all pairs of the ids that share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.operators.components import connected_components


def login_edges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (distinct non-NULL ids) and star edges per login."""
    ids = raw.where(F.col("user.id").isNotNull()).select(F.col("user.id").alias("v")).distinct()
    pairs = (raw.where(F.col("user.id").isNotNull() & F.col("user.login").isNotNull())
             .select(F.col("user.id").alias("v"), F.col("user.login").alias("login")).distinct())
    root = pairs.groupBy("login").agg(F.min("v").alias("root"))
    edges = pairs.join(root, "login").where(F.col("v") != F.col("root")).select(
        F.col("v").alias("src"), F.col("root").alias("dst")).distinct()
    return ids, edges


def author_identities(raw: DataFrame) -> DataFrame:
    """One row per author id: its identity (smallest id of its component), the
    number of ids in the component and the distinct logins they used."""
    vertices, edges = login_edges(raw)
    linked = connected_components(edges).select(F.col("node").alias("v"), "component")
    labels = vertices.join(linked, "v", "left").select("v", F.coalesce("component", "v").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_ids"))
    logins = (raw.where(F.col("user.id").isNotNull() & F.col("user.login").isNotNull())
              .select(F.col("user.id").alias("v"), F.col("user.login").alias("login")).distinct()
              .join(labels, "v").select("label", "login").distinct()
              .groupBy("label").agg(F.count(F.lit(1)).alias("component_logins")))
    return (labels.join(sizes, "label").join(logins, "label", "left")
            .select(F.col("v").alias("author_id"), F.col("label").alias("identity_id"),
                    "component_ids",
                    F.coalesce("component_logins", F.lit(0)).cast("long").alias("component_logins")))


# Reference SQL (DuckDB) of the identities over ``raw_prs``: reachability
# through shared logins by a recursive query (fine for checking small
# tables, quadratic in component size).
AUTHOR_IDENTITIES_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT "user".id AS v FROM raw_prs WHERE "user".id IS NOT NULL)
, pairs AS (SELECT DISTINCT "user".id AS v, "user".login AS login FROM raw_prs
            WHERE "user".id IS NOT NULL AND "user".login IS NOT NULL)
, edges AS (SELECT DISTINCT a.v AS src, b.v AS dst FROM pairs a JOIN pairs b ON a.login = b.login)
, reach(v, r) AS (
    SELECT v, v FROM ids
    UNION
    SELECT reach.v, edges.dst FROM reach JOIN edges ON reach.r = edges.src)
, labels AS (SELECT v, min(r) AS identity_id FROM reach GROUP BY v)
, sizes AS (SELECT identity_id, count(*) AS component_ids FROM labels GROUP BY identity_id)
, logins AS (SELECT l.identity_id, count(DISTINCT p.login) AS component_logins
             FROM labels l JOIN pairs p ON l.v = p.v GROUP BY l.identity_id)
SELECT l.v AS author_id, l.identity_id, s.component_ids, coalesce(g.component_logins, 0) AS component_logins
FROM labels l JOIN sizes s ON l.identity_id = s.identity_id LEFT JOIN logins g ON l.identity_id = g.identity_id
"""
