"""The landed raw zone: PR objects of the latest successful run per repository.

Per repository, the landing kept is that of the run with the latest first
request (ties: the highest run id) among runs that landed at least one
object. Landings are written partitioned by repository with dynamic
partition overwrite, so a write replaces exactly the repositories it carries
and a repository whose run landed nothing keeps its earlier landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prlens.sources.api_pages import KEPT, OBJECT_SCHEMA, PAGE_OBJECTS_CTES_SQL, body_array, requested_pages

LANDING_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("pr_id", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("repository_name", T.StringType()),
])

LANDING_COLUMNS = ("repository_name", "fetch_id", "page", "position", "pr_id", "record")


def latest_landings(pages: DataFrame) -> DataFrame:
    """Objects of each repository's winning run, repeats across pages kept.

    The winners are found without response bodies. A run keeps its pages from the
    first to the one before its stop, so the last kept page tells which bodies to
    read, and only those are parsed into objects.
    """
    runs = requested_pages(pages).where(F.col("outcome") == KEPT).groupBy("repository_name", "fetch_id").agg(
        F.min("requested_at").alias("first_at"), F.max("page").alias("last_page"))
    winners = runs.groupBy("repository_name").agg(
        F.max(F.struct("first_at", "fetch_id", "last_page")).alias("run")).select(
        "repository_name", "run.fetch_id", "run.last_page")
    kept = pages.join(winners, ["repository_name", "fetch_id"]).where("page BETWEEN 1 AND last_page")
    objects = kept.dropDuplicates(["fetch_id", "page"]).select(
        "repository_name", "fetch_id", "page", F.posexplode(body_array()).alias("position", "record"))
    return objects.withColumn("pr_id", F.from_json("record", OBJECT_SCHEMA).getField("id")).select(*LANDING_COLUMNS)


def write_landings(landed: DataFrame, path: str) -> None:
    """Replace the landings of the repositories present in ``landed``.

    Spark rebalances the rows by repository: small ones share a task and have
    one file each, a large one is written by several tasks.
    """
    (landed.select("fetch_id", "page", "position", "pr_id", "record", "repository_name")
     .hint("rebalance", "repository_name")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("repository_name")
     .parquet(path))


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """The landed raw zone, one row per landed object."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_COLUMNS)


# Reference SQL (DuckDB) of the landed objects over the table ``api_pages``;
# ``record`` is the object's JSON text.
LATEST_LANDINGS_SQL = PAGE_OBJECTS_CTES_SQL + """
, runs AS (SELECT repository_name, fetch_id, min(requested_at) AS first_at FROM objects
           GROUP BY repository_name, fetch_id)
, winners AS (SELECT repository_name, arg_max(fetch_id, (first_at, fetch_id)) AS fetch_id FROM runs
              GROUP BY repository_name)
SELECT c.repository_name, c.fetch_id, c.page, c.position,
       CASE WHEN c.id_ok THEN CAST(json_extract_string(c.obj, '$.id') AS BIGINT) END AS pr_id,
       CAST(c.obj AS VARCHAR) AS record
FROM checked c JOIN winners w ON c.repository_name = w.repository_name AND c.fetch_id = w.fetch_id
"""
