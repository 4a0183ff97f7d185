"""The raw zone as JSON files: one folder per repository, read with a fixed
schema.

Files hold PR objects either as one indented JSON array per file
(``multiline=True``) or as one object per line. The repository name comes
from the folder (``repository_name=<name>``), not from the payload, and all
repositories are read in one multi-path scan, so files with reordered, extra
or missing fields line up by name. Unparseable values fail the read rather
than turning a merged PR into an unmerged one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prlens.schemas import USER
from prlens.sources.api_pages import INSTANT_FIELDS, validate_objects

RAW_JSON_OBJECT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", USER),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("merged_at", T.TimestampType()),
    T.StructField("repository_name", T.StringType()),
])


def read_raw_json(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """Read ``<root>/repository_name=<name>/*.json`` as raw PR rows."""
    return (spark.read.schema(RAW_JSON_OBJECT)
            .option("multiLine", multiline)
            .option("mode", "FAILFAST")
            .json(root)
            .select("id", "number", "repository_name", "state", "title", "user",
                    "created_at", "updated_at", "closed_at", "merged_at"))


def write_raw_json(landed: DataFrame, root: str) -> None:
    """Write landed object texts as JSON Lines, one folder per repository,
    replacing only the repositories present. Spark rebalances the rows by
    repository: small ones share a task, a large one is written by several."""
    (landed.select("record", "repository_name").hint("rebalance", "repository_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("repository_name").text(root))


LANDED_DETAILS = T.StructType([
    T.StructField("draft", T.BooleanType()),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("author_association", T.StringType()),
    T.StructField("body", T.StringType()),
])


def read_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects written by :func:`write_raw_json`, all repositories in one scan, each one validated.

    An object that fails validation has its ``field`` and ``reason`` set and
    never stops the read.
    """
    texts = spark.read.schema("record string, repository_name string").option("lineSep", "\n").text(root)
    return validate_objects(texts)


def typed_landings(validated: DataFrame) -> DataFrame:
    """The valid objects as typed rows, fields matched by name; absent fields are NULL."""
    rows = validated.where("field IS NULL").withColumn("d", F.from_json("record", LANDED_DETAILS))
    return rows.select(
        "repository_name", "o.id", "o.number", "o.state", "o.title", "o.user",
        *[F.try_to_timestamp(F.col(f"o.{name}")).alias(name) for name in INSTANT_FIELDS],
        "d.draft", F.col("d.labels.name").alias("labels"), "d.author_association", "d.body")


def rejected_landings(validated: DataFrame) -> DataFrame:
    """The objects set aside, as landed, with the failing field and the reason."""
    return validated.where("field IS NOT NULL").select(
        "repository_name", F.col("o.id").alias("pr_id"), "field", "reason", "record")


def tag_repository(raw: DataFrame, name: str) -> DataFrame:
    """Label rows by the repository their file was landed for."""
    return raw.withColumn("repository_name", F.lit(name))


def union_landings(*frames: DataFrame) -> DataFrame:
    """Union raw frames by column name, filling missing columns with NULL and
    keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
