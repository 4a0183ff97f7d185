"""Incremental refresh of the star schema from newly landed raw rows.

The marts live under one folder with a refresh log:

* ``fact_pull_requests/refresh=<n>/``: fact rows appended by refresh ``n``;
* ``dim_repositories/refresh=<n>/`` and ``dim_authors/refresh=<n>/``: each
  dimension after refresh ``n``, merged from the previous one and the new
  rows' aggregates (earliest instants lowered, new names and pairs added);
* ``_refresh_log/``: (``refresh``, ``watermark``) of committed refreshes.

A refresh reads only landings with ``snapshot_at`` after the last watermark
(a filter pushed down to the Parquet scan), writes its outputs under its own
number and commits by appending to the log. Readers only see committed
refreshes, so a refresh stopped before its commit is simply redone, and a
refresh with no new landings changes nothing. Because the dimensions fold
with ``min`` and the fact with union, the marts equal a full rebuild wherever
the landings are split.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.operators import marts
from prlens.operators.staging import stage_pull_requests
from prlens.workspace import read_parquet_or_none

DIMENSIONS = ("dim_repositories", "dim_authors")


class StarMarts:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log_path = os.path.join(path, "_refresh_log")

    def last_refresh(self) -> tuple[int, dt.datetime | None]:
        log = read_parquet_or_none(self.spark, self.log_path)
        if log is None:
            return 0, None
        row = log.agg(F.max_by(F.struct("refresh", "watermark"), "refresh").alias("r")).first()["r"]
        return (0, None) if row is None else (int(row["refresh"]), row["watermark"])

    def fact(self, refresh: int | None = None) -> DataFrame | None:
        n = self.last_refresh()[0] if refresh is None else refresh
        if n == 0:
            return None
        df = self.spark.read.parquet(os.path.join(self.path, "fact_pull_requests"))
        return df.where(F.col("refresh") <= n).drop("refresh")

    def dimension(self, name: str, refresh: int | None = None) -> DataFrame | None:
        n = self.last_refresh()[0] if refresh is None else refresh
        if n == 0:
            return None
        return self.spark.read.parquet(os.path.join(self.path, name, f"refresh={n}"))

    def row_counts(self) -> DataFrame:
        return marts.mart_row_counts(self.dimension("dim_repositories"), self.dimension("dim_authors"),
                                     self.fact())


def _merge_repositories(old: DataFrame | None, staging: DataFrame, registry: DataFrame) -> DataFrame:
    new = marts.dim_repositories(staging, registry)
    if old is None:
        return new
    seen = old.select("repository_name", "tracked_since").unionByName(
        new.select("repository_name", "tracked_since"))
    return marts.dim_repositories(seen.withColumnRenamed("tracked_since", "created_at"), registry)


def _merge_authors(old: DataFrame | None, staging: DataFrame) -> DataFrame:
    new = marts.dim_authors(staging)
    if old is None:
        return new
    return (old.unionByName(new).groupBy("author_id", "author_username")
            .agg(F.min("first_seen_at").alias("first_seen_at")))


def refresh_star(spark: SparkSession, raw: DataFrame, registry: DataFrame, path: str,
                 up_to: dt.datetime | None = None) -> DataFrame:
    """Fold landings newer than the last refresh (and, if given, not after
    ``up_to``) into the marts under ``path``; return each mart's row count."""
    store = StarMarts(spark, path)
    n, watermark = store.last_refresh()
    new = raw
    if watermark is not None:
        new = new.where(F.col("snapshot_at") > F.lit(watermark))
    if up_to is not None:
        new = new.where(F.col("snapshot_at") <= F.lit(up_to))
    high = new.agg(F.max("snapshot_at")).first()[0]
    if high is None:
        if n == 0:
            raise ValueError("no landings to build the marts from")
        return store.row_counts()
    staging = stage_pull_requests(new).persist()
    nxt = n + 1
    marts.fact_pull_requests(staging, registry).write.mode("overwrite").parquet(
        os.path.join(path, "fact_pull_requests", f"refresh={nxt}"))
    _merge_repositories(store.dimension("dim_repositories"), staging, registry) \
        .write.mode("overwrite").parquet(os.path.join(path, "dim_repositories", f"refresh={nxt}"))
    _merge_authors(store.dimension("dim_authors"), staging) \
        .write.mode("overwrite").parquet(os.path.join(path, "dim_authors", f"refresh={nxt}"))
    staging.unpersist()
    spark.range(1).select(F.lit(nxt).cast("long").alias("refresh"),
                          F.lit(high).cast("timestamp").alias("watermark")) \
        .write.mode("append").parquet(store.log_path)
    return store.row_counts()
