"""Current state of every pull request, merged from any number of landings.

A landing row replaces the stored version of its pull request when its
``updated_at`` is greater, or equal with a greater ``snapshot_at``. The merge
is a grouped maximum of the whole row ordered by (``updated_at``,
``snapshot_at``, remaining columns) plus a sum of version counts, which is
associative and commutative: folding landings in one at a time, in any
order, gives the same table as one run over all of them.

:class:`LatestStateTable` keeps that state in id-range buckets; a merge
rewrites only the buckets it touches and logs the inputs it applied, so
re-applying an input changes nothing and a stopped merge is redone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.operators.staging import stage_pull_requests
from prlens.schemas import STAGING_COLUMNS
from prlens.workspace import read_parquet_or_none

STATE_COLUMNS = STAGING_COLUMNS + ("snapshot_at", "versions")
STATE_SCHEMA = (
    "pr_id bigint, pr_number bigint, repository_name string, pr_state string, pr_title string, "
    "author_username string, author_user_id bigint, created_at timestamp, updated_at timestamp, "
    "closed_at timestamp, merged_at timestamp, is_merged boolean, cycle_time_hours double, "
    "snapshot_at timestamp, versions bigint"
)
_ORDER = ("updated_at", "snapshot_at")
_REST = tuple(c for c in STAGING_COLUMNS if c not in _ORDER) + ("versions",)


def _reduce(rows: DataFrame) -> DataFrame:
    """Latest row per ``pr_id`` and the summed version count."""
    best = F.max(F.struct(*[F.col(c) for c in _ORDER + _REST])).alias("best")
    return (rows.groupBy("pr_id").agg(best, F.sum("versions").alias("total"))
            .select(*[F.col(f"best.{c}").alias(c) if c != "versions" else F.col("total").alias("versions")
                      for c in STATE_COLUMNS]))


def stage_with_snapshot(raw: DataFrame) -> DataFrame:
    """Staging columns of each raw row followed by its ``snapshot_at``."""
    return stage_pull_requests(raw, carry=("snapshot_at",))


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per pull request id: its latest version and how many rows it has."""
    rows = stage_with_snapshot(raw).withColumn("versions", F.lit(1).cast("long"))
    return _reduce(rows)


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge reduced ``incoming`` state rows into ``current`` state rows."""
    return _reduce(incoming if current is None else current.unionByName(incoming))


# Width of a state bucket in pull-request ids. Ids grow over time, so recent
# pull requests, which most landings update, share few buckets.
DEFAULT_BUCKET_WIDTH = 1_000_000


class LatestStateTable:
    """Current-state table keyed by ``pr_id``, merged bucket by bucket.

    Rows live in buckets of ``bucket_width`` consecutive ids. A merge rewrites
    only the buckets its incoming rows fall in, into a fresh folder
    ``data/version=<n>/attempt=<a>/bucket=<b>/``, then appends the buckets it
    wrote to ``_buckets/`` and the inputs it folded in to ``_log/``. A
    version is committed once it is in ``_log``; the current state is each
    bucket's rows at its latest committed version. Nothing is overwritten in
    place, so a merge stopped halfway leaves the committed state intact and
    is redone by the next run, and logged inputs are never applied twice.
    Superseded bucket folders stay until an operator removes them.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.path = path
        self.bucket_width = int(bucket_width)
        self.data_path = os.path.join(path, "data")
        self.log_path = os.path.join(path, "_log")
        self.buckets_path = os.path.join(path, "_buckets")

    def log(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, self.log_path)

    def version(self) -> int:
        log = self.log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def applied_keys(self) -> DataFrame | None:
        log = self.log()
        return None if log is None else log.select("input_key")

    def bucket_of(self, pr_id) -> F.Column:
        return F.floor(F.col(pr_id) / F.lit(self.bucket_width)).cast("long")

    def manifest(self) -> list[tuple[int, int, str]]:
        """(bucket, version, attempt) of every bucket's committed rows."""
        log, buckets = self.log(), read_parquet_or_none(self.spark, self.buckets_path)
        if log is None or buckets is None:
            return []
        committed = log.select("version", "attempt").distinct()
        latest = (buckets.join(committed, ["version", "attempt"], "left_semi")
                  .groupBy("bucket")
                  .agg(F.max_by(F.struct("version", "attempt"), "version").alias("at")))
        return [(r["bucket"], r["at"]["version"], r["at"]["attempt"]) for r in latest.collect()]

    def _paths(self, manifest) -> list[str]:
        return [os.path.join(self.data_path, f"version={v}", f"attempt={a}", f"bucket={b}")
                for b, v, a in manifest]

    def current(self) -> DataFrame | None:
        manifest = self.manifest()
        if not manifest:
            return None
        return self.spark.read.schema(STATE_SCHEMA).parquet(*self._paths(manifest))

    def apply(self, incoming: DataFrame, input_keys: DataFrame) -> int:
        """Fold reduced ``incoming`` rows in and log ``input_keys`` (one
        ``input_key`` string column). Returns the new version."""
        version = self.version() + 1
        attempt = "a" + uuid.uuid4().hex[:12]
        incoming = incoming.withColumn("bucket", self.bucket_of("pr_id"))
        touched = {r[0] for r in incoming.select("bucket").distinct().collect()}
        previous = [m for m in self.manifest() if m[0] in touched]
        merged_in = incoming.drop("bucket")
        if previous:
            old = self.spark.read.schema(STATE_SCHEMA).parquet(*self._paths(previous))
            merged_in = old.unionByName(merged_in)
        merged = _reduce(merged_in).withColumn("bucket", self.bucket_of("pr_id"))
        target = os.path.join(self.data_path, f"version={version}", f"attempt={attempt}")
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        self.spark.createDataFrame([(version, attempt, int(b)) for b in sorted(touched)],
                                   "version long, attempt string, bucket long") \
            .write.mode("append").parquet(self.buckets_path)
        input_keys.select(F.lit(version).cast("long").alias("version"),
                          F.lit(attempt).alias("attempt"), "input_key") \
            .write.mode("append").parquet(self.log_path)
        return version


# Reference SQL (DuckDB) of the latest version per pull request over the
# table ``raw_prs``; ties on (updated_at, snapshot_at) are broken by the other
# columns, larger first, NULL lowest.
LATEST_PULL_REQUESTS_SQL = """
WITH stg AS (
    SELECT id AS pr_id, number AS pr_number, repository_name, state AS pr_state, title AS pr_title,
           "user".login AS author_username, "user".id AS author_user_id,
           created_at, updated_at, closed_at, merged_at, merged_at IS NOT NULL AS is_merged,
           round(date_diff('second', created_at, merged_at) / 3600.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE
               AS cycle_time_hours,
           snapshot_at
    FROM raw_prs
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY pr_id) AS versions,
           row_number() OVER (PARTITION BY pr_id ORDER BY
               updated_at DESC NULLS LAST, snapshot_at DESC NULLS LAST, pr_number DESC NULLS LAST,
               repository_name DESC NULLS LAST, pr_state DESC NULLS LAST, pr_title DESC NULLS LAST,
               author_username DESC NULLS LAST, author_user_id DESC NULLS LAST, created_at DESC NULLS LAST,
               closed_at DESC NULLS LAST, merged_at DESC NULLS LAST) AS rn
    FROM stg
)
SELECT pr_id, pr_number, repository_name, pr_state, pr_title, author_username, author_user_id, created_at,
       updated_at, closed_at, merged_at, is_merged, cycle_time_hours, snapshot_at, versions
FROM ranked WHERE rn = 1
"""
