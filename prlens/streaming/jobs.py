"""Streaming jobs over landings and API responses.

* staging: a stateless projection appended to a Parquet file sink, whose
  commit log makes the output exactly-once;
* latest PR state: each micro-batch is reduced to one row per id and merged
  into the versioned current-state table, keyed by the batch id so a
  replayed batch is not applied twice;
* weekday intake: a streaming aggregation over a bounded key space
  (repositories x 7), published whole by every batch into its own folder;
* page decisions: a per-run state machine (``applyInPandasWithState``) that
  releases a page once all earlier pages of its run have arrived; bodies are
  parsed on the JVM before and after it, so only page numbers, outcomes and
  object texts pass through Python.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from prlens.functions.exprs import day_name, dow_index
from prlens.operators.staging import stage_pull_requests
from prlens.operators.upsert import LatestStateTable, latest_versions
from prlens.sources import api_pages as ap
from prlens.sources.tables import registry_by_name


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_stream(landings: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append staged rows of streamed landings to a Parquet sink."""
    writer = (stage_pull_requests(landings).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def run_stage_stream(spark: SparkSession, landings: DataFrame, out_dir: str) -> DataFrame:
    sink = os.path.join(out_dir, "stg_pull_requests")
    _finish(stage_stream(landings, sink, os.path.join(out_dir, "_checkpoint")))
    return spark.read.parquet(sink)


def latest_state_stream(landings: DataFrame, table: LatestStateTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of landings into the current-state table."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        key = f"batch:{batch_id}"
        applied = table.applied_keys()
        if applied is not None and applied.where(F.col("input_key") == key).limit(1).count() > 0:
            return
        batch = batch.persist()
        try:
            if batch.limit(1).count() == 0:
                return
            keys = batch.sparkSession.range(1).select(F.lit(key).alias("input_key"))
            table.apply(latest_versions(batch), keys)
        finally:
            batch.unpersist()

    writer = landings.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_latest_state_stream(spark: SparkSession, landings: DataFrame, out_dir: str) -> DataFrame:
    table = LatestStateTable(spark, os.path.join(out_dir, "latest_pull_requests"))
    _finish(latest_state_stream(landings, table, os.path.join(out_dir, "_checkpoint")))
    current = table.current()
    if current is None:
        return latest_versions(landings.sparkSession.createDataFrame([], landings.schema))
    return current


def weekday_intake_stream(landings: DataFrame, registry: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running opened and merged counts per registered repository and weekday."""
    names = registry_by_name(registry).select("repository_name")
    counts = (landings.join(names, "repository_name", "inner")
              .groupBy("repository_name", day_name("created_at").alias("day_opened"),
                       dow_index("created_at").alias("dow_index"))
              .agg(F.count(F.lit(1)).alias("prs_opened"), F.count("merged_at").alias("prs_merged")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # each batch publishes the whole (bounded) result into its own folder;
        # a replayed batch rewrites only its own folder
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_weekday_intake_stream(spark: SparkSession, landings: DataFrame, registry: DataFrame,
                              out_dir: str) -> DataFrame:
    sink = os.path.join(out_dir, "weekday_intake")
    _finish(weekday_intake_stream(landings, registry, sink, os.path.join(out_dir, "_checkpoint")))
    return latest_published(spark, sink).select(
        "repository_name", "day_opened", "dow_index", "prs_opened", "prs_merged")


def latest_published(spark: SparkSession, sink: str) -> DataFrame:
    """The result published by the latest batch of a complete-mode sink."""
    published = spark.read.parquet(sink)
    latest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == F.lit(latest)).drop("batch")


# Columns a page carries into the per-run state machine.
_PAGE_FIELDS = ("fetch_id", "repository_name", "page", "max_pages", "status", "n_records",
                "rate_remaining", "rate_reset", "outcome", "records")
DECISION_SCHEMA = (
    "fetch_id long, repository_name string, page int, status int, n_records int, "
    "rate_remaining long, rate_reset long, outcome string, records array<string>"
)
_STATE_SCHEMA = "pending string, next_page int, done boolean"


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _decide_pages(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Release the pages of one run in order, up to and including its stop."""
    if state.exists:
        pending_text, next_page, done = state.get
        pending = json.loads(pending_text)
    else:
        pending, next_page, done = {}, 1, False
    out = []
    for pdf in batches:
        if done:
            continue
        for row in pdf.to_dict("records"):
            p = int(row["page"])
            if p >= next_page and str(p) not in pending:
                rec = row["records"]
                row["records"] = None if rec is None else [str(x) if x is not None else None for x in rec]
                pending[str(p)] = {k: _none_if_nan(row[k]) if k != "records" else row[k] for k in _PAGE_FIELDS}
    while not done and str(next_page) in pending:
        page = pending.pop(str(next_page))
        if next_page > int(page["max_pages"]):
            done = True
            break
        out.append(page)
        done = page["outcome"] != ap.KEPT
        next_page += 1
    if done:
        pending = {}
    state.update((json.dumps(pending, default=str), int(next_page), bool(done)))
    if not out:
        return
    cols = [c for c in _PAGE_FIELDS if c != "max_pages"]
    frame = pd.DataFrame([{c: r[c] for c in cols} for r in out], columns=cols)
    for c in ("n_records", "rate_remaining", "rate_reset"):
        frame[c] = frame[c].astype("Int64")
    yield frame


def page_decisions_stream(pages: DataFrame) -> DataFrame:
    """Requested pages of each run, released in page order as they arrive.

    Outcomes and object texts are computed on the JVM; the state machine
    keyed by run holds only the pages that wait for an earlier one.
    """
    status = F.col("status")
    arr = F.when(status == 200, ap.body_array())
    outcome = (F.when(status.isin(*ap.RATE_LIMITED_STATUSES), F.lit("rate_limited"))
               .when(status != 200, F.lit("http_error"))
               .when(F.col("records").isNull(), F.lit("invalid"))
               .when(F.size("records") == 0, F.lit("empty"))
               .otherwise(F.lit(ap.KEPT)))
    prepared = (pages.where(F.col("page") >= 1)
                .withColumn("records", arr)
                .withColumn("outcome", outcome)
                .withColumn("n_records", F.when(F.col("outcome").isin(ap.KEPT, "empty"),
                                                F.size("records")).cast("int"))
                .select(*_PAGE_FIELDS))
    return prepared.groupBy("fetch_id").applyInPandasWithState(
        _decide_pages, DECISION_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_fetch_pages_stream(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    sink = os.path.join(out_dir, "fetch_pages")
    query = (page_decisions_stream(pages).drop("records").writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .outputMode("append").trigger(availableNow=True).start(sink))
    _finish(query)
    return spark.read.parquet(sink).select(
        "fetch_id", "repository_name", "page", "status", "n_records", "rate_remaining",
        "rate_reset", "outcome")


def parse_records_stream(pages: DataFrame, valid_sink: str, rejected_sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Validate objects of kept pages as they are released; write the valid
    ones and the quarantine, each micro-batch under its own batch folder so
    a replayed batch overwrites its own output."""
    objects = (page_decisions_stream(pages).where(F.col("outcome") == ap.KEPT)
               .select("fetch_id", "repository_name", "page",
                       F.posexplode("records").alias("position", "record"))
               .withColumn("position", F.col("position").cast("int")))
    validated = ap.validate_objects(objects)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ap.typed_objects(batch).write.mode("overwrite").parquet(
            os.path.join(valid_sink, f"batch={batch_id}"))
        ap.rejected_objects(batch).write.mode("overwrite").parquet(
            os.path.join(rejected_sink, f"batch={batch_id}"))
        batch.unpersist()

    writer = validated.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_parse_records_stream(spark: SparkSession, pages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    valid, rejected = os.path.join(out_dir, "records"), os.path.join(out_dir, "quarantine")
    _finish(parse_records_stream(pages, valid, rejected, os.path.join(out_dir, "_checkpoint")))
    return spark.read.parquet(valid).drop("batch"), spark.read.parquet(rejected).drop("batch")


# Reference SQL (DuckDB) of the running weekday intake once every landing of
# ``raw_prs`` has been read, with ``repositories`` as the registry.
WEEKDAY_INTAKE_COUNTS_SQL = """
SELECT repository_name, dayname(timezone('UTC', created_at)) AS day_opened,
       CAST(dayofweek(timezone('UTC', created_at)) AS BIGINT) AS dow_index,
       count(*) AS prs_opened, count(merged_at) AS prs_merged
FROM raw_prs
WHERE repository_name IN (SELECT repository_name FROM repositories)
GROUP BY repository_name, dayname(timezone('UTC', created_at)), dayofweek(timezone('UTC', created_at))
"""
