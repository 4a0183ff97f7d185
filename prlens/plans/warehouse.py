"""Warehouse jobs: staging, the star schema, its Parquet export and the
current-state table of pull requests.

Tables are replaced with ``mode("overwrite")``: a rerun rewrites the same
rows, and a rerun after a failed run repairs every output it writes.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.operators import marts
from prlens.operators.staging import stage_pull_requests, staging_summary as summarize
from prlens.operators.upsert import LatestStateTable, latest_versions
from prlens.plans.star import star_from_tables
from prlens.sources.tables import read_raw_prs, read_registry
from prlens.workspace import job_dir

MART_NAMES = ("dim_repositories", "dim_authors", "fact_pull_requests")


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Replace the Parquet dataset at ``path`` and return a reader of it."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_all(outputs: dict[str, tuple[DataFrame, str]], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent datasets as concurrent Spark jobs; return readers.

    Each write is its own job submitted from a thread of a small pool, so
    small jobs overlap instead of waiting for each other; a failed write
    raises after the others finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(outputs)))) as pool:
        futures = {name: pool.submit(write_parquet, df, path) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def replace_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as catalog table ``table``, replacing any earlier
    version; with ``path`` the table's Parquet files live there. Returns a
    reader of the table."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def stage_raw_zone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staging table (replacing the previous one) and its
    per-repository summary; return the written staging table."""
    base = job_dir(spark, tables_dir, "warehouse", out_dir)
    staging = write_parquet(stage_pull_requests(read_raw_prs(spark, tables_dir)),
                            os.path.join(base, "stg_pull_requests"))
    write_parquet(summarize(staging), os.path.join(base, "staging_summary"))
    return staging


def staging_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository name: volume, merges, mean and median cycle time."""
    return summarize(star_from_tables(spark, tables_dir).staging)


def dim_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_from_tables(spark, tables_dir).dim_repositories


def dim_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_from_tables(spark, tables_dir).dim_authors


def fact_pull_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_from_tables(spark, tables_dir).fact


def table_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """A few rows of the fact for inspection; which rows is left open."""
    return star_from_tables(spark, tables_dir).fact.limit(n)


def column_samples(name: str, table: DataFrame, n: int = 3) -> DataFrame:
    """One row per column of a table: its type and its values, as text, in the same ``n`` rows."""
    fields = table.schema.fields
    rows = table.limit(n).agg(F.collect_list(
        F.struct(*[F.col(f.name).cast("string").alias(f.name) for f in fields])).alias("rows"))
    columns = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"),
                 F.col(f"rows.{f.name}").alias("sample_values"))
        for i, f in enumerate(fields, 1)])
    return rows.select(F.lit(name).alias("table_name"), F.inline(columns))


def inspect_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and a few sample rows of all three marts."""
    star = star_from_tables(spark, tables_dir)
    return (column_samples("dim_repositories", star.dim_repositories)
            .union(column_samples("dim_authors", star.dim_authors))
            .union(column_samples("fact_pull_requests", star.fact)))


def write_star(staging: DataFrame, registry: DataFrame, base: str) -> dict[str, DataFrame]:
    """Build the three marts from a written staging table and replace them
    under ``base``; return readers of the written marts."""
    built = {
        "dim_repositories": marts.dim_repositories(staging, registry),
        "dim_authors": marts.dim_authors(staging),
        "fact_pull_requests": marts.fact_pull_requests(staging, registry),
    }
    return write_all({name: (df, os.path.join(base, name)) for name, df in built.items()})


def checked_row_counts(written: dict[str, DataFrame], staging: DataFrame) -> DataFrame:
    """Row count per written mart, after checking that the fact kept every
    staging row. Counts of Parquet datasets come from file footers."""
    counts = marts.mart_row_counts(written["dim_repositories"], written["dim_authors"],
                                   written["fact_pull_requests"])
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    expected = staging.count()
    if got["fact_pull_requests"] != expected:
        raise RuntimeError(
            f"fact_pull_requests has {got['fact_pull_requests']} rows, staging has {expected}")
    return counts


def build_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the raw zone, write the three marts and report their row counts."""
    base = job_dir(spark, tables_dir, "warehouse", out_dir)
    staging = stage_raw_zone(spark, tables_dir, out_dir)
    written = write_star(staging, read_registry(spark, tables_dir), base)
    return checked_row_counts(written, staging)


def dataset_size_kb(spark: SparkSession, path: str) -> DataFrame:
    """Bytes of a dataset's Parquet data files / 1024, rounded to hundredths.

    The ``binaryFile`` source lists the files; only their lengths are
    selected, so file contents are never read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path))
    return files.agg(F.round(F.coalesce(F.sum("length"), F.lit(0)) / 1024.0, 2).alias("size_kb"))


def export_marts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three marts as Snappy Parquet datasets (replacing any
    earlier export) and report each one's rows and stored size."""
    star = star_from_tables(spark, tables_dir)
    base = job_dir(spark, tables_dir, "export", out_dir)
    marts_by_name = {"dim_repositories": star.dim_repositories, "dim_authors": star.dim_authors,
                     "fact_pull_requests": star.fact}
    written_all = write_all({name: (df, os.path.join(base, name)) for name, df in marts_by_name.items()})
    parts = []
    for name, written in written_all.items():
        path = os.path.join(base, name)
        size_kb = float(dataset_size_kb(spark, path).first()["size_kb"])
        parts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(size_kb).alias("size_kb")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_key() -> F.Column:
    """Text key of the landing a raw row came from: its repository and snapshot instant."""
    return F.concat_ws(":", F.lit("landing"), "repository_name", F.unix_micros("snapshot_at").cast("string"))


def upsert_latest_pull_requests(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Merge every landing not yet applied into the current-state table and
    return it: one row per pull request id with its latest version."""
    table = LatestStateTable(spark, job_dir(spark, tables_dir, "latest_pull_requests", out_dir))
    raw = read_raw_prs(spark, tables_dir).withColumn("input_key", landing_key())
    applied = table.applied_keys()
    new = raw if applied is None else raw.join(applied, "input_key", "left_anti")
    if new.limit(1).count() > 0:
        table.apply(latest_versions(new), new.select("input_key").distinct())
    return table.current()
