"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.workspace import shared_root

#: Drop the shuffle files of a query when it ends, not when the driver collects its garbage.
RELEASE = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Before a shuffled join, drop rows by a Bloom filter of the other side's keys, also where tables are small.
PREFILTER = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
             "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
             "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100g"}

#: Bytes of texts that a step hands to Python at once, where it treats each row alone.
TEXT_BATCH = 4 << 20


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """Write rows as Parquet below the session's shared folder and read them back.

    Cuts the lineage, and lets Spark plan what follows by the table's true size.
    Nothing reads the shuffle files behind it again, so they go at once. The table
    is left to the retention of that folder. Python functions in the step get about
    ``batch_bytes`` at once: by default Spark counts rows, and long ones fill the memory of
    both the executor and its Python workers.
    """
    spark = rows.sparkSession
    batches = {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)} if batch_bytes else {}
    path = f"{shared_root(spark).rstrip('/')}/prlens/steps/{uuid.uuid4().hex}"
    with settings(spark, RELEASE | batches):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows (key, text) whose key is among the stored ``members`` (key, size), where ``size`` is over 1.

    Few texts share a group, so most are dropped where they are read and never shuffled. Spark
    builds the filter for that only from a side with a condition, which the one on ``size`` is.
    """
    with settings(rows.sparkSession, PREFILTER):
        return stored(rows.join(members.filter(F.col("size") > 1).select("key"), "key", "left_semi"))
