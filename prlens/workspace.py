"""Where jobs write their tables.

Jobs write their outputs (landings, marts, exports, streaming sinks and
checkpoints) under a shared folder. By default that is a folder inside the
session's ``spark.checkpoint.dir``, which a cluster points at shared storage;
callers may pass an explicit output folder instead. Each input folder gets its
own subfolder, so jobs over different inputs never mix their outputs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no output folder is given and no checkpoint folder is set."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on a local master with no checkpoint folder gets a fresh
    temporary one, since all its tasks share one machine; on a cluster the
    folder must be configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="prlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a shared folder, or pass an output folder"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "lineage"))
    return spark.sparkContext.getCheckpointDir()


def input_key(tables_dir: str) -> str:
    """Stable short name of an input folder; a URI is taken as it is, whatever the working folder."""
    place = tables_dir.rstrip("/") if "://" in tables_dir or tables_dir.startswith("file:") else os.path.abspath(tables_dir)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None = None) -> str:
    """Output folder of ``job`` over the tables in ``tables_dir``."""
    base = out_dir or os.path.join(shared_root(spark), "prlens", input_key(tables_dir))
    return os.path.join(base, job)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or return None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
