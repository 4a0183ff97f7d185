"""Run one job over a tables folder from the command line.

    spark-submit --py-files prlens.zip -m prlens cycle_time_percentiles /data/prs
    python -m prlens elt_full_refresh /data/prs --output /data/out/fact

The result is shown (``--show N`` rows) or, with ``--output``, written as
Parquet. Dashboard jobs accept ``--repositories`` and ``--cap``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from prlens.plans import analytics, audits, dashboard, ingest, overview, streams, warehouse

JOB_MODULES = (analytics, audits, dashboard, ingest, overview, streams, warehouse)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir, ...)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="prlens", description="Run a prlens job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--repositories", nargs="*", help="repository selection for dashboard jobs")
    parser.add_argument("--cap", type=float, help="cycle-time cap in hours for dashboard jobs")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"prlens-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false")
             .getOrCreate())
    # weekdays and months are computed in UTC anyway; this makes shown instants UTC too
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    fn = jobs[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if "repositories" in params and args.repositories is not None:
        kwargs["repositories"] = args.repositories
    if "cap" in params and args.cap is not None:
        kwargs["cap"] = args.cap
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
