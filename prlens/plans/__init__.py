"""Runnable jobs: each takes a Spark session and a folder of input tables
(``raw_prs``, ``api_pages``, ``repositories``, ``saved_views`` as Parquet)
and returns a DataFrame. Jobs that write tables write them under
:func:`prlens.workspace.job_dir` unless given an output folder."""
