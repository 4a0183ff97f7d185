"""Structured Streaming versions of the incremental jobs.

Each job reads landings or API responses as a file stream, keeps its
progress (and any state) in a checkpoint folder, and writes a sink that a
restart resumes without losing or repeating input. ``run_*`` helpers start
the query with an ``availableNow`` trigger, wait for it and return the sink
as a batch DataFrame.
"""
