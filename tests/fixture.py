"""A twelve-PR, two-repository raw zone with hand-checked answers.

The pull requests, accounts and repositories are made up for the tests.
``number`` is ``id % 100`` and ``title`` is ``PR <id>``; PR 106 is open,
PR 204 closed an hour after creation without a merge, PR 105 has no author.
"""

import datetime as dt

from prlens.schemas import RAW_PR, REGISTRY

UTC = dt.timezone.utc


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


# (repository, id, user id, login, created_at, merged_at)
PRS = [
    ("alpha", 101, 1, "ann", "2024-01-05T10:00:00Z", "2024-01-05T11:00:00Z"),
    ("alpha", 102, 1, "ann", "2024-01-05T23:59:59Z", "2024-01-08T17:59:59Z"),
    ("alpha", 103, 2, "bob", "2024-01-07T00:00:00Z", "2024-01-07T00:08:42Z"),
    ("alpha", 104, 3, "cy", "2024-01-08T09:00:00Z", "2024-01-13T09:00:00Z"),
    ("alpha", 105, None, None, "2024-01-08T10:00:00Z", "2024-01-08T20:00:00Z"),
    ("alpha", 106, 2, "bob", "2024-01-06T12:00:00Z", None),
    ("alpha", 107, 4, "dee", "2024-01-08T11:00:00Z", "2024-01-16T19:00:00Z"),
    ("beta", 201, 1, "ann", "2024-01-02T08:00:00Z", "2024-01-02T10:00:00Z"),
    ("beta", 202, 5, "eve", "2024-01-02T09:00:00Z", "2024-01-02T13:00:00Z"),
    ("beta", 203, 5, "eve", "2024-01-03T09:00:00Z", "2024-01-03T14:30:00Z"),
    ("beta", 204, 6, "fay", "2024-01-03T10:00:00Z", None),
    ("beta", 205, 6, "fay", "2024-01-04T09:00:00Z", "2024-01-05T15:00:00Z"),
]

REGISTRY_ROWS = [(1, "acme", "alpha"), (2, "acme", "beta")]

SNAPSHOT = ts("2024-02-01T00:00:00Z")


def raw_rows(prs=PRS, snapshot=SNAPSHOT):
    rows = []
    for repo, pid, uid, login, created, merged in prs:
        created_at, merged_at = ts(created), ts(merged)
        closed_at = merged_at
        if pid == 204:
            closed_at = created_at + dt.timedelta(hours=1)
        state = "open" if pid == 106 else "closed"
        updated_at = closed_at or created_at
        user = None if uid is None else (login, uid)
        rows.append((pid, pid % 100, repo, state, f"PR {pid}", user, created_at, updated_at, closed_at,
                     merged_at, False, [], "MEMBER", None, snapshot))
    return rows


def raw_df(spark, rows=None):
    return spark.createDataFrame(raw_rows() if rows is None else rows, RAW_PR)


def registry_df(spark, rows=REGISTRY_ROWS):
    return spark.createDataFrame(rows, REGISTRY)


def write_tables(spark, folder, raw=None, registry=None, saved_views=None):
    """Write the fixture as a tables folder (Parquet files named by table)."""
    import os

    import pyarrow.parquet as pq

    tables = {"raw_prs": raw if raw is not None else raw_df(spark),
              "repositories": registry if registry is not None else registry_df(spark)}
    if saved_views is not None:
        tables["saved_views"] = saved_views
    for name, df in tables.items():
        pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))
    return folder
