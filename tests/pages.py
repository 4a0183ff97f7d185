"""Made-up API responses for the ingest tests (no real repository or account)."""

import datetime as dt
import json

from prlens.schemas import API_PAGE

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def obj(pid, created="2024-01-05T10:00:00Z", merged="2024-01-05T11:00:00Z", **extra):
    o = {"id": pid, "number": pid % 1000, "state": "closed", "title": f"PR {pid}",
         "user": {"login": f"user{pid % 7}", "id": pid % 7, "type": "User"},
         "created_at": created, "updated_at": merged or created, "closed_at": merged, "merged_at": merged}
    o.update(extra)
    return o


def page(fetch_id, repo, page_no, status=200, objects=None, body=None, max_pages=5, minute=None):
    if body is None:
        body = json.dumps(objects if objects is not None else []) if status == 200 \
            else json.dumps({"message": "error"})
    at = T0 + dt.timedelta(minutes=fetch_id * 10 + (page_no if minute is None else minute))
    return (fetch_id, "acme", repo, max_pages, page_no, status, 100 - page_no, 1_700_000_000, at, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, API_PAGE)
