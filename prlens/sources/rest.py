"""Paginated REST source: pull requests of every registry repository.

The fetch is a Spark job over the registry. Each task walks the pages of its
repositories in order and applies the same stop rules as the replay jobs: it
stops after a quota answer (403/429), any other non-200 status, a body that
is not a JSON array, an empty array or a request without an answer, and it
never requests a page beyond the budget. Every requested page, the stopping one
included, becomes one row. Pages leave the task as they arrive, so a later
failure loses none of them and no task holds all bodies of its repositories.

The source is the REST API (:func:`fetch_live_pages`, whose rows have the
``api_pages`` layout, so the landing jobs work on them), or a table of recorded
responses (:func:`fetch_recorded_pages`), which needs no network.

Requests repeat when a task is retried and all tasks share one quota: keep
the number of partitions small, and land the result (write it) before using
it twice. The token is read from the executor's environment, so it never
appears in a plan or a log.
"""

from __future__ import annotations

import datetime as dt
import json
import itertools
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from prlens.schemas import API_PAGE, FETCHED_PAGE
from prlens.sources.api_pages import KEPT, RATE_LIMITED_STATUSES

API_BASE_URL = "https://api.github.com"
PER_PAGE = 50
FLUSH_CHARS = 4_000_000    # body text that a task gathers before it hands rows on

# A transport answers one page request: (owner, repository, page, per_page)
# -> (status, rate_remaining, rate_reset, body text). It raises OSError without an answer.
Answer = tuple[int, int | None, int | None, str]
Transport = Callable[[str, str, int, int], Answer]


class HttpTransport:
    """GET ``/repos/{owner}/{repo}/pulls`` newest first, all states."""

    def __init__(self, base_url: str = API_BASE_URL, token_env: str = "GITHUB_TOKEN",
                 timeout_seconds: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.timeout_seconds = timeout_seconds

    def __call__(self, owner, repo, page, per_page):
        query = urllib.parse.urlencode({"state": "all", "per_page": per_page, "page": page,
                                        "sort": "created", "direction": "desc"})
        url = f"{self.base_url}/repos/{owner}/{repo}/pulls?{query}"
        headers = {"Accept": "application/vnd.github.v3+json"}
        token = os.environ.get(self.token_env)
        if token:
            headers["Authorization"] = f"token {token}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as resp:
                status, hdrs, body = resp.status, resp.headers, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            status, hdrs, body = err.code, err.headers, err.read().decode("utf-8", "replace")

        def header(name):
            value = hdrs.get(name) if hdrs is not None else None
            return int(value) if value is not None and str(value).isdigit() else None

        return status, header("X-RateLimit-Remaining"), header("X-RateLimit-Reset"), body


def _not_json(constant: str) -> None:
    raise ValueError(constant)


def page_outcome(status: int, body: str) -> tuple[str, int | None]:
    """How an answered page ends, and the number of its objects when the body is an array."""
    if status in RATE_LIMITED_STATUSES:
        return "rate_limited", None
    if status != 200:
        return "http_error", None
    try:
        parsed = json.loads(body, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return "invalid", None
    if not isinstance(parsed, list):
        return "invalid", None
    return (KEPT if parsed else "empty"), len(parsed)


def requested_pages(ask: Callable[[int], Answer | None], max_pages: int | None = None) -> Iterator[dict]:
    """Request pages 1, 2, 3 ... until one stops the run; every requested page is a row.

    ``ask`` answers a page number, with None when there is no answer.
    """
    for page in itertools.count(1):
        if max_pages is not None and page > max_pages:
            return
        answer = ask(page)
        status, remaining, reset, body = answer or (None, None, None, None)
        outcome, records = page_outcome(status, body) if answer else ("no_response", None)
        yield {"page": page, "status": status, "rate_remaining": remaining, "rate_reset": reset, "body": body,
               "outcome": outcome, "n_records": records}
        if outcome != KEPT:
            return


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded text, in order."""
    waiting, chars = [], 0
    for row in rows:
        waiting.append(row)
        chars += len(row["body"] or "")
        if chars >= FLUSH_CHARS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, chars = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def fetch_live_pages(registry: DataFrame, run_tag: str, max_pages: int | None = 2,
                     transport: Transport | None = None, per_page: int = PER_PAGE,
                     pause_seconds: float = 0.5, partitions: int = 4) -> DataFrame:
    """Fetch up to ``max_pages`` pages per registry repository; None sets no limit.

    ``run_tag`` names the run; the fetch id of a repository's run is a hash
    of the tag, owner and name, so a rerun with the same tag reproduces ids.
    Pages of one repository are requested sequentially in one task. A request that
    fails without an answer ends that repository's run only.
    """
    transport = transport or HttpTransport()
    budget = 2**31 - 1 if max_pages is None else max_pages
    schema = to_arrow_schema(API_PAGE)
    runs = registry.select(
        F.xxhash64(F.lit(run_tag), "owner", "repository_name").alias("fetch_id"),
        "owner", "repository_name",
    ).repartition(partitions, "repository_name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for repository in (row for batch in batches for row in batch.to_pylist()):
                def ask(page: int) -> Answer | None:
                    if page > 1 and pause_seconds:
                        time.sleep(pause_seconds)
                    try:
                        return transport(repository["owner"], repository["repository_name"], page, per_page)
                    except OSError:
                        return None

                for found in requested_pages(ask, max_pages):
                    if found["outcome"] != "no_response":
                        now = dt.datetime.now(dt.timezone.utc)
                        yield repository | found | {"max_pages": budget, "requested_at": now}

        yield from _batches(rows(), schema)

    return runs.mapInArrow(run, API_PAGE)


def fetch_recorded_pages(registry: DataFrame, responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Fetch every registry repository from a table of recorded responses.

    A request is answered by the row of that ``owner``, ``repository_name`` and
    ``page`` with the greatest ``response_id``. One row per requested page, with how it
    ended (``outcome``); a page without a response ends its run as ``no_response``.
    """
    schema = to_arrow_schema(FETCHED_PAGE)
    served = registry.select("repository_id", "owner", "repository_name").dropDuplicates(["repository_id"]) \
        .join(responses, ["owner", "repository_name"], "left").select(
            "repository_id", "owner", "repository_name", "page", "response_id", "status", "rate_remaining",
            "rate_reset", "body").repartition("repository_id") \
        .sortWithinPartitions("repository_id", "page", F.desc("response_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recorded = (row for batch in batches for at in range(0, batch.num_rows, 16) for row in batch.slice(at, 16).to_pylist())

        def rows():
            for _, answers in itertools.groupby(recorded, key=lambda row: row["repository_id"]):
                current = next(answers)
                repository = {name: current[name] for name in ("repository_id", "owner", "repository_name")}

                def ask(page: int) -> Answer | None:
                    nonlocal current
                    while current and (current["page"] is None or current["page"] < page):
                        current = next(answers, None)
                    if current and current["page"] == page:
                        return current["status"], current["rate_remaining"], current["rate_reset"], current["body"]
                    return None

                for found in requested_pages(ask, max_pages):
                    yield repository | found

        yield from _batches(rows(), schema)

    return served.mapInArrow(run, FETCHED_PAGE)


# Reference SQL (DuckDB) over the tables repositories and canned_responses.
FETCH_RECORDED_PAGES_SQL = """
WITH answers AS (SELECT * FROM canned_responses WHERE page >= 1
                 QUALIFY row_number() OVER (PARTITION BY owner, repository_name, page ORDER BY response_id DESC) = 1)
, judged AS (SELECT *, CASE WHEN status IN (403, 429) THEN 'rate_limited' WHEN status <> 200 THEN 'http_error'
                            WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'invalid'
                            WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'kept' END AS outcome FROM answers)
, ranked AS (SELECT *, row_number() OVER w AS place, count(*) FILTER (WHERE outcome <> 'kept') OVER (
                 w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stops
             FROM judged WINDOW w AS (PARTITION BY owner, repository_name ORDER BY page))
, asked AS (SELECT * FROM repositories JOIN ranked USING (owner, repository_name) WHERE place = page AND stops = 0)
, missing AS (SELECT repository_id, r.owner, r.repository_name, CAST(count(a.page) + 1 AS INTEGER) AS page
              FROM repositories r LEFT JOIN asked a USING (repository_id)
              GROUP BY ALL HAVING coalesce(bool_and(a.outcome = 'kept'), true))
SELECT repository_id, owner, repository_name, page, status, outcome, CASE WHEN outcome IN ('kept', 'empty')
       THEN CAST(json_array_length(body) AS INTEGER) END AS n_records, rate_remaining, rate_reset, body FROM asked
UNION ALL SELECT repository_id, owner, repository_name, page, NULL, 'no_response', NULL, NULL, NULL, NULL FROM missing
"""
