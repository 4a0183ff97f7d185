"""Live REST fetch with a fake transport, and the raw JSON zone."""

import json
import os

import pytest

from prlens.sources import api_pages as ap
from prlens.sources.landing import latest_landings
from prlens.sources.raw_json import read_raw_json, write_raw_json
from prlens.sources.rest import fetch_live_pages, fetch_recorded_pages, page_outcome, requested_pages
from tests import fixture
from tests.pages import obj


class FakeTransport:
    """Canned answers for made-up repositories; counts nothing, needs no network."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, owner, repo, page, per_page):
        status, body = self.pages.get((repo, page), (404, json.dumps({"message": "Not Found"})))
        return status, 10 - page, 1_700_000_000, body


def test_page_outcomes():
    assert page_outcome(200, "[]") == ("empty", 0)
    assert page_outcome(429, "[1]") == ("rate_limited", None)
    assert page_outcome(502, "[1]") == ("http_error", None)
    assert [page_outcome(200, body)[0] for body in ("[{", "{}", "", "[NaN]", "[1] 2", "[" * 100_000)] == ["invalid"] * 6
    assert page_outcome(200, json.dumps([obj(1)])) == ("kept", 1)


def test_no_page_is_requested_after_a_stop():
    asked = []

    def ask(page):
        asked.append(page)
        return (200, None, None, "[1]") if page < 4 else None

    assert [row["outcome"] for row in requested_pages(ask)] == ["kept", "kept", "kept", "no_response"]
    assert asked == [1, 2, 3, 4]
    assert len(list(requested_pages(ask, max_pages=2))) == 2 and asked[4:] == [1, 2]


def test_a_broken_connection_keeps_earlier_pages_and_other_repositories(spark):
    def transport(owner, repo, page, per_page):  # answers made up for the test
        if repo == "alpha" and page == 2:
            raise ConnectionResetError("made up for the test")
        return 200, None, None, json.dumps([obj(page)] if page < 3 else [])

    fetched = fetch_live_pages(fixture.registry_df(spark), "run", None, transport, pause_seconds=0, partitions=1)
    assert sorted((r["repository_name"], r["page"]) for r in fetched.collect()) \
        == [("alpha", 1), ("beta", 1), ("beta", 2), ("beta", 3)]


def test_recorded_responses_answer_by_their_latest_recording(spark):
    registry = spark.createDataFrame([(1, "acme", "alpha"), (2, "acme", "beta"), (3, "acme", "gamma")],
                                     "repository_id int, owner string, repository_name string")
    rows = [(5, "acme", "alpha", 1, 200, 9, 7, "[1, 2]"), (4, "acme", "alpha", 1, 404, None, None, "{}"),
            (6, "acme", "alpha", 3, 200, None, None, "[3]"), (7, "acme", "beta", 1, 403, 0, 7, "{}"),
            (8, "acme", "beta", 2, 200, None, None, "[4]"), (9, "other", "gamma", 1, 200, None, None, "[5]")]
    responses = spark.createDataFrame(
        rows, "response_id long, owner string, repository_name string, page int, status int, "
              "rate_remaining long, rate_reset long, body string")
    found = fetch_recorded_pages(registry, responses)
    assert sorted((r["repository_id"], r["page"], r["status"], r["outcome"], r["n_records"]) for r in found.collect()) \
        == [(1, 1, 200, "kept", 2), (1, 2, None, "no_response", None), (2, 1, 403, "rate_limited", None),
            (3, 1, None, "no_response", None)]
    assert fetch_recorded_pages(registry, responses, max_pages=1).count() == 3


def test_live_fetch_applies_stop_rules(spark):
    pages = {
        ("alpha", 1): (200, json.dumps([obj(1), obj(2)])),
        ("alpha", 2): (200, json.dumps([obj(3)])),           # short page: the run goes on
        ("alpha", 3): (200, "[]"),
        ("beta", 1): (200, json.dumps([obj(4)])),
        ("beta", 2): (403, json.dumps({"message": "rate limited"})),
        ("beta", 3): (200, json.dumps([obj(5)])),            # never requested
    }
    fetched = fetch_live_pages(fixture.registry_df(spark), "run-1", max_pages=3,
                               transport=FakeTransport(pages), pause_seconds=0, partitions=2).persist()
    got = sorted((r["repository_name"], r["page"], r["status"]) for r in fetched.collect())
    assert got == [("alpha", 1, 200), ("alpha", 2, 200), ("alpha", 3, 200), ("beta", 1, 200), ("beta", 2, 403)]
    decided = {(r["repository_name"], r["page"]): r["outcome"] for r in ap.fetch_pages(fetched).collect()}
    assert decided == {("alpha", 1): "kept", ("alpha", 2): "kept", ("alpha", 3): "empty",
                       ("beta", 1): "kept", ("beta", 2): "rate_limited"}
    again = fetch_live_pages(fixture.registry_df(spark), "run-1", max_pages=3,
                             transport=FakeTransport(pages), pause_seconds=0)
    assert {r[0] for r in again.select("fetch_id").collect()} == {r[0] for r in fetched.select("fetch_id").collect()}


def test_raw_json_round_trip_through_the_landing(spark, out_dir):
    pages = {("alpha", 1): (200, json.dumps([obj(1), obj(2, created="2024-01-05T12:00:00+02:00")])),
             ("alpha", 2): (200, "[]"), ("beta", 1): (200, json.dumps([obj(3, merged=None)])),
             ("beta", 2): (200, "[]")}
    fetched = fetch_live_pages(fixture.registry_df(spark), "run-2", max_pages=2,
                               transport=FakeTransport(pages), pause_seconds=0)
    write_raw_json(latest_landings(fetched), out_dir)
    raw = {r["id"]: r for r in read_raw_json(spark, out_dir, multiline=False).collect()}
    assert sorted(raw) == [1, 2, 3]
    assert raw[3]["repository_name"] == "beta" and raw[3]["merged_at"] is None
    assert str(raw[2]["created_at"]).startswith("2024-01-05 10:00:00")


def test_raw_json_arrays_with_reordered_and_missing_fields(spark, tmp_path):
    # made-up pull requests in one indented array per repository
    alpha = tmp_path / "repository_name=alpha"
    alpha.mkdir()
    objects = [obj(1), {k: v for k, v in reversed(list(obj(2).items())) if k != "merged_at"}]
    (alpha / "prs.json").write_text(json.dumps(objects, indent=2))
    beta = tmp_path / "repository_name=beta"
    beta.mkdir()
    (beta / "prs.json").write_text("[]")
    raw = read_raw_json(spark, str(tmp_path)).collect()
    assert sorted((r["repository_name"], r["id"]) for r in raw) == [("alpha", 1), ("alpha", 2)]
    assert [r["merged_at"] for r in raw if r["id"] == 2] == [None]


def test_unparseable_timestamp_fails_the_read(spark, tmp_path):
    folder = tmp_path / "repository_name=alpha"
    folder.mkdir()
    (folder / "prs.json").write_text(json.dumps([obj(1, created="not a date")]))
    with pytest.raises(Exception):
        read_raw_json(spark, str(tmp_path)).collect()


def test_tagged_landings_union_by_name(spark):
    from prlens.sources.raw_json import tag_repository, union_landings

    a = tag_repository(spark.createDataFrame([(1, "x")], "id long, title string"), "alpha")
    b = tag_repository(spark.createDataFrame([("y", 2, True), ("y", 2, True)], "title string, id long, draft boolean"),
                       "beta")
    got = sorted(tuple(r) for r in union_landings(a, b).select("id", "title", "repository_name", "draft").collect())
    assert got == [(1, "x", "alpha", None), (2, "y", "beta", True), (2, "y", "beta", True)]


def test_replace_table_overwrites_the_catalog_table(spark):
    from prlens.plans.warehouse import replace_table

    replace_table(spark.range(3), "prlens_replace_probe")
    assert replace_table(spark.range(5, 7), "prlens_replace_probe").count() == 2


def test_concurrent_writes_report_a_failed_write(spark, out_dir):
    import os

    from prlens.plans.warehouse import write_all

    good = spark.range(3)
    bad = spark.range(3).selectExpr("raise_error('made-up failure for the test') AS x")
    with pytest.raises(Exception):
        write_all({"good": (good, os.path.join(out_dir, "good")), "bad": (bad, os.path.join(out_dir, "bad"))})
    written = write_all({"a": (good, os.path.join(out_dir, "a")), "b": (good, os.path.join(out_dir, "b"))})
    assert {k: v.count() for k, v in written.items()} == {"a": 3, "b": 3}
