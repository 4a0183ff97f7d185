"""Stop rules, validation and landing of replayed API pages."""

import json

import pytest
from pyspark.sql import functions as F

from prlens.sources import api_pages as ap
from prlens.sources.landing import latest_landings, read_landings, write_landings
from tests.pages import obj, page, pages_df


def outcomes(df):
    return {(r["fetch_id"], r["page"]): r["outcome"] for r in ap.fetch_pages(df).collect()}


def test_quota_answer_stops_and_keeps_earlier_pages(spark):
    df = pages_df(spark, [
        page(1, "r", 1, objects=[obj(1)]),
        page(1, "r", 2, status=429),
        page(1, "r", 3, objects=[obj(3)]),
    ])
    assert outcomes(df) == {(1, 1): "kept", (1, 2): "rate_limited"}
    tel = ap.fetch_run_telemetry(df).first()
    assert (tel["pages_requested"], tel["pages_kept"], tel["records"], tel["stop_reason"],
            tel["last_status"]) == (2, 1, 1, "rate_limited", 429)


def test_other_statuses_are_http_errors(spark):
    for status in (403, 500, 404, 502):
        df = pages_df(spark, [page(1, "r", 1, status=status)])
        expected = "rate_limited" if status == 403 else "http_error"
        assert outcomes(df) == {(1, 1): expected}


def test_short_page_continues_and_empty_page_stops(spark):
    df = pages_df(spark, [
        page(1, "r", 1, objects=[obj(i) for i in range(50)]),
        page(1, "r", 2, objects=[obj(100)]),
        page(1, "r", 3, objects=[]),
        page(1, "r", 4, objects=[obj(200)]),
    ])
    assert outcomes(df) == {(1, 1): "kept", (1, 2): "kept", (1, 3): "empty"}
    rows = {r["page"]: r["n_records"] for r in ap.fetch_pages(df).collect()}
    assert rows == {1: 50, 2: 1, 3: 0}


def test_budget_missing_page_invalid_body_and_duplicates(spark):
    df = pages_df(spark, [
        page(1, "r", 1, objects=[obj(1)], max_pages=2),
        page(1, "r", 2, objects=[obj(2)], max_pages=2),
        page(1, "r", 3, objects=[obj(3)], max_pages=2),          # beyond the budget
        page(2, "s", 1, objects=[obj(4)]),
        page(2, "s", 3, objects=[obj(5)]),                       # page 2 missing
        page(3, "t", 1, body='[{"id": 6, "title": "cut sho'),    # truncated JSON
        page(4, "u", 1, objects=[obj(7)]),
        page(4, "u", 1, objects=[obj(7)]),                       # logged twice
    ])
    assert outcomes(df) == {(1, 1): "kept", (1, 2): "kept", (2, 1): "kept", (3, 1): "invalid",
                            (4, 1): "kept"}
    tel = {r["fetch_id"]: r for r in ap.fetch_run_telemetry(df).collect()}
    assert tel[1]["stop_reason"] == "budget" and tel[2]["stop_reason"] == "missing_page"
    assert tel[3]["stop_reason"] == "invalid" and tel[4]["records"] == 1


def test_validation_splits_every_object_once(spark):
    objects = [
        obj(1),
        obj(2, created="2024-01-05T12:00:00+02:00"),
        obj(3, created=""),
        obj(4, created="not a date"),
        obj(5, merged=None),
        {k: v for k, v in obj(6).items() if k != "merged_at"},
        dict(obj(7), id="7"),
        dict(obj(8), id=8.5),
        obj(9, created="2024-02-30T10:00:00Z"),
        dict(obj(10), user=None),
        dict(obj(11), title="  ünïcödé ✓ "),
        {k: obj(12)[k] for k in reversed(list(obj(12)))},
        dict(obj(13), extra_field=[1, 2]),
    ]
    df = pages_df(spark, [page(1, "r", 1, objects=objects)])
    valid = {r["id"]: r for r in ap.parse_page_records(df).collect()}
    rejected = {r["position"]: r for r in ap.rejected_page_records(df).collect()}
    assert sorted(valid) == [1, 2, 5, 6, 10, 11, 12, 13]
    assert {p: (r["pr_id"], r["field"], r["reason"]) for p, r in rejected.items()} == {
        2: (3, "created_at", "bad_timestamp"), 3: (4, "created_at", "bad_timestamp"),
        6: (None, "id", "bad_id"), 7: (None, "id", "bad_id"), 8: (9, "created_at", "bad_timestamp")}
    assert str(valid[2]["created_at"]).startswith("2024-01-05 10:00:00")
    assert valid[10]["user_id"] is None and valid[10]["user_login"] is None
    assert valid[11]["title"] == "  ünïcödé ✓ "
    assert valid[6]["merged_at"] is None


def test_latest_run_per_repository_is_landed(spark, out_dir):
    first = pages_df(spark, [
        page(1, "r", 1, objects=[obj(1), obj(2)]),
        page(2, "s", 1, objects=[obj(3)]),
    ])
    write_landings(latest_landings(first), out_dir)
    later = pages_df(spark, [
        page(5, "r", 1, objects=[obj(4)]),
        page(5, "r", 2, objects=[obj(4)]),          # the same object on two pages stays twice
        page(6, "s", 1, status=500),               # s lands nothing and keeps its landing
    ])
    write_landings(latest_landings(later), out_dir)
    got = sorted((r["repository_name"], r["fetch_id"], r["page"], r["pr_id"])
                 for r in read_landings(spark, out_dir).collect())
    assert got == [("r", 5, 1, 4), ("r", 5, 2, 4), ("s", 2, 1, 3)]
    record = read_landings(spark, out_dir).where("repository_name = 's'").first()["record"]
    assert json.loads(record)["id"] == 3


def test_landing_rerun_is_idempotent(spark, out_dir):
    df = pages_df(spark, [page(1, "r", 1, objects=[obj(1), obj(2)])])
    write_landings(latest_landings(df), out_dir)
    once = sorted(map(tuple, read_landings(spark, out_dir).collect()))
    write_landings(latest_landings(df), out_dir)
    assert sorted(map(tuple, read_landings(spark, out_dir).collect())) == once


@pytest.mark.parametrize("body, length", [
    ('[{"id":1}] x', None), ("[{'id':1}]", None), ('[{"id":1}', None), ("[1],[2]", None), ('{"id":1}', None),
    ("", None), ("null", None), (None, None), ("[]", 0), (' [{"id":1}, {"id":2}]\n', 2)])
def test_only_one_whole_strict_array_is_a_page(spark, body, length):
    row = spark.createDataFrame([(body,)], "body string").select(F.size(ap.body_array())).first()
    assert row[0] == length


def test_instants_end_with_their_zone(spark):
    # a made-up object whose instant ends with a line break
    pages = pages_df(spark, [page(1, "r", 1, objects=[obj(1), obj(2, created="2024-01-05T10:00:00Z\n")])])
    assert [r["field"] for r in ap.rejected_page_records(pages).collect()] == ["created_at"]
