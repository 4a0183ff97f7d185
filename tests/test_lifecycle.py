"""Hand-checked answers on the life of a few made-up pull requests."""

import json
import os

from pyspark.sql import functions as F

from prlens.operators import lifecycle, timelines
from prlens.plans import ingest, warehouse
from prlens.plans.lifecycle import extend_history
from prlens.schemas import RAW_PR
from prlens.sources.landing import latest_landings
from prlens.sources.raw_json import read_landed_objects, rejected_landings, typed_landings, write_raw_json
from prlens.sources.tables import read_api_pages
from tests import fixture
from tests.conftest import data_dir
from tests.fixture import ts

EVENTS = "event_id long, pr_id long, user struct<login:string,id:long>, submitted_at timestamp"


def row(pid, updated, closed=None, merged=None, draft=None, labels=None, repo="alpha", snapshot="2024-04-10",
        created="2024-01-05", state="open", author=1):
    def day(text):
        return text and ts(f"{text}T00:00:00Z")

    return (pid, pid, repo, state, "title", author and ("ann", author), day(created), day(updated), day(closed),
            day(merged), draft, labels, None, None, day(snapshot))


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_PR)


def test_draft_flag_is_that_of_the_first_version_with_one(spark):
    raw = frame(
        spark,
        row(1, "2024-01-05"), row(1, "2024-01-06", draft=True), row(1, "2024-01-07", merged="2024-01-07", draft=False),
        row(2, "2024-01-05", draft=False), row(2, "2024-01-05", draft=True), row(2, "2024-01-05", draft=True),
        row(3, "2024-01-05", draft=False, merged="2024-01-06"), row(3, "2024-01-07", draft=True),
        row(4, "2024-01-05"), row(5, "2024-01-05", draft=True, repo="Alpha"))
    assert [tuple(r) for r in lifecycle.draft_conversion(raw, fixture.registry_df(spark)).collect()] \
        == [("alpha", 2, 1, 50.0)]


def test_labels_come_from_the_latest_rows(spark):
    latest = row(1, "2024-01-06", merged="2024-01-06", labels=["bug", "bug", None])
    raw = frame(spark, row(1, "2024-01-05", labels=["old"]), latest, latest, row(1, "2024-01-06", labels=["Bug "]),
                row(2, "2024-01-05", labels=["bug"]), row(3, "2024-01-05", labels=[]), row(4, "2024-01-05"))
    assert sorted(tuple(r) for r in lifecycle.label_velocity(raw).collect()) \
        == [("Bug ", 1, 1, 100.0, 24.0), ("bug", 2, 1, 50.0, 24.0)]


def test_first_review_is_by_someone_else_after_the_opening(spark):
    events = spark.createDataFrame([
        (1, 1, ("ann", 1), ts("2024-01-05T01:00:00Z")), (2, 1, None, ts("2024-01-05T01:00:00Z")),
        (3, 1, ("bob", 2), ts("2024-01-04T00:00:00Z")), (4, 1, ("bob", 2), ts("2024-01-05T06:00:00Z")),
        (4, 1, ("bob", 2), ts("2024-01-05T06:00:00Z")), (5, 2, ("bob", 2), ts("2024-01-05T00:00:00Z"))], EVENTS)
    raw = frame(spark, row(1, "2024-01-05"), row(1, "2024-01-06"), row(2, "2024-01-05", author=None),
                row(3, "2024-01-05"), row(4, "2024-01-05", repo="beta"))
    got = lifecycle.review_latency(raw, fixture.registry_df(spark), events).collect()
    assert sorted(tuple(r) for r in got) == [("alpha", 3, 2, 3.0, 5.4), ("beta", 1, 0, None, None)]


def test_backlog_has_every_month(spark):
    raw = frame(spark, row(1, "2024-03-02", closed="2024-03-02"), row(1, "2024-01-06"),
                row(2, "2024-01-06", closed="2023-12-01"), row(3, "2024-03-05", created="2024-03-05", state="closed"))
    got = lifecycle.open_pr_backlog(raw, fixture.registry_df(spark)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("alpha", "2024-01", 2, 1, 1), ("alpha", "2024-02", 0, 0, 1),
        ("alpha", "2024-03", 1, 1, 1), ("alpha", "2024-04", 0, 0, 1)]


def test_history_does_not_depend_on_how_landings_arrive(spark, out_dir):
    first = frame(spark, row(1, "2024-01-05", snapshot="2024-01-05"), row(2, "2024-01-05"))
    second = frame(spark, row(1, "2024-01-07", closed="2024-01-07"), row(1, "2024-01-05", state="draft"))
    path = os.path.join(out_dir, "history")
    for landing in (second, first, second):
        got = extend_history(landing, path)
    assert sorted(got.collect()) == sorted(extend_history(first.union(second), os.path.join(out_dir, "once")).collect())
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.pr_state)
            for r in got.where("pr_id = 1").orderBy("valid_from").collect()] == [(5, 7, False, "open"), (7, None, True, "open")]


def test_landed_json_is_read_back_whole(spark, out_dir):
    # Made-up objects: a valid one, one with white space and odd fields, and two that fail validation.
    objects = [
        {"id": 1, "title": " a \r\nb ", "user": {"id": 7, "login": "x"}, "labels": [{"name": "n"}, {"name": "m"}]},
        {"labels": [], "new": {"a": 1}, "id": 2, "draft": True, "body": "", "merged_at": "2024-01-05T10:00:00+02:00"},
        {"id": "x"}, {"id": 3, "closed_at": "yesterday"}]
    landed = spark.createDataFrame([(json.dumps(o), "0" + str(i % 2)) for i, o in enumerate(objects)],
                                   "record string, repository_name string")
    write_raw_json(landed, out_dir)
    write_raw_json(landed.where("repository_name = '01'"), out_dir)
    back = read_landed_objects(spark, out_dir)
    one, two = typed_landings(back).orderBy("id").collect()
    assert (one.repository_name, one.title, tuple(one.user), one.labels) == ("00", " a \r\nb ", ("x", 7), ["n", "m"])
    assert (one.draft, one.body, one.merged_at) == (None, None, None)
    assert (two.repository_name, two.labels, two.draft, two.body, two.user) == ("01", [], True, "", None)
    assert sorted((r.field, r.reason) for r in rejected_landings(back).collect()) \
        == [("closed_at", "bad_timestamp"), ("id", "bad_id")]


def test_reloaded_and_rejected_objects_are_all_that_landed(spark, out_dir):
    d = data_dir("sf0.001")
    valid = ingest.reload_json_raw_zone(spark, d, out_dir)
    rejected = spark.read.parquet(os.path.join(out_dir, "json_raw_zone", "quarantine"))
    assert valid.count() + rejected.count() == latest_landings(read_api_pages(spark, d)).count()


def test_samples_of_a_mart_show_the_same_rows(spark):
    table = spark.createDataFrame([(1, "a"), (2, None)], "n long, t string")
    n, t = warehouse.column_samples("made", table).collect()
    assert tuple(n)[:4] == ("made", 1, "n", "bigint") and tuple(t)[:4] == ("made", 2, "t", "string")
    assert sorted(zip(n.sample_values, t.sample_values)) == [("1", "a"), ("2", None)]


def test_a_review_meets_the_version_in_force_across_spans(spark):
    raw = frame(spark, row(1, "2024-01-05"), row(1, "2024-03-01", merged="2024-03-01"), row(1, "2024-03-01"))
    at = ["2024-01-04", "2024-01-05", "2024-02-20", "2024-02-29", "2024-03-01", "2025-01-01"]
    events = spark.createDataFrame(
        [(i, 1 + (i == 9), "review", None, None, ts(f"{day}T00:00:00Z")) for i, day in enumerate(at + at[:4])]
        + [(0, 1, "review", None, None, ts("2024-01-04T00:00:00Z")), (99, 1, "review", "PENDING", None, None)],
        "event_id long, pr_id long, event_type string, verdict string, user struct<login:string,id:long>, "
        "submitted_at timestamp")
    got = timelines.reviews_with_pr_state(raw, events).collect()
    first, second = ts("2024-01-05T00:00:00Z"), ts("2024-03-01T00:00:00Z")
    assert {r["event_id"]: r["version_from"] and r["version_from"].astimezone(first.tzinfo) for r in got} == {
        0: None, 1: first, 2: first, 3: first, 4: second, 5: second, 6: None, 7: first, 8: first, 9: None}
    assert len(got) == 10 and {r["merged_at"] is None for r in got if r["version_from"]} == {True, False}


def test_a_pull_request_that_ends_as_another_opens_does_not_overlap_it(spark):
    raw = frame(spark, row(1, "2024-01-09", created="2024-01-01", closed="2024-01-09"),
                row(2, "2024-02-09", created="2024-01-09", closed="2024-02-09"),
                row(3, "2024-01-20", created="2024-01-20", closed="2024-01-20"),
                row(4, "2024-01-20", created="2024-01-20", repo="beta", closed="2024-01-02"))
    got = {r[0]: (r[1], r[2]) for r in timelines.peak_open_prs(raw, fixture.registry_df(spark)).collect()}
    assert got["beta"] == (0, None)
    assert got["alpha"][0] == 1 and got["alpha"][1].astimezone(fixture.UTC) == ts("2024-01-01T00:00:00Z")


def test_time_to_merge_counts_open_pull_requests(spark):
    # durations in days: merged after 1, 1 and 3, closed after 1, still open after 9 when last seen
    raw = frame(spark, row(1, "2024-01-06", merged="2024-01-06"), row(2, "2024-01-06", merged="2024-01-06"),
                row(3, "2024-01-08", merged="2024-01-08"), row(4, "2024-01-06", closed="2024-01-06"),
                row(5, "2024-01-05", snapshot="2024-01-14"), row(5, "2024-01-05", snapshot="2024-01-14"))
    raw = raw.withColumn("snapshot_at", F.lit(ts("2024-01-14T00:00:00Z")))
    # unmerged: 3/5 after one day, 3/5 x 1/2 after three
    assert [tuple(r) for r in timelines.cycle_time_with_open_prs(raw, fixture.registry_df(spark)).collect()] \
        == [("alpha", 5, 3, 24.0, 72.0, None, None)]
