"""Standing of reviewers, sittings and first reviews of a few made-up accounts."""

import random

import numpy as np
import pytest

from prlens.operators import lifecycle, reviewers
from prlens.plans import streams
from prlens.schemas import REVIEW_EVENT
from tests import fixture
from tests.fixture import ts
from tests.test_lifecycle import frame, row


def events(spark, *rows):
    """Comments given as (event id, pull request, account, instant)."""
    return spark.createDataFrame([(e, p, "comment", None, a and ("x", a), at and ts(at)) for e, p, a, at in rows],
                                 REVIEW_EVENT)


def dense_influence(links):
    """The standings as the solution of the linear equations."""
    accounts = sorted({a for _, u, v in links for a in (u, v)})
    at = {a: i for i, a in enumerate(accounts)}
    weight = np.zeros((len(at), len(at)))
    for _, author, reviewer in links:
        weight[at[reviewer], at[author]] += 1
    given = weight.sum(axis=0)
    flow = np.where(given > 0, weight / np.where(given > 0, given, 1), 1 / len(at))
    solved = np.linalg.solve(np.eye(len(at)) - 0.85 * flow, np.full(len(at), 0.15 / len(at)))
    return dict(zip(accounts, solved))


@pytest.mark.parametrize("chain", [False, True])
def test_influence_solves_its_equations(spark, chain):
    dice = random.Random(3)
    pairs = [(p, p % 12, p % 12 + 1) for p in range(1, 60)] if chain \
        else [(p, dice.randrange(1, 9), dice.randrange(1, 14)) for p in range(1, 80)]
    raw = frame(spark, *[row(p, "2024-01-05", author=a or None) for p, a, _ in pairs for _ in range(2)])
    seen = events(spark, *[(p, p, v, "2024-01-06T00:00:00Z") for p, _, v in pairs for _ in range(2)])
    links = [(p, a, v) for p, a, v in pairs if a and a != v]
    expected = dense_influence(links)
    got = {r.account_id: r for r in reviewers.reviewer_influence(raw, seen).collect()}
    assert got.keys() == expected.keys()
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    for account, r in got.items():
        assert r.influence == pytest.approx(expected[account], rel=1e-3)
        assert r.reviewed_prs == sum(v == account for _, _, v in links)


def test_influence_of_nobody(spark):
    assert reviewers.reviewer_influence(frame(spark), events(spark)).collect() == []


def test_sittings_join_across_weeks_and_end_after_the_gap(spark):
    # weeks begin on Thursdays, as 1 January 1970 was one
    seen = events(spark, (1, 1, 7, "2024-01-03T23:00:00Z"), (2, 2, 7, "2024-01-04T01:00:00Z"),
                  (2, 2, 7, "2024-01-04T01:00:00Z"), (3, 1, 7, "2024-01-04T03:00:01Z"), (4, 1, None, "2024-01-04T03:00:01Z"),
                  (5, 1, 7, None), (6, 9, 8, "2024-01-04T01:00:00Z"), (7, 9, 8, "2024-01-04T01:00:00Z"))
    got = sorted(tuple(r) for r in reviewers.review_sessions(seen).collect())
    assert got == [(7, ts("2024-01-03T23:00:00Z").replace(tzinfo=None), ts("2024-01-04T01:00:00Z").replace(tzinfo=None), 2, 2),
                   (7, ts("2024-01-04T03:00:01Z").replace(tzinfo=None), ts("2024-01-04T03:00:01Z").replace(tzinfo=None), 1, 1),
                   (8, ts("2024-01-04T01:00:00Z").replace(tzinfo=None), ts("2024-01-04T01:00:00Z").replace(tzinfo=None), 2, 1)]


def test_late_rows_correct_first_reviews_after_a_restart(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    registry = fixture.registry_df(spark)
    registry.write.parquet(f"{tables}/repositories.parquet")

    def land(raw, seen):
        raw.write.mode("append").parquet(f"{tables}/raw_prs.parquet")
        seen.write.mode("append").parquet(f"{tables}/review_events.parquet")
        got = streams.stream_first_reviews(spark, tables, out).select("pr_id", "latency_hrs").collect()
        return sorted(tuple(r) for r in got)

    first = events(spark, (1, 1, 2, "2024-01-05T06:00:00Z"), (2, 1, 3, "2024-01-05T08:00:00Z"),
                   (3, 2, 2, "2024-01-04T12:00:00Z"), (4, 3, 2, "2024-01-05T05:00:00Z"))
    assert land(frame(spark, row(1, "2024-01-05"), row(2, "2024-01-05")), first) == [(1, 6.0)]
    later = frame(spark, row(1, "2024-01-06", author=2), row(2, "2024-01-06", created="2024-01-04"), row(3, "2024-01-05"))
    assert land(later, first.limit(1)) == [(1, 8.0), (2, 12.0), (3, 5.0)]
    raw, seen = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("raw_prs", "review_events"))
    assert lifecycle.review_latency(raw, registry, seen).where("repository_name = 'alpha'").first().reviewed_prs == 3
