"""Invariants on generated inputs: rounding, ordered quantiles, Pareto
curves, and independence from partitioning."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prlens.functions.exprs import cycle_time_hours
from prlens.operators import dashboard as dash
from prlens.operators import reports
from prlens.plans.star import star_from_raw
from tests import fixture

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def half_away(x: float) -> float:
    return math.copysign(math.floor(abs(x) + 0.5), x)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=50, max_size=300))
def test_cycle_time_rounds_half_away_from_zero(spark, seconds):
    rows = [(BASE, BASE + dt.timedelta(seconds=s)) for s in seconds]
    df = spark.createDataFrame(rows, "created_at timestamp, merged_at timestamp")
    got = [r[0] for r in df.select(cycle_time_hours("created_at", "merged_at")).collect()]
    assert got == [half_away(s / 3600.0 * 100.0) / 100.0 for s in seconds]


def generated_raw(spark, seed, n=400):
    """Made-up pull requests over three repositories and a few authors, one
    of them holding most merges."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        repo = rnd.choice(["alpha", "alpha", "alpha", "beta", "gamma"])
        uid = rnd.choice([1, 1, 1, 2, 3, 4, 5, None])
        login = None if uid is None else rnd.choice([f"u{uid}", f"u{uid}"] + (["renamed"] if uid == 5 else []))
        created = BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 60))
        merged = None if rnd.random() < 0.3 else created + dt.timedelta(seconds=rnd.randrange(-3600, 400 * 3600))
        user = None if uid is None else (login, uid)
        rows.append((i, i, repo, "closed" if merged else "open", f"PR {i}", user, created, merged or created,
                     merged, merged, None, None, None, None, BASE))
    return fixture.raw_df(spark, rows)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_quantiles_ordered_and_pareto_rises_to_100(spark, seed):
    star = star_from_raw(generated_raw(spark, seed), fixture.registry_df(
        spark, [(1, "acme", "alpha"), (2, "acme", "beta"), (3, "acme", "gamma")]))
    for r in reports.cycle_time_percentiles(star.fact).collect():
        assert r["p25_hrs"] <= r["p50_median_hrs"] <= r["p75_hrs"] <= r["p90_hrs"]
    curves = {}
    for r in dash.contributor_pareto(star.serving, 120.0).collect():
        curves.setdefault(r["repository_name"], []).append((r["author_rank"], r["cumulative_pct"]))
    for points in curves.values():
        pcts = [p for _, p in sorted(points)]
        assert pcts == sorted(pcts) and math.isclose(pcts[-1], 100.0)
    share = reports.author_merge_share(reports.author_merge_counts(star.serving)).collect()
    totals = {}
    for r in share:
        totals.setdefault(r["repository_name"], []).append((r["author_rank"], r["cumulative_prs"],
                                                            r["repo_total_merged"]))
    for rows in totals.values():
        last = max(rows)
        assert last[1] == last[2]


def test_results_do_not_depend_on_partitioning(spark):
    raw = generated_raw(spark, 7)
    registry = fixture.registry_df(spark, [(1, "acme", "alpha"), (2, "acme", "beta")])
    one = star_from_raw(raw.coalesce(1), registry)
    many = star_from_raw(raw.repartition(13, "title"), registry)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(reports.cycle_time_percentiles(one.fact)) == rows(reports.cycle_time_percentiles(many.fact))
    assert rows(dash.dashboard_kpis(one.serving, 100.0)) == rows(dash.dashboard_kpis(many.serving, 100.0))
    assert rows(dash.cycle_time_box_stats(one.serving, 100.0)) == \
        rows(dash.cycle_time_box_stats(many.serving, 100.0))
    assert rows(reports.top_contributors(reports.author_merge_counts(one.serving))) \
        == rows(reports.top_contributors(reports.author_merge_counts(many.serving)))
