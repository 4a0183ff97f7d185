"""Saved views against per-view brute force, sketch error bounds, exports."""

import math
import os

import pytest
from pyspark.sql import functions as F

from prlens.operators import approx, saved_views as sv
from prlens.operators import dashboard as dash
from prlens.plans import dashboard, warehouse
from prlens.plans.star import star_from_tables
from prlens.schemas import SAVED_VIEW
from prlens.sources.tables import read_saved_views
from tests.conftest import data_dir
from tests.fixture import SNAPSHOT, write_tables

DIRS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


def rows(df, drop=()):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for k, v in r.asDict().items()
                        if k not in drop) for r in df.collect())


@pytest.mark.parametrize("tables", [d for d in DIRS if d == "odd"] or DIRS[:1])
def test_saved_views_equal_one_selection_at_a_time(spark, tables):
    d = data_dir(tables)
    view = star_from_tables(spark, d).serving
    default = dash.default_cap(view)
    kpis = {r["view_id"]: r for r in dashboard.saved_view_kpis(spark, d).collect()}
    box = dashboard.saved_view_box_stats(spark, d)
    pareto = dashboard.saved_view_pareto(spark, d)
    intake = dashboard.saved_view_weekday_intake(spark, d)
    for v in read_saved_views(spark, d).collect():
        cap = default if v["cap_hours"] is None else v["cap_hours"]
        selected = view.select(v["repositories"])
        rows_ = selected.rows()
        capped = rows_.where(dash.capped_condition(cap))
        one = dash.dashboard_kpis(selected, cap).first()
        assert one["total_prs"] == rows_.count() and one["merged_prs"] == rows_.where("is_merged").count()
        got = kpis[v["view_id"]]
        assert (got["cap_used"], got["total_prs"], got["merged_prs"]) == \
            (one["cap_used"], one["total_prs"], one["merged_prs"])
        for k in ("merge_rate", "median_cycle", "top3_share"):
            assert got[k] == pytest.approx(one[k], abs=1e-9)
        mine = F.col("view_id") == v["view_id"]
        assert rows(box.where(mine), drop=("view_id",)) == rows(dash.cycle_time_box_stats(selected, cap))
        assert rows(pareto.where(mine), drop=("view_id",)) == rows(dash.contributor_pareto(selected, cap))
        assert rows(intake.where(mine), drop=("view_id",)) == rows(dash.weekday_intake(selected))
        per_login = capped.where("author_username IS NOT NULL").groupBy("author_username").count()
        assert sorted(r[1] for r in per_login.collect()) == \
            sorted(r["merges"] for r in dash.contributor_pareto(selected, cap)
                   .groupBy("author_username").agg(F.sum("merges").alias("merges")).collect())


@pytest.mark.parametrize("tables", DIRS)
def test_approximate_percentiles_are_within_one_percent_rank(spark, tables):
    fact = star_from_tables(spark, data_dir(tables)).fact
    merged = fact.where(F.col("repository_id").isNotNull() & F.col("merged_at").isNotNull())
    values = {}
    for r in merged.select("repository_name", "cycle_time_hours").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_cycle_time_percentiles(fact).collect():
        xs = values[r["repository_name"]]
        n = len(xs)
        assert r["merged_prs_count"] == n
        got = [r["p25_hrs"], r["p50_median_hrs"], r["p75_hrs"], r["p90_hrs"]]
        assert got == sorted(got)
        for f, v in zip((0.25, 0.5, 0.75, 0.9), got):
            assert sum(x < v for x in xs) <= math.ceil((f + 0.01) * n)
            assert sum(x <= v for x in xs) >= math.floor((f - 0.01) * n)


@pytest.mark.parametrize("tables", DIRS)
def test_approximate_distinct_authors_within_two_percent(spark, tables):
    staging = star_from_tables(spark, data_dir(tables)).staging
    exact = {r[0]: r[1] for r in staging.groupBy("repository_name")
             .agg(F.countDistinct("author_user_id")).collect()}
    for r in approx.approx_distinct_authors(staging).collect():
        assert abs(r["approx_authors"] - exact[r["repository_name"]]) <= round(0.02 * exact[r["repository_name"]])


@pytest.mark.parametrize("tables", DIRS)
def test_heavy_hitters_meet_their_bounds(spark, tables):
    fact = star_from_tables(spark, data_dir(tables)).fact
    merged = fact.where(F.col("repository_id").isNotNull() & F.col("merged_at").isNotNull()
                        & F.col("author_id").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in merged.groupBy("repository_name", "author_id").count().collect()}
    m = {r[0]: r[1] for r in merged.groupBy("repository_name").count().collect()}
    got = {(r[0], r[1]): r[2] for r in approx.heavy_hitter_authors(fact).collect()}
    for key, c in exact.items():
        if c >= 0.01 * m[key[0]]:
            assert key in got
        if c < 0.005 * m[key[0]]:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * m[key[0]]


def test_export_round_trips_every_mart(spark, out_dir):
    d = data_dir("sf0.01")
    report = {r["table_name"]: r for r in warehouse.export_marts(spark, d, out_dir).collect()}
    star = star_from_tables(spark, d)
    for name, df in (("dim_repositories", star.dim_repositories), ("dim_authors", star.dim_authors),
                     ("fact_pull_requests", star.fact)):
        back = spark.read.parquet(os.path.join(out_dir, "export", name))
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert report[name]["row_count"] == df.count() and report[name]["size_kb"] > 0
    again = {r["table_name"]: r["row_count"] for r in warehouse.export_marts(spark, d, out_dir).collect()}
    assert again == {k: v["row_count"] for k, v in report.items()}


def test_build_star_schema_counts(spark, out_dir):
    d = data_dir("sf0.01")
    got = {r[0]: r[1] for r in warehouse.build_star_schema(spark, d, out_dir).collect()}
    raw = spark.read.parquet(os.path.join(d, "raw_prs.parquet"))
    assert got["fact_pull_requests"] == raw.count()
    assert got["dim_repositories"] == raw.select("repository_name").distinct().count()
    assert got["dim_authors"] == raw.where("user.id IS NOT NULL").select("user.id", "user.login").distinct().count()


def test_views_with_one_cap_share_the_curves_of_a_repository(spark, tmp_path, monkeypatch):
    """The rows that are ranked do not grow with the number of views."""
    curve, ranked = sv.pareto_from_counts, []
    monkeypatch.setattr(sv, "pareto_from_counts", lambda counts, *rest: ranked.append(counts.count()) or curve(counts, *rest))
    results = []
    for views in (2, 20):
        folder = tmp_path / str(views)
        folder.mkdir()
        saved = spark.createDataFrame([(i, f"View {i}", None, 48.0, None, SNAPSHOT) for i in range(views)], SAVED_VIEW)
        results.append(dashboard.saved_view_pareto(spark, write_tables(spark, str(folder), saved_views=saved)).count())
    assert ranked[0] == ranked[1] > 0
    assert results[1] == 10 * results[0] > 0
