"""Hand-checked answers on the twelve-PR fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prlens.operators import dashboard as dash
from prlens.operators import reports
from prlens.operators.staging import staging_summary
from prlens.plans.star import star_from_raw
from tests import fixture


@pytest.fixture(scope="module")
def star(spark):
    return star_from_raw(fixture.raw_df(spark), fixture.registry_df(spark))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_cycle_time_is_rounded_half_away_from_zero(star):
    got = {r["pr_id"]: r["cycle_time_hours"] for r in star.staging.collect()}
    assert got[101] == 1.0 and got[102] == 66.0 and got[103] == 0.14
    assert got[104] == 120.0 and got[107] == 200.0 and got[205] == 30.0
    assert got[106] is None and got[204] is None


def test_tracked_since(star):
    got = by(star.dim_repositories.collect(), "repository_name")
    assert str(got["alpha"]["tracked_since"]).startswith("2024-01-05 10:00")
    assert str(got["beta"]["tracked_since"]).startswith("2024-01-02 08:00")
    assert got["alpha"]["full_name"] == "acme/alpha" and got["beta"]["repository_id"] == 2


def test_staging_summary(star):
    got = by(staging_summary(star.staging).collect(), "repository_name")
    assert tuple(got["alpha"])[1:] == (7, 6, 66.19, 38.0)
    assert tuple(got["beta"])[1:] == (5, 4, 10.38, 4.75)


def test_cycle_time_percentiles(star):
    got = by(reports.cycle_time_percentiles(star.fact).collect(), "repository_name")
    assert tuple(got["alpha"])[1:] == (6, 3.25, 38.0, 106.5, 160.0)
    assert tuple(got["beta"])[1:] == (4, 3.5, 4.75, 11.63, 22.65)


def test_weekday_velocity_order_and_values(star):
    rows = [tuple(r) for r in reports.weekday_velocity(star.fact).collect()]
    assert rows == [
        ("alpha", "Sunday", 1, 1, 0.14), ("alpha", "Monday", 3, 3, 120.0),
        ("alpha", "Friday", 2, 2, 33.5), ("alpha", "Saturday", 1, 0, None),
        ("beta", "Tuesday", 2, 2, 3.0), ("beta", "Wednesday", 2, 1, 5.5),
        ("beta", "Thursday", 1, 1, 30.0),
    ]


def test_top_contributors(star):
    share = reports.author_merge_share(reports.author_merge_counts(star.serving))
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.top_contributors(reports.author_merge_counts(star.serving)).collect()}
    assert got == {
        ("alpha", "ann"): (2, 40.0, 40.0), ("alpha", "bob"): (1, 20.0, 60.0),
        ("alpha", "cy"): (1, 20.0, 80.0), ("alpha", "dee"): (1, 20.0, 100.0),
        ("beta", "eve"): (2, 50.0, 50.0), ("beta", "ann"): (1, 25.0, 75.0),
        ("beta", "fay"): (1, 25.0, 100.0),
    }
    assert by(reports.authors_to_threshold(share).collect(), "repository_name")["alpha"]["authors_to_80"] == 3


def test_top_contributors_cut_keeps_login_order(star):
    counts = reports.author_merge_counts(star.serving)
    got = sorted((r[0], r[1]) for r in reports.top_contributors(counts, n=2).collect())
    assert got == [("alpha", "ann"), ("alpha", "bob"), ("beta", "ann"), ("beta", "eve")]


def test_dashboard_figures(star):
    view = star.serving
    assert tuple(dash.cycle_cap_bounds(view).first()) == (200.0, 120.0)
    cap = dash.resolve_cap(view, None)
    assert tuple(dash.kpi_merge_rate(view).first())[:2] == (11, 9)
    assert dash.kpi_merge_rate(view).first()["merge_rate"] == pytest.approx(900 / 11)
    assert dash.kpi_median_cycle(view, cap).first()[0] == 4.75
    assert dash.kpi_top3_share(view, cap).first()[0] == pytest.approx(75.0)
    kpis = dash.dashboard_kpis(view, cap).first()
    assert (kpis["cap_used"], kpis["total_prs"], kpis["merged_prs"]) == (120.0, 11, 9)
    assert kpis["median_cycle"] == 4.75 and kpis["top3_share"] == pytest.approx(75.0)
    box = {r[0]: tuple(r)[1:] for r in dash.cycle_time_box_stats(view, cap).collect()}
    assert box["alpha"] == pytest.approx((4, 0.785, 33.5, 79.5, 0.14, 120.0, 0))
    assert box["beta"] == pytest.approx((4, 3.5, 4.75, 11.625, 2.0, 5.5, 1))
    pareto = {(r[0], r[1]): (r[2], r[3]) for r in dash.contributor_pareto(view, cap).collect()}
    assert pareto == {("alpha", "ann"): (2, 50.0), ("alpha", "bob"): (1, 75.0), ("alpha", "cy"): (1, 100.0),
                      ("beta", "eve"): (2, 50.0), ("beta", "ann"): (1, 75.0), ("beta", "fay"): (1, 100.0)}
    intake = {(r[0], r[1]): r[3] for r in dash.weekday_intake(view).collect()}
    assert intake == {("alpha", "Sunday"): 1, ("alpha", "Monday"): 2, ("alpha", "Friday"): 2,
                      ("alpha", "Saturday"): 1, ("beta", "Tuesday"): 2, ("beta", "Wednesday"): 2,
                      ("beta", "Thursday"): 1}


def test_empty_selection_gives_zero_kpis_and_no_rows(star):
    none = star.serving.select([])
    assert tuple(dash.dashboard_kpis(none, 120.0).first()) == (120.0, 0, 0, 0.0, 0.0, 0.0)
    assert dash.weekday_intake(none).count() == 0
    assert dash.cycle_time_box_stats(none, 120.0).count() == 0
    assert dash.detail_records(none).count() == 0


def test_selection_counts_each_name_once(star):
    one = star.serving.select(["beta", "beta", "gamma"])
    assert tuple(dash.kpi_merge_rate(one).first())[:2] == (5, 4)


def test_no_merges_fall_back_to_200_hours(spark):
    rows = [r for r in fixture.raw_rows() if r[9] is None]
    view = star_from_raw(fixture.raw_df(spark, rows), fixture.registry_df(spark)).serving
    assert tuple(dash.cycle_cap_bounds(view).first()) == (200.0, 120.0)
    kpis = dash.dashboard_kpis(view, 120.0).first()
    assert (kpis["median_cycle"], kpis["top3_share"]) == (0.0, 0.0)
    assert reports.cycle_time_percentiles(star_from_raw(fixture.raw_df(spark, rows),
                                                        fixture.registry_df(spark)).fact).count() == 0


def test_cap_below_a_value_drops_it_without_changing_merge_rate(star):
    view = star.serving
    capped = dash.capped_merged_prs(view, 119.99)
    assert capped.where(F.col("pr_id") == 104).count() == 0
    assert dash.kpi_merge_rate(view).first()["merged_prs"] == 9


def test_repeated_pr_and_renamed_login(spark):
    rows = fixture.raw_rows()
    again = list(rows[0])
    rows.append(tuple(again))                      # PR 101 landed twice
    renamed = list(rows[1])
    renamed[5] = ("ann2", 1)                       # PR 102 under a new login of account 1
    rows[1] = tuple(renamed)
    star = star_from_raw(fixture.raw_df(spark, rows), fixture.registry_df(spark))
    assert star.fact.count() == 13
    assert star.dim_authors.count() == 7
    # 12 view rows with the repeat; account 1's four fact rows appear once more
    # under its second login.
    assert star.view.count() == 12 + 4
    assert dash.kpi_merge_rate(star.serving).first()["total_prs"] == 12 + 4
    counts = {(r[0], r[1]): r[2] for r in reports.author_merge_counts(star.serving).collect()}
    assert counts[("alpha", "ann")] == 3 and counts[("alpha", "ann2")] == 3


def test_unregistered_name_keeps_fact_row_and_leaves_reports(spark):
    rows = fixture.raw_rows()
    extra = list(rows[0])
    extra[0], extra[2] = 999, "ALPHA"
    rows.append(tuple(extra))
    star = star_from_raw(fixture.raw_df(spark, rows), fixture.registry_df(spark))
    fact = {r["pr_id"]: r for r in star.fact.collect()}
    assert fact[999]["repository_id"] is None
    assert star.view.where(F.col("pr_id") == 999).count() == 0
    names = {r[0] for r in reports.cycle_time_percentiles(star.fact).collect()}
    assert names == {"alpha", "beta"}


def test_session_time_zone_does_not_move_weekdays(spark, star):
    before = sorted(tuple(r) for r in dash.weekday_intake(star.serving).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in dash.weekday_intake(star.serving).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_negative_cycle_time_passes_the_cap(spark):
    rows = fixture.raw_rows()
    early = list(rows[0])
    early[9] = early[6] - dt.timedelta(hours=2)          # PR 101 merged before it was created
    early[8], early[7] = early[9], early[9]
    rows[0] = tuple(early)
    star = star_from_raw(fixture.raw_df(spark, rows), fixture.registry_df(spark))
    capped = {r["pr_id"]: r["cycle_time_hours"] for r in dash.capped_merged_prs(star.serving, 120.0).collect()}
    assert capped[101] == -2.0
    low = {r[0]: r["whisker_low"] for r in dash.cycle_time_box_stats(star.serving, 120.0).collect()}
    assert low["alpha"] == -2.0


def test_author_without_login(spark):
    rows = fixture.raw_rows()
    nameless = list(rows[6])
    nameless[5] = (None, 4)                               # PR 107's account has no login
    rows[6] = tuple(nameless)
    star = star_from_raw(fixture.raw_df(spark, rows), fixture.registry_df(spark))
    counts = {(r[0], r[1]): r[2] for r in reports.author_merge_counts(star.serving).collect()}
    assert counts[("alpha", None)] == 1
    view = star.serving
    pareto = {r[1] for r in dash.contributor_pareto(view, 250.0).collect() if r[0] == "alpha"}
    assert None not in pareto
    # Within a 250 h cap there are 9 capped rows (PR 105 has no author); PR 107
    # (200 h, no login) counts only in the denominator; the top three logins
    # hold ann 3 + eve 2 + one of the single merges.
    assert dash.kpi_top3_share(view, 250.0).first()[0] == pytest.approx(6 / 9 * 100)
