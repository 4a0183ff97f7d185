"""Dashboard jobs: every figure of the dashboard for one selection and cap,
and for every saved view.

``repositories`` selects repositories by exact name (None: all, []: none);
``cap`` is the inclusive cycle-time cap in hours (None: the default cap).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from prlens.operators import dashboard as dash
from prlens.operators import saved_views as sv
from prlens.operators.serving import StarView
from prlens.plans.star import star_from_tables
from prlens.sources.tables import read_saved_views


def serving_view(spark: SparkSession, tables_dir: str) -> StarView:
    return star_from_tables(spark, tables_dir).serving


def _selected(spark, tables_dir, repositories) -> tuple[StarView, StarView]:
    view = serving_view(spark, tables_dir)
    return view, view.select(repositories)


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined serving view with weekday attributes."""
    return serving_view(spark, tables_dir).rows()


def available_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.available_repositories(serving_view(spark, tables_dir))


def cycle_cap_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.cycle_cap_bounds(serving_view(spark, tables_dir))


def detail_records(spark: SparkSession, tables_dir: str,
                   repositories: Iterable[str] | None = None) -> DataFrame:
    return dash.detail_records(_selected(spark, tables_dir, repositories)[1])


def weekday_intake(spark: SparkSession, tables_dir: str,
                   repositories: Iterable[str] | None = None) -> DataFrame:
    return dash.weekday_intake(_selected(spark, tables_dir, repositories)[1])


def kpi_merge_rate(spark: SparkSession, tables_dir: str,
                   repositories: Iterable[str] | None = None) -> DataFrame:
    return dash.kpi_merge_rate(_selected(spark, tables_dir, repositories)[1])


def _capped_args(spark, tables_dir, repositories, cap):
    view, selected = _selected(spark, tables_dir, repositories)
    return selected, dash.resolve_cap(view, cap)


def capped_merged_prs(spark: SparkSession, tables_dir: str,
                      repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.capped_merged_prs(*_capped_args(spark, tables_dir, repositories, cap))


def kpi_median_cycle(spark: SparkSession, tables_dir: str,
                     repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.kpi_median_cycle(*_capped_args(spark, tables_dir, repositories, cap))


def kpi_top3_share(spark: SparkSession, tables_dir: str,
                   repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.kpi_top3_share(*_capped_args(spark, tables_dir, repositories, cap))


def cycle_time_box_stats(spark: SparkSession, tables_dir: str,
                         repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.cycle_time_box_stats(*_capped_args(spark, tables_dir, repositories, cap))


def contributor_pareto(spark: SparkSession, tables_dir: str,
                       repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.contributor_pareto(*_capped_args(spark, tables_dir, repositories, cap))


def dashboard_kpis(spark: SparkSession, tables_dir: str,
                   repositories: Iterable[str] | None = None, cap: float | None = None) -> DataFrame:
    return dash.dashboard_kpis(*_capped_args(spark, tables_dir, repositories, cap))


def _views(spark, tables_dir):
    view = serving_view(spark, tables_dir)
    params = sv.view_parameters(read_saved_views(spark, tables_dir), dash.default_cap_column(view))
    return params, sv.view_selections(params, view), view


def saved_view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    params, selections, view = _views(spark, tables_dir)
    return sv.saved_view_kpis(params, selections, view)


def saved_view_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, selections, view = _views(spark, tables_dir)
    return sv.saved_view_box_stats(selections, view)


def saved_view_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, selections, view = _views(spark, tables_dir)
    return sv.saved_view_pareto(selections, view)


def saved_view_weekday_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, selections, view = _views(spark, tables_dir)
    return sv.saved_view_weekday_intake(selections, view)
