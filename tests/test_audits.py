"""Hand-checked answers of the audits on small made-up tables with every kind of fault."""

from prlens.operators import quality
from prlens.schemas import RAW_PR, REGISTRY
from tests import fixture
from tests.fixture import ts

JAN, FEB = ts("2024-01-05T00:00:00Z"), ts("2024-02-05T00:00:00Z")


def raw_row(pid, repo="alpha", state="open", user=("ann", 1), closed=None, merged=None, updated=FEB, snapshot=FEB):
    return (pid, pid, repo, state, "title", user, FEB, updated, closed, merged, None, None, None, None, snapshot)


def raw(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_PR)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns or frame.columns).collect()), key=str)


def test_registry_with_every_problem(spark):
    registry = spark.createDataFrame([
        (1, "acme", "fine"), (2, "acme", "one"), (2, "acme", "two"), (3, "acme", "same"), (4, "acme", "same"),
        (5, "acme", "Case"), (6, "acme", "case"), (7, None, "ownerless"), (8, "acme", None)], REGISTRY)
    assert rows(quality.validate_registry(registry), "repository_id", "problem") == [
        (2, "duplicate_id"), (2, "duplicate_id"), (3, "duplicate_name"), (4, "duplicate_name"),
        (5, "case_collision"), (6, "case_collision"), (7, "null_field"), (8, "null_field")]


def test_renamed_authors(spark):
    table = raw(spark, raw_row(1, user=("b", 1)), raw_row(2, user=("a", 1)), raw_row(3, user=("a", 1)),
                raw_row(4, user=(None, 1)), raw_row(5, user=("A", 2)), raw_row(6, user=None))
    assert rows(quality.renamed_authors(table)) == [(1, 2, ["a", "b"])]


def test_duplicate_records(spark):
    table = raw(spark, raw_row(1), raw_row(1), raw_row(1, updated=JAN), raw_row(1, snapshot=JAN), raw_row(2))
    assert rows(quality.duplicate_pr_records(table)) == [(1, 4, 3, 2)]


def test_unregistered_repositories(spark):
    table = raw(spark, raw_row(1), raw_row(2, repo="Alpha"), raw_row(3, repo="Alpha"), raw_row(4, repo="gamma"))
    assert rows(quality.unregistered_repositories(table, fixture.registry_df(spark))) \
        == [("Alpha", 2, "alpha"), ("gamma", 1, None)]


def test_states_and_negative_times(spark):
    table = raw(spark, raw_row(1), raw_row(2, closed=FEB), raw_row(3, merged=FEB), raw_row(4, state="closed"),
                raw_row(5, state="Open"), raw_row(6, state="closed", closed=JAN, merged=JAN))
    assert rows(quality.state_inconsistencies(table), "id", "issue") == [
        (2, "open_but_closed"), (3, "merged_without_closed_at"), (3, "open_but_merged"),
        (4, "closed_without_closed_at"), (5, "unknown_state"), (6, "merged_before_created")]
    assert rows(quality.negative_cycle_times(table), "id", "cycle_time_hours") == [(6, -744.0)]


def test_quality_report(spark):
    table = raw(spark, raw_row(1), raw_row(1), raw_row(2, repo="gamma", user=None), raw_row(3, user=(None, 3)),
                raw_row(4, merged=JAN))
    counts = {r[0]: r[1] for r in quality.staging_quality_report(table, fixture.registry_df(spark)).collect()}
    expected = {"unregistered_repository": 1, "missing_author": 1, "author_without_login": 1,
                "merged_before_created": 1, "open_but_merged": 1, "merged_without_closed_at": 1}
    assert {name: counts[name] for name in expected} == expected and len(counts) == 8
