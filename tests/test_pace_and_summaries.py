"""Pace changes and mergeable summaries against brute force."""

import itertools
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from prlens.operators import summaries
from prlens.operators.pace import steady_periods
from prlens.plans import lifecycle
from prlens.sources.tables import read_raw_prs, read_registry
from tests.compare import duck
from tests.conftest import data_dir


def cheapest(x):
    """First weeks of the best split among all splits."""
    n = len(x)
    v = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1)) if n > 1 else 0
    best = None
    for changes in range(n):
        for inner in itertools.combinations(range(1, n), changes):
            starts = [0, *inner]
            cost = sum(np.var(x[a:b]) * (b - a) for a, b in zip(starts, [*inner, n])) + 3 * v * math.log(n) * changes
            if best is None or cost < best[0] - 1e-9 * max(1, best[0]):
                best = cost, starts
    return best[1]


def test_periods_are_the_cheapest_split():
    rng = random.Random(3)
    for n in (1, 2, 5, 9, 11):
        for _ in range(15):
            x = [rng.randrange(4) + 9 * (i > n // 2) * rng.randrange(2) for i in range(n)]
            assert steady_periods(np.array(x)) == cheapest(x), x
    assert steady_periods(np.full(200, 7)) == [0]
    assert steady_periods(np.array([2, 3] * 30 + [12, 13] * 30)) == [0, 60]


def test_periods_cover_all_weeks_and_merges(spark):
    d = data_dir("sf0.01")
    _, merged = duck(d, """
        WITH latest AS (SELECT * FROM raw_prs WHERE repository_name IN (SELECT repository_name FROM repositories)
                        QUALIFY rank() OVER (PARTITION BY repository_name, id ORDER BY updated_at DESC, snapshot_at DESC) = 1)
        , prs AS (SELECT repository_name, id, max(timezone('UTC', merged_at)) AS done FROM latest GROUP BY ALL)
        SELECT repository_name, count(done), CAST(date_trunc('week', min(done)) AS DATE), (SELECT date_trunc('week', max(done)) FROM prs)
        FROM prs GROUP BY repository_name HAVING count(done) > 0""")
    got = {}
    for r in lifecycle.pace_changes(spark, d).orderBy("repository_name", "period_start").collect():
        got.setdefault(r.repository_name, []).append(r)
    assert got.keys() == {m[0] for m in merged}
    for name, n, first, last in merged:
        rows = got[name]
        assert rows[0].period_start == first and sum(r.weeks for r in rows) == (last.date() - first).days // 7 + 1
        assert round(sum(r.weeks * r.merges_per_week for r in rows), 6) == n
        assert all((b.period_start - a.period_start).days == 7 * a.weeks for a, b in zip(rows, rows[1:]))


LEVELS_SQL = """
WITH r AS (SELECT repository_name, strftime(timezone('UTC', created_at), '%Y-%m') AS month, merged_at, "user".id AS author,
                  round((epoch(merged_at)::BIGINT - epoch(created_at)::BIGINT) / 3600.0::DOUBLE * 100) / 100 AS hrs
           FROM raw_prs WHERE repository_name IN (SELECT repository_name FROM repositories))
SELECT repository_name, month, count(*), count(merged_at), count(DISTINCT author), list(hrs) FILTER (WHERE merged_at IS NOT NULL)
FROM r GROUP BY CUBE (repository_name, month)
"""


def within_bounds(rows, expected):
    got = {(r.repository_name, r.month): r for r in rows}
    assert len(got) == len(rows) == len(expected)
    for name, month, opened, merged, authors, hours in expected:
        r = got[name, month]
        assert (r.prs_opened, r.prs_merged) == (opened, merged)
        assert abs(r.authors - authors) <= round(0.02 * authors)
        if merged:
            n, median = len(hours), r.median_cycle_hrs
            assert min(hours) <= median <= max(hours)
            assert sum(h < median - 1e-9 for h in hours) <= math.ceil(0.51 * n)
            assert sum(h <= median + 1e-9 for h in hours) >= math.floor(0.49 * n)
        else:
            assert r.median_cycle_hrs is None


def test_summaries_answer_every_level_however_rows_landed(spark, out_dir):
    d = data_dir("sf0.01")
    _, expected = duck(d, LEVELS_SQL)
    within_bounds(lifecycle.velocity_summaries(spark, d, out_dir).collect(), expected)
    raw, registry, path = read_raw_prs(spark, d), read_registry(spark, d), os.path.join(out_dir, "portions")
    for part in (2, 0, 1, 0):
        held = lifecycle.fold_summaries(raw.where(F.pmod(F.xxhash64("id"), F.lit(3)) == part), registry, path, str(part))
    within_bounds(summaries.velocity_at_every_level(held).collect(), expected)
