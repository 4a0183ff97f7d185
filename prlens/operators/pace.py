"""When a repository's merge pace changed.

Merges are counted per week by Spark; a repository's series is then as short as its
history in weeks, whatever the number of pull requests, and is split on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.functions.exprs import utc_date
from prlens.operators.timelines import lives

PENALTY = 3.0              # times the variance and the logarithm of the weeks, per change
TOLERANCE = 1e-9           # totals closer than this, relative to the greater, are equal


def steady_periods(counts: np.ndarray) -> list[int]:
    """First weeks of the periods that a weekly series is best split into.

    The sum of squared deviations from each period's mean, plus a penalty for each
    change, is least. Of equal totals the fewest changes win, then the earliest
    ones. Every split is weighed once, by dynamic programming from the last week on.
    """
    n = len(counts)
    x = counts.astype(float)
    variance = float((np.diff(x) ** 2).sum() / (2 * (n - 1))) if n > 1 else 0.0
    penalty = PENALTY * variance * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    total, changes, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n], changes[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = np.maximum(inside, 0.0) + penalty + total[ends]
        least = totals.min()
        near = ends[totals <= least + TOLERANCE * max(abs(least), squares[n] * 1e-6)]
        fewest = near[changes[near] == changes[near].min()]
        following[start] = fewest[0]
        total[start], changes[start] = totals[fewest[0] - start - 1], changes[fewest[0]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    return starts


def pace_changes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Periods of steady weekly merges per registered repository.

    Weeks begin on Monday in UTC and run from a repository's first merge to the last
    merge anywhere, those without a merge included.
    """
    week = F.date_trunc("week", utc_date("merged_at").cast("timestamp_ntz")).cast("date")
    weeks = lives(raw, registry).where("merged_at IS NOT NULL").groupBy("repository_name", week.alias("week")).agg(
        F.count(F.lit(1)).alias("merges"))
    last = weeks.agg(F.max("week")).scalar()
    weeks = weeks.withColumn("last", last)

    def split(table: pd.DataFrame) -> pd.DataFrame:
        first = pd.Timestamp(table["week"].min())
        place = (pd.to_datetime(table["week"]) - first).dt.days // 7
        n = int((pd.Timestamp(table["last"].iloc[0]) - first).days // 7) + 1
        counts = np.bincount(place, table["merges"], n)
        starts = steady_periods(counts)
        ends = [*starts[1:], n]
        return pd.DataFrame({
            "repository_name": table["repository_name"].iloc[0],
            "period_start": [(first + pd.Timedelta(weeks=int(a))).date() for a in starts],
            "weeks": [b - a for a, b in zip(starts, ends)],
            "merges_per_week": [counts[a:b].mean() for a, b in zip(starts, ends)]})

    return weeks.groupBy("repository_name").applyInPandas(
        split, "repository_name string, period_start date, weeks int, merges_per_week double")
