"""The serving view, aggregated before it is joined.

The star view joins each registered fact row with *every* author row of its
author id. Every non-NULL author id has at least one author row (the
dimension is built from the same staging rows), so the join drops exactly the
rows without an author id and otherwise only repeats a row once per login of
its id. Any additive figure over the view (a count, a sum) can therefore be
computed from fact rows alone:

* grouped by login: aggregate fact rows per author id and join the much smaller
  aggregate to (id, login) pairs;
* not grouped by login: count each fact row once for every login of its id.
  Few ids have several logins; those are looked up first, so that Spark knows
  their size when it plans the join.

Each figure filters the fact rows first and groups them by its own keys, so only
the combined counts of those keys are shuffled.
:meth:`StarView.rows` gives the joined
rows for listings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.functions.exprs import day_name, dow_index
from prlens.operators.marts import registered_facts, star_view

LOGIN = "author_username"
# Measures of a fact row: 1, and 1 if it has a pr_id.
ROWS = "rows"
WITH_ID = "with_id"
# View columns that are derived from fact columns.
DERIVED = {"day_created": lambda: day_name("created_at"), "dow_index": lambda: dow_index("created_at")}


class StarView:
    """The serving view of a fact table and an author dimension, optionally
    restricted to a repository selection."""

    def __init__(self, fact: DataFrame, authors: DataFrame, repositories: Iterable[str] | None = None):
        self.fact = fact
        self.authors = authors
        self.repositories = None if repositories is None else sorted(set(repositories))

    def select(self, repositories: Iterable[str] | None) -> "StarView":
        """The view restricted to the named repositories (None: all; []: none)."""
        return StarView(self.fact, self.authors, repositories)

    def facts(self) -> DataFrame:
        """Fact rows that reach the view (registered, with an author id), with
        the weekday columns, before the author join."""
        f = registered_facts(self.fact).where(F.col("author_id").isNotNull())
        if self.repositories is not None:
            f = f.where(F.col("repository_name").isin(self.repositories)) if self.repositories \
                else f.where(F.lit(False))
        return f.withColumn("day_created", DERIVED["day_created"]()) \
                .withColumn("dow_index", DERIVED["dow_index"]())

    def rows(self) -> DataFrame:
        """The joined view rows (for listings)."""
        v = star_view(self.fact, self.authors)
        if self.repositories is None:
            return v
        if not self.repositories:
            return v.where(F.lit(False))
        return v.where(F.col("repository_name").isin(self.repositories))

    @cached_property
    def _logins(self) -> DataFrame:
        return self.authors.select("author_id", LOGIN)

    @cached_property
    def _several_logins(self) -> DataFrame:
        """Ids with more than one login. Held in the executors, so the planner broadcasts them only if they are few."""
        held = self.authors.groupBy("author_id").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").persist()
        held.count()
        return held

    def aggregate(self, keys: Iterable[str], measures: Mapping[str, Column],
                  where: Column | None = None, derived: Mapping[str, Column] | None = None) -> DataFrame:
        """Additive ``measures`` summed over the view rows, grouped by ``keys``
        (view columns, the login included, or columns of ``derived``, which are
        added in turn and may use earlier ones).

        Measures, ``where`` and ``derived`` are expressions over the fact's
        columns, ``rows`` and ``with_id``. The result equals grouping the
        joined view, without joining fact-sized data.
        """
        keys = list(keys)
        f = self.facts()
        if where is not None:
            f = f.where(where)
        f = f.withColumns({ROWS: F.lit(1), WITH_ID: F.col("pr_id").isNotNull().cast("int")})
        for name, column in (derived or {}).items():
            f = f.withColumn(name, column)
        if LOGIN in keys:
            per_id = f.groupBy(*[k for k in keys if k != LOGIN], "author_id").agg(
                *[F.sum(c).alias(name) for name, c in measures.items()])
            out = per_id.join(self._logins, "author_id").groupBy(*keys).agg(*[F.sum(n).alias(n) for n in measures])
        else:
            logins = F.coalesce("_k", F.lit(1))
            out = f.join(self._several_logins, "author_id", "left").groupBy(*keys).agg(
                *[F.sum(c * logins).alias(name) for name, c in measures.items()])
        return out.select(*keys, *[F.col(n).cast("long").alias(n) for n in measures])

    def max_cycle_time(self) -> DataFrame:
        """Largest cycle time of the view: repeats do not change a maximum, so
        no join is needed."""
        return self.facts().agg(F.max("cycle_time_hours").alias("mx"))

    def repository_names(self) -> DataFrame:
        """Distinct repository names of the view, without the join."""
        return self.facts().select("repository_name").distinct()
