"""Joins on values of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 2_000


def join_facts(rows: DataFrame, facts: DataFrame, value: str, count: str) -> DataFrame:
    """The rows whose value has facts, with these; ``count`` says how many rows hold the value.

    A value that holds more than one in ``SHARES`` of all rows is met by broadcast, so
    its rows stay where they are. There are fewer than ``SHARES`` of them, however
    large the table. All others are joined by a shuffle. Facts are unique by
    value. They are read twice, so they should be stored.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > total / SHARES
    met = rows.join(F.broadcast(facts.filter(hot)), value, "left")
    rest = met.filter(F.col(count).isNull()).select(*rows.columns).join(facts.filter(~hot), value, "left")
    return met.unionByName(rest).filter(F.col(count).isNotNull())
