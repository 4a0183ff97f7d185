"""Links between similar documents of a group, confirmed inside the task that compares them.

Documents that share a sketch value form a group. A very common passage can put
many unlike documents into one, so a group is compared tile by tile, and a task
returns links only, at most one for each of its members and groups of copies:
what leaves it never grows with the square of the group. A print, a row of
minimum hashes, tells which pairs have a chance; the shingles decide.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.llm.hot_values import join_facts
from prlens.llm.stored import stored
from prlens.llm.wordspans import Words, byte_slices, ragged_positions

VALUES = 128               # two-byte values of a print
TILE_WORDS = 3_000_000     # words of the members that one task compares with as many others
_TABLE = 1 << 22


@dataclass(frozen=True)
class Measure:
    """How two texts are compared by their shingles.

    ``names`` gives hashes of the shingles of all texts of a slice, of which 32 bits are
    compared, and the first of each text.
    ``share`` is the similarity of two texts, at most the ratio of their numbers of
    shingles. ``bound`` is an upper bound of it for several texts at once, from the places
    of their shingles that the asking text has.
    """

    names: Callable[[Words], tuple[np.ndarray, np.ndarray]]
    share: Callable[[np.ndarray, np.ndarray], float]
    bound: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    least: float
    chance: float


class Members:
    """The members of a group that one task compares.

    They take turns in the order of keys, and each asks those before it. With
    ``connect``, those that ask come last, so that each pair meets once.
    """

    def __init__(self, table: pa.Table, measure: Measure, connect: bool):
        self.measure = measure
        self.keys = table.column("key").combine_chunks()
        self.rank = pc.rank(self.keys, tiebreaker="dense").to_numpy().astype(np.int64)
        self.team = pc.rank(table.column("team").combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
        self.asks, self.answers = (table.column(name).to_numpy() for name in ("asks", "answers"))
        self.turn = self.rank + len(self.rank) * self.asks if connect else self.rank
        self.prints = np.frombuffer(b"".join(table.column("print").to_pylist()), "<u2").reshape(-1, VALUES)
        values = table.column("groups").combine_chunks().flatten().to_numpy()
        self.groups = values.reshape(len(self.keys), -1)
        self.here = table.column("group")[0].as_py() >> 32
        names = table.column("names").to_pylist()
        self.sizes = np.array([len(x) // 4 for x in names], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        answers = np.flatnonzero(self.answers)
        self.by_size = answers[np.argsort(self.sizes[answers])]
        ordered = self.sizes[self.by_size]
        self.shortest = np.searchsorted(ordered, self.sizes * measure.least - 1)
        self.longest = np.searchsorted(ordered, self.sizes / measure.least + 1, "right")
        self.marks = np.ascontiguousarray(self.prints[self.by_size].astype(np.uint8).T)
        self.names = np.frombuffer(b"".join(names), "<u4")
        self.slots = (self.names & np.uint32(_TABLE - 1)).astype(np.int32)
        self.table = np.zeros(_TABLE, bool)

    def of(self, i: int) -> np.ndarray:
        return self.names[self.starts[i]:self.starts[i] + self.sizes[i]]

    def with_a_chance(self, i: int) -> np.ndarray:
        """Members of other teams that i asks and whose print is close enough to its own, the closest first.

        No text is similar to one whose number of shingles is too far from its own. The low
        bytes of the prints, one row for each value, rule out most others. A pair that
        shares several values is left to the group of the first one.
        """
        near = slice(self.shortest[i], self.longest[i])
        marks = self.marks[:, near]
        equal = np.add.reduce((marks == self.prints[i].astype(np.uint8)[:, None]).view(np.uint8), axis=0, dtype=np.uint8)
        others = self.by_size[near][equal >= self.measure.chance * VALUES]
        others = others[(self.turn[others] < self.turn[i]) & (self.team[others] != self.team[i])]
        equal = (self.prints[others] == self.prints[i]).sum(axis=1)
        near = equal >= self.measure.chance * VALUES
        others, equal = others[near], equal[near]
        shared = self.groups[others] == self.groups[i]
        first = self.groups[i][shared.argmax(axis=1)] == self.here
        return others[first][np.argsort(-equal[first], kind="stable")]

    def confirmed(self, i: int, others: np.ndarray, one: bool):
        """Members similar to member i, in turn; after each, its whole team is left out, or all with ``one``."""
        mine = self.slots[self.starts[i]:self.starts[i] + self.sizes[i]]
        self.table[mine] = True
        step = 4
        while len(others):
            part, others = others[:step], others[step:]
            step *= 8
            hits = self.table[self.slots[ragged_positions(self.starts[part], self.sizes[part])]]
            able = part[self.measure.bound(hits, self.sizes[part], len(mine)) >= self.measure.least]
            for j in able.tolist():
                if self.team[j] != self.team[i] and self.measure.share(self.of(i), self.of(j)) >= self.measure.least:
                    yield j
                    if one:
                        self.table[mine] = False
                        return
                    self.team[self.team == self.team[j]] = self.team[i]
            others = others[self.team[others] != self.team[i]]
        self.table[mine] = False


def shared_groups(values: DataFrame) -> DataFrame:
    """(group, key, n_words, size, least) for every group of two keys or more.

    ``values`` has ``key``, ``n_words`` and ``groups``, the group ids of the key.
    """
    members = values.select("key", "n_words", F.explode("groups").alias("group"))
    sizes = members.groupBy("group").agg(F.count("*").alias("size"), F.min("key").alias("least")).filter("size > 1")
    return stored(join_facts(members, stored(sizes), "group", "size"))


def group_links(members: DataFrame, values: DataFrame, rows: DataFrame, teams: DataFrame, measure: Measure,
                connect: bool) -> DataFrame:
    """Links (key, other), key > other, between similar members of each group of over two.

    ``members`` comes from ``shared_groups``; ``values`` has ``key``, ``print`` and ``groups``, as many for
    each key; ``rows`` has ``key`` and ``text``. ``teams`` (key, team) names the keys that need no
    link with each other. With ``connect``, the links connect all similar members of
    different teams. Without it, each key that has no team gets a link with one smaller
    key if there is any similar one.
    """
    members = stored(members.filter("size > 2").join(teams, "key", "left").withColumn(
        "team", F.coalesce("team", "key") if connect else F.col("team")).drop("least"))
    counts = members.groupBy("group", "team").agg(F.count("*").alias("n"), F.sum("n_words").alias("words"))
    groups = counts.groupBy("group").agg(
        F.sum("n").alias("held"), F.ceil(F.sum("words") / TILE_WORDS).cast("int").alias("tiles"),
        F.max_by("team", "n").alias("main"), F.count("*").alias("teams"), F.count_if(F.col("team").isNull()).alias("open"))
    groups = stored(groups.filter("teams > 1" if connect else "open > 0").select("group", "held", "tiles", "main"))
    asks = F.col("team") != F.col("main") if connect else F.col("team").isNull()
    members = stored(join_facts(members, groups, "group", "held").select("group", "key", "team", "tiles", asks.alias("asks")))
    tile = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int")
    steps = F.sequence(F.lit(0), F.col("tiles") - 1)
    yes, no = F.lit(True), F.lit(False)

    def role(a, b, asks, answers):
        return F.struct(a.alias("a"), b.alias("b"), asks.alias("asks"), answers.alias("answers"))

    roles = F.concat(F.array(role(tile, tile, F.col("asks"), yes)),
                     F.filter(F.transform(steps, lambda i: role(tile, i, F.col("asks"), no)), lambda x: x["b"] != tile),
                     F.filter(F.transform(steps, lambda i: role(i, tile, no, yes)), lambda x: x["a"] != tile))
    dealt = members.select("group", "key", F.coalesce("team", "key").alias("team"), F.explode(roles).alias("role")) \
        .filter("role.asks or role.answers").select("group", "key", "team", "role.*")
    texts = rows.join(members.select("key").distinct(), "key", "left_semi")
    kind = values.schema["key"].dataType.simpleString()

    def name(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                names, first = measure.names(Words(part.column("text")))
                blob = names.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(
                    [blob[4 * a:4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())], ["key", "names"])

    named = texts.select("key", "text").mapInArrow(name, f"key {kind}, names binary")
    short = F.transform("groups", lambda x: F.shiftright(x, 32).cast("int"))
    dealt = dealt.join(named.join(values.select("key", "print", short.alias("groups")), "key"), "key")

    def compare(table: pa.Table) -> pa.Table:
        found = []
        if table.column("asks").to_numpy().any():
            members = Members(table, measure, connect)
            asks = np.flatnonzero(members.asks)
            for i in asks[np.argsort(members.rank[asks])].tolist():
                found.extend((i, j) for j in members.confirmed(i, members.with_a_chance(i), not connect))
            found = [(i, j) if members.rank[i] > members.rank[j] else (j, i) for i, j in found]
        key, other = np.array(found, np.int64).reshape(-1, 2).T
        keys = table.column("key").combine_chunks()
        return pa.table({"key": keys.take(pa.array(key)), "other": keys.take(pa.array(other))})

    return stored(dealt.groupBy("group", "a", "b").applyInArrow(compare, f"key {kind}, other {kind}").distinct())
