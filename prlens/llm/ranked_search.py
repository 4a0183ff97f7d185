"""Exact ranked search of documents by their terms, with sparse ball trees.

A score is the inner product of an item's term weights and a document's term
values, all whole numbers. Each task arranges its documents in a tree of balls: a
ball has a centre and the distance to its farthest document, so no document in it
scores more than the product with the centre plus that distance times the length of
the weights. The tree is searched from the most promising ball on, until no ball
can hold a better document than those found. Bounds are computed in floating
point and rounded up, scores exactly.

Items are searched in blocks of bounded text; every document meets every item.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.stored import stored
from prlens.llm.wordspans import Words, byte_slices, ragged_positions

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 10
ITEM_CHARS = 4_000_000     # text of the items that are searched at once
LEAF = 64                  # documents of a leaf
TREE_VALUES = 2_000_000    # term values of the documents of a tree
_UPPER = range(0x41, 0x5B)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[_UPPER] += 32
_BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_SLACK = 1e-9              # relative room for rounding, far above that of a double


def terms_of(text: str | None) -> set[str]:
    """Distinct terms of a text; only A to Z are lower-cased."""
    return {term.translate({c: c + 32 for c in _UPPER}) for term in TERM.findall(text or "")}


class Vocabulary:
    """Finds the known terms among the words of a slice of documents."""

    def __init__(self, terms: list[str]):
        words = Words(pa.array(terms, pa.string()), _BREAKS)
        hashes = words.hashes()
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]
        self.words = words

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words that are known terms, and the terms' numbers; equal hashes are compared byte by byte."""
        hashes = words.hashes()
        first = np.searchsorted(self.hashes, hashes)
        times = np.searchsorted(self.hashes, hashes, "right") - first
        at = np.repeat(np.arange(len(hashes)), times)
        term = self.order[ragged_positions(first, times)]
        size = words.ends[at] - words.starts[at]
        same = size == self.words.ends[term] - self.words.starts[term]
        at, term, size = at[same], term[same], size[same]
        if not len(at):
            return at, term
        differ = words.data[ragged_positions(words.starts[at], size)] \
            != self.words.data[ragged_positions(self.words.starts[term], size)]
        equal = ~np.logical_or.reduceat(differ, np.cumsum(size) - size)
        return at[equal], term[equal]


class BallTree:
    """Documents as sparse rows of whole term values, arranged in balls."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.keys, self.sizes, self.terms, self.values = keys, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        self.squares = np.add.reduceat(values.astype(float) ** 2, self.starts)
        self.weights = np.zeros(n_terms, np.int64)
        self.nodes: list[tuple] = []
        waiting = [(np.arange(len(keys)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(self.nodes)
            if parent >= 0:
                self.nodes[parent][3][side] = node
            centre, radius, far = self._ball(rows)
            used = np.flatnonzero(centre)
            self.nodes.append((used, centre[used], radius, [None, None], rows))
            if len(rows) > LEAF and radius > 0:
                side_of = self._products(rows, self._dense(rows[far]))
                other = rows[np.argmax(self.squares[rows] - 2 * side_of)]
                order = np.argsort(side_of - self._products(rows, self._dense(other)), kind="stable")
                half = len(rows) // 2
                waiting += [(rows[order[:half]], node, 0), (rows[order[half:]], node, 1)]

    def _places(self, rows: np.ndarray) -> np.ndarray:
        return ragged_positions(self.starts[rows], self.sizes[rows])

    def _dense(self, row: int) -> np.ndarray:
        out = np.zeros(len(self.weights))
        part = slice(self.starts[row], self.starts[row] + self.sizes[row])
        out[self.terms[part]] = self.values[part]
        return out

    def _products(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        at = self._places(rows)
        sizes = self.sizes[rows]
        return np.add.reduceat(dense[self.terms[at]] * self.values[at], np.cumsum(sizes) - sizes)

    def _ball(self, rows: np.ndarray) -> tuple[np.ndarray, float, int]:
        at = self._places(rows)
        centre = np.bincount(self.terms[at], self.values[at], len(self.weights)) / len(rows)
        square = float(centre @ centre)
        apart = self.squares[rows] - 2 * self._products(rows, centre) + square
        far = int(apart.argmax())
        room = _SLACK * (float(self.squares[rows].max()) + square)
        same = len(rows) == 1 or (self.sizes[rows] == self.sizes[rows[0]]).all() and not (
            np.diff(self.terms[at].reshape(len(rows), -1), axis=0).any()
            or np.diff(self.values[at].reshape(len(rows), -1), axis=0).any())
        return centre, 0.0 if same else math.sqrt(max(apart[far], 0.0) + room), far

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Improve the best (scores, keys) of an item, the highest scores and then the smallest keys."""
        self.weights[terms] = weights
        length = math.sqrt(float((weights.astype(float) ** 2).sum()))

        def bound(node: int) -> float:
            used, centre, radius = self.nodes[node][:3]
            return (float(self.weights[used] @ centre) + length * radius) * (1 + _SLACK) + 1

        waiting = [(-bound(0), 0)]
        while waiting:
            highest, node = heapq.heappop(waiting)
            if len(best[0]) == BEST and -highest < best[0][-1]:
                break
            children, rows = self.nodes[node][3:]
            if children[0] is not None:
                for child in children:
                    heapq.heappush(waiting, (-bound(child), child))
                continue
            at, sizes = self._places(rows), self.sizes[rows]
            scores = np.add.reduceat(self.weights[self.terms[at]] * self.values[at], np.cumsum(sizes) - sizes)
            good = scores >= max(1, best[0][-1] if len(best[0]) == BEST else 1)
            if good.any():
                scores, keys = np.append(best[0], scores[good]), np.append(best[1], self.keys[rows[good]])
                order = np.lexsort((keys, -scores))[:BEST]
                best = scores[order], keys[order]
        self.weights[terms] = 0
        return best


def known_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(key, n, terms, times): the number of terms of each document, and how often it has each known one."""
    table: list[Vocabulary] = []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table.append(Vocabulary(vocabulary))
        for batch in batches:
            for part in byte_slices(batch, "text"):
                words = Words(part.column("text"), _BREAKS, _LOWER)
                at, term = table[-1].find(words)
                found, times = np.unique(words.documents[at] * len(vocabulary) + term, return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(found % max(1, len(vocabulary)), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["key", "n", "terms", "times"])

    return docs.mapInArrow(count, "key long, n long, terms array<int>, times array<long>")


def _search(rows: DataFrame, items: dict, vocabulary: list[str]) -> DataFrame:
    """Best documents of each item within every task: (item, key, score)."""
    n_docs, n_terms = rows.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r[0]: r[1] for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    place = {term: i for i, term in enumerate(vocabulary)}
    asked = [np.array(sorted(place[t] for t in terms), np.int64) for terms in items.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for tree in trees(batches):
            best = [tree.search(terms, weights[terms], found) for terms, found in zip(asked, best)]
        counts = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(asked)), counts), pa.int64()),
            pa.array(np.concatenate([none, *(keys for _, keys in best)])),
            pa.array(np.concatenate([none, *(scores for scores, _ in best)]))], ["item", "key", "score"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        parts, size = [], 0
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy()).astype(np.int64)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            n = batch.column("n").to_numpy()
            norm = np.repeat(10 + 90 * n * n_docs // n_terms, sizes)
            parts.append((batch.column("key").to_numpy(), sizes, batch.column("terms").flatten().to_numpy().astype(np.int64),
                          1_000_000_000 * times // (1000 * times + 8 * norm)))
            size += len(times)
            if size >= TREE_VALUES:
                yield BallTree(*map(np.concatenate, zip(*parts)), len(vocabulary))
                parts, size = [], 0
        if parts:
            yield BallTree(*map(np.concatenate, zip(*parts)), len(vocabulary))

    return rows.filter(F.size("terms") > 0).mapInArrow(search, "item long, key long, score long")


def best_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``BEST`` documents with the highest scores for each item: (item, ``rank``, key, ``score``).

    Equal scores go by the smaller key, and only scores above 0 count. A null or empty text has
    no terms: such items have no rows, such documents are never found. Rows of one item
    id are one item with the terms of all; repeated documents are found repeatedly.
    Keys are integers and not null. Empty tables give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + total // ITEM_CHARS
    kind = items.schema[item].dataType.simpleString()
    found = spark.createDataFrame([], f"`{item}` {kind}, key long, score long")
    for block in range(blocks):
        asked: dict = {}
        for row in items.filter(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).select(item, text).collect():
            asked.setdefault(row[0], set()).update(terms_of(row[1]))
        asked = {name: terms for name, terms in asked.items() if terms}
        if asked:
            vocabulary = sorted(set().union(*asked.values()))
            names = spark.createDataFrame(list(enumerate(asked)), f"item long, `{item}` {kind}")
            matches = _search(stored(known_terms(rows, vocabulary)), asked, vocabulary)
            found = found.union(matches.join(F.broadcast(names), "item").select(item, "key", "score"))
    order = Window.partitionBy(item).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST).select(
        item, "rank", F.col("key").alias(key), "score")
