"""Near-duplicate documents by Order MinHash.

A document is the sequence of its five-word shingles, each labelled with its
occurrence, so repeats differ. For each of several hash functions the two
shingles with the least hashes are kept in the order they have in the text.
Two documents that agree in one such pair share words in the same order and
become candidates; an alignment of their labelled shingles, restricted to the
band that similar texts stay in, decides.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.llm.fingerprints import least_values
from prlens.llm.group_links import Measure, group_links, shared_groups
from prlens.llm.stored import stored, stored_texts
from prlens.llm.wordspans import Words, byte_slices, mix, shingles
from prlens.operators.components import connected_components

SHINGLE = 5
SKETCHES = 32
SIMILARITY = 0.8
FIRST = 2                  # texts of larger groups that each text meets before whole groups are compared
#: Least share of equal print values. Similar texts have 0.64 of the longer one's pairs of words in common, a Jaccard
#: similarity of 0.47; this is four standard deviations below.
CHANCE = 0.29
_POSITION_BITS = np.uint64(28)
_POSITIONS = np.uint64((1 << 28) - 1)
_LAST = np.uint64((1 << 64) - 1)
_SALT = np.uint64(0xD1B54A32D192ED03)

_rng = np.random.Generator(np.random.PCG64(11))
_FACTORS = _rng.integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, SKETCHES, dtype=np.uint64)


def labelled_shingles(words: Words, size: int = SHINGLE) -> np.ndarray:
    """Hash of the shingle that ends at each word together with its occurrence number in the text."""
    names = shingles(words, size)
    keys = mix(names + words.documents.astype(np.uint64) * _SALT)
    order = np.argsort(keys, kind="stable")
    place = np.arange(len(keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1]) if len(keys) else np.zeros(0, bool)
    times = np.empty(len(keys), np.int64)
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(times > 0, mix(names + times.astype(np.uint64) * _SALT), names)


def order_sketches(column: pa.Array) -> np.ndarray:
    """One row of ``SKETCHES`` values per text: two least shingles each, in text order."""
    words = Words(column)
    out = np.zeros((len(words.counts), SKETCHES), np.int64)
    some = np.flatnonzero(words.counts)
    if not len(some):
        return out
    names, starts = labelled_shingles(words), words.first[some]
    place = (np.arange(len(names)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64) & _POSITIONS
    for i in range(SKETCHES):
        hashed = (names * _FACTORS[i] + _SHIFTS[i]) & ~_POSITIONS | place
        least = starts + (np.minimum.reduceat(hashed, starts) & _POSITIONS).astype(np.int64)
        hashed[least] = _LAST
        second = np.minimum.reduceat(hashed, starts)
        second = np.where(second == _LAST, least, starts + (second & _POSITIONS).astype(np.int64))
        pair = names[np.minimum(least, second)] * _SALT + names[np.maximum(least, second)]
        out[some, i] = mix(pair + np.uint64(i)).view(np.int64)
    return out


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer text's words that lie in shingles aligned with the other text.

    ``a`` and ``b`` are labelled shingles, one per word. Texts as similar as
    ``SIMILARITY`` differ in length and offset by at most the band, so matches
    outside it are left out; the longest chain of the others that keeps both
    orders is the alignment.
    """
    longer = max(len(a), len(b))
    band = int((1 - SIMILARITY) * longer) + 1
    if abs(len(a) - len(b)) > band or not longer:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=len(a) + len(b) < 2_000, return_indices=True)
    near = (np.abs(at_a - at_b) <= band) & (at_a < len(a)) & (at_b >= 0)
    at_a, at_b = at_a[near], at_b[near]
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    if len(at_b) > 1 and (at_b[1:] < at_b[:-1]).any():
        chain = _longest_increasing(at_b.tolist())
        at_a, at_b = at_a[chain], at_b[chain]
    return min(_words_in(at_a, len(a)), _words_in(at_b, len(b))) / longer


def _words_in(ends: np.ndarray, size: int) -> int:
    """Number of words in the shingles that end at the given words."""
    steps = np.bincount(np.maximum(ends - SHINGLE + 1, 0), minlength=size + 1) - np.bincount(ends + 1, minlength=size + 1)
    return int((np.cumsum(steps) > 0).sum())


def _longest_increasing(values: list[int]) -> list[int]:
    tails, last, before = [], [], []
    for i, value in enumerate(values):
        at = bisect.bisect_left(tails, value)
        before.append(last[at - 1] if at else -1)
        if at == len(tails):
            tails.append(value)
            last.append(i)
        else:
            tails[at], last[at] = value, i
    chain, i = [], last[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def candidates(members: DataFrame) -> DataFrame:
    """First pairs (key, other) of texts that share a sketch.

    Each text meets ``FIRST`` of the smallest keys of its sketch values, those it has the
    most values in common with, which links most copies. It also meets every text that is
    alone with it in a value; ``linked`` compares the members of larger groups.
    """
    shared = members.filter("key <> least").groupBy("key", "least").agg(F.count("*").alias("n"), F.min("size").alias("size"))
    every = shared.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("n", "least", "size")), asc=False).alias("every"))
    first = F.array_union(F.slice("every", 1, FIRST), F.filter("every", lambda x: x["size"] == 2))
    return every.select("key", F.explode(first["least"]).alias("other"))


def words_covered(hits: np.ndarray, sizes: np.ndarray, mine: int) -> np.ndarray:
    """Bound of the aligned share: words of each text in shingles that the other text has, of the longer one's."""
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(hits)) - np.repeat(starts, sizes)
    inside = hits.copy()
    for back in range(1, SHINGLE):
        inside[:-back] |= hits[back:] & (place[back:] >= back)
    return np.add.reduceat(inside, starts, dtype=np.int64) / np.maximum(sizes, mine)


ALIGNED = Measure(lambda words: (labelled_shingles(words), words.first), aligned_share, words_covered, SIMILARITY, CHANCE)


def linked(sketched: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (key, other) that connect all similar texts that share a sketch.

    After the first pairs, texts of a sketch value that are not connected yet meet
    all others of it.
    """
    values = sketched.select("key", "n_words", "print", F.col("sketches").alias("groups"))
    members = shared_groups(values)
    rows = stored_texts(rows, members)
    links = stored(verified(candidates(members), rows).select("key", "other"))
    teams = components(links).select("key", F.col("component").alias("team"))
    return links.union(group_links(members, values, rows, teams, ALIGNED, connect=True))


def components(links: DataFrame) -> DataFrame:
    """(key, component) of all linked keys."""
    return stored(connected_components(links.select(F.col("key").alias("src"), F.col("other").alias("dst")))
                  .select(F.col("node").alias("key"), "component"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of every document: (key, ``class_id``, ``class_size``).

    Documents are linked when their texts are equal, or when the aligned share
    of their words is at least ``SIMILARITY``; a class is what links connect, named
    by its smallest key. Texts without words are alike only when equal, null
    and empty ones included. Rows with equal keys are one document. Keys must not
    be null.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def sketch(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                values = order_sketches(part.column("text"))
                words = Words(part.column("text"))
                prints = [row.tobytes() for row in least_values(words, labelled_shingles(words, 2))]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, values.size + 1, SKETCHES), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("digest"), pa.array(words.counts.astype(np.int64)), lists,
                     pa.array(prints, pa.binary())], ["key", "digest", "n_words", "sketches", "print"])

    kind = rows.schema["key"].dataType.simpleString()
    sketched = stored(rows.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(
        sketch, f"key {kind}, digest binary, n_words long, sketches array<long>, print binary"))
    least = sketched.groupBy("digest").agg(F.min("key").alias("least"))
    copies = sketched.select("key", "digest").join(least, "digest").select("key", F.col("least").alias("other"))
    copies = stored(copies)
    single = copies.filter("key = other").select("key")
    links = linked(sketched.filter("n_words > 0").join(single.distinct(), "key", "left_semi").dropDuplicates(["key"]), rows)
    classes = components(links).withColumnRenamed("key", "other")
    found = copies.join(classes, "other", "left").select("key", F.coalesce("component", "other").alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.countDistinct("key").alias("class_size"))
    return found.join(sizes, "class_id").select(F.col("key").alias(key), "class_id", "class_size")


def verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs whose texts have an aligned share of at least ``SIMILARITY``."""

    def align(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sides = [Words(part.column(name)) for name in ("text", "other_text")]
                names = [labelled_shingles(words) for words in sides]
                shares = [aligned_share(*(n[w.first[i]:w.first[i + 1]] for n, w in zip(names, sides)))
                          for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("other"), pa.array(shares, pa.float64())], ["key", "other", "share"])

    kind = rows.schema["key"].dataType.simpleString()
    others = rows.select(F.col("key").alias("other"), F.col("text").alias("other_text"))
    return rows.join(pairs, "key").join(others, "other").select("key", "other", "text", "other_text").mapInArrow(
        align, f"key {kind}, other {kind}, share double").filter(F.col("share") >= SIMILARITY)
