"""MinHash fingerprints of documents.

Each text is the set of its five-word shingles. Many universal hash functions
are applied to all shingles of a slice of documents at once, and the least
value of each function is kept: the share of equal values estimates the Jaccard
similarity of two texts. Bands of the signature, joined in Spark, find similar
texts without comparing all pairs, and the shingle sets themselves confirm them.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prlens.llm.group_links import Measure, group_links, shared_groups
from prlens.llm.stored import TEXT_BATCH, stored, stored_texts
from prlens.llm.wordspans import Words, byte_slices, shingles

SHINGLE = 5
PERMUTATIONS = 128
BANDS = 21
BAND_VALUES = 6
SIMILARITY = 0.8
CHANCE = 0.65              # least share of equal values, over four standard deviations below SIMILARITY

_rng = np.random.Generator(np.random.PCG64(97))
_FACTORS = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit values per text; all ones for a text without words."""
    words = Words(column)
    return least_values(words, shingles(words, SHINGLE))


def least_values(words: Words, names: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the names, one a word, of each text."""
    out = np.full((len(words.counts), PERMUTATIONS), 0xFFFF, "<u2")
    some = np.flatnonzero(words.counts)
    if len(some):
        values = names >> np.uint64(32)
        starts = words.first[some]
        for i in range(PERMUTATIONS):
            hashed = (values * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)
            out[some, i] = np.minimum.reduceat(hashed, starts) & np.uint64(0xFFFF)
    return out


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the binary fingerprint of a text column; null and empty texts have the same one."""
    return with_fingerprints(docs, {text: name})


def with_fingerprints(docs: DataFrame, names: Mapping[str, str], keep: bool = True) -> DataFrame:
    """Add the fingerprints of several text columns in one pass; without ``keep`` they replace the texts."""
    kept = [field for field in docs.schema if keep or field.name not in names]

    def add(batches):
        for batch in batches:
            prints = [pa.array([row.tobytes() for part in byte_slices(batch, text) for row in signatures(part.column(text))],
                               pa.binary()) for text in names]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), *prints], [*(field.name for field in kept), *names.values()])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(add, ", ".join([*schema, *(f"`{name}` binary" for name in names.values())]))


def likeness(a: str, b: str) -> Column:
    """Share of equal values in two fingerprint columns, an estimate of the texts' Jaccard similarity.

    A null counts as a fingerprint of zeros. Spark compares the values itself, so a task that has just made
    the fingerprints needs no second Python worker.
    """
    left, right = (F.coalesce(F.col(name), F.lit(bytes(2 * PERMUTATIONS))) for name in (a, b))
    values = F.sequence(F.lit(1), F.lit(2 * PERMUTATIONS - 1), F.lit(2))
    equal = F.filter(values, lambda i: F.substring(left, i, F.lit(2)) == F.substring(right, i, F.lit(2)))
    return F.size(equal) / F.lit(PERMUTATIONS)


def similar_texts(prints: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts that resemble one with a smaller key: (key, other).

    ``prints`` has the key, ``fingerprint`` and ``digest`` (of the text) of each row
    of ``docs``. Equal digests resemble their smallest key, which alone is
    compared with others: keys that agree in a band of the fingerprint, where a
    Jaccard similarity of the shingle sets of at least ``SIMILARITY`` confirms them.
    A key first meets the smallest one of each of its bands. If none is confirmed, it
    meets all others of them that have a chance, the most alike first, until one is.
    Texts without words resemble none, and an empty table gives no rows.
    """
    width = 2 * BAND_VALUES
    prints = prints.filter(F.col("fingerprint") != F.lit(b"\xff" * (2 * PERMUTATIONS)))
    least = stored(prints.groupBy("digest").agg(F.min(key).alias("key"), F.first("fingerprint").alias("print")).withColumn(
        "groups", F.array(*(F.xxhash64(F.lit(i), F.substring("print", 1 + i * width, width)) for i in range(BANDS)))))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    values = least.select("key", F.length("print").cast("long").alias("n_words"), "print", "groups")
    members = shared_groups(values)
    rows = stored_texts(rows, members)
    pairs = members.filter("key <> least").select("key", F.col("least").alias("other")).distinct()
    alike = stored(_confirmed(pairs, rows), TEXT_BATCH)
    found = alike.select("key", F.col("key").alias("team")).distinct()
    alike = alike.union(group_links(members, values, rows, found, JACCARD, connect=False))
    copies = prints.select(key, "digest").join(least.select("digest", F.col("key").alias("other")), "digest") \
        .filter(F.col(key) != F.col("other")).select(key, "other")
    return alike.withColumnRenamed("key", key).union(copies)


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    names = shingles(words, SHINGLE)
    sets = [np.unique(names[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    return np.concatenate([names[:0], *sets]), np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _shared(hits: np.ndarray, sizes: np.ndarray, mine: int) -> np.ndarray:
    both = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
    return both / (sizes + mine - both)


JACCARD = Measure(_shingle_sets, jaccard, _shared, SIMILARITY, CHANCE)


def _confirmed(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``."""

    def confirm(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sides = [_shingle_sets(Words(part.column(name))) for name in ("text", "other_text")]
                alike = [jaccard(*(names[first[i]:first[i + 1]] for names, first in sides)) >= SIMILARITY
                         for i in range(part.num_rows)]
                yield part.select(["key", "other"]).filter(pa.array(alike, pa.bool_()))

    kind = rows.schema["key"].dataType.simpleString()
    others = rows.select(F.col("key").alias("other"), F.col("text").alias("other_text")) \
        .join(pairs.select("other").distinct(), "other", "left_semi")
    return rows.join(pairs, "key").join(others, "other").select("key", "other", "text", "other_text") \
        .mapInArrow(confirm, f"key {kind}, other {kind}")
