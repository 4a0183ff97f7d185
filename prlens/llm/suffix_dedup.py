"""Passages that repeat across documents, by a sparse suffix array.

Only the suffixes that start at minimisers are retained: a minimiser is the
least hashed run of words among its neighbours, so equal passages retain the
same suffixes. Every passage has one among its first words, with at least
``COMMON`` words of the passage to its right; suffixes whose next ``COMMON`` words occur
nowhere else are dropped. The others are sorted by what follows. Neighbours of
different documents are compared and their match is extended to the right and to
the left.

The order puts next to each other what goes on alike to the right. Where more than two
documents go on alike but differ to the left, neighbours do not decide who shares most. The
windows of ``PASSAGE`` words around those suffixes then do, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.blocks import hashed_words, ranks, shared, slices_of, with_blocks
from prlens.llm.stored import stored
from prlens.llm.wordspans import Words, mix, window_hashes, window_starts

PASSAGE = 50               # least words of a reported passage
RUN = 8                    # words of a minimiser
NEIGHBOURS = 20            # consecutive runs of which the least is retained
LEFT = NEIGHBOURS - 1      # words before a retained suffix that a passage can begin with
COMMON = PASSAGE - LEFT    # words that a passage has at least from its first retained suffix on
_WEIGHTS = np.random.Generator(np.random.PCG64(50)).integers(0, 1 << 63, PASSAGE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SUFFIX = "common long, right binary, left binary, key long, at long"
MATCH = "key long, start long, end long, other long, window long"


def minimisers(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the retained suffixes, and the hashes of their next ``COMMON`` words."""
    runs = window_hashes(hashes, RUN)
    starts = window_starts(first, RUN + NEIGHBOURS - 1)
    if not len(starts):
        return starts, runs[:0]
    bits = np.uint64(32)
    place = np.arange(len(runs), dtype=np.uint64)
    least = (runs >> bits) << bits | place
    size = 1
    while size < NEIGHBOURS:
        step = min(size, NEIGHBOURS - size)
        least[:len(least) - step] = np.minimum(least[:len(least) - step], least[step:])
        size += step
    at = np.unique((least[starts] & np.uint64((1 << 32) - 1)).astype(np.int64))
    at = at[at + COMMON <= first[np.searchsorted(first, at, "right")]]
    return at, window_hashes(hashes, COMMON)[at]


def contexts(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """The words around each suffix, 32 bits each: ``LEFT`` before it and ``PASSAGE`` from it on.

    Places outside the document hold values, made from ``salt``, that no other suffix has there.
    """
    doc = np.searchsorted(first, at, "right") - 1
    place = at[:, None] + np.arange(-LEFT, PASSAGE)
    outside = (place < first[doc][:, None]) | (place >= first[doc + 1][:, None])
    words = hashes[np.clip(place, 0, len(hashes) - 1)]
    filler = mix(salt[:, None] + np.arange(LEFT + PASSAGE, dtype=np.uint64))
    return (np.where(outside, filler, words) >> np.uint64(32)).astype("<u4")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of ``PASSAGE`` words or more that a document shares with another.

    One row per stretch: the key, ``start_word``, ``n_words``, ``other``, the first holder of a part of
    it or, for that one, another holder, and ``is_copy``, whether ``other`` comes first. Stretches that touch or
    overlap are one, and they hold exactly the words of all windows of ``PASSAGE`` words
    that another document has. Null, empty and short texts have none; a passage repeated
    only within its own document is not reported, and rows of one key are one document. Keys are integers and
    not null. An empty table gives no rows.
    """
    docs = with_blocks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text")
    by_block = docs.groupBy("block")

    def retained(group: tuple, table: pa.Table) -> pa.Table:
        found = np.unique(minimisers(*hashed_words(table, "text"))[1])
        return pa.table({"block": np.full(len(found), group[0].as_py(), np.int32), "hash": found.view(np.int64)})

    def suffixes(group: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        names, times = np.unique(minimisers(*hashed_words(table, "text"))[1], return_counts=True)
        elsewhere = known.column("hash").to_numpy().view(np.uint64)
        wanted = np.union1d(names[times > 1], elsewhere)
        out = []
        for part in slices_of(table, "text"):
            words = Words(part.column("text"))
            hashes = words.hashes()
            at, common = minimisers(hashes, words.first)
            chosen = np.isin(common, wanted)
            at, common = at[chosen], common[chosen]
            keys = ranks(part.column("key"))[words.documents[at]] if len(at) else np.zeros(0, np.int64)
            around = contexts(hashes, words.first, at, mix(keys.astype(np.uint64) * np.uint64(1 << 20) + at.astype(np.uint64)))
            right, left = around[:, LEFT:].tobytes(), np.ascontiguousarray(around[:, :LEFT][:, ::-1]).tobytes()
            start = words.first[words.documents[at]] if len(at) else at
            out.append(pa.table({
                "common": common.view(np.int64), "right": _rows(right, 4 * PASSAGE), "left": _rows(left, 4 * LEFT),
                "key": keys, "at": (at - start).astype(np.int64)}))
        return pa.concat_tables(out)

    known = shared(by_block.applyInArrow(retained, "block int, hash long"))
    kept = stored(by_block.cogroup(known.groupBy("block")).applyInArrow(suffixes, SUFFIX))
    # ranges split very common words over tasks; what they cut is settled by windows
    ordered = kept.repartitionByRange("common", "key").sortWithinPartitions("common", "right", "key")
    found = stored(ordered.mapInArrow(neighbour_matches, MATCH))
    # a batch names a window at most twice, so even a very common one has few rows
    same = Window.partitionBy("window")
    settled = found.filter("window is not null").withColumns({
        "least": F.min("key").over(same), "most": F.max("key").over(same)}).filter("least < most")
    spans = found.filter("window is null").select("key", "start", "end", "other").union(settled.select(
        "key", "start", "end", F.when(F.col("least") < F.col("key"), F.col("least")).otherwise(F.col("most"))))
    return merged(spans).withColumn("is_copy", F.col("other") < F.col("key")).withColumnRenamed("key", key)


def _rows(data: bytes, width: int) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(data) // width, [None, pa.py_buffer(data)]).cast(pa.binary())


def neighbour_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of at least ``PASSAGE`` words between neighbours in the order of suffixes.

    Neighbours decide for two documents, and for more whose left sides are all equal. The
    windows around the suffixes decide for other groups. Of groups that a batch may cut,
    each distinct window is returned with its hash too, to be compared with the other parts.
    """
    for batch in batches:
        size = batch.num_rows
        if not size:
            continue
        common, key, at = (batch.column(name).to_numpy() for name in ("common", "key", "at"))
        right, left = (np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u4").reshape(size, -1) for name in ("right", "left"))
        starts = np.flatnonzero(np.append(True, common[1:] != common[:-1]))
        sizes = np.diff(np.append(starts, size))
        group = np.repeat(np.arange(len(starts)), sizes)
        inside = group[1:] == group[:-1]
        reach, back = _alike(right), _alike(left)
        unlike = inside & ((key[1:] == key[:-1]) | (back < LEFT))
        several = np.bincount(group[1:][unlike], minlength=len(starts)) > 0
        several &= (sizes > 2) | (np.bincount(group[1:][inside & (key[1:] == key[:-1])], minlength=len(starts)) > 0)
        cut = np.zeros(len(starts), bool)
        cut[[0, -1]] = True
        settled = inside & ~(several | cut)[group[1:]] & (reach + back >= PASSAGE)
        pair = np.flatnonzero(settled)
        least = np.minimum.reduceat(key, starts)[group]
        out = [(key[a], at[a] - back[pair], at[a] + reach[pair], np.where(least[a] < key[a], least[a], key[b]))
               for a, b in ((pair, pair + 1), (pair + 1, pair))]
        yield _matches(*map(np.concatenate, zip(*out)), None)
        rows = np.flatnonzero((several | cut)[group])
        hashes = around_suffixes(left[rows], right[rows])
        yield _matches(*shared_windows(hashes, key[rows], at[rows]), None)
        open_rows = np.flatnonzero(cut[group[rows]])
        yield _matches(*named_windows(hashes[open_rows], key[rows[open_rows]], at[rows[open_rows]]))


def named_windows(hashes: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple:
    """Each distinct window once for the smallest and once for the greatest key: key, start, end, no holder and the hash."""
    order = np.argsort(key, kind="stable")
    flat = hashes[order].ravel()
    _, least = np.unique(flat, return_index=True)
    _, most = np.unique(flat[::-1], return_index=True)
    place = np.unique(np.concatenate([least, len(flat) - 1 - most]))
    row, before = order[place // (LEFT + 1)], place % (LEFT + 1)
    start = at[row] - before
    return key[row], start, start + PASSAGE, None, flat[place].view(np.int64)


def around_suffixes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the window of ``PASSAGE`` words that begins 0, 1 ... ``LEFT`` words before each suffix."""
    words = np.concatenate([left[:, ::-1], right], axis=1).astype(np.uint64)
    out = np.zeros((len(words), LEFT + 1), np.uint64)
    for before in range(LEFT + 1):
        for i, weight in enumerate(_WEIGHTS):
            out[:, before] += words[:, LEFT - before + i] * weight
    return mix(out)


def shared_windows(hashes: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretch of each suffix whose windows another document has: key, start, end and a holder, the first if it isn't the key."""
    if not len(key):
        return key, at, at, key
    keys = np.repeat(key, hashes.shape[1])
    order = np.lexsort((keys, hashes.ravel()))
    ordered = hashes.ravel()[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    first, last = keys[order][starts], keys[order][np.append(starts[1:], len(order)) - 1]
    holder, other = np.empty_like(keys), np.empty_like(keys)
    holder[order], other[order] = first[group], last[group]
    held = (holder != other).reshape(hashes.shape)
    other = np.where(holder < keys, holder, other).reshape(hashes.shape)
    some = held.any(axis=1)
    most = hashes.shape[1] - 1 - held[:, ::-1].argmax(axis=1)
    other = np.where(held, other, np.iinfo(np.int64).max).min(axis=1)
    return tuple(x[some] for x in (key, at - most, at - held.argmax(axis=1) + PASSAGE, other))


def _alike(words: np.ndarray) -> np.ndarray:
    """Number of first words that each row shares with the next."""
    return np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)


def _matches(key, start, end, other, window) -> pa.RecordBatch:
    none = pa.nulls(len(key), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(start), pa.array(end), none if other is None else pa.array(other),
         none if window is None else pa.array(window)], ["key", "start", "end", "other", "window"])


def merged(spans: DataFrame) -> DataFrame:
    """Unite the spans of a document that touch or overlap."""
    order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    return spans.groupBy("key", "start", "end").agg(F.min("other").alias("other")) \
        .withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(order)) \
        .groupBy("key", "stretch").agg(F.min("start").alias("start_word"),
                                       (F.max("end") - F.min("start")).alias("n_words"), F.min("other").alias("other")) \
        .drop("stretch")
