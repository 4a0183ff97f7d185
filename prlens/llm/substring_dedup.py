"""Remove passages that an earlier document already has.

Two documents share a passage when they share a window of ``WINDOW`` words.
Hashing every window of every document would be costly, so only short anchors
are hashed, at positions whose remainder modulo ``PERIOD`` lies in a difference
cover: for any two positions some step below the period brings both onto the
cover, so any shared window holds an anchor that both documents hash. Anchors
that occur twice are extended to the full windows around them, and these decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.blocks import hashed_words, ranks, shared, slices_of, with_blocks
from prlens.llm.wordspans import Words, covered, join_words, window_hashes, window_starts

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)          # every difference modulo 7 is one between two of these
ANCHOR = WINDOW - PERIOD + 1
_SECOND = 0xC2B2AE3D27D4EB4F
_UPPER = np.uint64(((1 << 32) - 1) << 32)  # second hashes keep 32 bits, next to the first hash in a shuffled row


def anchor_names(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """48-bit hashes of anchors; a false match only nominates windows that are compared in full."""
    return window_hashes(hashes, ANCHOR)[at] >> np.uint64(16)


def anchor_starts(first: np.ndarray) -> np.ndarray:
    """Word positions on the difference cover of each document, with room for an anchor."""
    starts = window_starts(first, ANCHOR)
    place = starts - first[np.searchsorted(first, starts, "right") - 1]
    return starts[np.isin(place % PERIOD, COVER)]


def windows_around(anchors: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Starts of all windows that hold one of the anchors, within its document."""
    doc = np.searchsorted(first, anchors, "right") - 1
    starts = anchors[:, None] - np.arange(PERIOD)
    inside = (starts >= first[doc][:, None]) & (starts + WINDOW <= first[doc + 1][:, None])
    return np.unique(starts[inside])


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop each word in a ``WINDOW``-word passage that also starts in a document with a smaller key.

    All columns of ``docs`` are kept; ``text`` holds the kept words joined by one
    space where any were removed and is unchanged elsewhere, and ``n_words`` and
    ``n_removed`` are added (replacing columns of that name). Windows are judged
    on the input. A null text has no words and stays null. Keys are integers; a
    null key counts as the largest, and rows with equal keys don't affect each
    other.
    """
    docs = with_blocks(docs.drop("n_words", "n_removed", "block"), key, text)
    by_block = docs.groupBy("block")

    def anchors(group: tuple, table: pa.Table) -> pa.Table:
        hashes, first = hashed_words(table, text)
        found = np.unique(anchor_names(hashes, anchor_starts(first)))
        return pa.table({"block": np.full(len(found), group[0].as_py(), np.int32), "hash": found.view(np.int64)})

    def windows(group: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        hashes, first = hashed_words(table, text)
        at = anchor_starts(first)
        found = anchor_names(hashes, at)
        _, index, times = np.unique(found, return_inverse=True, return_counts=True)
        elsewhere = np.isin(found, known.column("hash").to_numpy().view(np.uint64))
        starts = windows_around(at[elsewhere | (times[index] > 1)], first)
        names = window_hashes(hashes, WINDOW)[starts]
        order = np.argsort(names, kind="stable")
        names, starts = names[order], starts[order]
        runs = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
        owner = ranks(table.column(key))[np.searchsorted(first, starts, "right") - 1]
        second = window_hashes(hashes, WINDOW, _SECOND)[starts[runs]] & _UPPER
        least = np.minimum.reduceat(owner, runs) if len(runs) else owner
        most = np.maximum.reduceat(owner, runs) if len(runs) else owner
        order = np.argsort(least, kind="stable")  # rows of one document together compress better
        return pa.table({
            "block": np.full(len(runs), group[0].as_py(), np.int32), "least": least[order], "most": most[order],
            "second": second[order].view(np.int64), "hash": names[runs][order].view(np.int64)})

    def remove(group: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        names = known.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(names, kind="stable")
        names = names[order]
        least = known.column("least").to_numpy()[order]
        out = []
        for part in slices_of(table, text):
            words = Words(part.column(text))
            hashes = words.hashes()
            starts = window_starts(words.first, WINDOW)
            if len(names) and len(starts):
                found = window_hashes(hashes, WINDOW)[starts]
                at = np.minimum(np.searchsorted(names, found), len(names) - 1)
                hit = names[at] == found
                hit &= least[at] < ranks(part.column(key))[words.documents[starts]]
                starts = starts[hit]
            else:
                starts = starts[:0]
            gone = covered(starts, WINDOW, len(words))
            removed = np.bincount(words.documents[gone], minlength=part.num_rows)
            texts = part.column(text)
            if len(starts):
                kept = pa.array(join_words(words, ~gone), texts.type)
                texts = pa.compute.if_else(pa.array(removed > 0), kept, texts)
            columns = {name: texts if name == text else part.column(name) for name in part.schema.names if name != "block"}
            out.append(pa.table({**columns, "n_words": words.counts.astype(np.int64), "n_removed": removed.astype(np.int64)}))
        return pa.concat_tables(out)

    repeated = shared(by_block.applyInArrow(anchors, "block int, hash long")).select("block", "hash")
    found = by_block.cogroup(repeated.groupBy("block")).applyInArrow(
        windows, "block int, least long, most long, second long, hash long")
    same = Window.partitionBy("hash", "second")
    earlier = found.withColumn("least", F.min("least").over(same)).filter("least < most").select(
        "block", "least", "hash")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "block")
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(remove, f"{fields}, n_words long, n_removed long")
