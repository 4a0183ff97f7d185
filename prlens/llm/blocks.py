"""Blocks of documents, and what blocks have in common.

Operators that look for text shared by documents deal the documents into blocks
of bounded size. A block names each of its hashes once, however many of its
documents have it, so a passage that occurs everywhere costs one row per block
instead of one per document. The texts are shuffled once; later steps that
group by block reuse that shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.wordspans import Words, byte_slices

BLOCK_BYTES = 8 << 20


def with_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``block``, a number dealt by the hash of the key, for blocks of about ``BLOCK_BYTES`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(1 + total // BLOCK_BYTES)).cast("int"))


def slices_of(table: pa.Table, text: str):
    for batch in table.combine_chunks().to_batches():
        yield from byte_slices(batch, text)


def hashed_words(table: pa.Table, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the first word of each document."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices_of(table, text):
        words = Words(part.column(text))
        parts.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def ranks(column: pa.Array) -> np.ndarray:
    """Document ids as numbers to compare; a null counts as the largest."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def shared(hashes: DataFrame) -> DataFrame:
    """Rows (block, hash) whose hash occurs in other blocks too, with the number of blocks."""
    return hashes.withColumn("blocks", F.count("*").over(Window.partitionBy("hash"))).filter("blocks > 1")
