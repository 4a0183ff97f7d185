"""Shards of nearly equal bytes that keep equal texts together.

Groups of equal texts can't be split, so their sizes are balanced by
Karmarkar-Karp differencing: partial partitions with the largest spread are
combined again and again, the fullest shard of one with the emptiest of the
other. Buckets of groups are balanced side by side on the executors, then the
buckets' own partial partitions, a few numbers each, are combined the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prlens.llm.stored import stored

ROW_OVERHEAD = 16
GROUPS_PER_BUCKET = 20_000
ROWS_PER_RUN = 100_000


def difference_parts(parts: np.ndarray) -> np.ndarray:
    """Assign the columns of each partial partition to shards with nearly equal totals.

    ``parts`` has a row of shard totals for each partial partition. Returns, for
    each row, the shard that each of its columns goes to.
    """
    n, shards = parts.shape
    order = np.argsort(parts, axis=1, kind="stable")
    heap = []
    nodes = []  # (left node or row, right node or row, order of the merged totals)
    for row in range(n):
        sums = parts[row][order[row]]
        heap.append((int(sums[0] - sums[-1]), row, sums - sums[0]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = left + right[::-1]
        rank = np.argsort(sums, kind="stable")
        sums = sums[rank]
        nodes.append((a, b, rank))
        heapq.heappush(heap, (int(sums[0] - sums[-1]), n + len(nodes) - 1, sums - sums[0]))
    out = np.zeros((n, shards), np.int32)
    places = {heap[0][1]: np.arange(shards, dtype=np.int32)} if heap else {}
    for i in range(len(nodes) - 1, -1, -1):
        a, b, rank = nodes[i]
        place = np.empty(shards, np.int32)
        place[rank] = places.pop(n + i)
        places[a], places[b] = place, place[::-1]
    for row, place in places.items():
        out[row][order[row]] = place
    return out


def difference_sizes(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each indivisible size."""
    parts = np.zeros((len(sizes), shards), np.int64)
    parts[:, 0] = sizes
    return difference_parts(parts)[:, 0]


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard of every row, with nearly equal bytes per shard and equal texts together.

    Columns: the key, ``size`` (UTF-8 bytes of the text, none for a null, plus
    ``ROW_OVERHEAD``), ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in
    each shard. A repeated row takes a slot of its own; null and empty texts are
    one group; an empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("key"), (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"), F.xxhash64(content).alias("group")))
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    buckets = max(1, -(-rows.count() // GROUPS_PER_BUCKET))

    def balance(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "group"], ascending=False)
        return part.assign(column=difference_sizes(part["bytes"].to_numpy(), shards))

    placed = stored(groups.withColumn("bucket", F.pmod("group", F.lit(buckets)).cast("int")).groupBy("bucket")
                    .applyInPandas(balance, "group long, bytes long, bucket int, column int"))
    totals = placed.groupBy("bucket", "column").agg(F.sum("bytes").alias("bytes"))

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        sums = part.pivot_table(index="bucket", columns="column", values="bytes", aggfunc="sum", fill_value=0)
        sums = sums.reindex(columns=range(shards), fill_value=0).sort_index()
        shard = difference_parts(sums.to_numpy(np.int64))
        return pd.DataFrame({"bucket": np.repeat(sums.index.to_numpy(), shards),
                             "column": np.tile(np.arange(shards), len(sums)), "shard": shard.ravel()})

    shard_of = totals.withColumn("one", F.lit(0)).groupBy("one").applyInPandas(combine, "bucket int, column int, shard int")
    group_shard = placed.join(shard_of, ["bucket", "column"]).select("group", "shard")
    return numbered(rows.join(group_shard, "group").select("key", "size", "text_crc32", "shard"), "shard", "key") \
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")


def numbered(rows: DataFrame, part: str, order: str) -> DataFrame:
    """Add ``slot``, a gapless number from 0 in each ``part``, without one task per part.

    Rows are dealt into runs by the hash of ``order``; a run is numbered by
    itself and starts where the runs before it end.
    """
    rows = stored(rows)
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(order), F.lit(runs)).cast("int"))
    before = Window.partitionBy(part).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part, "run").count().select(
        part, "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(part, "run").orderBy(order)
    return rows.withColumn("place", F.row_number().over(within)).join(starts, [part, "run"]) \
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long")).drop("run", "place", "start")
