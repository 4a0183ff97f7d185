"""Rankings within groups that may hold most of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(counts: DataFrame, keys: Sequence[str], name: str, amount: str) -> DataFrame:
    """Add ``author_rank``, ``running`` and ``total`` amounts to each row of a group.

    Rows are ordered by amount descending, then name ascending with NULL last;
    names are unique within a group, and ``keys`` and ``amount`` are not NULL.
    No task sees a whole group: rows are numbered within blocks of equal amount
    and equal first letters, and sums over the blocks, of which there are few,
    give what comes before each block.
    """
    letters = F.struct(F.col(name).isNull().alias("unknown"),
                       F.coalesce(F.substring(name, 1, 2), F.lit("")).alias("start"))
    rows = counts.withColumn("letters", letters)
    block = [*keys, amount, "letters"]
    group = Window.partitionBy(*keys)
    before = group.orderBy(F.desc(amount), F.asc("letters")).rowsBetween(Window.unboundedPreceding, -1)
    in_block = F.col("size") * F.col(amount)
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("size")).select(
        *block, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(in_block).over(before), F.lit(0)).alias("amount_before"),
        F.sum(in_block).over(group).alias("total"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy(name))
    return rows.withColumn("place", place).join(blocks, block).select(
        *counts.columns, (F.col("rows_before") + F.col("place")).cast("int").alias("author_rank"),
        (F.col("amount_before") + F.col("place") * F.col(amount)).alias("running"), "total")
