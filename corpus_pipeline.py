"""Prepare a text corpus for training: clean, deduplicate, anonymise and pack it.

``run(spark, tables_dir)`` applies the stages in turn to the ``documents`` table.
Each stage takes (spark, docs, tables_dir); its result is written as Parquet and
read again as the documents of the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm import jobs
from prlens.llm.near_dedup import near_duplicates
from prlens.llm.packing import pack_documents
from prlens.llm.quality import quality_verdicts
from prlens.llm.stored import stored
from prlens.llm.substring_dedup import without_repeated_passages
from prlens.llm.surrogates import with_surrogates

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the present text."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    kept = quality_verdicts(docs).filter("kept").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi").select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    first = near_duplicates(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(first.distinct(), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that an earlier document already has."""
    return _documents(without_repeated_passages(docs.select(*COLUMNS)))


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates; null and empty texts stay, and so does every row."""
    return _documents(with_surrogates(docs.select(*COLUMNS), jobs.surrogate_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", drop_repeated_passages),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = jobs.documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
