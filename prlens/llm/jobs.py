"""Corpus jobs over a folder of tables: ``f(spark, tables_dir)``.

Each applies one operator of this package to the whole ``documents`` table and
reduces large outputs (texts, token ids) to counts and digests.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.llm import (near_dedup, packing, piece_scan, quality, ranked_search, secret_scan, sharding, substring_dedup,
                        suffix_dedup, surrogates, toxicity, whitening)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    verdicts = quality.quality_verdicts(documents(spark, tables_dir))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "distance")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = packing.pack_documents(documents(spark, tables_dir), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with nearly equal bytes per shard."""
    placed = sharding.balanced_shards(documents(spark, tables_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that a fifth of the documents is held out from."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many an earlier document already has, and a digest of the others."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents that each document belongs to."""
    return near_dedup.near_duplicates(documents(spark, tables_dir))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that documents share with others."""
    return suffix_dedup.repeated_passages(documents(spark, tables_dir))


def surrogate_key() -> str:
    """The key of the surrogates: the environment variable SURROGATE_KEY, or a new random one."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def private_data_replaced(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Surrogates of separate runs agree only if these are given the same secret.
    """
    secret = secret or surrogate_key()
    return surrogates.with_surrogates(documents(spark, tables_dir), secret).select("doc_id", "text", "n_entities")


def sentence_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_scan.encode_texts(documents(spark, tables_dir), model_file)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, and how many of them look live or are widely copied.

    The table names no owners: the source stands for the owner, the document for the repository.
    """
    found = secret_scan.secret_spans(documents(spark, tables_dir).select("doc_id", "text", "source"))
    base = F.filter("spans", lambda x: x["kind"].isin(*secret_scan.BASE))

    def count(column: str, value: str):
        return F.size(F.filter("spans", lambda x: x[column] == value)).cast("long")

    return found.select(
        "doc_id", *(count("kind", kind).alias(f"n_{kind}") for kind in secret_scan.BASE),
        F.sha2(secret_scan.listed_spans(base), 256).alias("base_sha256"),
        secret_scan.listed_spans(F.col("spans")).alias("spans"),
        count("verdict", "live").alias("n_live"), count("verdict", "copied").alias("n_copied"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its first 32 principal components, scaled to unit variance."""
    return whitening.whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_matches(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
