"""The operators applied to the tables of a folder, with production parameters.

Every function takes ``(spark, root)`` and returns one row per input row (or per conversation).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.llm import bpe, host_quality, html_text, lattice_lm, mixture, shards, simhash, token_counts, url_filter
from surveylake.llm.text import read_table

#: Host and path prefixes with what happens to their URLs.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
CONTEXT_TOKENS = 4096
SHARDS = 8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its URL's host and path, the rule that fits it best, and whether to keep it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    documents = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.with_token_counts(documents, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return documents.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weight takes, with at most three epochs of a source."""
    documents = read_table(spark, root, "documents")
    mixed = mixture.mix_sources(documents, source_weights(documents), mixture.word_count(F.col("text")))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(documents, tokenizer_file("byte_bpe_50k.json"), decoded="decoded")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from nine tenths of them (by CRC32 of the id)."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scored = lattice_lm.score_documents(documents, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with weights learnt from the pages that mark their article."""
    pages = read_table(spark, root, "pages")
    extracted = html_text.extract_main_text(pages, html_text.learn_weights(pages))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it and its host pass."""
    judged = host_quality.judge_documents(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return judged.select("document.doc_id", *[f"counts.{name}" for name in host_quality.COUNTS], "base_failed", "kept")


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, of eight with sizes near equal, and its place there; copies share a shard."""
    placed = shards.shard_documents(read_table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
