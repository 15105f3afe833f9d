"""From raw documents to token ids: drop poor documents, drop near-duplicates, mix the sources, encode.

``STAGES`` lists the steps. Each takes the documents that the step before kept, stored as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm import bpe, host_quality, jobs, mixture, simhash
from surveylake.llm.text import read_table
from surveylake.session import shared_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return host_quality.judge_documents(docs).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by their id and a hash of all they hold, so rows with a null or repeated id are not
    mistaken for one another; of rows that are equal throughout, one stays.
    """
    marked = docs.select(F.struct(*docs.columns).alias("document"), "text",
                         F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")).alias("row"))
    first = simhash.near_duplicates(marked, shingle=3, radius=3, key="row").select("component_id").distinct()
    return (marked.join(first, F.col("row") == F.col("component_id"), "left_semi")
            .dropDuplicates(["row"]).select("document.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it; repetitions are repeated rows."""
    mixed = mixture.mix_sources(docs, jobs.source_weights(docs), mixture.word_count(F.col("text")))
    return (mixed.where("repeats > 0").select("document", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("copy"))
            .select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document (unsigned 32-bit integers, little-endian) and their number."""
    encoded = bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the shared work folder and read again."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
