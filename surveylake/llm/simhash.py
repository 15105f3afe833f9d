"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles that differ in a few bits.

Fingerprints within ``radius`` bits agree on at least two of ``radius + 2`` bit blocks, so every pair of
blocks deals the distinct fingerprints into groups where partners meet. A group with very many fingerprints is
dealt again by further bits, so no tree grows with the data. Shards of whole groups are searched with BK-trees
(``hamming``) and return spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components
from surveylake.llm.hamming import spanning_links

SEED = 42
SHARD_ROWS = 100_000  # about as many rows go to one task's trees
GROUP_CODES = 20_000  # a group with more fingerprints is dealt again
HASHES = 1 << 16  # shingles summed at a time, so that long texts need no more memory


def simhash(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 without words.

    Words are lower-cased (A-Z). A bit is set if it is set in more than half of the XXH64 hashes of all
    shingles, repeats included. A text with fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES):
        own = words[start:start + HASHES + shingle - 1]
        parts = zip(*(own[k:] for k in range(shingle))) if len(words) >= shingle else [own]
        hashes = np.array([xxhash.xxh64_intdigest(part, SEED) for part in map(b" ".join, parts)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a bigint."""

    @F.pandas_udf("long")
    def of_batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, shingle) for text in batch], dtype="int64")

    return of_batch(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _wider_masks(mask: int, radius: int) -> list[int]:
    """The bits of ``mask`` and two of ``radius + 2`` even blocks of all other bits, for each pair of blocks."""
    free, blocks = [bit for bit in range(64) if not mask >> bit & 1], radius + 2
    edges = [len(free) * k // blocks for k in range(blocks + 1)]
    return [mask | sum(1 << bit for k in pair for bit in free[edges[k]:edges[k + 1]]) for pair in combinations(range(blocks), 2)]


def shard_groups(codes: DataFrame, radius: int) -> list[DataFrame]:
    """Groups (``key``) of at most ``GROUP_CODES`` distinct codes; codes within the radius share at least one group.

    Codes of a group agree on the bits of a mask. They can differ only in the others, so a larger group is dealt again by blocks of
    those. Each step fixes two fifths or so of the free bits, and few free bits leave few distinct codes: the steps end.
    """
    spark, parts, masks = codes.sparkSession, [], [0]
    large = codes.select("code", F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("mask"))
    while masks:
        wider = spark.createDataFrame([(_signed(mask), place, _signed(own)) for mask in masks
                                       for place, own in enumerate(_wider_masks(mask, radius))], "mask long, place int, wider long")
        dealt = large.join(F.broadcast(wider), "mask").select(
            "code", F.xxhash64("key", "place", F.col("code").bitwiseAND(F.col("wider"))).alias("key"), F.col("wider").alias("mask"))
        hot = dealt.groupBy("key", "mask").count().where(F.col("count") > GROUP_CODES).select("key", "mask").checkpoint()
        # A step has ten times the masks of the one before, whatever the number of codes.
        masks = [row["mask"] % (1 << 64) for row in hot.select("mask").distinct().collect()]
        if masks:
            large = dealt.join(hot, ["key", "mask"], "left_semi").checkpoint()
            dealt = dealt.join(hot, ["key", "mask"], "left_anti")
        parts.append(dealt.select("code", "key"))
    return parts


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``radius`` bits of each other."""
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(shard["key"].to_numpy(), shard["code"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    grouped = reduce(DataFrame.union, shard_groups(codes, radius))
    shards = grouped.count() // SHARD_ROWS + 1
    return grouped.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component_id`` of every row.

    Rows are in one component if a chain of fingerprints, each within ``radius`` bits of the next, joins
    them; its id is the smallest key in it (null only if all keys are null). Texts without words have
    fingerprint 0, which links like any other. Repeated rows stay repeated.
    """
    marked = documents.select(F.col(key).alias("_key"), fingerprint(F.col(text), shingle).alias("code")).checkpoint()
    codes = marked.groupBy("code").agg(F.min("_key").alias("first")).checkpoint()
    parts = connected_components(near_links(codes, radius))
    joined = codes.join(parts, codes["code"] == parts["node"], "left").select(
        "code", "first", F.coalesce("component", "code").alias("component"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(least, "component").select(F.col("code").alias("_code"), "component_id")
    return marked.join(classes, marked["code"] == classes["_code"], "left").select(
        F.col("_key").alias(key), F.col("code").alias("fingerprint"), "component_id")
