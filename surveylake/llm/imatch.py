"""I-Match fingerprints: hashes of the informative terms of a text.

Terms count as informative if the share of documents that hold them lies within a band. Common terms say
little, and rare ones are often misspellings. A fingerprint is a row of hashes: one of all informative
terms of the text, sorted, and one for each of several random subsets of the lexicon. An edit changes only
the hashes of subsets that hold a changed term. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes that each level of subsets is divided into and keeps: 4 subsets with one term in 4, 16 with one in
#: 16, then 16 each with one in 64, 256 and 1,024, so that short and long texts find some of fitting size.
KEPT_CLASSES = (4, 4, 1, 1, 1)
TERMS_A_BUCKET = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def terms(text: Column) -> Column:
    """64-bit hashes of the distinct words of a text, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]"), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def build_lexicon(documents: DataFrame, text: str = "text", least: float = 0.001, most: float = 0.1) -> list[int]:
    """Hashes of the terms held by a share of documents between ``least`` and ``most``; all documents count.

    At most (average number of distinct terms of a text) / ``least`` terms can reach the lower bound,
    however large the corpus is, so the driver can hold them.
    """
    total = documents.count()
    held = documents.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    return [row["term"] for row in held.where(F.col("count").between(least * total, most * total)).select("term").collect()]


def fingerprints(documents: DataFrame, lexicon: list[int], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the ``fingerprint`` of every row, without a shuffle.

    A fingerprint is a row of hashes in hexadecimal, joined by hyphens; a subset without terms of the text
    gives an empty one. Equal texts have equal fingerprints. A text without informative terms is known by
    all its terms; null texts and texts without words have only empty hashes. Repeated rows stay repeated.
    """
    # Dealt into buckets by remainder, so that a term is found without a search.
    buckets: list[list[int]] = [[] for _ in range(len(lexicon) // TERMS_A_BUCKET + 1)]
    for term in lexicon:
        buckets[term % len(buckets)].append(term)
    table = F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<array<bigint>>")

    def informative(own: Column) -> Column:
        return F.filter(own, lambda term: F.array_contains(
            F.get(table, F.pmod(term, F.lit(len(buckets))).cast("int")), term))

    return documents.select(*keep, _let(terms(F.col(text)), lambda own: _let(
        informative(own), lambda known: _hash_subsets(F.when(F.size(known) > 0, known).otherwise(own)))).alias("fingerprint"))


def _hash_subsets(known: Column) -> Column:
    """The hash of all known terms, then those of the random subsets."""
    return _let(F.sort_array(known), lambda every: F.concat_ws(
        "-", F.when(F.size(every) > 0, F.hex(F.xxhash64(every))).otherwise(""), _hash_classes(every, 0)))


def _hash_classes(known: Column, level: int) -> Column:
    """Hashes of ever smaller subsets: two random bits of a term's hash choose its class on each level."""

    def one(chosen: int) -> Column:
        kept = F.filter(known, lambda term: F.shiftright(term, 2 * level).bitwiseAND(F.lit(3)) == chosen)
        if level + 1 == len(KEPT_CLASSES):
            return _let(kept, _short_hash)
        return _let(kept, lambda subset: F.concat_ws("-", _short_hash(subset), _hash_classes(subset, level + 1)))

    return F.concat_ws("-", *map(one, range(KEPT_CLASSES[level])))


def _short_hash(known: Column) -> Column:
    """Four hexadecimal digits, the first of them from 8 up; all of a fingerprint's hashes together tell texts apart."""
    return F.when(F.size(known) == 0, "").otherwise(F.hex(F.xxhash64(known).bitwiseAND(F.lit(0x7FFF)).bitwiseOR(F.lit(0x8000))))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among those that either fingerprint has; 1 if both have none."""
    pairs = F.arrays_zip(F.split(one, "-").alias("a"), F.split(other, "-").alias("b"))
    present = F.filter(pairs, lambda pair: (pair["a"] != "") | (pair["b"] != ""))
    return _let(present, lambda found: F.when(F.size(found) == 0, F.lit(1.0)).otherwise(
        F.size(F.filter(found, lambda pair: pair["a"] == pair["b"])) / F.size(found)))
