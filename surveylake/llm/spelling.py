"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Letters are hashed to a few symbols, which makes a word's one-edit neighbourhood small enough to list in
full. Two words one edit apart have reduced words at most one edit apart, so joining the neighbourhoods with the
reduced vocabulary finds all such pairs; each is then checked on the words themselves. A bitmap of the reduced
vocabulary keeps most neighbours that are nobody's reduced word out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
#: A reduced word is kept as a polynomial in BASE modulo 2^64; BASE is odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: The bitmap has a bit for the leading MAP_BITS of a key: 16 MB for any vocabulary. It is built in parts.
MAP_BITS, PART_BITS = 27, 6
LETTERS_AT_ONCE = 1 << 15  # of words whose neighbourhoods are listed together


def letter_runs(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each maximal run of Latin letters as ``word``, A-Z in lower case, with the ``keep`` columns."""
    return documents.select(*keep, F.explode(F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words long and frequent enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _symbols(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of symbols from 1 on."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    return points * np.uint64(BASE) >> np.uint64(32) & np.uint64(0xFFFFFFFF)


def reduce_letters(words: list[str]) -> np.ndarray:
    return _symbols(words) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    """BASE to the powers -1 to ``count`` - 1."""
    steps = np.full(count + 1, BASE, np.uint64)
    steps[0] = INVERSE
    return np.multiply.accumulate(steps)


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """One number for each reduced word."""
    return (symbols * _powers(symbols.shape[1])[1:]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The keys of each reduced word's neighbourhood, itself included, in a few arrays with one row for each word.

    Each neighbour comes once: where a change would repeat another one, there is a 0.
    """
    words, length = symbols.shape
    powers = _powers(length + 1)
    terms = symbols * powers[1:length + 1]
    upto = np.concatenate([np.zeros((words, 1), np.uint64), np.add.accumulate(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = upto[:, -1:]
    yield whole
    repeats = np.zeros(symbols.shape, bool)
    repeats[:, 1:] = symbols[:, 1:] == symbols[:, :-1]
    yield np.where(repeats, 0, upto[:, :-1] + (whole - upto[:, 1:]) * powers[0])
    after = np.concatenate([symbols, np.zeros((words, 1), np.uint64)], axis=1)
    moved = upto + (whole - upto) * np.uint64(BASE)
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        yield np.where(symbols == symbol, 0, whole + (symbol - symbols) * powers[1:length + 1])
        yield np.where(after == symbol, 0, moved + symbol * powers[1:])


def _by_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for length, own in batch.groupby(batch["word"].str.len()):
        step = max(1, LETTERS_AT_ONCE // max(1, length))
        for start in range(0, len(own), step):
            yield own.iloc[start:start + step]


def _add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for own in _by_length(batch):
            yield own.assign(key=reduced_keys(reduce_letters(own["word"].tolist())).view(np.int64))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A packed bit for each value of a key's leading bits: whether any ``key`` has them."""

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        places = part["key"].to_numpy().view(np.uint64) >> np.uint64(64 - MAP_BITS)
        size = 1 << (MAP_BITS - PART_BITS)
        found = np.zeros(size, bool)
        found[places % np.uint64(size)] = True
        return pd.DataFrame({"part": [int(places[0]) // size], "bits": [np.packbits(found).tobytes()]})

    marked = keys.select("key").groupBy(F.shiftrightunsigned("key", 64 - PART_BITS)).applyInPandas(mark, "part int, bits binary")
    bits = np.zeros((1 << PART_BITS, 1 << (MAP_BITS - PART_BITS - 3)), np.uint8)
    for row in marked.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _around(words: DataFrame, known: DataFrame) -> DataFrame:
    """``word`` and ``n`` with the ``key`` of each neighbour that may be in ``known``."""
    shared = words.sparkSession.sparkContext.broadcast(_bitmap(known))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = shared.value
        for batch in batches:
            for own in _by_length(batch):
                for keys in neighbour_keys(reduce_letters(own["word"].tolist())):
                    places = keys >> np.uint64(64 - MAP_BITS)
                    listed = bitmap[places >> np.uint64(3)] >> (np.uint64(7) - places % np.uint64(8)).astype(np.uint8) & 1
                    rows, columns = np.nonzero((listed != 0) & (keys != 0))
                    yield own.take(rows).assign(key=keys[rows, columns].view(np.int64))

    return words.mapInPandas(add, "word string, n long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other``, ``other_n`` for all pairs of words that differ by exactly one code point.

    ``words`` has distinct, non-null ``word`` and ``n``. Every pair comes in both directions.
    """
    known = words.select("word", "n").mapInPandas(_add_keys, "word string, n long, key long").select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    around = _around(words.select("word", "n"), known)
    return (around.join(known, "key").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "n", "other", "other_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for a table of ``word`` and ``form``: the last form that is reached from each word.

    Each round doubles the steps taken. Forms are much more frequent than their words, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        moved = (roots.join(further, F.col("root") == F.col("_from"), "left")
                 .select("word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved"))).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its ``form``, ``form_n``, ``root``, ``n`` and ``n_near``, the number of words one edit away.

    A word's form is its most frequent near word (of equals the first in code-point order), if that occurs at
    least ``ratio`` times as often as the word, and else null; ``ratio`` must be above 1. The root is where the
    forms lead from the word; words without a form are their own. ``words`` has distinct, non-null ``word`` and
    ``n``, as ``vocabulary`` gives them; an empty table gives an empty result.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("least"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    fits = -F.col("best.least") >= ratio * F.col("n")
    chosen = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.least")).alias("form_n")).checkpoint()
    roots = follow_forms(chosen.where("form IS NOT NULL"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
