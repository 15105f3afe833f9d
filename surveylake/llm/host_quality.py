"""Quality rules for documents, and verdicts on the hosts that publish them.

A document is rejected if it has too few words or repeats itself too much. Weaker signs only count together, and
only those that mean a poor text in any language, code and markup included: a host's share of documents that
show any sign is shrunk towards the corpus's by a beta prior fitted to all hosts, and a host whose shrunk share is
above the limit loses all its documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import sent_if_small

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SIGNS = ("n_unspaced", "n_strewn")
#: Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]+")
#: A symbol three times or more at the end of a word, which neither code nor markup has often.
_STREWN = re.compile(rb"(?<=[^\s#*$%&|<>])([#*$%&|<>])\1\1+(?!\S)")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], "int64")

    def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers for pairs: equal pairs, and only those, get equal numbers."""
        return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]

    pairs = joined(ids[:-1], ids[1:])
    windows = joined(joined(pairs[:-2], pairs[2:])[:-1], ids[WINDOW - 1:])
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    edges = np.zeros(len(words) + 1, "int64")
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five counts of one UTF-8 text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = b"".join(words)
    return (len(words), len(letters.decode()), sum(text.count(symbol) for symbol in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def signs(text: bytes | None) -> tuple[int, int]:
    """Letters of scripts without spaces, and words with symbols strewn after them, in one UTF-8 text."""
    text = text or b""
    return sum(map(len, _UNSPACED.findall(text.decode()))), sum(1 for _ in _STREWN.finditer(text))


def text_counts(text: Column) -> Column:
    """``COUNTS`` and ``SIGNS`` of a text column as a struct."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS + SIGNS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([measure(text) + signs(text) for text in batch], columns=COUNTS + SIGNS, dtype="int64")

    return count(text.cast("binary"))


def document_fails(counts: Column) -> Column:
    """Under 10 words, or over 20% of the words in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def speaks_against_host(counts: Column) -> Column:
    """The document's own rules, or odd word lengths, or symbols strewn after every tenth word.

    In scripts without spaces two letters count as a word here, and word lengths say nothing about texts with a
    good part in such scripts, so a host doesn't fall by its language.
    """
    mean = counts["word_chars"] / F.greatest(counts["n_words"], F.lit(1))
    spaced = 4 * counts["n_unspaced"] <= counts["word_chars"]
    short = 2 * counts["n_words"] + counts["n_unspaced"] < 20
    return (short | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
            | (spaced & ~mean.between(2, 15)) | (10 * counts["n_strewn"] > counts["n_words"]))


def host_rates(failures: DataFrame) -> DataFrame:
    """``host``, ``documents``, ``failed`` with ``rate``: the share that fails, shrunk by an empirical beta prior.

    The prior's mean is the corpus's share. Its strength comes from how much more the hosts' shares differ
    than chance explains (moments of the beta-binomial distribution).
    """
    sums = failures.agg(F.sum("documents"), F.sum("failed"), F.count("*"),
                        F.sum(F.col("documents") * F.col("documents").cast("double")),
                        F.sum(F.col("failed") * F.col("failed") / F.col("documents"))).first()
    documents, failed, hosts, squares, spread = (float(value or 0) for value in sums)
    mean = failed / documents if documents else 0.0
    chance = mean * (1 - mean)
    freedom = documents - squares / documents - (hosts - 1) if documents else 0.0
    extra = ((spread - documents * mean * mean) / chance - (hosts - 1)) / freedom if chance and freedom > 0 else 0.0
    strength = 1 / min(max(extra, 1e-4), 1.0) - 1
    return failures.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("documents") + strength))


def judge_documents(documents: DataFrame, most_failed: float = 0.5, host: str = "source", text: str = "text") -> DataFrame:
    """``document``, the whole row as a struct, with ``counts``, ``base_failed`` and ``kept``.

    ``kept`` is false if the document fails its own rules or its host's shrunk failure rate is above
    ``most_failed``. Null texts count as empty; documents without a host form a host of their own. Repeated
    rows count as often as they occur. Columns of any name stay as they are inside ``document``.
    """
    counted = documents.select(F.struct(*documents.columns).alias("document"), F.col(host).alias("host"),
                               text_counts(F.col(text)).alias("counts"))
    failures = (counted.groupBy("host")
                .agg(F.count("*").alias("documents"), F.count_if(speaks_against_host(F.col("counts"))).alias("failed"))
                .checkpoint())
    bad = host_rates(failures).where(F.col("rate") > most_failed).select(F.col("host").alias("bad"), F.lit(True).alias("is_bad"))
    return (counted.join(sent_if_small(bad, "bad"), F.col("host").eqNullSafe(F.col("bad")), "left")
            .select("document", "counts", document_fails(F.col("counts")).alias("base_failed"),
                    (~document_fails(F.col("counts")) & F.col("is_bad").isNull()).alias("kept")))
