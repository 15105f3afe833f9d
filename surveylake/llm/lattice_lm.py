"""Language-model scores: the probability of a text summed over all ways to build it from subword pieces.

The pieces and their ranks come from an existing SentencePiece vocabulary; how likely each is comes from the
training documents. Pieces never cross a space, so a text's probability is the product over its words, and
each distinct word is scored once, by a forward recursion over its lattice of pieces. A word seen in
training has one more way through its lattice: a single arc, weighted by its discounted count. Words that
make up at least a millionth of the corpus (so at most a million) are looked up inside the tasks; all rarer
ones meet their scores in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import ascii_lower

SPACE = "▁"
FREQUENT = 1e-6  # share of all tokens from which a word's scores are broadcast
PRIOR = 0.1  # added to every word count of the word model


class Lattice:
    """Log10 probability that a word is spelt as it is: a first piece, further ones, then a stop."""

    def __init__(self, scores: dict[str, float], stop: float):
        self.score, self.stop = scores.get, stop
        self.longest = max(map(len, scores))

    def of_word(self, word: str) -> float:
        """Forward recursion in log space over all segmentations of a space and the word.

        A character that is no piece of its own is spelt in byte pieces.
        """
        text = SPACE + word
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = [reached[start] + score for start in range(max(0, end - self.longest), end)
                    if (score := self.score(text[start:end])) is not None]
            if self.score(text[end - 1]) is None:
                ways.append(reached[end - 1] + sum(self.score(f"<0x{byte:02X}>") for byte in text[end - 1].encode()))
            most = max(ways)
            reached.append(most if len(ways) == 1 else most + math.log10(sum(10 ** (way - most) for way in ways)))
        return reached[-1] + self.stop


def _pieces(proto: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[str]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    return model, [model.id_to_piece(number) for number in range(model.get_piece_size())]


def piece_scores(words: DataFrame, proto: bytes) -> tuple[dict[str, float], float]:
    """Log10 probability of every piece and of the stop after a word's last piece.

    Pieces that start a word share one distribution, all others and the stop another. A piece counts once
    for each distinct training word that the vocabulary's own segmentation puts it in: frequent words have
    arcs of their own, so the pieces are left to spell the rare ones. On top, one count for each piece is
    spread by the vocabulary's ranks, so that unused pieces keep some weight.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, pieces = _pieces(proto)
        totals = np.zeros(len(pieces), "int64")
        for batch in batches:
            for ids in model.encode(batch["word"].tolist(), num_threads=1):
                totals[ids] += 1
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"piece": used, "times": totals[used]})

    trained = words.where("trained > 0").select("word")
    counted = trained.mapInPandas(count, "piece long, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    times = {row["piece"]: row["times"] for row in counted.collect()}
    model, pieces = _pieces(proto)
    usable = [number for number in range(len(pieces)) if not model.is_control(number) and not model.is_unknown(number)]
    usable.sort(key=lambda number: -model.get_score(number))
    spread = len(usable) / sum(1 / place for place in range(1, len(usable) + 1))
    counts = {pieces[number]: times.get(number, 0) + spread / place for place, number in enumerate(usable, 1)}
    stops = trained.count() + 1
    first = sum(own for piece, own in counts.items() if piece.startswith(SPACE))
    further = sum(counts.values()) - first + stops
    return ({piece: math.log10(own / (first if piece.startswith(SPACE) else further)) for piece, own in counts.items()},
            math.log10(stops / further))


def score_documents(documents: DataFrame, training: Column, model_file: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: token counts and the log10 probability of its whole text under two models.

    Tokens are the text's words (A-Z in lower case) and one end. ``base_score`` is that of a word model with
    a constant added to all counts, ``score`` that of the lattice model, whose probabilities add up to 1
    over all texts; both learn from the rows where ``training`` is true. Also
    returned: ``key``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``. Null texts count as empty: their only token is the end. Repeated rows stay repeated.
    """
    proto = Path(model_file).read_bytes()
    context = documents.sparkSession.sparkContext
    source = documents.select(F.col(key).alias("_key"), F.coalesce(training, F.lit(False)).alias("trained_on"),
                              F.coalesce(text, F.lit("")).alias("text"))
    # Letters are lowered once for each distinct word rather than in every text.
    counted = (source.select("trained_on", F.explode(F.split("text", r"[\x20\x09-\x0D]")).alias("word"))
               .where("word <> ''").groupBy("word")
               .agg(F.count("*").alias("times"), F.count_if("trained_on").alias("trained"))
               .groupBy(ascii_lower(F.col("word")).alias("word"))
               .agg(F.sum("times").alias("times"), F.sum("trained").alias("trained")).checkpoint())
    sums = counted.agg(F.sum("times"), F.sum("trained"), *[
        F.count_if(F.col("trained").between(low, high)) for low, high in ((1, 2**62), (1, 1), (2, 2))]).first()
    ends = source.where("trained_on").count()
    tokens, distinct = (sums[1] or 0) + ends, sums[2] + (ends > 0)
    floor = tokens + PRIOR * (distinct + 1)
    # Absolute discounting: every seen word gives up a part of its count for words to be spelt from pieces.
    once, twice = sums[3], sums[4]
    discount = once / (once + 2 * twice) if once else 0.5
    shared_scores = context.broadcast(piece_scores(counted, proto))

    @F.pandas_udf("double")
    def lattice(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Lattice(*shared_scores.value)
        for batch in words:
            yield pd.Series([own.of_word(word) for word in batch], dtype="float64")

    spelt = F.log10(F.lit((discount * sums[2] + 1) / (tokens + 2))) + lattice("word")
    arc = F.greatest(F.col("trained") - discount, F.lit(0.0)) / (tokens + 2)
    words = counted.select("word", "times", (F.col("trained") > 0).cast("long").alias("known"),
                           F.log10((F.col("trained") + PRIOR) / floor).alias("base"),
                           F.when(arc > 0, F.log10(arc + F.pow(F.lit(10.0), spelt))).otherwise(spelt).alias("score")).checkpoint()
    frequent = words.where(F.col("times") >= FREQUENT * (sums[0] or 0)).drop("times").toPandas()
    shared = context.broadcast((
        {word.encode(): number for number, word in enumerate(frequent["word"])},
        frequent[["known", "base", "score"]].to_numpy("float64"),
        np.array([ends > 0, math.log10((ends + PRIOR) / floor), math.log10((ends + 1) / (tokens + 2))])))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row with each document's sums over frequent words, and one for each of its rarer words."""
        places, values, end = shared.value
        for batch in batches:
            rows, rare, times, totals = [], [], [], []
            for row, content in zip(batch["row"], batch["text"], strict=True):
                own = content.lower().split()
                found = [places.get(word, -1) for word in own]
                left = Counter(word for word, place in zip(own, found, strict=True) if place < 0)
                known = np.array(found, "int64")
                totals.append([len(own) + 1, *(values[known[known >= 0]].sum(axis=0) + end)])
                rows += [row] * len(left)
                rare += [word.decode() for word in left]
                times += left.values()
            sums = pd.DataFrame(totals, columns=["n_tokens", "n_known", "base", "score"])
            # A key of its own for each document, which no word equals, spreads these rows over the join.
            yield pd.concat([
                sums.assign(row=batch["row"], _key=batch["_key"], trained_on=batch["trained_on"],
                            word=" " + batch["row"].astype(str), times=0),
                pd.DataFrame({"row": pd.Series(rows, dtype="int64"), "word": pd.Series(rare, dtype="object"),
                              "times": pd.Series(times, dtype="int64")})])[columns]

    kind = dict(source.dtypes)["_key"]
    columns = ["row", "_key", "trained_on", "word", "times", "n_tokens", "n_known", "base", "score"]
    parts = source.select(F.monotonically_increasing_id().alias("row"), "_key", "trained_on",
                          F.col("text").cast("binary").alias("text")).mapInPandas(
        look_up, f"row long, _key {kind}, trained_on boolean, word string, times long, n_tokens double, "
                 "n_known double, base double, score double")
    other = words.select(F.col("word").alias("_word"), *[F.col(name).alias(f"_{name}") for name in ("known", "base", "score")])
    joined = parts.join(other, parts["word"] == other["_word"], "left")

    def total(own: str, each: str) -> Column:
        return F.sum(F.coalesce(own, F.lit(0.0)) + F.col("times") * F.coalesce(each, F.lit(0.0)))

    return (joined.groupBy("row")
            .agg(F.max("_key").alias(key), F.max("trained_on").alias("trained_on"),
                 F.max("n_tokens").cast("long").alias("n_tokens"), total("n_known", "_known").cast("long").alias("n_known"),
                 total("base", "_base").alias("base_score"), total("score", "_score").alias("score"))
            .withColumn("train_tokens", F.lit(tokens).cast("long")).drop("row"))
