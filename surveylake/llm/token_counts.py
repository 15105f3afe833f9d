"""Token counts of whole texts under a SentencePiece model, without shuffling any words.

The model never joins a character to a following space, so a text's token count is the sum over its
chunks: a run of spaces with the characters after it. Counts come from two tiers inside each task:
a broadcast table of the corpus's most frequent chunks, and a per-worker cache for all others, filled
by the library on first sight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.text import most_frequent, spaced_words

SPACE = "▁"  # how the model writes a space; a literal one in a text is the same to it
CHUNK = re.compile(" *[^ ]+| +")
CACHED = 1 << 19  # chunks a worker remembers before it starts afresh
LONGEST_CACHED = 64  # characters; longer chunks are counted but not remembered


class ChunkCounts(dict):
    """Token count by chunk; unknown chunks are encoded when first asked for."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, frequent: dict[str, int]):
        super().__init__(frequent)
        self.model, self.frequent = model, frequent

    def __missing__(self, chunk: str) -> int:
        # The library puts one space in front of any text, which stands for the chunk's first.
        count = len(self.model.encode(chunk[1:])) if len(chunk) > 1 else 1
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[chunk] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, CHUNK.findall(" " + text.replace(SPACE, " "))))


def load_model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if its pieces keep to the chunks."""
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    for number in range(model.get_piece_size()):
        if re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(number)):
            raise ValueError("the model joins characters to a following space")
    return model


def with_token_counts(documents: DataFrame, model_file: str, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each whole text, as the library gives it.

    No begin or end tokens are counted, and special strings inside texts are ordinary text. Null and
    empty texts have 0 tokens. An existing column named ``output`` is replaced.
    """
    proto = Path(model_file).read_bytes()
    model = load_model(proto)
    counts = ChunkCounts(model, {})
    frequent = {chunk: counts[chunk] for chunk in most_frequent(spaced_words(documents, text, LONGEST_CACHED))}
    shared = documents.sparkSession.sparkContext.broadcast((proto, frequent))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _worker_counts(shared)
        for batch in texts:
            yield batch.map(known.of_text).astype("int64")

    return documents.withColumn(output, count(F.col(text)))


_held: dict[int, ChunkCounts] = {}


def _worker_counts(shared) -> ChunkCounts:
    """This worker's table, kept between the tasks of one job."""
    key = id(shared.value[1])
    if key not in _held:
        _held.clear()
        proto, frequent = shared.value
        _held[key] = ChunkCounts(sentencepiece.SentencePieceProcessor(model_proto=proto), frequent)
    return _held[key]
