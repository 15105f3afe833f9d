"""Byte-level BPE encoding and decoding of whole texts.

No token reaches from a visible character into the white space after it, so a text is encoded chunk by
chunk: white space with the visible characters after it. Frequent chunks come from a minimal acyclic
automaton with token ids as output (``lexicon``), which every worker maps into memory. All others are merged
exactly by the vocabulary's own rules. Ids are kept as binary: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from surveylake.llm.lexicon import Lexicon, compile_lexicon
from surveylake.llm.text import most_frequent, spaced_words

#: How byte-level vocabularies of this family split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
#: Characters outside these blocks may be letters in one Unicode version only; chunks with any of them
#: are split by the library itself.
UNSURE = re.compile("[^\u0000-՗‐-⁠　-〃一-龥\U0001F300-\U0001F64F]")
#: Bytes of chunks and ids that a worker remembers before it forgets those not asked for since the last time.
CACHED_BYTES = 32 << 20
ENTRY_BYTES = 104  # what a dictionary needs for an entry besides its key and value
LONGEST_CACHED = 64


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class Encoder(dict):
    """Packed ids by chunk; unknown chunks are looked up or merged when first asked for."""

    def __init__(self, vocabulary: str, lexicon: bytes | None = None):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.held = 0
        self.model = Tokenizer.from_str(vocabulary).model
        self.lexicon = Lexicon(lexicon) if lexicon else None
        self.to_letters = dict(enumerate(_byte_letters()))
        self.special = {token["content"]: array("I", [token["id"]]).tobytes() for token in json.loads(vocabulary)["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(SPLIT).findall
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def __missing__(self, chunk: str) -> bytes:
        ids = self.before.get(chunk)
        if ids is None:
            ids = (self.lexicon.find(chunk.encode()) if self.lexicon else None) or self._merge_chunk(chunk)
        if len(chunk) <= LONGEST_CACHED:
            if self.held >= CACHED_BYTES:
                self.before = self.copy()
                self.clear()
                self.held = 0
            self[chunk] = ids
            self.held += sys.getsizeof(chunk) + sys.getsizeof(ids) + ENTRY_BYTES
        return ids

    def _merge_chunk(self, chunk: str) -> bytes:
        """A chunk of one word is merged; others are put together from their words."""
        if UNSURE.search(chunk):
            words = [chunk[start:end] for _, (start, end) in self.library_split(chunk)]
        elif chunk.removeprefix(" ").isalpha():
            words = [chunk]
        else:
            words = self.words(chunk)
        return self._merge(chunk) if len(words) == 1 else b"".join(map(self.__getitem__, words))

    def _merge(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.to_letters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        parts = self.at_special.split(text) if any(special in text for special in self.special) else [text]
        return b"".join(self.special[part] if number % 2 else b"".join(map(self.__getitem__, CHUNK.findall(part)))
                        for number, part in enumerate(parts))


def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    parts = json.loads(vocabulary)
    to_byte = {letter: byte for byte, letter in enumerate(_byte_letters())}
    pieces = {number: bytes(map(to_byte.__getitem__, token)) for token, number in parts["model"]["vocab"].items()}
    pieces.update({token["id"]: token["content"].encode() for token in parts["added_tokens"]})
    return [pieces.get(number, b"") for number in range(max(pieces) + 1)]


def decode(ids: bytes | None, pieces: list[bytes]) -> str:
    """The text of packed ids; null has none."""
    return b"".join(map(pieces.__getitem__, array("I", ids or b""))).decode(errors="replace")


_held: dict[int, tuple[object, Encoder, list[bytes]]] = {}


def _worker_codec(shared) -> tuple[Encoder, list[bytes]]:
    """This worker's encoder and the bytes of all tokens, kept between the tasks of one job."""
    source = shared.value
    if id(source) not in _held:
        _held.clear()
        _held[id(source)] = source, Encoder(*source), token_bytes(source[0])
    return _held[id(source)][1:]


def encode_texts(documents: DataFrame, vocabulary_file: str, text: str = "text", output: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``documents`` with the token ids of each whole text, as the tokenizers library gives them.

    No begin or end tokens are added; the vocabulary's special strings inside a text become their own
    tokens, as the library does by default. Null and empty texts have no ids. With ``decoded``, a column of that
    name holds the text that the ids stand for, made by the same Python worker. Existing columns with the new names
    are replaced.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    _check(vocabulary)
    encoder = Encoder(vocabulary)
    frequent = most_frequent(spaced_words(documents, text, LONGEST_CACHED))
    lexicon = compile_lexicon({chunk.encode(): encoder[chunk] for chunk in frequent if CHUNK.fullmatch(chunk)})
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, lexicon))

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, _ = _worker_codec(shared)
        for batch in texts:
            yield batch.map(own.encode)

    @F.pandas_udf("ids binary, decoded string")
    def encode_and_decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, pieces = _worker_codec(shared)
        for batch in texts:
            ids = batch.map(own.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(lambda packed: decode(packed, pieces))})

    if decoded is None:
        return documents.withColumn(output, encode(F.col(text)))
    coded = documents.select("*", encode_and_decode(F.col(text)).alias("_codec"))
    return coded.withColumns({output: F.col("_codec.ids"), decoded: F.col("_codec.decoded")}).drop("_codec")


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's ids, special tokens included; null ids give an empty text."""
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    _check(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(vocabulary))

    @F.pandas_udf("string")
    def decode_batches(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in packed:
            yield batch.map(lambda ids: decode(ids, shared.value))

    return encoded.withColumn(output, decode_batches(F.col(ids)))


def _check(vocabulary: str) -> None:
    """Only plain byte-level BPE files are understood."""
    parts = json.loads(vocabulary)
    splitter = parts["pre_tokenizer"] or {}
    plain = not any(token[flag] for token in parts["added_tokens"] for flag in ("single_word", "lstrip", "rstrip"))
    if (parts["model"]["type"] != "BPE" or parts["normalizer"] or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) or not plain):
        raise ValueError("not a byte-level BPE vocabulary without normalisation and prefix spaces")
