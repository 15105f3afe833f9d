"""Token counts and BPE ids against the tokenizer libraries."""

from __future__ import annotations

import struct
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from surveylake.llm import bpe
from surveylake.llm.bpe import decode_ids, encode_texts
from surveylake.llm.lexicon import Lexicon, compile_lexicon
from surveylake.llm.token_counts import with_token_counts


def test_counts_equal_the_librarys(documents, texts, tokenizers_dir):
    file = f"{tokenizers_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    counted = {row["doc_id"]: row["n_tokens"] for row in with_token_counts(documents, file).collect()}
    assert counted == {number: len(model.encode(text or "")) for number, text in enumerate(texts)}


@pytest.mark.parametrize("together", [True, False])
def test_ids_equal_the_librarys_and_decode_to_the_text(documents, texts, tokenizers_dir, together):
    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    coded = encode_texts(documents, file, decoded="decoded") if together else decode_ids(encode_texts(documents, file), file)
    assert coded.columns == [*documents.columns, "ids", "decoded"]
    for row in coded.collect():
        text = texts[row["doc_id"]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row["ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False) == text


def test_encoders_forget_by_bytes(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 5_000)
    encoder = bpe.Encoder(Path(f"{tokenizers_dir}/byte_bpe_50k.json").read_text(encoding="utf-8"))
    first = encoder.encode("word0")
    for number in range(500):
        encoder.encode(f"word{number} 字{number}")
        assert encoder.held < 5_400 and len(encoder) + len(encoder.before) < 100
    assert encoder.encode("word0") == first


def test_rare_letters_split_like_the_library(spark, tokenizers_dir):
    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    texts = [f"a{chr(code)}b {chr(code)}1{chr(code)} " for code in range(0xA0, 0x30000, 7) if not 0xD800 <= code < 0xE000]
    rows = encode_texts(spark.createDataFrame([(text,) for text in texts], "text string"), file).collect()
    for row in rows:
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        assert row["ids"] == struct.pack(f"<{len(ids)}I", *ids), row["text"]


def test_empty_tables(documents, tokenizers_dir):
    none = documents.where("doc_id < 0")
    assert with_token_counts(none, f"{tokenizers_dir}/piece_bpe_32k.model").count() == 0
    assert encode_texts(none, f"{tokenizers_dir}/byte_bpe_50k.json").count() == 0


def test_lexicon_finds_exactly_its_words_and_shares_endings():
    entries = {f"{start}{end}".encode(): f"{start}-{end}".encode() for start in range(300) for end in ("ing", "ed", "")}
    packed = compile_lexicon(entries)
    lexicon = Lexicon(packed)
    assert all(lexicon.find(word) == ids for word, ids in entries.items())
    assert [lexicon.find(word) for word in (b"", b"1in", b"1ingx", b"300", b"x")] == [None] * 5
    assert len(lexicon.finals) < 40
    assert Lexicon(compile_lexicon({})).find(b"a") is None
