"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path, tokenizers_dir):
    def prose(start: int) -> str:
        return " ".join(f"word{start}x{k}" for k in range(120))

    rows = [(k, prose(k), "en", f"s{k % 2}", 0) for k in range(40)]
    rows += [(100, prose(3), "en", "s0", 0), (101, "too short", "en", "s1", 0), (None, prose(77), "en", None, 0), (None, prose(78), None, None, None)]
    rows += [rows[5], (102, None, "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, str(tmp_path))
    assert good.columns == docs.columns and good.count() == len(rows) - 2
    single = stages["near duplicates"](spark, good, str(tmp_path)).cache()
    assert single.columns == docs.columns
    assert sorted((row["doc_id"] is None, row["doc_id"] or 0) for row in single.collect()) == [(False, k) for k in range(40)] + [(True, 0)] * 2
    mixed = stages["source mix"](spark, single, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() == pytest.approx(42, abs=3)
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(result) == mixed.count()
    assert all(row["n_tokens"] == len(tokenizer.encode(prose(row["doc_id"])).ids) for row in result if row["doc_id"] is not None)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["size", "target", "counts", "host", "kept", "_row", "_host", "_whole", "_copy", "row", "document", "copy", "_source", "repeats"]
    docs = spark.createDataFrame([(k, " ".join(f"w{k}x{j}" for j in range(50)), "en", "s", 0, *names) for k in range(30)],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in names))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and set(map(tuple, kept.collect())) == set(map(tuple, docs.collect()))
