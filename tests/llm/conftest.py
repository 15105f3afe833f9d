"""Small documents shared by the tests of training-data operators; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["the", "on", "ra", "ti", "lou", "é", "字", "an", "qu", "ß", "o", "'s", "7"]


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty and blank texts, control strings, repeats, one long text, and invented prose."""
    rng = random.Random(11)

    def prose(words: int) -> str:
        return "".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice("   \n\t.") for _ in range(words))

    odd = [None, "", " ", "\n\t ", "a", "  two  spaces ", "<|endoftext|> and </s>", "▁low line▁", "tab\tand\x0bmore\x1cx\x85y\xa0z"]
    return [*odd, "same text here now", "same text here now", "x" * 5_000, prose(20_000), *[prose(rng.randint(1, 300)) for _ in range(60)]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, a source column with nulls, and columns named like what operators add."""
    rows = [(number, text, None if number % 7 == 0 else f"s{number % 3}", "mine", -1) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _row string, size long").repartition(3).cache()
