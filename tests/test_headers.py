"""Header parsing and matching keys on small made-up headers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveylake.functions.headers import normalize_label, parse_header


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "h string, d string")
    out = df.select(parse_header(F.col("h"), F.col("d")).alias("p")).select("p.code", "p.label")
    return [tuple(r) for r in out.collect()]


def test_tuple_header_is_split_and_stripped(spark):
    assert _parse(spark, [("('P1_b ', 'Gender')", "tuple")]) == [("P1_b", "Gender")]


def test_tuple_label_keeps_apostrophes_and_newlines(spark):
    got = _parse(spark, [("('P16_b ', 'Isn''t it\n(pick one)?')", "tuple")])
    assert got == [("P16_b", "Isn''t it\n(pick one)?")]


def test_tuple_strips_tabs_and_unicode_space(spark):
    assert _parse(spark, [("('\tA1 ', ' \tLabel\t')", "tuple")]) == [("A1", "Label")]


def test_double_quoted_label_falls_back_to_whole_header(spark):
    h = "('A1 ', \"It's\")"
    assert _parse(spark, [(h, "tuple")]) == [(h, h)]


def test_prefixed_splits_at_first_underscore_without_stripping(spark):
    assert _parse(spark, [("1.b_faixa_salarial ", "prefixed")]) == [("1.b", "faixa_salarial ")]


def test_no_underscore_empty_and_unknown_dialect_keep_whole_header(spark):
    rows = [("age", "prefixed"), ("", "prefixed"), ("", "tuple"), ("x_y", "other")]
    assert _parse(spark, rows) == [("age", "age"), ("", ""), ("", ""), ("x_y", "x_y")]


@pytest.mark.parametrize("label,key", [
    ("Gênero", "genero"), ("C/C++/C#", "c c c"), ("C++", "c"), ("a-b", "a b"), ("a–b", "ab"),
    ("Straße", "strae"), ("1º ﬁm", "1o fim"), ("№ 5", "o 5"), ("???", ""), ("Nº of reports", "no of reports"),
    ("home_région", "home region"), ("  Tools – daily use? ", "tools daily use"), ("ℌello", "ello"),
])
def test_normalize_label(spark, label, key):
    df = spark.createDataFrame([(label,)], "s string")
    assert df.select(normalize_label(F.col("s"))).first()[0] == key


def test_normalize_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(normalize_label(F.col("s"))).first()[0] is None


def test_normalize_is_idempotent_and_keys_use_key_alphabet(spark, sf0001):
    cols = spark.read.parquet(f"{sf0001}/wave_columns.parquet")
    once = cols.select(normalize_label(F.col("raw_header")).alias("k"))
    twice = once.select("k", normalize_label(F.col("k")).alias("k2"))
    assert twice.where(F.col("k") != F.col("k2")).count() == 0
    assert once.where(~F.col("k").rlike("^([a-z0-9]+( [a-z0-9]+)*)?$")).count() == 0
