"""The crosswalk on a three-wave questionnaire written by hand (all headers made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveylake.operators import crosswalk as cw
from surveylake.operators.model import SurveyModel
from surveylake.sources.tables import SurveyInputs

W1 = ["('A1 ', 'Gênero')", "('A2 ', 'Nível')", "('A3 ', 'Faixa salarial')", "('B1 ', 'C/C++/C#')",
      "('B2 ', 'Outros')", "('C1 ', 'Outros')", "('D1 ', 'Onde você trabalha?')", "('E1 ', 'Idade')"]
W2 = ["1.a_genero", "1.b_nivel", "1.c_faixa_salarial", "2.a_C/C++/C#", "2.b_outros", "3.a_local_atual", "idade"]
W3 = ["1.a_Gênero", "1.c_nivel", "1.b_faixa_salarial", "2.a_c/c++/c#", "2.b_outros", "3.b_local_atual"]


@pytest.fixture(scope="module")
def inputs(spark):
    t = dt.datetime(2024, 1, 1)
    waves = spark.createDataFrame(
        [(11, 1, "w1", "tuple", t, None, "x"), (12, 1, "w2", "prefixed", t.replace(year=2025), None, "x"),
         (13, 1, "w3", "prefixed", t.replace(year=2026), None, "x")],
        "wave_id bigint, survey_id bigint, wave_label string, header_dialect string, opens_at timestamp, "
        "closes_at timestamp, export_uri string")
    cols = []
    for wave_id, headers in ((11, W1), (12, W2), (13, W3)):
        cols += [(wave_id * 100 + i, wave_id, i, h) for i, h in enumerate(headers)]
    columns = spark.createDataFrame(cols, "column_id bigint, wave_id bigint, position int, raw_header string")
    aliases = spark.createDataFrame(
        [(1, 1, "work_model", 11, "('D1 ', 'Onde você trabalha?')"), (2, 1, "work_model", 12, "3.a_local_atual"),
         (3, 1, "work_model", 13, "3.b_local_atual")],
        "alias_id bigint, survey_id bigint, target_column string, wave_id bigint, raw_header string")
    surveys = spark.createDataFrame([(1, "s", t)], "survey_id bigint, title string, created_at timestamp")
    submissions = spark.createDataFrame(
        [(1, 11, "f1", 1, t, ["F", "Junior", "b1", "1", "0", "1", "remote", "30"])],
        "submission_id bigint, wave_id bigint, source_file string, row_no bigint, received_at timestamp, "
        "cells array<string>")
    bands = spark.createDataFrame([("b1", 1, 500)], "band_label string, band_order int, midpoint int")
    return SurveyInputs(surveys, waves, columns, submissions, aliases, bands)


def test_counts(inputs):
    m = SurveyModel(inputs)
    assert m.crosswalk.count() == 21
    stats = m.key_stats
    assert stats.count() == 8
    assert stats.where("complete").count() == 5
    assert sorted(r[0] for r in m.safe.select("key").collect()) == ["c c c", "faixa salarial", "genero", "nivel"]
    amb = cw.ambiguous_questions(m.crosswalk, m.declared)
    assert {r["key"] for r in amb.collect()} == {"outros"}


def test_safe_key_order_follows_first_wave(inputs):
    m = SurveyModel(inputs)
    got = [r["key"] for r in m.safe.orderBy("key_order").collect()]
    assert got == ["genero", "nivel", "faixa salarial", "c c c"]


def test_gap_audit_lists_first_wave_gaps_first(inputs):
    m = SurveyModel(inputs)
    audit = cw.alias_gap_audit(m.crosswalk, m.declared).orderBy("priority_rank").collect()
    assert [(r["key"], r["missing_wave"]) for r in audit] == [("local atual", "w1"), ("idade", "w3")]
    assert audit[0]["waves_present"] == ["w2", "w3"]


def test_silver_schema_and_aliases(inputs):
    m = SurveyModel(inputs)
    cols = [r["column_name"] for r in m.schema.orderBy("ordinal").collect()]
    assert cols == ["genero", "nivel", "faixa salarial", "c c c", "work_model", "survey_wave"]
    assert {r["status"] for r in m.resolved.collect()} == {"found"}
    assert m.alias_problems.count() == 0


def test_answers_follow_positions(inputs):
    m = SurveyModel(inputs)
    got = {r["column_name"]: r["answer"] for r in m.answers().collect()}
    assert got == {"genero": "F", "nivel": "Junior", "faixa salarial": "b1", "c c c": "1", "work_model": "remote"}


def test_declared_wave_without_columns_means_no_complete_keys(inputs, spark):
    t = dt.datetime(2027, 1, 1)
    extra = spark.createDataFrame([(14, 1, "w4", "prefixed", t, None, "x")], inputs.waves.schema)
    m = SurveyModel(inputs.replace(waves=inputs.waves.unionByName(extra)))
    assert m.key_stats.where("complete").count() == 0


def test_alias_problems(inputs, spark):
    bad = spark.createDataFrame(
        [(4, 1, "work_model", 13, "3.b_local_atual"), (5, 1, "seat", 12, "nope"), (6, 1, "nivel", 99, "x")],
        inputs.aliases.schema)
    m = SurveyModel(inputs.replace(aliases=inputs.aliases.unionByName(bad)))
    got = {(r["target_column"], r["wave_id"], r["problem"], r["n_rows"]) for r in m.alias_problems.collect()}
    assert got == {("work_model", 13, "conflict", 2), ("seat", 12, "unknown_header", 1),
                   ("nivel", 99, "foreign_wave", 1), ("nivel", None, "collides_with_key", 1)}
    status = {(r["target_column"], r["wave_id"]): r["status"] for r in m.resolved.collect()}
    assert status[("work_model", 13)] == "conflict"
    assert status[("seat", 11)] == "no_alias"
    assert status[("seat", 12)] == "unknown_header"


def test_missing_waves(inputs):
    m = SurveyModel(inputs)
    got = {r["key"]: (r["waves_missing"], r["n_missing"])
           for r in cw.missing_waves(m.crosswalk, m.declared).collect()}
    assert got["idade"] == (["w3"], 1)
    assert got["onde voce trabalha"] == (["w2", "w3"], 2)
    assert "genero" not in got
