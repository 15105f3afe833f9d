"""Pay effects against plain least squares over single people, and the stored table of respondents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from surveylake import entrypoints as ep
from surveylake.plans import respondents as rs
from surveylake.plans import silver as sv
from surveylake.reference_sql import BUILD_SILVER_SQL
from surveylake.sources.tables import load_inputs
from tests.compare import duck_connection

TRAITS = ["survey_wave", "gender", "seniority", "home region", "current role", "education level"]


def _plain_effects(people: pd.DataFrame) -> dict:
    """Least squares with a row for each person and, for the penalty, one more for each effect."""
    dummies = pd.get_dummies(people[TRAITS], prefix_sep="\0").astype(float)
    effects = len(dummies.columns)
    rows = np.vstack([np.column_stack([np.ones(len(people)), dummies]), np.column_stack([np.zeros(effects), np.eye(effects)])])
    found = np.linalg.lstsq(rows, np.concatenate([np.log(people["estimate"].astype(float)), np.zeros(effects)]), rcond=None)[0]
    return dict(zip([("base", None), *(tuple(name.split("\0")) for name in dummies.columns)], np.exp(found)))


def test_pay_effects_equal_plain_least_squares(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        common = BUILD_SILVER_SQL.rsplit("SELECT", 1)[0]
        people = duck_connection(folder).execute(common + """
            SELECT survey_id, wave_label AS survey_wave, gender, seniority, region AS "home region", job_title AS "current role",
                   education AS "education level", midpoint AS estimate
            FROM resp JOIN bands ON band_label = salary_band WHERE midpoint > 0""").df().dropna()
        found: dict = {}
        for row in ep.salary_model(spark, folder).collect():
            found.setdefault(row["survey_id"], {})[row["factor"], row["answer"]] = (row["n"], row["multiplier"])
        assert found
        for survey, effects in found.items():
            own = people[people["survey_id"] == survey]
            assert {key: value for key, (_, value) in effects.items()} == pytest.approx(_plain_effects(own), rel=1e-6)
            assert effects["base", None][0] == len(own)
            assert all(n == (own[factor] == answer).sum() for (factor, answer), (n, _) in effects.items() if factor != "base")


def test_respondents_are_stored_once_beside_the_harmonised_tables(spark, sf0001):
    inputs, warehouse = load_inputs(spark, sf0001), ep.fresh_warehouse(spark)
    sv.build_silver(inputs, warehouse)
    before = warehouse.current_paths(sv.SILVER)
    for _ in range(2):
        rs.build_respondents(warehouse, inputs.bands)
    assert warehouse.current_paths(sv.SILVER) == before
    people = rs.read_respondents(warehouse, 1001)
    own = inputs.submissions.join(inputs.waves.where("survey_id = 1001"), "wave_id", "left_semi")
    assert people.count() == own.select("submission_id").distinct().count() == people.select("submission_id").distinct().count()
    paid = people.where("`monthly salary band`.value IS NOT NULL").select("monthly salary band.*").distinct().collect()
    midpoints = {row["band_label"]: row["midpoint"] for row in inputs.bands.collect()}
    assert paid and all(midpoints[row["answer"]] == row["value"] for row in paid)


def test_only_copies_are_brought_together_for_respondents(spark):
    """Made-up rows: one respondent delivered twice and two rows without an id, which count as one respondent."""
    rows = spark.createDataFrame([(1, "b", 1, 9, 90, "w", "late", None), (1, "a", 2, 9, 90, "w", "first", "x"), (2, "a", 3, 9, 90, "w", None, "y"),
                                  (None, "a", 5, 9, 90, "w", "p", None), (None, "a", 4, 9, 90, "w", "q", None)],
                                 "submission_id long, source_file string, row_no long, survey_id long, wave_id long, wave_label string, q1 string, q2 string")
    found = rs.one_row_each(rows, ["q1", "q2"]).select("submission_id", "row_no", "texts").collect()
    assert {row["submission_id"]: (row["row_no"], row["texts"]) for row in found} == {1: (2, ["first", "x"]), 2: (3, [None, "y"]), None: (4, ["q", None])}
    assert len(found) == 3


@pytest.mark.parametrize("buckets", [1, 7])
def test_every_spelling_is_in_its_survey_table(spark, buckets):
    spellings = spark.createDataFrame([(1, 0, "NO", "no"), (1, 3, "NO", "No"), (2, 0, " a", "a")], "survey_id long, slot int, answer string, suggested string")
    tables = rs.spelling_tables(spellings, buckets).collect()
    assert all(len(row["spellings"]) == buckets for row in tables)
    assert sorted((row["survey_id"], *entry) for row in tables for place in row["spellings"] for entry in place or []) == sorted(map(tuple, spellings.collect()))
