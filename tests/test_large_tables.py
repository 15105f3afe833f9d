"""Steps whose cost must stay in proportion to the rows; all rows are made up."""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pytest
from surveylake.operators.model import SurveyModel
from surveylake.plans import silver as sv
from surveylake.sources.tables import load_inputs


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_rows_are_not_shuffled_to_land(spark):
    rows = spark.createDataFrame([(1, ["a"]), (2, ["b", "c"])], "wave_id long, cells array<string>")
    widths = spark.createDataFrame([(1, 1), (2, 2)], "wave_id long, width int")
    landing = sv.rows_with_width(rows, widths, 2)
    assert "hashpartitioning" not in _plan(landing)
    assert sorted(map(tuple, landing.collect())) == [(1, ["a"], 1), (2, ["b", "c"], 2)]


def test_places_of_answers_are_found_once_a_wave(spark, sf0001):
    """Made again for every column, they kept one task busy for longer with every wave."""
    rows = spark.createDataFrame([(100101, 1, "f.csv", 1, ["a", None])],
                                 "wave_id long, submission_id long, source_file string, row_no long, cells array<string>")
    harmonised = sv.silver_frame(SurveyModel(load_inputs(spark, sf0001), cache=True), rows)
    assert "map_from_entries" not in _plan(harmonised)
    assert harmonised.count() == 1
