"""Weights that give every wave its survey's mix of gender, seniority and home region.

Respondents with equal answers get equal weights, so they are counted first and iterative proportional fitting works
on one row for each combination of answers that a wave has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.operators.marts import VIEW_COLUMNS
from surveylake.operators.model import SurveyModel

TRAITS = ("gender", "seniority", "region")
ROUNDS = 50


def fit_weights(cells: pd.DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """The weight of each combination in one wave.

    ``cells`` has the traits (null is an answer of its own), ``n`` and for each trait ``<trait>_total``, how many of the
    survey's rows gave that answer. In each round, every trait in turn gets its survey's shares, scaled up where
    the wave lacks an answer.
    """
    counts = cells["n"].to_numpy(float)
    weights = np.ones(len(cells))
    margins = []
    for trait in TRAITS:
        codes, answers = pd.factorize(cells[trait], use_na_sentinel=False)
        totals = np.zeros(len(answers))
        totals[codes] = cells[f"{trait}_total"]
        margins.append((codes, totals / totals.sum() * counts.sum()))
    for _ in range(rounds):
        for codes, wanted in margins:
            weights *= (wanted / np.bincount(codes, counts * weights))[codes]
    return weights


def wave_weights(model: SurveyModel) -> DataFrame:
    """Rows and weight of each combination of gender, seniority and region in each wave, for surveys that ask all three."""
    keys = [VIEW_COLUMNS[trait] for trait in TRAITS]
    surveys = (model.safe.where(F.col("key").isin(keys)).groupBy("survey_id").agg(F.count(F.lit(1)).alias("found"))
               .where(F.col("found") == len(keys)))
    view = model.view({trait: VIEW_COLUMNS[trait] for trait in TRAITS}, surveys)
    cells = view.groupBy("survey_id", "wave_id", "wave_label", *TRAITS).agg(F.count(F.lit(1)).alias("n"))
    for trait in TRAITS:
        cells = cells.withColumn(f"{trait}_total", F.sum("n").over(Window.partitionBy("survey_id", trait)))

    def weigh(wave: pd.DataFrame) -> pd.DataFrame:
        return wave[["survey_id", "wave_id", "wave_label", *TRAITS, "n"]].assign(weight=fit_weights(wave))

    return cells.groupBy("wave_id").applyInPandas(
        weigh, "survey_id bigint, wave_id bigint, wave_label string, gender string, seniority string, region string, n bigint, weight double")
