"""What wave, gender, seniority, region, role and education each add to pay when all the others are equal.

The logarithm of pay is a base plus one effect for each trait, fitted by least squares with a penalty on the squared
effects. The fit needs no rows, only how many people share any two answers, so Spark counts those, and one
small system of equations for each survey is left to solve.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.operators.aliases import WAVE_COLUMN
from surveylake.operators.marts import VIEW_COLUMNS
from surveylake.operators.model import SurveyModel

BASE = "base"
TRAITS = ("gender", "seniority", "region", "job_title", "education")
#: The squared error that may remain, as a share of the first one.
PRECISION = 1e-26


def solve(times: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The ``x`` with ``times(x) = wanted`` by conjugate gradients, for a symmetric positive definite matrix with this diagonal."""
    found, missing = np.zeros_like(wanted), wanted
    direction = missing / diagonal
    error = first = missing @ direction
    while error > PRECISION * first:
        change = times(direction)
        length = error / (direction @ change)
        found, missing = found + length * direction, missing - length * change
        step = missing / diagonal
        error, before = missing @ step, error
        direction = step + error / before * direction
    return found


def fit_effects(shared: pd.DataFrame) -> pd.DataFrame:
    """The multiplier of every answer of one survey.

    ``shared`` has ``n`` people and the sum of their ``log_pay`` for any two answers that people gave together; the base is
    an answer that everyone gave. Memory grows with these pairs, not with their square.
    """
    answers = shared[shared["other_factor"] == BASE]
    index = pd.MultiIndex.from_frame(answers[["factor", "answer"]])
    row = index.get_indexer(pd.MultiIndex.from_frame(shared[["factor", "answer"]]))
    column = index.get_indexer(pd.MultiIndex.from_frame(shared[["other_factor", "other_answer"]]))
    people = shared["n"].to_numpy(float)
    penalty = (answers["factor"] != BASE).to_numpy(float)
    effects = solve(lambda x: np.bincount(row, people * x[column], len(x)) + penalty * x,
                    answers["log_pay"].to_numpy(float), answers["n"].to_numpy(float) + penalty)
    return answers[["survey_id", "factor", "answer", "n"]].assign(multiplier=np.exp(effects))


def salary_model(model: SurveyModel) -> DataFrame:
    """Multiplier on pay of each answer, for surveys that ask for pay and all five traits; ``base`` is the pay they multiply.

    People count if they gave all six answers and their salary estimate is above 0.
    """
    wanted = {name: VIEW_COLUMNS[name] for name in (*TRAITS, "salary_band")}
    surveys = (model.safe.where(F.col("key").isin(list(wanted.values()))).groupBy("survey_id")
               .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == len(wanted)))
    people = (model.view(wanted, surveys).dropna(subset=list(TRAITS))
              .withColumn("estimate", band_midpoint(F.col("salary_band"), band_lookup(model.inputs.bands))).where("estimate > 0"))
    alike = people.groupBy("survey_id", "wave_label", *TRAITS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("estimate")).alias("log_pay"))
    # No stored answer is an empty text, so that can stand for "none" here.
    given = F.array(*[F.struct(F.lit(factor).alias("factor"), answer.alias("answer")) for factor, answer in [
        (BASE, F.lit("")), (WAVE_COLUMN, F.coalesce("wave_label", F.lit(""))), *[(VIEW_COLUMNS[name], F.col(name)) for name in TRAITS]]])
    shared = (alike.select("survey_id", "n", "log_pay", given.alias("given"))
              .select("*", F.inline("given")).select("survey_id", "n", "log_pay", "factor", "answer", F.inline("given").alias("other_factor", "other_answer"))
              .groupBy("survey_id", "factor", "answer", "other_factor", "other_answer")
              .agg(F.sum("n").alias("n"), F.sum("log_pay").alias("log_pay")))
    return (shared.groupBy("survey_id")
            .applyInPandas(fit_effects, "survey_id bigint, factor string, answer string, n bigint, multiplier double")
            .withColumn("answer", F.nullif("answer", F.lit(""))))
