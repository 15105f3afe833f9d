"""Shares, wave-to-wave changes and rankings derived from the marts.

Every window here runs over aggregated mart rows (a handful per survey), never
over respondent rows, so the windows' shuffles are tiny whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.numbers import share_pct
from surveylake.operators import measures as ms
from surveylake.operators.marts import GENDER, VIEW_COLUMNS
from surveylake.operators.model import SurveyModel


def gender_share_by_wave(model: SurveyModel) -> DataFrame:
    """Share of each gender answer among all respondents of each wave (surveys where gender is safe)."""
    surveys = model.safe.where(F.col("key") == GENDER).select("survey_id")
    v = model.view({"gender": VIEW_COLUMNS["gender"]}, surveys)
    counts = ms.count_by(v, ["survey_id", "wave_id", "wave_label", "gender"])
    return ms.share_within(counts, ["survey_id", "wave_id"]).select(
        "survey_id", "wave_id", "wave_label", "gender", "n", "pct")


def region_share(region_by_seniority: DataFrame) -> DataFrame:
    """Each home region's share of respondents who gave a region, per survey, waves pooled."""
    totals = (region_by_seniority.where(F.col("region").isNotNull())
              .groupBy("survey_id", "region").agg(F.sum("n").cast("long").alias("total")))
    return ms.share_within(totals, ["survey_id"], "total").select("survey_id", "region", "total", "pct")


def seniority_mix_by_region(region_by_seniority: DataFrame) -> DataFrame:
    """Seniority percentages within each home region (NULL seniority counted in the region's total)."""
    rows = region_by_seniority.where(F.col("region").isNotNull())
    return ms.share_within(rows, ["survey_id", "region"]).select(
        "survey_id", "region", "seniority", "n", "pct")


def work_model_share(work_model_by_wave: DataFrame) -> DataFrame:
    """Share of each work model among respondents who answered it, per wave."""
    return ms.share_within(work_model_by_wave, ["survey_id", "wave_id"]).select(
        "survey_id", "wave_id", "wave_label", "work_model", "n", "pct")


def salary_change_by_wave(salary_by_seniority: DataFrame, declared: DataFrame) -> DataFrame:
    """Median change from the previous declared wave per seniority answer, absolute and relative."""
    base = salary_by_seniority.select("survey_id", "wave_id", "wave_label", "seniority", "median")
    joined = ms.previous_in_wave_order(base, declared, ["seniority"], "median", "prev_median")
    change = (F.col("median") - F.col("prev_median")).cast("int")
    return joined.select(
        "survey_id", "wave_id", "wave_label", "seniority", "median", "prev_median",
        change.alias("change"), share_pct(change, F.col("prev_median")).alias("change_pct"))


def llm_adoption_change(llm_adoption: DataFrame, declared: DataFrame) -> DataFrame:
    """Change in LLM adoption percentage from the previous declared wave, in points."""
    base = llm_adoption.select("survey_id", "wave_id", "wave_label", "pct")
    joined = ms.previous_in_wave_order(base, declared, [], "pct", "prev_pct")
    return joined.select("survey_id", "wave_id", "wave_label", "pct", "prev_pct",
                         F.round(F.col("pct") - F.col("prev_pct"), 1).alias("change_points"))


def work_model_change(work_model_share_df: DataFrame, declared: DataFrame) -> DataFrame:
    """Change in each work model's share from the previous declared wave, in points."""
    base = work_model_share_df.select("survey_id", "wave_id", "wave_label", "work_model", "pct")
    joined = ms.previous_in_wave_order(base, declared, ["work_model"], "pct", "prev_pct")
    return joined.select("survey_id", "wave_id", "wave_label", "work_model", "pct", "prev_pct",
                         F.round(F.col("pct") - F.col("prev_pct"), 1).alias("change_points"))


def job_frequency_vs_pay(salary_by_job: DataFrame) -> DataFrame:
    """Dense ranks of current roles by head count and by median pay (NULL medians rank last)."""
    rows = salary_by_job.where(F.col("job_title").isNotNull())
    return rows.select("survey_id", "job_title", "n", "median",
                       ms.dense_rank_desc("n", ["survey_id"]).alias("count_rank"),
                       ms.dense_rank_desc("median", ["survey_id"]).alias("pay_rank"))
