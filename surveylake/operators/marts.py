"""The eight survey marts and the rules that decide which surveys can compute them.

Each mart reads only the harmonised columns it needs from the respondent view
(one pass over the submissions, no shuffle before the aggregate) and covers the
surveys whose harmonised schema holds its required columns.  Answers are grouped
exactly as given: no trimming, case folding or recoding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.operators import measures as ms
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_bounded

# Harmonised (normalised-key) names of the questions the marts read.
SENIORITY = "seniority"
GENDER = "gender"
SALARY_BAND = "monthly salary band"
REGION = "home region"
JOB_TITLE = "current role"
EDUCATION = "education level"
USES_LLM = "uses llms for business problems"
WORK_MODEL = "work_model"
# Options of the languages-and-tools block, as harmonised keys.
TECHNOLOGIES = ("python", "r", "sql", "scala", "julia", "rust", "c c c", "sql server")
# Respondent-view column names for the harmonised questions.
VIEW_COLUMNS = {
    "seniority": SENIORITY, "gender": GENDER, "salary_band": SALARY_BAND, "region": REGION,
    "job_title": JOB_TITLE, "education": EDUCATION, "uses_llm": USES_LLM, "work_model": WORK_MODEL,
    **{f"tech_{i}": t for i, t in enumerate(TECHNOLOGIES)},
}


@dataclass(frozen=True)
class MartSpec:
    """A mart's name and the harmonised columns it needs (all of them, or any one when ``any_of``)."""

    name: str
    required: tuple[str, ...]
    any_of: bool = False


MART_SPECS = (
    MartSpec("gender_by_seniority", (SENIORITY, GENDER, SALARY_BAND)),
    MartSpec("salary_by_seniority", (SENIORITY, SALARY_BAND)),
    MartSpec("llm_adoption", (USES_LLM,)),
    MartSpec("technology_adoption", TECHNOLOGIES, any_of=True),
    MartSpec("region_by_seniority", (REGION, SENIORITY, SALARY_BAND)),
    MartSpec("salary_by_job", (JOB_TITLE, SALARY_BAND)),
    MartSpec("salary_by_education", (EDUCATION, SALARY_BAND)),
    MartSpec("work_model_by_wave", (WORK_MODEL,)),
)
MART_NAMES = tuple(s.name for s in MART_SPECS)

# Smallest group reported by salary_by_job.
MIN_JOB_GROUP = 30


def available_marts(schema: DataFrame) -> DataFrame:
    """Per (survey with declared waves, mart): ``ready`` or ``skipped`` and the missing columns."""
    cols = schema.groupBy("survey_id").agg(F.collect_set("column_name").alias("cols"))
    entries = []
    for spec in MART_SPECS:
        req = F.array(*[F.lit(c) for c in spec.required])
        if spec.any_of:
            missing = F.when(F.exists(req, lambda x: F.array_contains(F.col("cols"), x)),
                             F.array().cast("array<string>")).otherwise(req)
        else:
            missing = F.filter(req, lambda x: ~F.array_contains(F.col("cols"), x))
        entries.append(F.struct(F.lit(spec.name).alias("mart"),
                                F.when(F.size(missing) == 0, F.lit("ready"))
                                .otherwise(F.lit("skipped")).alias("status"),
                                missing.alias("missing")))
    return cols.select("survey_id", F.inline(F.array(*entries)))


def ready_surveys(model: SurveyModel, mart: str) -> DataFrame:
    """Surveys for which the mart is ``ready``."""
    return (available_marts(model.schema)
            .where((F.col("mart") == mart) & (F.col("status") == "ready"))
            .select("survey_id"))


def _view(model: SurveyModel, mart: str, names: tuple[str, ...], source: DataFrame | None) -> DataFrame:
    """The respondent view of the mart's ready surveys: from the submissions, or a stored view."""
    ready = ready_surveys(model, mart)
    if source is None:
        return model.view({n: VIEW_COLUMNS[n] for n in names}, ready)
    ready = broadcast_bounded(ready, model.inputs.count_of("surveys"))
    return source.join(ready, "survey_id", "left_semi").select("survey_id", "wave_id", "wave_label", *names)


def _with_estimate(df: DataFrame, model: SurveyModel) -> DataFrame:
    return df.withColumn("estimate", band_midpoint(F.col("salary_band"), band_lookup(model.inputs.bands)))


def gender_by_seniority(model: SurveyModel, source: DataFrame | None = None) -> DataFrame:
    """Respondents per (survey, seniority answer, gender answer), waves pooled."""
    v = _view(model, "gender_by_seniority", ("seniority", "gender"), source)
    return ms.count_by(v, ["survey_id", "seniority", "gender"])


def salary_by_seniority(model: SurveyModel, source: DataFrame | None = None,
                        sketch: bool = False) -> DataFrame:
    """Lower median and mean salary estimate and respondents with one, per wave and seniority."""
    v = _with_estimate(_view(model, "salary_by_seniority", ("seniority", "salary_band"), source), model)
    keys = ["survey_id", "wave_id", "wave_label", "seniority"]
    summary = ms.sketch_median_summary if sketch else ms.median_summary
    return summary(v, keys, "estimate").select(*keys, "median", "mean", "n")


def llm_adoption(model: SurveyModel, source: DataFrame | None = None) -> DataFrame:
    """Share of respondents using LLMs among those who answered, per wave."""
    v = _view(model, "llm_adoption", ("uses_llm",), source)
    return ms.adoption_rate(v, ["survey_id", "wave_id", "wave_label"], "uses_llm").select(
        "survey_id", "wave_id", "wave_label", "selected", "answered", "pct")


def technology_adoption(model: SurveyModel, source: DataFrame | None = None) -> DataFrame:
    """Use rate of each safe technology key per survey, waves pooled, each with its own denominator."""
    names = tuple(f"tech_{i}" for i in range(len(TECHNOLOGIES)))
    v = _view(model, "technology_adoption", names, source)
    long = ms.option_adoption(v, ["survey_id"], list(zip(TECHNOLOGIES, names)))
    safe_techs = model.safe.where(F.col("key").isin(list(TECHNOLOGIES))).select(
        "survey_id", F.col("key").alias("technology"))
    return long.join(safe_techs, ["survey_id", "technology"], "left_semi").select(
        "survey_id", "technology", "selected", "answered", "pct")


def region_by_seniority(model: SurveyModel, source: DataFrame | None = None) -> DataFrame:
    """Respondents per (survey, home region answer, seniority answer), waves pooled."""
    v = _view(model, "region_by_seniority", ("region", "seniority"), source)
    return ms.count_by(v, ["survey_id", "region", "seniority"])


def salary_by_job(model: SurveyModel, source: DataFrame | None = None, sketch: bool = False) -> DataFrame:
    """Lower median salary estimate per current role with at least 30 respondents, waves pooled."""
    v = _with_estimate(_view(model, "salary_by_job", ("job_title", "salary_band"), source), model)
    summary = ms.sketch_median_summary if sketch else ms.median_summary
    out = summary(v, ["survey_id", "job_title"], "estimate", count_rows=True, with_mean=False)
    return out.where(F.col("n") >= MIN_JOB_GROUP).select("survey_id", "job_title", "median", "n")


def salary_by_education(model: SurveyModel, source: DataFrame | None = None,
                        sketch: bool = False) -> DataFrame:
    """Lower median salary estimate per education answer, waves pooled, no minimum group size."""
    v = _with_estimate(_view(model, "salary_by_education", ("education", "salary_band"), source), model)
    summary = ms.sketch_median_summary if sketch else ms.median_summary
    return summary(v, ["survey_id", "education"], "estimate", count_rows=True, with_mean=False).select(
        "survey_id", "education", "median", "n")


def work_model_by_wave(model: SurveyModel, source: DataFrame | None = None) -> DataFrame:
    """Respondents per work model answer (the aliased column) per wave; NULL answers dropped."""
    v = _view(model, "work_model_by_wave", ("work_model",), source).where(F.col("work_model").isNotNull())
    return ms.count_by(v, ["survey_id", "wave_id", "wave_label", "work_model"])


MART_BUILDERS = {
    "gender_by_seniority": gender_by_seniority,
    "salary_by_seniority": salary_by_seniority,
    "llm_adoption": llm_adoption,
    "technology_adoption": technology_adoption,
    "region_by_seniority": region_by_seniority,
    "salary_by_job": salary_by_job,
    "salary_by_education": salary_by_education,
    "work_model_by_wave": work_model_by_wave,
}
