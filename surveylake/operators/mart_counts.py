"""The marts as sums over counts of single waves.

Every mart adds up from how often each combination of its answers occurs in a wave, medians included, since salary
estimates take few values. So each wave's counts are kept, and when a wave is delivered only its own rows are counted;
the marts then follow from counts alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.bands import band_lookup, band_midpoint
from surveylake.functions.numbers import flag_value, rate_pct
from surveylake.operators import measures as ms
from surveylake.operators.marts import MIN_JOB_GROUP, TECHNOLOGIES, VIEW_COLUMNS, ready_surveys
from surveylake.operators.model import SurveyModel
from surveylake.operators.sizing import broadcast_bounded

COUNT_SCHEMA = ("survey_id bigint, wave_id bigint, wave_label string, mart string, labels array<string>, "
                "estimate int, selected double, n bigint")
WAVE = ["survey_id", "wave_id", "wave_label"]


def count_answers(model: SurveyModel, view: DataFrame, *keep: str) -> DataFrame:
    """For each wave and mart, the rows with each combination of labels and estimate (``COUNT_SCHEMA``), in one pass.

    Rows that differ in the columns ``keep`` are counted apart.
    For shares of users ``n`` counts those who answered and ``selected`` adds up their flags.
    """
    def entry(mart: str, *labels: Column, estimate: str | None = None, flag: str | None = None) -> Column:
        return F.struct(F.lit(mart).alias("mart"), F.array(*labels).cast("array<string>").alias("labels"),
                        (F.col(estimate) if estimate else F.lit(None)).cast("int").alias("estimate"),
                        (flag_value(F.col(flag)) if flag else F.lit(None)).cast("double").alias("selected"),
                        (F.col(flag).isNotNull().cast("int") if flag else F.lit(1)).alias("counted"))

    seniority = F.col("seniority")
    entries = F.array(
        entry("gender_by_seniority", seniority, F.col("gender")),
        entry("salary_by_seniority", seniority, estimate="salary"),
        entry("llm_adoption", flag="uses_llm"),
        *[entry("technology_adoption", F.lit(name), flag=f"tech_{place}") for place, name in enumerate(TECHNOLOGIES)],
        entry("region_by_seniority", F.col("region"), seniority),
        entry("salary_by_job", F.col("job_title"), estimate="salary"),
        entry("salary_by_education", F.col("education"), estimate="salary"),
        entry("work_model_by_wave", F.col("work_model")))
    priced = view.withColumn("salary", band_midpoint(F.col("salary_band"), band_lookup(model.inputs.bands)))
    return (priced.select(*WAVE, *keep, F.inline(entries)).groupBy(*WAVE, *keep, "mart", "labels", "estimate")
            .agg(F.sum("selected").alias("selected"), F.sum("counted").cast("long").alias("n")))


def marts_from_counts(model: SurveyModel, counts: DataFrame) -> dict[str, DataFrame]:
    """The eight marts for the surveys that can compute them, with the rows that the marts' own functions give."""
    def own(mart: str, *labels: str) -> DataFrame:
        rows = counts.where(F.col("mart") == mart).join(ready_surveys(model, mart), "survey_id", "left_semi")
        return rows.select(*WAVE, *[F.get("labels", F.lit(place)).alias(name) for place, name in enumerate(labels)],
                           "estimate", "selected", "n")

    def adoption(rows: DataFrame, keys: list[str]) -> DataFrame:
        sums = rows.groupBy(*keys).agg(F.sum("selected").alias("selected"), F.sum("n").alias("answered"))
        return sums.withColumn("pct", rate_pct(F.col("selected"), F.col("answered")))

    def paid(mart: str, label: str) -> DataFrame:
        found = ms.median_summary(own(mart, label), ["survey_id", label], "estimate", count_rows=True, with_mean=False, rows="n")
        return found.select("survey_id", label, "median", "n")

    by_seniority = [*WAVE, "seniority"]
    asked = model.safe.where(F.col("key").isin(list(TECHNOLOGIES))).select("survey_id", F.col("key").alias("technology"))
    return {
        "gender_by_seniority": ms.marginal_total(own("gender_by_seniority", "seniority", "gender"), ["survey_id", "seniority", "gender"], name="n"),
        "salary_by_seniority": ms.median_summary(own("salary_by_seniority", "seniority"), by_seniority, "estimate", rows="n"),
        "llm_adoption": adoption(own("llm_adoption"), WAVE),
        "technology_adoption": adoption(own("technology_adoption", "technology").join(asked, ["survey_id", "technology"], "left_semi"),
                                        ["survey_id", "technology"]),
        "region_by_seniority": ms.marginal_total(own("region_by_seniority", "region", "seniority"), ["survey_id", "region", "seniority"], name="n"),
        "salary_by_job": paid("salary_by_job", "job_title").where(F.col("n") >= MIN_JOB_GROUP),
        "salary_by_education": paid("salary_by_education", "education"),
        "work_model_by_wave": ms.marginal_total(own("work_model_by_wave", "work_model").where("work_model IS NOT NULL"),
                                                [*WAVE, "work_model"], name="n"),
    }


def mart_figures(marts: dict[str, DataFrame]) -> DataFrame:
    """Every row of the eight marts in one form.

    ``labels`` are the mart's keys besides survey and wave, ``n`` its respondents (those who answered, for adoption);
    measures that a mart lacks are NULL.
    """
    keys = {"gender_by_seniority": ("seniority", "gender"), "salary_by_seniority": ("seniority",), "llm_adoption": (),
            "technology_adoption": ("technology",), "region_by_seniority": ("region", "seniority"), "salary_by_job": ("job_title",),
            "salary_by_education": ("education",), "work_model_by_wave": ("work_model",)}
    measures = {"selected": "double", "pct": "double", "median": "int", "mean": "double"}
    parts = []
    for mart, labels in keys.items():
        rows = marts[mart]

        def column(name: str, kind: str, own: DataFrame = rows):
            return (F.col(name) if name in own.columns else F.lit(None)).cast(kind).alias(name)

        parts.append(rows.select(
            "survey_id", F.lit(mart).alias("mart"), column("wave_id", "bigint"), F.array(*labels).cast("array<string>").alias("labels"),
            F.col("n" if "n" in rows.columns else "answered").cast("long").alias("n"), *[column(*measure) for measure in measures.items()]))
    return reduce(DataFrame.unionByName, parts)


def mart_revisions(model: SurveyModel) -> DataFrame:
    """Published figures that rows received after their wave's ``closes_at`` changed or added, then and now.

    One pass counts the answers of rows in time and of late ones apart; both versions of all marts add up from these
    counts, which are kept in the checkpoint folder. Stored marts aren't touched.
    """
    closing = broadcast_bounded(model.inputs.waves.select("wave_id", "closes_at"), model.wave_bound)
    view = model.view(VIEW_COLUMNS, keep=("received_at",)).join(closing, "wave_id").withColumn(
        "late", F.coalesce(F.col("received_at") > F.col("closes_at"), F.lit(False)))
    counts = count_answers(model, view, "late").checkpoint()
    versions = [mart_figures(marts_from_counts(model, rows)).withColumn("now", F.lit(now))
                for rows, now in ((counts.where("NOT late"), False), (counts, True))]
    value = F.coalesce("pct", F.col("median").cast("double"))
    pairs = reduce(DataFrame.unionByName, versions).groupBy("survey_id", "mart", "wave_id", "labels").agg(
        *[F.max(F.when(F.col("now") == now, column)).alias(name) for name, now, column in (
            ("closing_n", False, F.col("n")), ("n", True, F.col("n")), ("closing_value", False, value), ("value", True, value))])
    return pairs.where("n IS NOT NULL AND NOT n <=> closing_n")
