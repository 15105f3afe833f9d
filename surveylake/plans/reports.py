"""The validation reports: SQL statements over the registered marts.

Each report is a SQL text over ``{db}.<mart>``; identifiers are quoted with
backticks (a double-quoted name would be a string literal in Spark SQL).
Percentages use double arithmetic (``100.0D``), multiplying before dividing.
Every report numbers each survey's rows with ``ord`` so that its order survives
any later shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import measures as ms

REPORT_LLM_TREND = """
SELECT `survey_id`,
       CAST(row_number() OVER (PARTITION BY `survey_id` ORDER BY `wave_label`, `wave_id`) AS INT) AS `ord`,
       `wave_label`, `selected`, `answered`, `pct`
FROM {db}.`llm_adoption`
"""

REPORT_GENDER_SHARE = """
SELECT `survey_id`,
       CAST(row_number() OVER (
         PARTITION BY `survey_id`
         ORDER BY coalesce(CASE `seniority` WHEN 'Junior' THEN 1 WHEN 'Mid-level' THEN 2
                                            WHEN 'Senior' THEN 3 WHEN 'Staff+' THEN 4 END, 5),
                  `seniority`, `gender` ASC NULLS LAST) AS INT) AS `ord`,
       `seniority`, `gender`, `n`,
       round(try_divide(100.0D * `n`, CAST(sum(`n`) OVER (PARTITION BY `survey_id`, `seniority`) AS DOUBLE)), 1)
         AS `pct`
FROM {db}.`gender_by_seniority`
WHERE `seniority` IS NOT NULL
"""

REPORT_TOP_PAID_JOBS = """
SELECT `survey_id`, `ord`, `job_title`, `median_salary`, `respondents`
FROM (
  SELECT `survey_id`,
         CAST(row_number() OVER (PARTITION BY `survey_id`
                                 ORDER BY `median` DESC NULLS LAST, `job_title` ASC) AS INT) AS `ord`,
         `job_title`, `median` AS `median_salary`, `n` AS `respondents`
  FROM {db}.`salary_by_job`
  WHERE `job_title` IS NOT NULL
) AS ranked
WHERE `ord` <= 5
"""

REPORT_SALARY_TREND = """
SELECT `survey_id`,
       CAST(row_number() OVER (
         PARTITION BY `survey_id`
         ORDER BY CASE `seniority` WHEN 'Junior' THEN 1 WHEN 'Mid-level' THEN 2 WHEN 'Senior' THEN 3 END,
                  `wave_label`, `wave_id`) AS INT) AS `ord`,
       `wave_label`, `seniority`, `median` AS `median_salary`, `n` AS `respondents`
FROM {db}.`salary_by_seniority`
WHERE `seniority` IN ('Junior', 'Mid-level', 'Senior')
"""

REPORT_EDUCATION_PAY = """
SELECT `survey_id`,
       CAST(row_number() OVER (PARTITION BY `survey_id`
                               ORDER BY `median` DESC NULLS LAST, `education` ASC NULLS LAST) AS INT) AS `ord`,
       `education`, `median`, `n`
FROM {db}.`salary_by_education`
"""

REPORT_REGION_TOTALS = """
SELECT `survey_id`,
       CAST(row_number() OVER (PARTITION BY `survey_id` ORDER BY `total` DESC, `region` ASC) AS INT) AS `ord`,
       `region`, `total`
FROM (
  SELECT `survey_id`, `region`, CAST(sum(`n`) AS BIGINT) AS `total`
  FROM {db}.`region_by_seniority`
  WHERE `region` IS NOT NULL
  GROUP BY `survey_id`, `region`
) AS totals
"""

REPORT_WORK_MODEL = """
SELECT `survey_id`,
       CAST(row_number() OVER (PARTITION BY `survey_id`
                               ORDER BY `wave_label`, `wave_id`, `work_model`) AS INT) AS `ord`,
       `wave_label`, `work_model`, `n`
FROM {db}.`work_model_by_wave`
"""

REPORT_TECHNOLOGY_RANK = """
SELECT `survey_id`,
       CAST(row_number() OVER (PARTITION BY `survey_id`
                               ORDER BY `pct` DESC NULLS LAST, `technology` ASC) AS INT) AS `ord`,
       `technology`, `selected`, `answered`, `pct`
FROM {db}.`technology_adoption`
"""

# Report name -> (mart it reads, SQL text).
REPORTS = {
    "report_llm_trend": ("llm_adoption", REPORT_LLM_TREND),
    "report_gender_share": ("gender_by_seniority", REPORT_GENDER_SHARE),
    "report_top_paid_jobs": ("salary_by_job", REPORT_TOP_PAID_JOBS),
    "report_salary_trend": ("salary_by_seniority", REPORT_SALARY_TREND),
    "report_education_pay": ("salary_by_education", REPORT_EDUCATION_PAY),
    "report_region_totals": ("region_by_seniority", REPORT_REGION_TOTALS),
    "report_work_model": ("work_model_by_wave", REPORT_WORK_MODEL),
    "report_technology_rank": ("technology_adoption", REPORT_TECHNOLOGY_RANK),
}


def run_report(spark: SparkSession, database: str, report: str) -> DataFrame:
    """Run one report's SQL over ``database``."""
    _, sql = REPORTS[report]
    return spark.sql(sql.format(db=f"`{database}`"))


def run_validation_reports(spark: SparkSession, database: str) -> DataFrame:
    """Run every report as SQL (0 rows when its mart is not registered) and the catalog checks."""
    from surveylake.plans.catalog import describe_marts, list_marts

    registered = {r["table_name"] for r in list_marts(spark, database).collect()}
    describe_marts(spark, database).count()
    parts = []
    for name, (mart, _) in REPORTS.items():
        if mart in registered:
            parts.append(run_report(spark, database, name).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("report"), "rows"))
        else:
            parts.append(spark.createDataFrame([(name, 0)], "report string, rows bigint"))
    return reduce(DataFrame.unionByName, parts)


# The same reports through the DataFrame API, over mart DataFrames.
JUNIOR_TO_STAFF = ["Junior", "Mid-level", "Senior", "Staff+"]


def llm_trend_frame(llm_adoption: DataFrame) -> DataFrame:
    out = ms.numbered(llm_adoption, ["survey_id"], [F.col("wave_label").asc(), F.col("wave_id").asc()])
    return out.select("survey_id", "ord", "wave_label", "selected", "answered", "pct")


def gender_share_frame(gender_by_seniority: DataFrame) -> DataFrame:
    rows = ms.share_within(gender_by_seniority.where(F.col("seniority").isNotNull()), ["survey_id", "seniority"])
    order = ms.ordinal_order("seniority", JUNIOR_TO_STAFF) + [F.col("gender").asc_nulls_last()]
    return ms.numbered(rows, ["survey_id"], order).select("survey_id", "ord", "seniority", "gender", "n", "pct")


def top_paid_jobs_frame(salary_by_job: DataFrame, k: int = 5) -> DataFrame:
    rows = salary_by_job.where(F.col("job_title").isNotNull())
    out = ms.top_k(rows, ["survey_id"], [F.col("median").desc_nulls_last(), F.col("job_title").asc()], k)
    return out.select("survey_id", "ord", "job_title", F.col("median").alias("median_salary"),
                      F.col("n").alias("respondents"))


def salary_trend_frame(salary_by_seniority: DataFrame) -> DataFrame:
    levels = JUNIOR_TO_STAFF[:3]
    rows = salary_by_seniority.where(F.col("seniority").isin(levels))
    order = [ms.ordinal_rank(F.col("seniority"), levels).asc(), F.col("wave_label").asc(), F.col("wave_id").asc()]
    return ms.numbered(rows, ["survey_id"], order).select(
        "survey_id", "ord", "wave_label", "seniority", F.col("median").alias("median_salary"),
        F.col("n").alias("respondents"))


def education_pay_frame(salary_by_education: DataFrame) -> DataFrame:
    order = [F.col("median").desc_nulls_last(), F.col("education").asc_nulls_last()]
    return ms.numbered(salary_by_education, ["survey_id"], order).select("survey_id", "ord", "education", "median", "n")


def region_totals_frame(region_by_seniority: DataFrame) -> DataFrame:
    totals = ms.marginal_total(region_by_seniority.where(F.col("region").isNotNull()), ["survey_id", "region"])
    order = [F.col("total").desc(), F.col("region").asc()]
    return ms.numbered(totals, ["survey_id"], order).select("survey_id", "ord", "region", "total")


def work_model_frame(work_model_by_wave: DataFrame) -> DataFrame:
    order = [F.col("wave_label").asc(), F.col("wave_id").asc(), F.col("work_model").asc()]
    return ms.numbered(work_model_by_wave, ["survey_id"], order).select("survey_id", "ord", "wave_label", "work_model", "n")


def technology_rank_frame(technology_adoption: DataFrame) -> DataFrame:
    order = [F.col("pct").desc_nulls_last(), F.col("technology").asc()]
    return ms.numbered(technology_adoption, ["survey_id"], order).select(
        "survey_id", "ord", "technology", "selected", "answered", "pct")


# Report name -> DataFrame-API version over its mart.
REPORT_FRAMES = {
    "report_llm_trend": llm_trend_frame,
    "report_gender_share": gender_share_frame,
    "report_top_paid_jobs": top_paid_jobs_frame,
    "report_salary_trend": salary_trend_frame,
    "report_education_pay": education_pay_frame,
    "report_region_totals": region_totals_frame,
    "report_work_model": work_model_frame,
    "report_technology_rank": technology_rank_frame,
}
